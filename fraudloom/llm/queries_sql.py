"""DuckDB reference implementations of selected corpus queries, not designed to scale."""

_WORDS_SQL = r"regexp_extract_all({text}, '[^\x20\x09-\x0D]+')"
_TEXT_SQL = "coalesce(text, '')"
_LOWER_TEXT_SQL = f"translate({_TEXT_SQL}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

EXACT_DUPLICATES = rf"""
SELECT doc_id, first(doc_id) OVER (equal ORDER BY length({_TEXT_SQL}) DESC, doc_id) AS keep_id,
       count(*) OVER equal AS group_size, doc_id = keep_id AS kept, sha256(content) AS text_sha256
FROM (SELECT *, regexp_replace({_TEXT_SQL}, '[\x20\x09-\x0D]', '', 'g') AS content FROM documents)
WINDOW equal AS (PARTITION BY content)
"""

NEAR_DUPLICATES = f"""
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id, unnest([
        concat_ws(' ', pair[1], pair[2])
        FOR pair IN list_zip(words, words[2:]) IF pair[2] NOTNULL OR len(words) = 1]) AS shingle
    FROM (SELECT doc_id, {_WORDS_SQL.format(text=_LOWER_TEXT_SQL)} AS words FROM documents)),
sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1),
links AS (
    SELECT one, other
    FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
          FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL)
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 80 * (a.n + b.n - common)),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, links.other FROM reached JOIN links ON links.one = reached.other)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n
"""

HOST_QUALITY = rf"""
WITH texts AS (
    SELECT doc_id, source AS host, {_TEXT_SQL} AS text, {_WORDS_SQL.format(text=_TEXT_SQL)} AS words,
           [line FOR line IN split({_TEXT_SQL}, chr(10))
                 IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents),
windows AS (
    SELECT doc_id, i, list(word) OVER (
        PARTITION BY doc_id ORDER BY i ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS run
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS i FROM texts)),
repeats AS (
    SELECT doc_id, count(DISTINCT i + step) AS n
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1), range(8) AS s(step)
    GROUP BY doc_id),
measured AS (
    SELECT doc_id, host, len(words) AS n_words,
           length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - list_unique(lines)::BIGINT AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
           n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
           base_failed OR 10 * n_symbols > n_words OR 100 * n_dup_lines > 30 * len(lines)
               OR word_chars NOT BETWEEN 2 * n_words AND 15 * n_words AS failed
    FROM texts LEFT JOIN repeats USING (doc_id)),
hosts AS (
    SELECT host, count(*) AS n, count_if(failed) AS k FROM measured WHERE host NOTNULL GROUP BY 1),
prior AS (
    SELECT avg(k / n) AS mean,
           (var_samp(k / n) / (mean * (1 - mean)) - avg(1 / n)) / (1 - avg(1 / n)) AS correlation,
           greatest(2, 1 / greatest(correlation, 1 / 10001) - 1) AS strength
    FROM hosts)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       NOT base_failed AND NOT coalesce(rate > 0.5, false) AS kept,
       host, rate AS host_failure_rate, coalesce(rate > 0.5, false) AS host_rejected
FROM measured
LEFT JOIN (SELECT host, (k + strength * mean) / (n + strength) AS rate FROM hosts, prior)
USING (host)
"""
