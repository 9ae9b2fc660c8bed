"""DuckDB reference SQL for the feed queries. Excludes Excel workbooks, which SQL cannot read."""

from fraudloom.queries.bank_sql import SNAPSHOTS, TIME_FORMAT
from fraudloom.schemas import SOURCE_DIMENSIONS

_NAMED_FILES = """
SELECT *, string_split(path, '/')[-1] AS name, regexp_extract(name, '[0-9]+') AS digits,
       CASE WHEN length(digits) = 8 AND digits[5:] <> '0000'
            THEN try_strptime(digits, '%d%m%Y')::DATE END AS batch_date
FROM landing_files
"""

BATCH_DATE_FROM_NAME = f"SELECT path, batch_date FROM ({_NAMED_FILES})"

FEED_CATALOG = f"""
SELECT path, left(path, greatest(length(path) - length(name) - 1, 0)) AS folder,
       string_split(name, '_' || digits)[1] AS feed, batch_date, octet_length(content) AS n_bytes
FROM ({_NAMED_FILES})
WHERE batch_date IS NOT NULL AND octet_length(content) > 0
  AND name IN ('transactions_' || digits || '.txt', 'terminals_' || digits || '.xlsx',
               'passport_blacklist_' || digits || '.xlsx')
"""

EARLIEST_FILE_PER_FEED = f"""
SELECT folder, feed, path, batch_date, count(*) OVER (PARTITION BY folder, feed) AS n_pending
FROM ({FEED_CATALOG})
QUALIFY row_number() OVER (PARTITION BY folder, feed ORDER BY batch_date) = 1
"""

BATCH_READINESS = f"""
WITH catalog AS ({FEED_CATALOG})
SELECT batch_date,
       count(*) FILTER (feed = 'transactions') AS n_transaction_files,
       count(*) FILTER (feed = 'passport_blacklist') AS n_blacklist_files,
       count(*) FILTER (feed = 'terminals') AS n_terminal_files,
       (SELECT count(DISTINCT folder) FROM catalog)
       - (SELECT count(*) FROM catalog t JOIN catalog b USING (folder, batch_date)
          WHERE t.batch_date = c.batch_date AND t.feed = 'transactions'
            AND b.feed = 'passport_blacklist') AS n_incomplete_folders,
       n_transaction_files > 0 AND n_blacklist_files > 0 AS ready
FROM catalog c GROUP BY batch_date
"""

PARSED_LINES = rf"""
WITH lines AS (
    SELECT path, folder, batch_date,
           unnest(regexp_split_to_array(decode(content), '\r?\n')[2:]) AS line
    FROM ({FEED_CATALOG}) JOIN landing_files USING (path) WHERE feed = 'transactions'),
fields AS (SELECT *, string_split(line, ';') AS f FROM lines WHERE line <> '')
SELECT path, folder, batch_date, line,
       nullif(f[1], '') AS trans_id, nullif(f[2], '') AS date_text, nullif(f[3], '') AS amt_text,
       nullif(rtrim(f[4], ' '), '') AS card_num, nullif(f[5], '') AS oper_type,
       nullif(f[6], '') AS oper_result, nullif(f[7], '') AS terminal,
       try_strptime(date_text, [{TIME_FORMAT}, '%Y-%m-%d']) AS lenient,
       CASE WHEN year(lenient) > 0
             AND date_text IN (strftime(lenient, {TIME_FORMAT}), strftime(lenient, '%Y-%m-%d'))
            THEN lenient END AS trans_date,
       CASE WHEN regexp_full_match(amt_text, '-?[0-9]+([,.][0-9]+)?')
            THEN try_cast(replace(amt_text, ',', '.') AS DECIMAL(15, 2)) END AS amt,
       CASE WHEN len(f) <> 7 THEN 'field_count'
            WHEN date_text IS NOT NULL AND trans_date IS NULL THEN 'bad_date'
            WHEN amt_text IS NOT NULL AND amt IS NULL THEN 'bad_amount'
            WHEN length(trans_id) > 11 OR length(card_num) > 20 OR length(oper_type) > 8
                 OR length(oper_result) > 7 OR length(terminal) > 5 THEN 'too_long' END AS reason
FROM fields
"""

VALID_TRANSACTION_LINES = f"""
SELECT trans_id, trans_date, amt, card_num, oper_type, oper_result, terminal, path, batch_date
FROM ({PARSED_LINES}) WHERE reason IS NULL
"""

TRANSACTION_REJECTS = f"""
SELECT path, batch_date, line, reason FROM ({PARSED_LINES}) WHERE reason IS NOT NULL
"""

PARSED_AMOUNTS = f"SELECT path, amt_text AS text, amt FROM ({PARSED_LINES})"

PARSED_TIMES = f"SELECT path, date_text AS text, trans_date FROM ({PARSED_LINES})"

SOURCE_COPIES = " UNION ALL BY NAME ".join(f"""
    SELECT '{dimension.name}' AS source, batch_date, * EXCLUDE (batch_date)
    FROM ({SNAPSHOTS[dimension]}) QUALIFY batch_date = max(batch_date) OVER ()
    """ for dimension in SOURCE_DIMENSIONS)
