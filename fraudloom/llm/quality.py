"""Document and host quality filtering, using only native DataFrame operations.

If most pages on a host fail the rules, the remaining pages are unlikely to be good. Small samples
are noisy (two failures in three pages is weak evidence), so each host's failure rate is shrunk
towards the mean across hosts, using a beta prior fitted to the between-host variance.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudloom.llm.corpus import NON_SPACE, text_or_empty, split_words
from fraudloom.operators.joins import lookup
from fraudloom.storage.scratch import materialize

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 8

# Minimum and maximum prior strength, as a pseudo-count of documents.
_PRIOR_STRENGTH_BOUNDS = (2.0, 10_000.0)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. The first two reject a document; the next three only affect its host."""

    min_words: int = 20
    max_repeat_percent: int = 30
    max_symbols_per_100_words: int = 10
    max_duplicate_line_percent: int = 30
    mean_word_length: tuple[int, int] = (2, 15)
    max_host_failure_rate: float = 0.5

    def base_failed(self) -> Column:
        n_words = F.col("n_words")
        n_repeats = F.col("n_repeat_words")
        return (n_words < self.min_words) | (
            100 * n_repeats > self.max_repeat_percent * n_words
        )

    def any_failed(self) -> Column:
        n_words, (min_length, max_length) = F.col("n_words"), self.mean_word_length
        return (
            self.base_failed()
            | (100 * F.col("n_symbols") > self.max_symbols_per_100_words * n_words)
            | (
                100 * F.col("n_dup_lines")
                > self.max_duplicate_line_percent * F.col("n_lines")
            )
            | ~F.col("word_chars").between(min_length * n_words, max_length * n_words)
        )


def extract_host(url: Column) -> Column:
    """Return the URL's lowercase host without the `www.` prefix, or null if it has no host."""
    return F.regexp_replace(
        F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.|\.$", ""
    )


def evaluate_quality_by_host(
    docs: DataFrame, host: Column | str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the `text_signals`, host verdict and `kept` flag per row of `docs` (doc_id, text).

    A document is kept unless it is `base_failed` or its host is rejected. Null text has no words
    and therefore fails. Documents with a null host are evaluated individually. Duplicate rows and
    rows with a null id are all counted and returned. Text is read once, without truncation, and is
    never shuffled. Other columns are ignored, and empty input returns no rows.
    """
    host = F.col(host) if isinstance(host, str) else host
    signals_df = docs.select(
        "doc_id", host.alias("host"), F.inline(F.array(text_signals()))
    )
    failure_flags = {"base_failed": rules.base_failed(), "failed": rules.any_failed()}
    signals_df = materialize(signals_df).withColumns(failure_flags)
    verdicts_df = compute_host_verdicts(signals_df, rules.max_host_failure_rate)
    evaluated_df = lookup(signals_df, verdicts_df, ["host"]).fillna(
        {"host_rejected": False}
    )
    return evaluated_df.withColumn(
        "kept", ~F.col("base_failed") & ~F.col("host_rejected")
    )


def compute_host_verdicts(signals_df: DataFrame, max_failure_rate: float) -> DataFrame:
    """Aggregate `failed` by `host` into counts, a smoothed failure rate and a rejection flag."""
    host_stats = materialize(
        signals_df.dropna(subset="host")
        .groupBy("host")
        .agg(
            F.count("*").alias("host_documents"),
            F.count_if("failed").alias("host_failures"),
        )
    )
    mean, strength = fit_beta_prior(host_stats)
    rate = (F.col("host_failures") + strength * mean) / (
        F.col("host_documents") + strength
    )
    return host_stats.withColumns(
        {"host_failure_rate": rate, "host_rejected": rate > max_failure_rate}
    )


def fit_beta_prior(host_stats: DataFrame) -> tuple[float, float]:
    """Estimate the prior's mean and strength (alpha + beta) by the method of moments.

    Hosts are weighted equally so that one very large host cannot dominate. The variance of the
    true failure rates is the observed variance minus the sampling variance.
    """
    rate = F.col("host_failures") / F.col("host_documents")
    mean, variance, sampling_factor = host_stats.agg(
        F.avg(rate), F.var_samp(rate), F.avg(1 / F.col("host_documents"))
    ).first()
    min_strength, max_strength = _PRIOR_STRENGTH_BOUNDS
    if not variance or sampling_factor == 1:
        return mean or 0.0, max_strength
    correlation = (variance / (mean * (1 - mean)) - sampling_factor) / (
        1 - sampling_factor
    )
    return mean, max(min_strength, 1 / max(correlation, 1 / (max_strength + 1)) - 1)


def text_signals() -> Column:
    """Return a struct of quality signals computed over the full `text` column.

    The fields are n_words, word_chars (code points in words), n_symbols, n_lines (non-blank
    lines), n_dup_lines (non-blank lines that duplicate an earlier line) and n_repeat_words (words
    covered by an 8-gram that occurs more than once).
    """
    text = text_or_empty()
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(NON_SPACE))

    def build_signals(words: Column, lines: Column) -> Column:
        signals = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _let(_word_ngrams(words), _count_words_in_repeats),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in signals.items())
        )

    return _let(
        split_words(text),
        lambda words: _let(lines, lambda lines: build_signals(words, lines)),
    )


def _word_ngrams(words: Column) -> Column:
    first_words = F.slice(
        words, 1, F.greatest(F.size(words) - REPEAT_WINDOW + 1, F.lit(0))
    )
    return F.transform(
        first_words, lambda _, i: F.concat_ws(" ", F.slice(words, i + 1, REPEAT_WINDOW))
    )


def _count_words_in_repeats(windows: Column) -> Column:
    """Count the words covered by repeated n-grams, sorting to find duplicates in O(n log n)."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            before = F.get(sorted_ngrams, i - 1)["window"]
            after = F.get(sorted_ngrams, i + 1)["window"]
            return ngram["window"].eqNullSafe(before) | ngram["window"].eqNullSafe(
                after
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        width = F.lit(REPEAT_WINDOW)
        lengths = F.transform(
            starts, lambda start, i: F.least(F.get(starts, i + 1) - start, width)
        )
        return F.aggregate(lengths, F.lit(0), lambda acc, length: acc + length)

    indexed = F.transform(
        windows, lambda ngram, i: F.struct(ngram.alias("window"), i.alias("start"))
    )
    all_distinct = F.size(F.array_distinct(windows)) == F.size(windows)
    n_repeat_words = _let(
        _let(F.sort_array(indexed), find_duplicate_starts), count_covered_words
    )
    return F.when(all_distinct, 0).otherwise(n_repeat_words)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once for `body`. Inlined in a lambda, it would be recomputed per element."""
    return F.transform(F.array(value), body)[0]
