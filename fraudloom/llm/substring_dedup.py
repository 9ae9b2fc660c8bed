"""Cross-document passage deduplication, using digests of content-defined chunks."""

import re
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudloom.llm.chunking import Chunker
from fraudloom.llm.tasks import map_rows
from fraudloom.operators.joins import lookup
from fraudloom.storage.scratch import materialize, only_result

_WORD_PATTERN = re.compile(rb"\S+")
_MAX_DOC_ID = (1 << 63) - 1


def remove_repeated_passages(
    docs: DataFrame, chunker: Chunker = Chunker()
) -> DataFrame:
    """Remove chunks from `docs` (doc_id, text) that also occur in a document with a lower id.

    The default chunker detects every shared passage of 50 words or more, and none shorter than
    20. The few words between a passage's edge and the nearest chunk boundary are retained.

    Returns for each row: doc_id, the remaining `text`, n_words, n_repeated_words (words in chunks
    shared with any other document), n_removed_words, has_repeats and removed_spans (start and end
    UTF-8 byte offsets into the original text).

    Null text and text without duplicates are unchanged. Duplicates within a document, or between
    rows with the same id, are retained. Rows with a null id rank last. Text is chunked without
    truncation, other columns are ignored, and empty input returns no rows.
    """

    def remove_duplicate_chunks(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text, chunks in rows:
            if not chunks:
                yield doc_id, text, len((text or b"").split()), 0, 0, False, []
                continue
            repeated = _merged((c["start"], c["end"]) for c in chunks)
            removed = _merged((c["start"], c["end"]) for c in chunks if c["is_copy"])
            offsets = [word.start() for word in _WORD_PATTERN.finditer(text)] + [
                len(text)
            ]
            byte_spans = [(offsets[start], offsets[end]) for start, end in removed]
            counts = (
                len(offsets) - 1,
                _total_span_length(repeated),
                _total_span_length(removed),
            )
            yield doc_id, _remove_spans(text, byte_spans), *counts, True, byte_spans

    texts = docs.select(
        "doc_id",
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_DOC_ID)).alias("rank"),
        F.hash("text").alias("variant"),
        F.col("text").cast("binary").alias("text"),
    )
    joined_df = texts.join(
        _find_repeated_chunks(texts, chunker), ["rank", "variant"], "left"
    )
    deduplicated_df = map_rows(
        joined_df.select("doc_id", "text", "chunks"),
        remove_duplicate_chunks,
        "doc_id long, text binary, n_words long, n_repeated_words long, n_removed_words long, "
        "has_repeats boolean, removed_spans array<struct<start: int, end: int>>",
    )
    return deduplicated_df.withColumn("text", F.col("text").cast("string"))


@only_result
def _find_repeated_chunks(texts: DataFrame, chunker: Chunker) -> DataFrame:
    """Return the `chunks` each text shares with other documents, omitting texts with none."""

    def chunk_texts(rows: Iterator[tuple]) -> Iterator[tuple]:
        for rank, variant, text in rows:
            starts, ends, digests = chunker.chunks(text or b"")
            yield rank, variant, starts, ends, digests[:, 0], digests[:, 1]

    # Chunks are larger than the compressed text, so compute them twice instead of materializing.
    chunks = map_rows(
        texts.select("rank", "variant", "text"),
        chunk_texts,
        "rank long, variant int, start array<int>, end array<int>, high array<long>, "
        "low array<long>",
    ).select("rank", "variant", F.inline(F.arrays_zip("start", "end", "high", "low")))
    owners = chunks.groupBy("high", "low")
    owners = owners.agg(F.min("rank").alias("owner"), F.max("rank").alias("last"))
    owners = materialize(owners.filter("owner < last").drop("last"))
    chunk = F.struct("start", "end", (F.col("rank") > F.col("owner")).alias("is_copy"))
    repeated_chunks = lookup(chunks, owners, ["high", "low"], "inner")
    return repeated_chunks.groupBy("rank", "variant").agg(
        F.collect_set(chunk).alias("chunks")
    )


def _merged(spans: Iterable[tuple[int, int]]) -> list[list[int]]:
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def _total_span_length(spans: list[list[int]]) -> int:
    return sum(end - start for start, end in spans)


def _remove_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    bounds = [0, *(offset for span in spans for offset in span), len(text)]
    return b"".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
