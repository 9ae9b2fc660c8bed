"""BPE encoding and decoding, with a precompiled lexicon of the corpus's frequent words.

A few distinct words account for most of any corpus. Their token ids are computed once and compiled
into a transducer that every executor memory-maps, so only the other words need BPE merges at encode
time. The lexicon only affects performance: the ids always match the `tokenizers` library.
"""

from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from posixpath import basename

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudloom.llm.arrays import take_and_concat, merge_by_mask
from fraudloom.llm.corpus import text_or_empty
from fraudloom.llm.tasks import Batches, map_batches
from fraudloom.llm.transducer import Transducer, compile_transducer
from fraudloom.llm.word_bpe import WordBpe
from fraudloom.storage.files import Location
from fraudloom.storage.scratch import (
    new_application_scratch_path,
    materialize,
    scratch_scope,
)

# Number of per-batch word counts a task buffers before aggregating and flushing them.
_MAX_BUFFERED_COUNTS = 1 << 19
_BANDS_PER_DOUBLING = 16
_ENCODED_SCHEMA = "doc_id long, n_tokens long, ids binary"
_DECODED_SCHEMA = f"{_ENCODED_SCHEMA}, decoded string"


def read_vocabulary(spark: SparkSession, path: str) -> WordBpe:
    return WordBpe(Location(spark, path).read_text())


@dataclass(frozen=True)
class LexiconTokenizer:
    """A BPE tokenizer backed by a vocabulary and a lexicon file distributed to the executors."""

    vocabulary: WordBpe
    lexicon_file: str

    @classmethod
    def compile(
        cls,
        docs: DataFrame,
        vocabulary: WordBpe,
        max_words: int = 250_000,
        max_word_bytes: int = 64,
    ) -> "LexiconTokenizer":
        """Count words across the corpus and compile the most frequent into a lexicon.

        `max_words` and `max_word_bytes` bound its size. Excluded words are encoded on the fly.
        """

        def encode_words(batches: Batches) -> Batches:
            for batch in batches:
                yield batch.append_column("ids", vocabulary.merge(batch["word"]))

        spark = docs.sparkSession
        with scratch_scope(spark):
            word_counts = _count_words(docs, vocabulary).filter(
                F.length("word") <= max_word_bytes
            )
            frequent_words = _select_frequent_words(word_counts, max_words)
            entries = map_batches(
                frequent_words, encode_words, "word binary, ids array<int>"
            )
            entries = entries.toArrow().to_pydict()
        path = new_application_scratch_path(spark, "lexicon")
        lexicon_bytes = compile_transducer(dict(zip(entries["word"], entries["ids"])))
        Location(spark, path).create_bytes(lexicon_bytes)
        spark.sparkContext.addFile(Location(spark, path).qualified())
        return cls(vocabulary, basename(path))

    def encode(self, docs: DataFrame) -> DataFrame:
        """Tokenize each row of `docs` (doc_id, text), returning doc_id, n_tokens and `ids`.

        Token ids are packed as little-endian uint32 values. Null text produces no tokens. Special
        tokens in the text map to their ids, but none are added. Rows are encoded independently,
        so null doc_ids and duplicates are preserved, and empty input returns no rows. Text is
        never truncated, and other columns are ignored.
        """
        encode = partial(_encode, self.vocabulary, self.lexicon_file)
        return map_batches(_select_texts(docs), encode, _ENCODED_SCHEMA)

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Add a `decoded` column of space-separated tokens to the output of `encode`.

        This is the standard decoding for a vocabulary with no decoder. Unknown ids are skipped.
        """
        decode = partial(_decode, self.vocabulary.tokens)
        return map_batches(
            encoded_df.select("doc_id", "n_tokens", "ids"), decode, _DECODED_SCHEMA
        )

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Compute `decode(encode(docs))` using one Python process per task instead of two."""
        encode = partial(_encode, self.vocabulary, self.lexicon_file)
        decode = partial(_decode, self.vocabulary.tokens)
        return map_batches(
            _select_texts(docs),
            lambda batches: decode(encode(batches)),
            _DECODED_SCHEMA,
        )


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(
        F.col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")
    )


def _encode(vocabulary: WordBpe, lexicon_file: str, batches: Batches) -> Batches:
    lexicon = Transducer(SparkFiles.get(lexicon_file))
    for batch in batches:
        words, indices = vocabulary.words(batch["text"])
        in_lexicon, lexicon_ids = lexicon.look_up(words)
        word_ids = merge_by_mask(
            in_lexicon, lexicon_ids, vocabulary.merge(words.filter(~in_lexicon))
        )
        ids = take_and_concat(word_ids, indices)
        packed = [row.values.to_numpy().astype("<u4").tobytes() for row in ids]
        columns = [
            batch["doc_id"],
            ids.value_lengths().cast("int64"),
            pa.array(packed, "binary"),
        ]
        yield pa.record_batch(columns, ["doc_id", "n_tokens", "ids"])


def _decode(tokens: list[str | None], batches: Batches) -> Batches:
    id_to_token = np.array([*tokens, None], object)

    def decode_ids(ids: bytes | None) -> str:
        row_tokens = id_to_token.take(
            np.frombuffer(ids or b"", "<u4"), mode="clip"
        ).tolist()
        return " ".join(filter(None, row_tokens))

    for batch in batches:
        texts = pa.array(map(decode_ids, batch["ids"].to_pylist()), pa.string())
        yield batch.append_column("decoded", texts)


def _count_words(docs: DataFrame, vocabulary: WordBpe) -> DataFrame:
    """Count occurrences of each `word`, pre-aggregating within each task before the shuffle."""

    def sum_counts(counts: list[pa.Table]) -> list[pa.RecordBatch]:
        by_word = pa.concat_tables(counts).group_by("word", use_threads=False)
        return (
            by_word.aggregate([("n", "sum")]).rename_columns(["word", "n"]).to_batches()
        )

    def count_partition(batches: Batches) -> Batches:
        buffer = []
        for batch in batches:
            words, indices = vocabulary.words(batch["text"])
            buffer.append(
                pa.table({"word": words, "n": np.bincount(indices.values.to_numpy())})
            )
            if sum(map(len, buffer)) > _MAX_BUFFERED_COUNTS:
                yield from sum_counts(buffer)
                buffer = []
        if buffer:
            yield from sum_counts(buffer)

    counts = map_batches(
        _select_texts(docs).select("text"), count_partition, "word binary, n long"
    )
    return counts.groupBy("word").agg(F.sum("n").alias("n"))


def _select_frequent_words(word_counts: DataFrame, max_words: int) -> DataFrame:
    """Select repeated words from the top frequency bands that fit within `max_words`.

    Bucketing by frequency avoids ranking all words in a single task.
    """
    band = F.floor(_BANDS_PER_DOUBLING * F.log2("n")).alias("band")
    words = materialize(word_counts.filter("n > 1").select("word", band))
    bands = sorted(words.groupBy("band").count().collect(), reverse=True)
    totals = accumulate(size for _, size in bands)
    excluded_bands = (
        band_id for (band_id, _), total in zip(bands, totals) if total > max_words
    )
    return words.filter(F.col("band") > next(excluded_bands, 0)).select("word")
