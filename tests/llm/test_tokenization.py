"""Tests comparing encoding and decoding against the `tokenizers` reference implementation."""

import os
import struct
from hashlib import sha256
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import SparkFiles
from tokenizers import Tokenizer

from fraudloom.llm import queries
from fraudloom.llm.tokenization import LexiconTokenizer
from fraudloom.llm.transducer import Transducer, compile_transducer
from fraudloom.llm.word_bpe import WordBpe
from tests.llm.made_up import EDGE_CASE_ROWS, documents, query_corpus
from tests.support.rows import to_multiset

EDGE_CASE_TEXTS = [
    "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|> <|endoftext",
    "IT'S we'LL 'tis ''s !'d 12½ x²",
    "e\N{COMBINING ACUTE ACCENT} \N{COMBINING ACUTE ACCENT}x \N{ANGSTROM SIGN} 가",
    "a\x85b c d᠎e​f﻿g\x1fh",
    "a" * 70_001,
    "".join(Random(0).choices("abcdeéß漢", k=50_000)),
]


@pytest.fixture(scope="module")
def definition() -> str:
    return Path(os.environ["TOKENIZER_DIR"], queries.VOCABULARY_FILE).read_text()


def compute_reference_digests(definition: str, rows: list) -> list[tuple]:
    reference = Tokenizer.from_str(definition)
    expected = []
    for doc_id, text, *_ in rows:
        ids = reference.encode(text or "", add_special_tokens=False).ids
        packed_ids = struct.pack(f"<{len(ids)}I", *ids)
        payloads = packed_ids, reference.decode(ids, skip_special_tokens=False).encode()
        expected.append(
            (doc_id, len(ids), *(sha256(data).hexdigest() for data in payloads))
        )
    return expected


def test_sample_encoding_and_decoding_match_reference(spark, corpus, definition):
    rows = query_corpus(corpus, "SELECT doc_id, text FROM documents").fetchall()
    assert to_multiset(queries.token_digests(spark, corpus)) == to_multiset(
        compute_reference_digests(definition, rows)
    )


def test_edge_case_rows_and_unicode_characters_match_reference(spark, definition):
    code_points = [cp for cp in range(0x20000) if not 0xD800 <= cp < 0xE000]
    mixed_texts = [
        "".join(f"A{chr(cp)}b{chr(cp)}." for cp in code_points[n::64])
        for n in range(64)
    ]
    multiline_text = "\n".join(f"A{chr(cp)}b{chr(cp)}." for cp in range(0x2100))
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate([*EDGE_CASE_TEXTS, *mixed_texts, multiline_text], 10),
    ]
    result = queries.encode_and_decode(documents(spark, rows)).drop("ids")
    assert to_multiset(result) == to_multiset(
        compute_reference_digests(definition, rows)
    )


def test_tokenizer_compiled_from_empty_input_still_encodes(spark, definition):
    empty_docs = documents(spark, [])
    tokenizer = LexiconTokenizer.compile(empty_docs, WordBpe(definition))
    assert tokenizer.encode(empty_docs).isEmpty()
    encoded = tokenizer.encode(documents(spark, [(1, "Hello, world")]))
    assert tokenizer.decode(encoded).first().decoded == "hello</w> ,</w> world</w>"


def test_frequent_word_too_long_for_lexicon_falls_back_to_bpe(spark, definition):
    long_word = "ab" * 500
    docs = documents(spark, [(n, f"short {long_word}") for n in range(3)])
    tokenizer = LexiconTokenizer.compile(docs, WordBpe(definition))
    lexicon = Transducer(SparkFiles.get(tokenizer.lexicon_file))
    in_lexicon, _ = lexicon.look_up(pa.array(["short", long_word], pa.binary()))
    assert in_lexicon.tolist() == [True, False]
    ids = (
        Tokenizer.from_str(definition)
        .encode(f"short {long_word}", add_special_tokens=False)
        .ids
    )
    assert tokenizer.encode(docs).first().ids == struct.pack(f"<{len(ids)}I", *ids)


def test_bpe_merges_match_reference_across_word_lengths_and_rank_ties(definition):
    rng = Random(0)
    reference = Tokenizer.from_str(definition)
    alphabets = ["a", "ab", "ehtn", "!.", "éßя", "abcdefghijklmnopqrstuvwxyz"] * 500
    words = [
        "".join(rng.choices(alphabet, k=rng.randint(1, 40))) for alphabet in alphabets
    ]
    merged = WordBpe(definition).merge(pa.array(words, pa.binary()))
    assert merged.to_pylist() == [
        reference.encode(w, add_special_tokens=False).ids for w in words
    ]


def test_invalid_utf8_bytes_become_replacement_characters(definition):
    # The invalid UTF-8 bytes are intentional test data.
    words, word_indices = WordBpe(definition).words(
        pa.array([b"skipped", b"ab\xff cd\xc3", b" "])[1:]
    )
    texts = [
        [words[n].as_py().decode() for n in indices]
        for indices in word_indices.to_pylist()
    ]
    assert texts == [
        ["ab", "\N{REPLACEMENT CHARACTER}", "cd", "\N{REPLACEMENT CHARACTER}"],
        [],
    ]


def test_rejects_whitespace_preserving_vocabulary():
    with pytest.raises(ValueError, match="word ends"):
        WordBpe(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text())


def make_transducer(directory: Path, outputs: dict) -> Transducer:
    (directory / "lexicon").write_bytes(compile_transducer(outputs))
    return Transducer(str(directory / "lexicon"))


WORDS = st.text("abé", max_size=5).map(str.encode)


@settings(max_examples=200)
@given(
    outputs=st.dictionaries(WORDS, st.lists(st.integers(0, 2), max_size=3)), other=WORDS
)
def test_transducer_accepts_exactly_the_compiled_words(
    tmp_path_factory, outputs, other
):
    lexicon = make_transducer(tmp_path_factory.mktemp("lexicon"), outputs)
    in_lexicon, ids = lexicon.look_up(pa.array([*outputs, other], pa.binary()))
    assert in_lexicon.tolist() == [True] * len(outputs) + [other in outputs]
    assert ids.to_pylist() == [
        outputs[word] for word in [*outputs, other] if word in outputs
    ]


def test_words_with_different_first_ids_share_suffix_states(tmp_path):
    prefixes = {b"w": 1, b"t": 2}
    suffixes = {b"alked": 8, b"alking": 9}
    outputs = {p + s: [prefixes[p], suffixes[s]] for p in prefixes for s in suffixes}
    # The initial state, plus one state after each of w/t, a, l, k, e, i, n, d/g and end of word.
    assert make_transducer(tmp_path, outputs).n_states == 10
