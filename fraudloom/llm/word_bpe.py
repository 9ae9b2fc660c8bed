"""Byte-level BPE tokenization that uses an end-of-word suffix and discards whitespace."""

import json
import re
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from fraudloom.llm.arrays import (
    to_byte_buffer,
    take_and_concat,
    dictionary_encode_lists,
    merge_by_mask,
)

# Latin, Cyrillic and common punctuation. These code points need no Unicode composition, and their
# case mappings and letter, digit and whitespace classes are stable across Unicode versions.
_FAST_PATH_RANGES = ((0x0000, 0x017F), (0x0400, 0x0481), (0x2010, 0x2027))
_FAST_PATH_CHARS = "".join(
    chr(code_point)
    for low, high in _FAST_PATH_RANGES
    for code_point in range(low, high + 1)
)
_LETTERS, _DIGITS = (
    "".join(filter(predicate, _FAST_PATH_CHARS))
    for predicate in (str.isalpha, str.isnumeric)
)
_FALLBACK_CHAR_PATTERN = re.compile(f"[^{re.escape(_FAST_PATH_CHARS)}]")
# A word is a run of letters, an English contraction, one digit, or a run of other non-whitespace.
_WORD_PATTERN = re.compile(
    rf"[{_LETTERS}]+|'(?:s|t|re|ve|m|ll|d)|[{_DIGITS}]|[^\t-\r \x85\xa0{_LETTERS}{_DIGITS}]+"
)
_NORMALIZED_WORD_PATTERN = f"^[{''.join(filter(str.islower, _LETTERS))}]+$"

# Vectorized merging scans all words once per merge in the longest word, so cap the word length.
_MAX_VECTORIZED_WORD_LENGTH = 32


def _byte_alphabet() -> list[str]:
    """Map printable, non-space bytes to themselves and all others to code points from 256 up."""
    substitutes = map(chr, range(256, 512))
    chars = map(chr, range(256))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in chars
    ]


class WordBpe:
    """A BPE tokenizer loaded from the JSON format of the `tokenizers` library.

    Text with characters outside the fast path falls back to that library for normalization and
    pre-tokenization, since the result depends on the Unicode tables it was built with.
    """

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        model = config["model"]
        added_tokens = config["added_tokens"]
        tokenizer = Tokenizer.from_str(tokenizer_json)
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._require_supported(config)

        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"]
        self.special = {token["content"]: token["id"] for token in added_tokens}
        id_to_token = {
            token_id: token for token, token_id in (vocab | self.special).items()
        }
        self.tokens = [
            id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)
        ]
        longest_first = sorted(self.special, key=len, reverse=True)
        self._special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '$^'})"
        )

        self._inner = np.array([vocab[symbol] for symbol in _byte_alphabet()])
        self._final = np.array([vocab[symbol + suffix] for symbol in _byte_alphabet()])
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._ranks = {
            (vocab[left], vocab[right]): rank
            for rank, (left, right) in enumerate(pairs)
        }
        self._pairs = np.array(
            [vocab[left] << 32 | vocab[right] for left, right in pairs]
        )
        self._by_pair = np.argsort(self._pairs, kind="stable")
        self._pairs.sort()
        self._merged = np.array([vocab[left + right] for left, right in pairs])

    def words(self, texts: pa.BinaryArray) -> tuple[pa.BinaryArray, pa.ListArray]:
        """Return the distinct normalized words, and each text as a list of indices into them.

        Special tokens count as words. No tokenization rule spans ASCII whitespace, so each
        distinct whitespace-delimited piece is normalized and pre-tokenized only once.
        """
        pieces = pc.ascii_split_whitespace(texts.cast(pa.binary()).view(pa.string()))
        pieces, piece_indices = dictionary_encode_lists(pieces)
        is_word = pc.match_substring_regex(pieces, _NORMALIZED_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        whole_words = pa.ListArray.from_arrays(
            np.arange(is_word.sum() + 1), pieces.filter(is_word)
        )
        other_pieces = (
            pieces.filter(~is_word).cast(pa.binary()).to_numpy(zero_copy_only=False)
        )
        split_words = pa.array(
            map(self._words_of_piece, other_pieces), whole_words.type
        )
        words, word_indices = dictionary_encode_lists(
            merge_by_mask(is_word, whole_words, split_words)
        )
        return words.cast(pa.binary()), take_and_concat(word_indices, piece_indices)

    def merge(self, words: pa.BinaryArray) -> pa.ListArray:
        """Return each word's token IDs, merging adjacent pairs by rank, leftmost first."""
        is_special = pc.is_in(words, pa.array(list(self.special), pa.binary()))
        is_long = pc.greater(pc.binary_length(words), _MAX_VECTORIZED_WORD_LENGTH)
        needs_fallback = pc.or_(is_special, is_long).to_numpy(zero_copy_only=False)
        vectorized_ids = self._merge_in_step(words.filter(~needs_fallback))
        fallback_ids = pa.array(
            map(self._merge_alone, words.filter(needs_fallback).to_pylist()),
            vectorized_ids.type,
        )
        return merge_by_mask(needs_fallback, fallback_ids, vectorized_ids)

    def _words_of_piece(self, piece: bytes) -> list[str]:
        words = []
        for part in self._special_pattern.split(piece.decode(errors="replace")):
            if part in self.special:
                words.append(part)
            else:
                words += (
                    self._split(part)
                    if _FALLBACK_CHAR_PATTERN.search(part)
                    else _split_fast_path(part)
                )
        return words

    def _merge_in_step(self, words: pa.BinaryArray) -> pa.ListArray:
        """Apply vectorized BPE: each pass merges the lowest-rank pair, if any, in every word."""
        data, offsets = to_byte_buffer(words)
        symbols = self._inner[data]
        last_pos = offsets[1:] - 1
        symbols[last_pos] = self._final[data[last_pos]]
        no_rank = len(self._merged)
        ranks = np.full(len(symbols), no_rank)
        changed = np.delete(np.arange(len(symbols)), last_pos)
        while len(symbols):
            pairs = symbols[changed] << 32 | symbols[changed + 1]
            pair_indices = np.searchsorted(self._pairs, pairs, "right") - 1
            ranks[changed] = np.where(
                self._pairs[pair_indices] == pairs, self._by_pair[pair_indices], no_rank
            )
            best = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)), offsets[:-1]
            )
            can_merge = best >> 32 < no_rank
            if not can_merge.any():
                break
            pos = best[can_merge] & 0xFFFFFFFF
            symbols[pos], ranks[pos] = self._merged[ranks[pos]], no_rank
            symbols = np.delete(symbols, pos + 1)
            ranks = np.delete(ranks, pos + 1)
            offsets[1:] -= np.cumsum(can_merge)
            pos -= np.arange(len(pos))
            has_left = pos > offsets[:-1][can_merge]
            has_right = pos + 1 < offsets[1:][can_merge]
            changed = np.concatenate([pos[has_left] - 1, pos[has_right]])
        return pa.ListArray.from_arrays(offsets, symbols.astype(np.int32))

    def _merge_alone(self, word: bytes) -> list[int]:
        """Encode a single word or special token, using a heap to stay fast on very long words."""
        if word.decode() in self.special:
            return [self.special[word.decode()]]
        ranks = self._ranks
        symbols = [*map(self._inner.item, word[:-1]), self._final.item(word[-1]), None]
        prev_pos = list(range(-1, len(word)))
        next_pos = list(range(1, len(word) + 2))
        pair_ranks = enumerate(map(ranks.get, zip(symbols, symbols[1:])))
        heap = [(rank, pos) for pos, rank in pair_ranks if rank is not None]
        heapify(heap)
        while heap:
            rank, pos = heappop(heap)
            removed_pos = next_pos[pos]
            if ranks.get((symbols[pos], symbols[removed_pos])) != rank:
                continue
            left, right = prev_pos[pos], next_pos[removed_pos]
            symbols[pos], symbols[removed_pos] = self._merged.item(rank), None
            next_pos[pos], prev_pos[right] = right, pos
            if (rank := ranks.get((symbols[left], symbols[pos]))) is not None:
                heappush(heap, (rank, left))
            if (rank := ranks.get((symbols[pos], symbols[right]))) is not None:
                heappush(heap, (rank, pos))
        return [symbol for symbol in symbols if symbol is not None]

    def _split(self, text: str) -> list[str]:
        normalized = self._normalizer.normalize_str(text)
        return [
            normalized[start:end]
            for _, (start, end) in self._splitter.pre_tokenize_str(normalized)
        ]

    def _require_supported(self, config: dict) -> None:
        model = config["model"]
        unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
        unsupported_flags = ("single_word", "lstrip", "rstrip", "normalized")
        plain_text_pattern = rf"\s|{_NORMALIZED_WORD_PATTERN}"
        probe = "".join(
            f"A{char}b{char}{char}.'{char} 'Ve" for char in _FAST_PATH_CHARS
        )
        if (
            not model.get("end_of_word_suffix")
            or any(model.get(option) for option in unsupported_options)
            or any(
                token[flag]
                for token in config["added_tokens"]
                for flag in unsupported_flags
            )
            or any(
                re.search(plain_text_pattern, token["content"])
                for token in config["added_tokens"]
            )
            or config["decoder"]
            or None in (self._normalizer, self._splitter)
            or self._split(probe) != _split_fast_path(probe)
        ):
            raise ValueError(
                "expected lower-case BPE with word ends that drops white space"
            )


def _split_fast_path(text: str) -> list[str]:
    return _WORD_PATTERN.findall(text.lower())
