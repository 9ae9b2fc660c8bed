"""Term hashing for batches of text. Terms are words in any script and their prefixes (stems)."""

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fraudloom.llm.factorization import SparseRows

# Stems let unseen forms of an insult share weights with the forms in the training data.
STEM_LENGTHS = (4, 5, 6, 7)

# Hashing uses many bytes of memory per character, so long texts are chunked at whitespace.
_TEXT_CHUNK_PATTERN = re.compile(r".{0,200000}\S*\s", re.DOTALL)
_HASH_BASE = 0x9E3779B97F4A7C15
_WHOLE_WORD_SALT = np.uint64(0xD6E8FEB86659FD93)


def hash_terms(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and case-insensitive 64-bit hash of each term occurrence."""
    casefolded = [text.casefold() + " " for text in texts]
    joined = "".join(casefolded)
    text_ends = np.cumsum([len(text) for text in casefolded])
    text_indices = [np.zeros(0, np.int64)]
    hashes = [np.zeros(0, np.int64)]
    for chunk in _TEXT_CHUNK_PATTERN.finditer(joined):
        starts, chunk_hashes = _hash_chunk_terms(chunk[0])
        text_indices.append(np.searchsorted(text_ends, chunk.start() + starts, "right"))
        hashes.append(chunk_hashes)
    return np.concatenate(text_indices), np.concatenate(hashes)


def vectorize_texts(texts: Sequence[str], vocabulary: np.ndarray) -> SparseRows:
    """Return each text's distinct terms as indices into a vocabulary of term hashes."""
    text_indices, hashes = hash_terms(texts)
    term_indices = pc.index_in(hashes, pa.array(vocabulary)).fill_null(-1).to_numpy()
    in_vocabulary = term_indices >= 0
    pairs = np.sort(text_indices[in_vocabulary] << 32 | term_indices[in_vocabulary])
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    return SparseRows(
        np.searchsorted(pairs, np.arange(len(texts) + 1) << 32), pairs & 0xFFFFFFFF
    )


def _hash_chunk_terms(chunk: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and hash of each term.

    Uses a polynomial hash over code points, so any substring can be hashed from two prefix sums.
    """
    code_points = np.frombuffer(chunk.encode("utf-32-le"), np.uint32)
    bounds = np.flatnonzero(np.diff(_is_word_char(code_points), prepend=False))
    starts = bounds[::2]
    lengths = bounds[1::2] - bounds[::2]

    sums = np.zeros(len(code_points) + 1, np.uint64)
    np.cumsum(code_points * _powers(_HASH_BASE, len(code_points)), out=sums[1:])
    start_sums = sums[starts]
    inv_powers = _powers(pow(_HASH_BASE, -1, 1 << 64), len(code_points))[starts]
    offsets = [starts]
    hashes = [(sums[starts + lengths] - start_sums) * inv_powers ^ _WHOLE_WORD_SALT]
    for length in STEM_LENGTHS:
        eligible = np.flatnonzero(lengths >= length)
        offsets.append(starts[eligible])
        hashes.append(
            (sums[starts[eligible] + length] - start_sums[eligible])
            * inv_powers[eligible]
        )
    return np.concatenate(offsets), np.concatenate(hashes).view(np.int64)


def _is_word_char(code_points: np.ndarray) -> np.ndarray:
    """Return a mask of letters, marks and digits, classifying each distinct code point once."""
    lookup_table = np.bincount(code_points) > 0
    distinct_points = np.flatnonzero(lookup_table)
    characters = pa.array(
        [chr(code_point) for code_point in distinct_points], pa.string()
    )
    lookup_table[distinct_points] = pc.match_substring_regex(
        characters, r"[\pL\pM\pN]"
    ).to_pylist()
    return lookup_table[code_points]


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
