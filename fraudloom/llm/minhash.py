"""Word shingling and circulant MinHash (Li and Li, "C-MinHash", 2021).

Classic MinHash needs one permutation per signature coordinate. C-MinHash needs only two: the first
permutes the shingles, and circular shifts of the second produce all coordinates. Each shingle's
hash values are therefore contiguous in memory and can be read as a single slice.
"""

from collections.abc import Collection

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from xxhash import xxh3_64_digest

_SHINGLE_BATCH_SIZE = 1024


def extract_shingles(text: bytes, shingle_words: int) -> set[bytes]:
    """Return distinct ASCII-lowercased word n-grams. A text under n words is a single shingle."""
    tokens = text.lower().split()
    width = min(shingle_words, len(tokens))
    return set(map(b" ".join, zip(*(tokens[offset:] for offset in range(width)))))


def hash_items(items: Collection[bytes] | np.ndarray) -> np.ndarray:
    return np.frombuffer(b"".join(map(xxh3_64_digest, items)), "<i8")


class CirculantMinHash:
    """Compute signatures of `length` coordinates over a hash space of size `2 ** universe_bits`."""

    def __init__(self, length: int, seed: int, universe_bits: int = 20):
        # RandomState output is stable across NumPy versions, so all executors get the same values.
        rng = np.random.RandomState(seed)
        self.scatter = rng.permutation(1 << universe_bits).astype(np.int32)
        self.order = rng.permutation(1 << universe_bits).astype(np.int32)
        wrapped = np.concatenate([self.order, self.order[: length - 1]])
        self._shifts = sliding_window_view(wrapped, length)

    def signature(self, shingles: Collection[bytes]) -> np.ndarray:
        """Return the signature of a non-empty shingle set.

        Coordinate k is the minimum of `order[scatter[shingle] + k]` over all shingles.
        """
        indices = self.scatter[hash_items(shingles) & (len(self.scatter) - 1)]
        batch_starts = range(0, len(indices), _SHINGLE_BATCH_SIZE)
        batch_mins = [
            self._shifts[indices[i : i + _SHINGLE_BATCH_SIZE]].min(axis=0)
            for i in batch_starts
        ]
        return np.minimum.reduce(batch_mins)

    def buckets(self, shingles: Collection[bytes], bands: int) -> np.ndarray:
        """Hash each band of the signature to an LSH bucket ID."""
        return hash_items(self.signature(shingles).reshape(bands, -1)) ^ np.arange(
            bands
        )
