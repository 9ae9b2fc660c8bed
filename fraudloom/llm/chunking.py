"""Content-defined chunking, with boundaries at the local minima of a Gear rolling hash.

A boundary depends only on nearby bytes, so an insertion doesn't affect distant boundaries.
Conventional chunkers skip boundaries that would make a chunk too short, which can leave two
copies of a passage misaligned for many chunks. Here a chunk starts at every boundary, so chunks
overlap and copies align from their first shared boundary.
"""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from xxhash import xxh3_64_intdigest, xxh3_128_digest

# Equal to the hash width in bits: after that many shifts, a byte no longer affects the hash.
WINDOW_BYTES = 16
GEAR_TABLE = np.array(
    [xxh3_64_intdigest(bytes([byte])) & 0xFFFF for byte in range(256)], np.uint16
)


def compute_gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute `hash = (hash << 1) + GEAR_TABLE[byte]` per byte, doubling the window each pass."""
    hashes = GEAR_TABLE.take(data)
    window_size = 1
    while window_size < WINDOW_BYTES:
        hashes[window_size:] += hashes[:-window_size] << window_size
        window_size *= 2
    return hashes


@dataclass(frozen=True)
class Chunker:
    """Split text into chunks, each ending at the first boundary at least `min_words` words later.

    In each sliding window of `cut_every` words, a boundary follows the word that ends with the
    minimum hash. The start and end of the text are also boundaries. Whitespace is normalized.
    """

    min_words: int = 20
    cut_every: int = 12

    @property
    def sure_words(self) -> int:
        """Length in words of a shared passage that guarantees two texts share a chunk."""
        return WINDOW_BYTES // 2 + 2 * (self.cut_every - 1) + self.min_words

    def chunks(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each chunk's start and exclusive end word index, and its digest as two int64s."""
        normalized = b" ".join(text.split()) + b" "
        data = np.frombuffer(normalized, np.uint8)
        word_ends = np.flatnonzero(data == ord(" "))
        n_words = len(word_ends) if len(data) > 1 else 0
        if n_words < self.min_words:
            return (
                np.zeros(0, np.int32),
                np.zeros(0, np.int32),
                np.zeros((0, 2), np.int64),
            )

        windows = sliding_window_view(
            compute_gear_hashes(data)[word_ends], min(self.cut_every, n_words)
        )
        is_boundary = np.zeros(n_words + 1, bool)
        is_boundary[windows.argmin(axis=1) + np.arange(1, len(windows) + 1)] = True
        is_boundary[0] = is_boundary[-1] = True
        boundaries = np.flatnonzero(is_boundary).astype(np.int32)
        starts = boundaries[boundaries <= n_words - self.min_words]
        ends = boundaries[np.searchsorted(boundaries, starts + self.min_words)]
        if ends[-1] < n_words:
            # Too few words remain for a separate chunk, so add an extended copy of the last one.
            starts = np.append(starts, starts[-1])
            ends = np.append(ends, boundaries[-1])

        offsets = np.concatenate([[0], word_ends + 1])
        spans = zip(offsets[starts].tolist(), offsets[ends].tolist())
        digests = b"".join(
            [xxh3_128_digest(normalized[start:end]) for start, end in spans]
        )
        return starts, ends, np.frombuffer(digests, "<i8").reshape(-1, 2)
