"""Vectorized Arrow helpers for processing each distinct value in a batch only once."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_byte_buffer(
    values: pa.BinaryArray, terminator: bytes = b""
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate values, each followed by `terminator`, and return the bytes and offsets."""
    lengths = pc.binary_length(values).to_numpy() + len(terminator)
    data = terminator.join([*values.to_numpy(zero_copy_only=False), b""])
    return np.frombuffer(data, np.uint8), np.concatenate([[0], np.cumsum(lengths)])


def dictionary_encode_lists(lists: pa.ListArray) -> tuple[pa.Array, pa.ListArray]:
    """Dictionary-encode list elements, returning the dictionary and the lists of indices."""
    encoded = lists.values.dictionary_encode()
    return encoded.dictionary, pa.ListArray.from_arrays(lists.offsets, encoded.indices)


def take_and_concat(table: pa.ListArray, indices: pa.ListArray) -> pa.ListArray:
    """For each list of indices, concatenate the lists at those indices in `table`."""
    taken = table.take(indices.values)
    return pa.ListArray.from_arrays(taken.offsets.take(indices.offsets), taken.values)


def merge_by_mask(
    mask: np.ndarray, true_values: pa.Array, false_values: pa.Array
) -> pa.Array:
    """Merge the results for the two parts of an array split by `mask`, in the original order."""
    indices = np.where(mask, np.cumsum(mask), len(true_values) + np.cumsum(~mask)) - 1
    return pa.concat_arrays([true_values, false_values]).take(indices)
