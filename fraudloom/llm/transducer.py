"""A minimal acyclic finite-state transducer from words to token ids, in a memory-mapped file.

Words with a common prefix share states, as in a trie. Each id is emitted as soon as it is
unambiguous, so many suffixes have identical outputs and can share states too
(Mihov and Maurel, "Direct Construction of Minimal Acyclic Subsequential Transducers", 2001).

The file format is little-endian. The int64 section holds the state and arc counts, then one sorted
key per arc combining its source state and label. The int32 section holds the arc targets, the
offsets of each arc's output, and the output ids. The last state is the start state.
"""

from collections.abc import Mapping, Sequence
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from fraudloom.llm.arrays import to_byte_buffer, take_and_concat

# Words never contain a space, so an arc with this label marks the end of a word.
_WORD_TERMINATOR = b" "


def compile_transducer(outputs: Mapping[bytes, Sequence[int]]) -> bytes:
    """Compile a mapping of words to token ids into a serialized transducer."""
    state_ids: dict[tuple, int] = {}
    # States along the most recent word are still mutable. An arc is [label, output, target].
    path: list[list[list]] = [[]]

    def freeze_state(state: list[list]) -> int:
        return state_ids.setdefault(tuple(map(tuple, state)), len(state_ids))

    def freeze_suffix(depth: int) -> None:
        while len(path) > depth + 1:
            target = freeze_state(path.pop())
            path[-1][-1][2] = target

    previous_word = b""
    for word, remaining in sorted(
        (word + _WORD_TERMINATOR, tuple(ids)) for word, ids in outputs.items()
    ):
        prefix_len = len(commonprefix([previous_word, word]))
        freeze_suffix(prefix_len)
        for depth in range(prefix_len):
            arc = path[depth][-1]
            if emitted := arc[1]:
                output_prefix_len = len(commonprefix([emitted, remaining]))
                arc[1], remaining = (
                    emitted[:output_prefix_len],
                    remaining[output_prefix_len:],
                )
                for next_arc in path[depth + 1]:
                    next_arc[1] = emitted[output_prefix_len:] + next_arc[1]
        for label in word[prefix_len:]:
            path[-1].append([label, remaining, None])
            path.append([])
            remaining = ()
        previous_word = word
    freeze_suffix(0)
    freeze_state(path[0])
    return _serialize(list(state_ids))


def _serialize(states: list[tuple]) -> bytes:
    keys, targets, offsets, ids = [], [], [0], []
    for state, arcs in enumerate(states):
        for label, output, target in arcs:
            keys.append(state << 8 | label)
            targets.append(target)
            ids += output
            offsets.append(len(ids))
    int64_values = [len(states), len(keys), *keys]
    int32_values = [*targets, *offsets, *ids]
    return (
        np.array(int64_values, "<i8").tobytes()
        + np.array(int32_values, "<i4").tobytes()
    )


class Transducer:
    """A memory-mapped compiled transducer. All processes on a machine share its pages."""

    def __init__(self, path: str):
        header, body = np.split(np.asarray(np.memmap(path, mode="r")), [16])
        self.n_states, n_arcs = header.view("<i8").tolist()
        keys, body = np.split(body, [8 * n_arcs])
        self._keys = keys.view("<i8")
        self._targets, offsets, ids = np.split(
            body.view("<i4"), [n_arcs, 2 * n_arcs + 1]
        )
        self._outputs = pa.ListArray.from_arrays(offsets, ids)

    def look_up(self, words: pa.BinaryArray) -> tuple[np.ndarray, pa.ListArray]:
        """Return a mask of the words found and their token ids, using a vectorized traversal."""
        labels, offsets = to_byte_buffer(words, _WORD_TERMINATOR)
        matched_arcs = np.full(len(labels), -1)
        positions = offsets[:-1]
        states = np.full(len(words), self.n_states - 1)
        while len(positions) and len(self._keys):
            keys = states.astype(np.int64) << 8 | labels[positions]
            arcs = np.searchsorted(self._keys, keys)
            has_arc = self._keys.take(arcs, mode="clip") == keys
            matched_arcs[positions[has_arc]] = arcs[has_arc]
            is_active = has_arc & (labels[positions] != ord(_WORD_TERMINATOR))
            positions = positions[is_active] + 1
            states = self._targets[arcs[is_active]]
        in_lexicon = matched_arcs[offsets[1:] - 1] >= 0
        paths = pa.ListArray.from_arrays(offsets, matched_arcs).filter(in_lexicon)
        return in_lexicon, take_and_concat(self._outputs, paths)
