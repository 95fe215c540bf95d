"""A minimal acyclic finite-state transducer from words to token ids, in one memory-mapped file.

Each arc consumes a byte and emits the longest common prefix of the ids of all words that use it,
minus what earlier arcs emitted. Pushing outputs toward the start lets words with a common suffix
share states. The file is a table of arcs, so all workers on a machine share one copy of its pages.
"""

import itertools
import os
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa

from isotach.llm.batches import get_string_buffers

WORD_END = 256
NUM_LABELS = 257
ARC_SCHEMA = pa.schema(
    {"key": pa.int64(), "target": pa.int64(), "ids": pa.list_(pa.int32())}
)


def compile_lexicon(entries: Iterable[tuple[bytes, Sequence[int]]]) -> bytes:
    """Build and serialize the minimal transducer for ``entries``, always including the empty word."""
    states = {(): 0}

    def build_state(
        words: list[tuple[bytes, tuple]], depth: int, n_emitted: int
    ) -> int:
        arcs = []
        for byte, group in itertools.groupby(
            words, lambda entry: entry[0][depth : depth + 1]
        ):
            arc_entries = list(group)
            common_prefix = os.path.commonprefix([ids for _, ids in arc_entries])
            target = (
                build_state(arc_entries, depth + 1, len(common_prefix)) if byte else 0
            )
            arcs.append(
                (byte[0] if byte else WORD_END, target, common_prefix[n_emitted:])
            )
        return states.setdefault(tuple(sorted(arcs)), len(states))

    build_state(
        sorted({b"": (), **{word: tuple(ids) for word, ids in entries}}.items()), 0, 0
    )
    rows = [
        (state * NUM_LABELS + label, target, ids)
        for arcs, state in states.items()
        for label, target, ids in arcs
    ]
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, ARC_SCHEMA) as writer:
        writer.write(pa.record_batch(list(zip(*rows)), schema=ARC_SCHEMA))
    return sink.getvalue().to_pybytes()


class Lexicon:
    """A compiled transducer, memory-mapped from a local file."""

    def __init__(self, path: str):
        arcs = pa.ipc.open_file(pa.memory_map(path)).get_batch(0)
        self._keys = arcs["key"].to_numpy()
        self._targets = arcs["target"].to_numpy()
        self._ids = arcs["ids"]
        # States are numbered in post-order, so the start state is last.
        self._start = self._keys[-1] // NUM_LABELS

    @property
    def states(self) -> int:
        """The number of states, including the final state."""
        return int(self._start) + 1

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        """Return a mask of known words and their token ids. Each byte step is vectorized over words."""
        offsets, data = get_string_buffers(words)
        labels = np.insert(data.astype(np.int64), offsets[1:], WORD_END)
        path_lengths = np.diff(offsets) + 1
        is_known = np.zeros(len(words), bool)
        arc_path = np.zeros(len(labels), np.int64)
        word_idx = np.arange(len(words))
        position = offsets[:-1] + word_idx
        state = np.full(len(words), self._start)
        while len(word_idx):
            key = state * NUM_LABELS + labels[position]
            arc_path[position] = arc = np.searchsorted(self._keys, key).clip(
                max=len(self._keys) - 1
            )
            matched = self._keys[arc] == key
            at_end = labels[position] == WORD_END
            is_known[word_idx[matched & at_end]] = True
            active = matched & ~at_end
            word_idx = word_idx[active]
            position = position[active] + 1
            state = self._targets[arc[active]]
        outputs = self._ids.take(arc_path[np.repeat(is_known, path_lengths)])
        output_offsets = outputs.offsets.take(
            np.append(0, np.cumsum(path_lengths[is_known]))
        )
        return is_known, pa.ListArray.from_arrays(output_offsets, outputs.values)
