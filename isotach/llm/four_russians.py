"""Exact integer inner products using lookup tables (the Method of Four Russians).

Each candidate is stored as bit planes, with eight dimensions per byte. For each group of eight
dimensions, an anchor has a lookup table of all 256 subset sums of its components. Each byte indexes
a table, the results are summed per plane, and the planes are combined by shift-and-add to give the
score. No multiplication is needed.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from isotach.llm.batches import get_string_buffers

GROUP_BITS = 8
# Sized so that the lookup tables and accumulators fit in a core's cache.
ANCHOR_BATCH_SIZE = 64
CANDIDATE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class Layout:
    """Packed vector layout: ``groups`` * 8 components of ``planes`` bits each, including sign."""

    groups: int
    planes: int

    @classmethod
    def holding(cls, dimensions: int, min_value: int, max_value: int) -> "Layout":
        """Return the smallest layout that fits the given dimensions and value range."""
        return cls(
            max(-(-dimensions // GROUP_BITS), 1),
            max(max_value, ~min_value, 0).bit_length() + 1,
        )

    def components(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Return a zero-padded matrix with one row per vector."""
        matrix = np.zeros((len(vectors), self.groups * GROUP_BITS), np.int64)
        lengths = pc.list_value_length(vectors).to_numpy()
        matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
            vectors
        ).to_numpy()
        return matrix

    def pack(self, vectors: pa.Array) -> pa.Array:
        """Pack each vector into two's complement bit planes, sign plane first."""
        matrix = self.components(vectors)
        bit_planes = (
            (matrix >> plane & 1).astype(np.uint8)
            for plane in reversed(range(self.planes))
        )
        packed = np.hstack(
            [np.packbits(plane, axis=1, bitorder="little") for plane in bit_planes]
        )
        buffers = [None, pa.py_buffer(packed)]
        return pa.Array.from_buffers(pa.binary(self.size), len(packed), buffers).cast(
            pa.binary()
        )

    def view(self, packed: pa.Array) -> np.ndarray:
        """View the output of :meth:`pack` as bytes with shape (candidates, planes, groups)."""
        return get_string_buffers(packed)[1].reshape(-1, self.planes, self.groups)

    @property
    def size(self) -> int:
        """The size of one packed vector in bytes."""
        return self.planes * self.groups


def score_rows(anchors: np.ndarray, candidates: np.ndarray) -> Iterator[np.ndarray]:
    """Yield each anchor's inner products with all packed candidates."""
    for anchor_start in range(0, len(anchors), ANCHOR_BATCH_SIZE):
        anchor_batch = anchors[anchor_start : anchor_start + ANCHOR_BATCH_SIZE]
        max_plane_sum = int(np.abs(anchor_batch).sum(axis=1).max())
        tables = subset_sums(anchor_batch.astype(_smallest_int_dtype(max_plane_sum)))
        scores = np.empty(
            (len(anchor_batch), len(candidates)),
            _smallest_int_dtype(max_plane_sum << candidates.shape[1]),
        )
        for start in range(0, len(candidates), CANDIDATE_BATCH_SIZE):
            batch_slice = slice(start, start + CANDIDATE_BATCH_SIZE)
            scores[:, batch_slice] = _shift_and_add(
                tables, candidates[batch_slice], scores.dtype
            ).T
        yield from scores


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """Build lookup tables indexed by (group, byte, anchor).

    Each entry is the sum of the components whose bits are set in that byte.
    """
    components = anchors.T.reshape(-1, GROUP_BITS, len(anchors))
    tables = np.zeros((len(components), 1 << GROUP_BITS, len(anchors)), anchors.dtype)
    for bit in range(GROUP_BITS):
        tables[:, 1 << bit : 2 << bit] = (
            tables[:, : 1 << bit] + components[:, bit, None]
        )
    return tables


def _shift_and_add(
    tables: np.ndarray, candidates: np.ndarray, dtype: np.dtype
) -> np.ndarray:
    def score_plane(plane: np.ndarray) -> np.ndarray:
        total = tables[0].take(plane[0], axis=0)
        for table, indices in zip(tables[1:], plane[1:]):
            total += table.take(indices, axis=0)
        return total

    sign_plane, *planes = candidates.transpose(1, 2, 0)
    scores = -score_plane(sign_plane).astype(dtype)
    for plane in planes:
        scores <<= 1
        scores += score_plane(plane)
    return scores


def _smallest_int_dtype(bound: int) -> type:
    """Return the narrowest of int16 and int32 that fits ``bound``, or else int64.

    Narrower types are faster. With int64, intermediate values may overflow and wrap around even
    though the final sum fits.
    """
    return next(
        (dtype for dtype in (np.int16, np.int32) if bound <= np.iinfo(dtype).max),
        np.int64,
    )
