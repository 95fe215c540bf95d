"""Near-duplicate detection using SimHash and pivot distance tables.

Each table row holds one fingerprint's Hamming distances to a fixed set of reference fingerprints,
the pivots. By the triangle inequality, two rows cannot differ in any column by more than the
distance between their fingerprints. Pairs whose rows differ by more than the threshold in any column
are therefore pruned, and the exact distance is computed only for the remaining candidates.

A corpus-wide table would not fit in one task, so there is one table per cell. Fingerprints within
``d`` bits match on at least one of any ``d + 1`` disjoint bit masks, and a cell is one masked value.
Oversized cells are split recursively on the remaining bits, bounding table size without missing pairs.
"""

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotach.joins import salted_lookup, broadcast_if_small
from isotach.llm.batches import as_bytes, map_texts
from isotach.llm.corpus import deduplicate_documents, select_texts
from isotach.operators.components import label_components
from isotach.workspace import checkpoint, spools

FINGERPRINT_BITS = 64
SHINGLE_SEED = 42
SHINGLE_BATCH_SIZE = 1 << 16


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``doc_id`` and a 64-bit SimHash ``fingerprint`` for each row.

    Text is split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in more than
    half of the shingles' XXH64 hashes. Text shorter than one shingle is treated as a single shingle,
    and text that is null or has no words gets fingerprint zero.
    """

    def fingerprint_batch(batch: pa.RecordBatch) -> list:
        values = [
            _compute_simhash(text, shingle_words) for text in batch["text"].to_pylist()
        ]
        return [batch["doc_id"], np.array(values, np.int64)]

    return map_texts(
        as_bytes(select_texts(docs)), fingerprint_batch, "doc_id long, fingerprint long"
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    pivots: int = 32,
    cell_size: int = 2048,
) -> DataFrame:
    """Group near duplicates; return ``doc_id``, ``fingerprint``, ``component_id`` and ``kept`` per row.

    Fingerprints within Hamming distance ``max_distance`` share an edge. ``component_id`` is the
    smallest ``doc_id`` in the connected component (nulls last), and that document is ``kept``. Texts
    without words form one group. Duplicate rows get the same result. ``pivots`` and ``cell_size``
    control the number of columns and rows in each distance table and only affect performance.
    """
    if shingle_words < 1 or pivots < 1 or not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(
            "shingle_words and pivots must be positive, and max_distance below 64"
        )
    with spools() as spool:
        fingerprints = spool(compute_fingerprints(docs, shingle_words))
        distinct = spool(
            fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
        )
        edges = find_spanning_edges(
            distinct.select("fingerprint"), max_distance, pivots, cell_size
        )
        vertices = distinct.withColumn("unnamed", F.isnull("first"))
        components = label_components(
            vertices, "fingerprint", edges, ["unnamed", "first"]
        )
        labels = components.select(
            "fingerprint", F.col("least.first").alias("component_id")
        )
        labelled = salted_lookup(fingerprints, labels, ["fingerprint"], ["doc_id"])
        is_canonical = F.col("doc_id").eqNullSafe(F.col("component_id"))
        return checkpoint(labelled.withColumn("kept", is_canonical))


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep one row per group from :func:`near_duplicate_groups`, preserving all columns."""
    return deduplicate_documents(
        docs, near_duplicate_groups(docs, shingle_words, max_distance)
    )


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, pivots: int, cell_size: int
) -> DataFrame:
    """Return edges (``a``, ``b``) spanning the near-duplicate components of distinct fingerprints.

    Each cell emits at most one edge per fingerprint, regardless of how many of its pairs match.
    """
    pivot_values = np.random.default_rng(0).integers(
        0, 2**FINGERPRINT_BITS, pivots, np.uint64
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cells, values in _rebatch_by_cell(batches):
            endpoints = _search_tables(
                cells, values.view(np.uint64), pivot_values, max_distance
            )
            yield pa.record_batch(
                [side.view(np.int64) for side in endpoints], names=["a", "b"]
            )

    partitioned = _assign_bounded_cells(
        fingerprints, max_distance, cell_size
    ).repartition("cell")
    return partitioned.sortWithinPartitions("cell").mapInArrow(
        search_partition, "a long, b long"
    )


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    length = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*[words[offset:] for offset in range(length)]))
    seeds = itertools.repeat(SHINGLE_SEED)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, seeds), np.uint64)
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.int32)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0]


def _assign_bounded_cells(
    fingerprints: DataFrame, max_distance: int, cell_size: int
) -> DataFrame:
    """Return ``cell``, ``fingerprint`` rows such that every matching pair shares at least one cell."""
    pending, masks, finalized = (
        fingerprints.withColumn("mask", F.lit(0).cast("long")),
        [0],
        [],
    )
    while masks:
        refinements = [
            F.lit(v)
            for mask in masks
            for v in (mask, _refine_masks(mask, max_distance + 1))
        ]
        masked_bits = F.col("fingerprint").bitwiseAND(F.col("mask"))
        assigned = pending.select(
            "fingerprint",
            F.explode(F.create_map(*refinements)[F.col("mask")]).alias("mask"),
        ).withColumn("cell", F.xxhash64("mask", masked_bits))
        can_split = FINGERPRINT_BITS - F.bit_count("mask") > max_distance
        sizes = assigned.groupBy("mask", "cell").count()
        oversized = checkpoint(
            sizes.filter((F.col("count") > cell_size) & can_split).drop("count")
        )
        # Safe to collect: masks depend only on depth and distance, so there are few at any corpus size.
        cells_by_mask = dict(oversized.groupBy("mask").count().collect())
        oversized = broadcast_if_small(oversized, sum(cells_by_mask.values()))
        finalized.append(assigned.join(oversized, ["mask", "cell"], "left_anti"))
        if masks := list(cells_by_mask):
            pending = checkpoint(
                assigned.join(oversized, ["mask", "cell"], "left_semi")
            )
    return functools.reduce(DataFrame.unionByName, finalized).select(
        "cell", "fingerprint"
    )


def _refine_masks(mask: int, num_parts: int) -> np.ndarray:
    free_bits = [bit for bit in range(FINGERPRINT_BITS) if not mask >> bit & 1]
    part_masks = [
        sum(1 << bit for bit in free_bits[part::num_parts]) for part in range(num_parts)
    ]
    return np.array(part_masks, np.uint64).view(np.int64) | mask


def _rebatch_by_cell(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rebatch rows sorted by cell so that no cell spans multiple batches."""
    cells = values = np.zeros(0, np.int64)
    for batch in batches:
        cells = np.concatenate([cells, batch["cell"].to_numpy()])
        values = np.concatenate([values, batch["fingerprint"].to_numpy()])
        last_cell_start = np.searchsorted(cells, cells[-1])
        yield cells[:last_cell_start], values[:last_cell_start]
        cells = cells[last_cell_start:]
        values = values[last_cell_start:]
    yield cells, values


def _search_tables(
    cells: np.ndarray, values: np.ndarray, pivot_values: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find connected components within each cell; return non-root fingerprints and their roots."""
    table = np.bitwise_count(values[:, None] ^ pivot_values).astype(np.int8)
    order = np.lexsort((table[:, 0], cells))
    cells = cells[order]
    values = values[order]
    table = table[order]
    roots = np.arange(len(values))
    rows = np.arange(len(values))
    offset = 0
    # Rows are sorted by distance to the first pivot, so a scan stops once that gap exceeds the limit.
    while len(rows):
        offset += 1
        rows = rows[rows + offset < len(values)]
        in_range = table[rows + offset, 0] - table[rows, 0] <= max_distance
        rows = rows[in_range & (cells[rows + offset] == cells[rows])]
        candidates = rows[
            np.abs(table[rows + offset] - table[rows]).max(axis=1) <= max_distance
        ]
        distances = np.bitwise_count(values[candidates] ^ values[candidates + offset])
        matches = candidates[distances <= max_distance]
        _union_components(roots, matches, matches + offset)
    is_non_root = roots != np.arange(len(values))
    return values[is_non_root], values[roots[is_non_root]]


def _union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while (roots[left] != roots[right]).any():
        edge_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*edge_roots), np.minimum(*edge_roots))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]
