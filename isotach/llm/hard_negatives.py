"""Hard negative mining: find rows with a different label that score nearly as high as a positive.

Every anchor is scored exactly against every row using :mod:`~isotach.llm.four_russians`. Anchors
and rows are partitioned into blocks of bounded size. Each task scores one pair of blocks and only
shuffles its top results. Blocks are hashed by id, so frequent labels or vectors cause no skew.
"""

import functools
import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotach.joins import shuffle_join, top_n_per_group
from isotach.llm.four_russians import GROUP_BITS, Layout, score_rows
from isotach.workspace import checkpoint, spooled, get_task_count

BLOCK_BYTES = 16 << 20
# Task memory overhead on top of the vectors, per row and per anchor result.
ROW_BYTES, RESULT_BYTES = 96, 40
MAX_SCORE = 2.0**62

POSITIVE_COLUMNS = ["anchor_id", "positive_id", "positive_score"]
NEGATIVE_COLUMNS = [*POSITIVE_COLUMNS, "negative_id", "negative_score"]


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    band: tuple[int, int] = (30, 90),
    scale: float = 256,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Mine (anchor, positive, hard negative) triplets from labelled embeddings.

    ``embeddings`` has ``vec_id``, ``label`` and ``embedding``. Each component x is quantized to
    floor(scale * x), and a row's score is its inner product with the anchor. Rows are ranked by
    descending score, then ascending id. An anchor's positives are the top ``positives`` other rows
    with the same label. Each is paired with the top ``negatives`` rows with a different label that
    score within ``band``, an inclusive percentage range of the positive's score. The range is empty
    if that score is negative.

    Returns ``anchor_id``, ``positive_id``, 1-based ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score``. ``block_bytes`` limits memory per task and does not affect the result.

    Rows with a null id, label, vector or component, or a non-finite component, are dropped. Short
    vectors are zero-padded. Rows are deduplicated by id, keeping the first by label and vector.
    Raises ``ValueError`` if ``scale`` is so large that a score could exceed 62 bits.
    """
    if min(positives, negatives) < 1 or not 0 <= band[0] < band[1] <= 100:
        raise ValueError(
            "counts must be positive, and the band must ascend within 0 to 100"
        )
    with spooled(_quantize_embeddings(embeddings, is_anchor, scale)) as rows:
        grid = _Grid.over(rows, positives * negatives, block_bytes)
        anchors = (
            rows.filter("anchor")
            .drop("anchor")
            .toDF("anchor_id", "anchor_label", "vector")
        )

        candidates = grid.search(
            anchors,
            functools.partial(_find_positives, count=positives),
            POSITIVE_COLUMNS,
        )
        top_positives = top_n_per_group(
            candidates, ["anchor_id"], _rank_order("positive"), positives
        )
        positive_list = F.collect_list(F.array("positive_id", "positive_score")).alias(
            "positives"
        )
        with_positives = shuffle_join(
            anchors,
            top_positives.groupBy("anchor_id").agg(positive_list),
            ["anchor_id"],
        )

        find_negatives = functools.partial(_find_negatives, count=negatives, band=band)
        candidates = grid.search(with_positives, find_negatives, NEGATIVE_COLUMNS)
        triplets = top_n_per_group(
            candidates, POSITIVE_COLUMNS, _rank_order("negative"), negatives
        )
        score_cols = ["positive_score", "negative_score"]
        return checkpoint(
            triplets.select(
                "anchor_id", "positive_id", "rank", "negative_id", *score_cols
            )
        )


def _rank_order(prefix: str) -> list[Column]:
    return [F.desc(f"{prefix}_score"), F.asc(f"{prefix}_id")]


def _quantize_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: float
) -> DataFrame:
    """Return ``id``, ``label``, quantized ``vector`` and ``anchor`` for valid, deduplicated rows."""
    typed_df = embeddings.select(
        F.col("vec_id").cast("long").alias("id"),
        F.col("label").cast("string"),
        F.col("embedding").cast("array<double>"),
        F.coalesce(is_anchor, F.lit(False)).alias("anchor"),
    )
    valid_df = typed_df.dropna().filter(
        F.forall("embedding", lambda x: F.abs(x) < math.inf)
    )
    vector = F.transform("embedding", lambda x: F.floor(x * float(scale)))
    quantized_df = valid_df.select("id", "label", vector.alias("vector"), "anchor")
    return top_n_per_group(quantized_df, ["id"], ["label", "vector", "anchor"]).drop(
        "rank"
    )


@dataclass(frozen=True)
class _Block:
    """The anchors and candidates scored by one task. Candidates are sorted by id to break ties."""

    anchors: pa.Table
    vectors: np.ndarray
    anchor_labels: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    candidates: np.ndarray

    @classmethod
    def of(cls, anchors: pa.Table, rows: pa.Table, layout: Layout) -> "_Block":
        rows, unique_labels = rows.sort_by("id"), anchors["anchor_label"].unique()
        anchor_labels, labels = (
            pc.index_in(column, unique_labels).fill_null(len(unique_labels)).to_numpy()
            for column in (anchors["anchor_label"], rows["label"])
        )
        vectors = layout.components(anchors["vector"])
        ids = rows["id"].to_numpy()
        candidates = layout.view(rows["planes"].combine_chunks())
        return cls(anchors, vectors, anchor_labels, ids, labels, candidates)


@dataclass(frozen=True)
class _Grid:
    """All ``rows`` packed as bit planes, with the number of anchor and row blocks to use."""

    rows: DataFrame
    layout: Layout
    anchor_blocks: int
    row_blocks: int

    @classmethod
    def over(
        cls, rows: DataFrame, results_per_anchor: int, block_bytes: int
    ) -> "_Grid":
        vector = F.col("vector")
        # An inner product is bounded by the larger squared norm of its two vectors.
        squared_norm = F.aggregate(
            vector, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
        )
        bound_aggs = (
            F.max(F.size(vector)),
            F.min(F.array_min(vector)),
            F.max(F.array_max(vector)),
        )
        stats = rows.agg(
            F.count("*"), F.count_if("anchor"), F.max(squared_norm), *bound_aggs
        ).first()
        n_rows, n_anchors, max_squared_norm, *bounds = (value or 0 for value in stats)
        if max_squared_norm > MAX_SCORE:
            raise ValueError(
                "the scores of these vectors would overflow; choose a smaller scale"
            )
        layout = Layout.holding(*bounds)

        anchor_bytes = (
            8 * GROUP_BITS * layout.groups + RESULT_BYTES * results_per_anchor
        )
        anchor_blocks = max(math.ceil(n_anchors * anchor_bytes / block_bytes), 1)
        row_blocks = max(
            math.ceil(n_rows * (layout.size + ROW_BYTES) / block_bytes),
            math.ceil(get_task_count(rows.sparkSession) / anchor_blocks),
        )

        def pack(vectors: pa.Array) -> pa.Array:
            return layout.pack(vectors)

        packed = rows.select(
            "id", "label", F.arrow_udf(pack, "binary")(vector).alias("planes")
        )
        return cls(packed, layout, anchor_blocks, row_blocks)

    def search(
        self,
        anchors: DataFrame,
        search_fn: Callable[[_Block], list],
        columns: list[str],
    ) -> DataFrame:
        """Apply ``search_fn``, which returns matrices of ``columns``, to every pair of blocks."""
        layout = self.layout
        shape = (self.anchor_blocks, self.row_blocks)

        def search_tile(anchors: pa.Table, rows: pa.Table) -> pa.Table:
            results = (
                search_fn(_Block.of(anchors, rows, layout))
                if len(anchors) and len(rows)
                else []
            )
            matrix = np.vstack([np.empty((0, len(columns)), np.int64), *results])
            return pa.table(list(matrix.T), columns)

        def group_by_tile(df: DataFrame, key: str, axis: int) -> DataFrame:
            block_id = F.pmod(F.xxhash64(key), shape[axis])
            replicated = df.withColumn(
                "other", F.explode(F.expr(f"sequence(0, {shape[~axis] - 1})"))
            )
            anchor_block, row_block = (
                (F.col("other"), block_id) if axis else (block_id, F.col("other"))
            )
            tiles = replicated.withColumn(
                "tile", (anchor_block * shape[1] + row_block).cast("int")
            ).drop("other")
            return tiles.repartitionById(math.prod(shape), "tile").groupBy("tile")

        schema = ", ".join(f"{name} long" for name in columns)
        tiles = group_by_tile(anchors, "anchor_id", 0).cogroup(
            group_by_tile(self.rows, "id", 1)
        )
        return tiles.applyInArrow(search_tile, schema)


def _find_positives(block: _Block, count: int) -> list[np.ndarray]:
    """Find each anchor's top positives in the block, excluding itself. Scores same-label rows only."""
    results = []
    anchor_ids = block.anchors["anchor_id"].to_numpy()
    n_labels = block.anchor_labels.max() + 1
    for anchor_idx, row_idx in zip(
        _group_indices_by_label(block.anchor_labels, n_labels),
        _group_indices_by_label(block.labels, n_labels),
    ):
        ids = block.ids[row_idx]
        all_scores = score_rows(block.vectors[anchor_idx], block.candidates[row_idx])
        for anchor_id, scores in zip(anchor_ids[anchor_idx], all_scores):
            top_idx = _top_k_indices(scores, np.flatnonzero(ids != anchor_id), count)
            results.append(_stack_columns(anchor_id, ids[top_idx], scores[top_idx]))
    return results


def _find_negatives(
    block: _Block, count: int, band: tuple[int, int]
) -> list[np.ndarray]:
    """Find the block's top negatives within the score band of each anchor-positive pair."""
    results = []
    anchors = block.anchors.select(["anchor_id", "positives"]).to_pylist()
    all_scores = score_rows(block.vectors, block.candidates)
    for anchor, label, scores in zip(anchors, block.anchor_labels, all_scores):
        has_other_label = block.labels != label
        for positive_id, score in anchor["positives"]:
            min_score = -(-band[0] * score // 100)
            max_score = band[1] * score // 100
            in_band_idx = np.flatnonzero(
                has_other_label & (scores >= min_score) & (scores <= max_score)
            )
            top_idx = _top_k_indices(scores, in_band_idx, count)
            pair = anchor["anchor_id"], positive_id, score
            results.append(_stack_columns(*pair, block.ids[top_idx], scores[top_idx]))
    return results


def _group_indices_by_label(labels: np.ndarray, count: int) -> list[np.ndarray]:
    """Return the sorted row indices for each label code in ``range(count)``."""
    order = np.argsort(labels, kind="stable")
    return np.split(order, np.searchsorted(labels[order], np.arange(count), "right"))[
        :count
    ]


def _top_k_indices(scores: np.ndarray, indices: np.ndarray, count: int) -> np.ndarray:
    """Return the ``count`` top-scoring entries of the sorted ``indices``; lower indices win ties."""
    if len(indices) > count:
        indices = indices[
            scores[indices] >= np.partition(scores[indices], -count)[-count]
        ]
    return indices[np.argsort(-scores[indices], kind="stable")[:count]]


def _stack_columns(*columns: np.ndarray | int) -> np.ndarray:
    return np.column_stack(np.broadcast_arrays(*columns))
