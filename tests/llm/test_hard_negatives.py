import math
import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from isotach.llm import queries
from isotach.llm.four_russians import Layout, score_rows
from isotach.llm.hard_negatives import mine_hard_negatives
from isotach.sources.tables import table_path
from tests.llm.support import with_conflicting_columns
from tests.support import assert_same_rows, fail_first_attempt


def brute_force(rows, every, positives=5, negatives=10, scale=256):
    valid_rows = [
        (vec_id, [math.floor(scale * x) for x in vector], label)
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        if all(x is not None and math.isfinite(x) for x in vector)
    ]
    triplets = []
    for anchor_id, anchor_vector, label in (
        row for row in valid_rows if row[0] % every == 0
    ):
        scored = [
            (sum(x * y for x, y in zip(anchor_vector, v)), n, other_label)
            for n, v, other_label in valid_rows
        ]
        scored.sort(key=lambda row: (-row[0], row[1]))
        positive_rows = [
            row for row in scored if row[2] == label and row[1] != anchor_id
        ]
        for score, positive_id, _ in positive_rows[:positives]:
            negative_rows = [
                r
                for r in scored
                if r[2] != label and 30 * score <= 100 * r[0] <= 90 * score
            ]
            for rank, (negative_score, negative_id, _) in enumerate(
                negative_rows[:negatives], 1
            ):
                triplets.append(
                    (anchor_id, positive_id, rank, negative_id, score, negative_score)
                )
    return triplets


def embeddings(spark, rows):
    schema = "vec_id long, embedding array<double>, label int"
    return with_conflicting_columns(spark.createDataFrame(list(rows), schema))


def every(step: int):
    return F.col("vec_id") % step == 0


@pytest.fixture(scope="module")
def rows():
    """Return variable-length quantized vectors with many ties, a frequent duplicate and invalid rows."""
    rng = random.Random(5)
    vectors = [
        [rng.randint(-3, 3) / 4 for _ in range(rng.randrange(12))] for _ in range(300)
    ]
    vectors += [[0.5, -0.25, 0.75]] * 150
    vectors += [
        None,
        [0.5, None],
        [math.nan],
        [1.0, math.inf],
        [-math.inf],
        [-0.001],
    ] * 5
    ids = rng.sample(range(-1000, 1000), len(vectors))
    labels = rng.choices([0, 1, 2, 3, None], [20, 5, 5, 1, 1], k=len(vectors))
    edge_case_rows = [(None, [1.0], 0), (2**62 - 4, [0.5] * 9, 1), (5000, [1.0], 9)]
    return [*zip(ids, vectors, labels), *edge_case_rows]


@pytest.mark.parametrize(
    "dimensions, size", [(1, 1), (8, 128), (13, 200), (64, 5000), (3, 2**30)]
)
def test_lookup_scores_match_matrix_multiplication(dimensions, size):
    vectors = np.random.default_rng(0).integers(-size, size, (1100, dimensions))
    vectors[:2] = [[-size], [size - 1]]
    layout = Layout.holding(dimensions, -size, size - 1)
    arrow_vectors = pa.array(vectors.tolist())
    scores = score_rows(
        layout.components(arrow_vectors[:70]), layout.view(layout.pack(arrow_vectors))
    )
    assert np.array_equal(list(scores), vectors[:70] @ vectors.T)


@pytest.mark.parametrize("block_bytes", [16 << 20, 20_000])
def test_mining_matches_brute_force_for_any_block_size(spark, rows, block_bytes):
    result_df = mine_hard_negatives(
        embeddings(spark, rows), every(5), block_bytes=block_bytes
    )
    expected = brute_force(rows, 5)
    assert len(expected) > 1000
    assert_same_rows(result_df, expected)


def test_duplicate_rows_and_task_retries_do_not_affect_results(spark, rows):
    flaky_df = fail_first_attempt(embeddings(spark, rows * 2).coalesce(2))
    result_df = mine_hard_negatives(
        flaky_df, every(20), positives=2, negatives=3, scale=4
    )
    assert_same_rows(result_df, brute_force(rows, 20, 2, 3, scale=4))


def test_score_range_is_inclusive_and_empty_for_scores_below_zero(spark):
    same_label_rows = [(0, [1.0], 0), (1, [100.0], 0), (2, [0.0], 0), (3, [-100.0], 0)]
    other_label_rows = [
        (200 + score, [float(score)], 1) for score in (29, 30, 90, 91, 0, -50)
    ]
    result_df = mine_hard_negatives(
        embeddings(spark, same_label_rows + other_label_rows),
        F.col("vec_id") == 0,
        scale=1,
    )
    expected = [(0, 1, 1, 290, 100, 90), (0, 1, 2, 230, 100, 30), (0, 2, 1, 200, 0, 0)]
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("few", [[(1, [1.0], 0)], [(0, [], 0)], [(0, None, 0)]])
def test_returns_no_rows_without_anchors_or_candidates(spark, few):
    assert mine_hard_negatives(embeddings(spark, few), every(2)).collect() == []


def test_raises_when_scores_would_overflow(spark):
    with pytest.raises(ValueError, match="smaller scale"):
        mine_hard_negatives(embeddings(spark, [(0, [1e30], 0)]), every(1))


def test_hard_negatives_query_matches_brute_force_on_sample_data(spark, sample_tables):
    table = pq.read_table(table_path(sample_tables, "embeddings"))
    rows = [
        (row["vec_id"], row["embedding"], row["label"]) for row in table.to_pylist()
    ]
    assert_same_rows(
        queries.hard_negatives(spark, sample_tables), brute_force(rows, 100)
    )
