"""Tests for prefix sums and the file sampling built on them."""

import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from isotach.operators import sampling
from isotach.operators.numbering import hash_blocks, number_rows, prefix_sums
from isotach.operators.timeline import with_balanced_blocks
from tests.brute_force import group_by
from tests.support import assert_same_rows, fail_first_attempt, settings


@pytest.mark.parametrize(
    "blocks", [hash_blocks, lambda df, key: with_balanced_blocks(df, [key])]
)
def test_prefix_sums_match_running_total(spark, blocks):
    rng = random.Random(0)
    names = rng.choices(["hot", "hot", "", None], k=900)
    rows = [(name, rng.getrandbits(64) - 2**63, rng.randrange(9)) for name in names]
    expected = []
    for group in group_by(rows, lambda row: row[0]).values():
        group.sort(key=lambda row: row[1])
        *offsets, total = itertools.accumulate([row[2] for row in group], initial=0)
        expected += [(*row, offset, total) for row, offset in zip(group, offsets)]
    blocked_df = blocks(
        spark.createDataFrame(rows, "name string, key long, size long"), "key"
    )
    assert_same_rows(prefix_sums(blocked_df, ["name"], ["key"], ["size"]), expected)


def test_group_is_numbered_in_parallel_with_one_row_shuffle(spark):
    df = hash_blocks(spark.range(200_000).withColumn("key", F.xxhash64("id")), "key")
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        numbered_df = number_rows(df, [], ["key"])
        plan = numbered_df._jdf.queryExecution().executedPlan().toString()
        result_pdf = numbered_df.select(
            "number", "key", F.spark_partition_id().alias("task")
        ).toPandas()
    assert list(result_pdf.sort_values("key").number) == list(range(200_000))
    assert result_pdf.task.value_counts().max() < 70_000
    assert len(re.findall(r"Exchange hashpartitioning\(_place", plan)) == 2


def manifest(spark, num_files: int):
    url = F.format_string("https://site.example/%d.csv", "id")
    return spark.range(num_files).select(
        F.lit(2023).alias("data_year"), url.alias("file_url")
    )


def test_sampling_scales_linearly_with_files_and_draws(spark):
    sample_df = sampling.sample_files(manifest(spark, 250_000), draws=250_001)
    draw_count = F.count_distinct("draw")
    file_count = F.count_distinct("file_url")
    summary = sample_df.agg(
        F.count("*"), draw_count, F.max("draw"), F.min("population"), file_count
    ).first()
    assert summary[:4] == (250_001, 250_001, 250_000, 250_000)
    # Sampling n times with replacement from n files selects about 1 - 1/e of them.
    assert summary[4] == pytest.approx(0.632 * 250_000, rel=0.01)


def test_sampling_is_deterministic_across_partition_counts_and_task_retries(spark):
    files_df = manifest(spark, 500)
    files_df = files_df.union(files_df.limit(1).withColumn("data_year", F.lit(None)))
    expected = sampling.sample_files(files_df).collect()
    assert sorted(row.population for row in expected) == [1] * 10 + [500] * 10
    with settings(spark, {"spark.sql.shuffle.partitions": "37"}):
        assert_same_rows(
            sampling.sample_files(fail_first_attempt(files_df.repartition(3))), expected
        )


def test_ungrouped_sampling_of_empty_manifest_returns_no_rows(spark):
    assert sampling.sample_files(manifest(spark, 0), by=[]).collect() == []
    assert sampling.sample_files(manifest(spark, 3), by=[]).count() == 10
