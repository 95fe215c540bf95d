import pytest
from pyspark.sql import functions as F

from isotach import joins
from isotach.joins import HotKeys, sampled, shuffle_join, skew_join
from isotach.workspace import (
    materialize_bucketed,
    get_shuffle_partitions,
    widened_shuffles,
)
from tests.support import assert_same_rows


def create_skewed_df(spark, num_rows):
    """Create a DataFrame where a third of the rows have key 0 and the rest have unique keys."""
    return spark.range(num_rows).selectExpr("if(id % 3 = 0, 0, id) AS key", "id")


def count_exchanges(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange")


def test_only_hot_keys_are_salted(spark):
    df = create_skewed_df(spark, 300_000)
    salted_df = HotKeys.seen_in(sampled(df, ["id"]), "key").deal(df, ["id"])
    counts_df = salted_df.groupBy("key", "lane").count()
    assert counts_df.agg(F.max("count")).first()[0] < 1.2 * joins.LANE_ROWS
    assert_same_rows(salted_df.filter("lane > 0").select("key").distinct(), [(0,)])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_unsalted_join(spark, how, monkeypatch):
    monkeypatch.setattr(joins, "LANE_ROWS", 100)
    left_df = create_skewed_df(spark, 3000)
    right_df = spark.range(2000).selectExpr("id % 1000 AS key", "-id AS n")
    expected = left_df.join(right_df, "key", how).collect()
    assert_same_rows(
        skew_join(left_df, right_df, "key", ["id"], how), map(tuple, expected)
    )


def test_hottest_keys_are_selected_when_broadcast_limit_is_exceeded(spark, monkeypatch):
    for name, value in {
        "BROADCAST_ROWS": 5,
        "LANE_ROWS": 1,
        "SAMPLE_ONE_IN": 1,
    }.items():
        monkeypatch.setattr(joins, name, value)
    df = create_skewed_df(spark, 300).withColumn("key", F.col("key") % 50)
    assert_same_rows(HotKeys.seen_in(df, "key").lanes.select("key"), [(0,)])


@pytest.mark.parametrize("size", [0, 300])
def test_bucketed_data_is_not_reshuffled(spark, tmp_path, size):
    df = create_skewed_df(spark, size)
    original_partitions = get_shuffle_partitions(spark)
    with widened_shuffles(spark, 20):
        bucketed_df = materialize_bucketed(df, ["key"], str(tmp_path / "a folder"))
    assert get_shuffle_partitions(spark) == original_partitions and any(
        (tmp_path / "a folder").iterdir()
    )
    assert not spark.catalog.listTables(pattern="buckets_*")
    assert count_exchanges(bucketed_df.groupBy("key").count()) == 0
    assert count_exchanges(shuffle_join(bucketed_df, df, ["key"], "left_semi")) == 1
    assert_same_rows(bucketed_df, map(tuple, df.collect()))
