"""Prefix sums and row numbers within groups of any size.

A window partitioned by group would sort the entire group in one task. Instead, each row has a
``block`` ID that increases with the sort order. Blocks are sorted and summed independently, and
only their totals are combined.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from isotach.joins import shuffle_join
from isotach.workspace import get_shuffle_partitions


def hash_blocks(rows: DataFrame, key: str) -> DataFrame:
    """Add ``block`` by bucketing a 64-bit hash into equal ranges, a few per shuffle partition.

    Hashes are uniform, so the ranges need no sampling and are stable across task retries.
    """
    bits = get_shuffle_partitions(rows.sparkSession).bit_length() + 1
    return rows.withColumn("block", F.shiftright(key, 64 - bits))


def block_offsets(
    df: DataFrame, keys: Sequence[str], sum_cols: Sequence[str]
) -> DataFrame:
    """Compute the offset ``<col>_before`` and group total ``<col>_total`` per group and block."""
    group_window = Window.partitionBy(F.struct(F.lit(0), *keys)).orderBy("block")
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = df.groupBy(*keys, "block").agg(
        *[F.sum(name).alias(name) for name in sum_cols]
    )
    return totals.select(
        *keys,
        "block",
        *[
            _exclusive_prefix_sum(name, group_window).alias(f"{name}_before")
            for name in sum_cols
        ],
        *[F.sum(name).over(full_window).alias(f"{name}_total") for name in sum_cols],
    )


def prefix_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    sum_cols: Sequence[str],
    offsets: DataFrame | None = None,
) -> DataFrame:
    """Add each column's exclusive prefix sum ``<col>_before`` and ``<col>_total`` within its group.

    Null keys are grouped like any other. The input is shuffled once but read twice, so it should be
    materialized. Pass its :func:`block_offsets` as ``offsets`` to join any extra columns they carry
    onto every row; this acts as a per-group lookup without hot keys.
    """
    if offsets is None:
        offsets = block_offsets(df, keys, sum_cols)
    # A single non-null struct of group and block lets the window and join share a partitioning.
    partition_key = F.struct(*keys, "block")
    block_window = Window.partitionBy("_place").orderBy(*order_by)
    local_sums = {
        f"_{name}_within": _exclusive_prefix_sum(name, block_window)
        for name in sum_cols
    }
    summed = df.withColumn("_place", partition_key).withColumns(local_sums)
    joined = shuffle_join(
        summed, offsets.withColumn("_place", partition_key).drop(*keys), ["_place"]
    )
    for name, local_col in zip(sum_cols, local_sums):
        joined = joined.withColumn(
            f"{name}_before", F.col(f"{name}_before") + F.col(local_col)
        )
    return joined.drop("_place", "block", *local_sums)


def number_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add a zero-based row ``number`` within each group, ordered by ``order_by``."""
    counted = prefix_sums(df.withColumn("_rows", F.lit(1)), keys, order_by, ["_rows"])
    return counted.withColumnRenamed("_rows_before", "number").drop(
        "_rows", "_rows_total"
    )


def _exclusive_prefix_sum(column: str, window: WindowSpec) -> Column:
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(column).over(preceding_rows), F.lit(0))
