"""Skew-resistant time series operations that never process a whole series in one task.

A window partitioned by station would sort a high-volume station in a single task. Instead, each
series is split into blocks that are processed independently, and only their boundaries are merged.
Series are first reduced to one row per key and ``second``, which caps a block at a week of seconds.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isotach.functions.clock import DAY
from isotach.joins import shuffle_join
from isotach.workspace import checkpoint, get_shuffle_partitions

BLOCK_SECONDS = 7 * DAY


def with_time_block(series: DataFrame) -> DataFrame:
    """Add the ``block`` that each row's ``second`` falls in."""
    return series.withColumn("block", _block_index(F.col("second")))


def explode_time_blocks(intervals: DataFrame, start: str, end: str) -> DataFrame:
    """Explode each interval into one row per ``block`` from its ``start`` to its ``end`` second."""
    blocks = F.sequence(_block_index(F.col(start)), _block_index(F.col(end)))
    return intervals.withColumn("block", F.explode(blocks))


def with_balanced_blocks(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``block`` by range partitioning, to balance blocks when many rows share a timestamp."""
    return checkpoint(
        rows.repartitionByRange(*order).withColumn("block", F.spark_partition_id())
    )


def with_lag_and_lead(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column
) -> DataFrame:
    """Add the row ``number`` and the ``previous`` and ``following`` ``value`` within each key.

    Requires a ``block`` column that ascends with ``order``. Keys and value must be non-null.
    """
    key_window = Window.partitionBy(*keys).orderBy("block")
    block_window = Window.partitionBy(*keys, "block").orderBy(*order)
    sort_key = F.struct(*order)
    boundaries = (
        df.groupBy(*keys, "block")
        .agg(
            F.count("*").alias("size"),
            F.min_by(value, sort_key).alias("first"),
            F.max_by(value, sort_key).alias("last"),
        )
        .select(
            *keys,
            "block",
            (F.sum("size").over(key_window) - F.col("size")).alias("number"),
            F.lag("last").over(key_window).alias("previous"),
            F.lead("first").over(key_window).alias("following"),
        )
    )
    window_cols = {
        "number": F.col("number") + F.row_number().over(block_window),
        "previous": F.coalesce(F.lag(value).over(block_window), "previous"),
        "following": F.coalesce(F.lead(value).over(block_window), "following"),
    }
    return (
        shuffle_join(df, boundaries, [*keys, "block"])
        .withColumns(window_cols)
        .drop("block")
    )


def with_adjacent_readings(
    series: DataFrame, keys: Sequence[str], max_step: int
) -> DataFrame:
    """Add the ``previous`` and ``following`` row's ``second`` and ``value``.

    Each is null unless that row is within ``max_step`` seconds. Rows within ``max_step`` of a block
    boundary are replicated to the adjacent block, so only one shuffle is needed.
    """
    second = F.col("second")
    window = Window.partitionBy(*keys, "block").orderBy(second)
    row = F.struct("second", "value")
    previous = F.col("previous")
    following = F.col("following")
    target_blocks = F.sequence(
        _block_index(second - max_step), _block_index(second + max_step)
    )
    return (
        series.withColumn("block", F.explode(target_blocks))
        .withColumns(
            {"previous": F.lag(row).over(window), "following": F.lead(row).over(window)}
        )
        .filter(F.col("block") == _block_index(second))
        .withColumn(
            "previous", F.when(second - previous["second"] <= max_step, previous)
        )
        .withColumn(
            "following", F.when(following["second"] - second <= max_step, following)
        )
        .drop("block")
    )


def find_runs(
    series: DataFrame, keys: Sequence[str], state: Column, max_step: int, keep: Column
) -> DataFrame:
    """Find maximal runs of rows with the same ``state`` and no gap over ``max_step`` seconds.

    Each run has a ``state``, ``start``, ``end``, count of ``readings``, maximum value ``peak`` and
    the time of its first occurrence, ``peak_second``. ``keep`` is a filter predicate on the runs
    and may reference the first four of these columns.
    """
    second = F.col("second")
    window = Window.partitionBy(*keys, "block").orderBy("start")
    unit_runs = with_time_block(series).select(
        *keys,
        "block",
        state.alias("state"),
        second.alias("start"),
        second.alias("end"),
        F.lit(1).alias("readings"),
        F.struct("value", (-second).alias("earliness")).alias("top"),
    )
    adjacent = {"opens": F.lag("start"), "closes": F.lead("start")}
    unit_runs = unit_runs.withColumns(
        {name: expr.over(window).isNull() for name, expr in adjacent.items()}
    )
    partial_runs = _merge_runs(unit_runs, [*keys, "block"], max_step, F.lit(True))

    # Only a block's first and last partial runs can extend into another block. Setting their block
    # to null puts them in one window partition per key; the rest are final and keep their block.
    is_boundary = F.col("opens") | F.col("closes")
    interior_block = F.when(~is_boundary, F.col("block"))
    regrouped = partial_runs.filter(is_boundary | keep).withColumn(
        "block", interior_block
    )
    runs = _merge_runs(regrouped, [*keys, "block"], max_step, F.col("opens")).filter(
        keep
    )
    peak_cols = [
        F.col("top.value").alias("peak"),
        (-F.col("top.earliness")).alias("peak_second"),
    ]
    return runs.select(*keys, "state", "start", "end", "readings", *peak_cols)


def rolling_summary(series: DataFrame, keys: Sequence[str], span: int) -> DataFrame:
    """Aggregate ``readings``, ``total`` and ``peak`` over a trailing window of ``span`` seconds.

    Time is bucketed into slots of length ``span``, so a row's window is a prefix of its own slot
    plus a suffix of the previous one. Both are running aggregates, so the cost per row is constant,
    whereas a sliding frame would recompute the whole window for every row.

    Rows are shuffled in blocks of whole slots, so only a block's last slot is shuffled twice.
    Replicating rows to the next slot is deferred until their own slot has been aggregated.
    """
    second = F.col("second")
    is_original = F.col("own")
    block_seconds = max(BLOCK_SECONDS // span, 1) * span
    block = F.floor(second / block_seconds)
    slot = F.floor(second / span)
    target_blocks = F.sequence(block, F.floor((second + span) / block_seconds))
    window = Window.partitionBy(*keys, "block", "slot").rowsBetween(
        Window.unboundedPreceding, 0
    )
    forward = window.orderBy(second)
    backward = window.orderBy(second.desc(), is_original.desc())
    current_slot_aggs = {
        "slot_readings": F.sum("readings").over(forward),
        "slot_total": F.sum("total").over(forward),
        "slot_peak": F.max("peak").over(forward),
    }

    def aggregate_prev_slot(agg_func, col_name: str) -> Column:
        return agg_func(F.when(~is_original, F.col(col_name))).over(backward)

    rolling_aggs = {
        "readings": F.col("slot_readings")
        + F.zeroifnull(aggregate_prev_slot(F.sum, "readings")),
        "total": F.col("slot_total")
        + F.zeroifnull(aggregate_prev_slot(F.sum, "total")),
        "peak": F.greatest("slot_peak", aggregate_prev_slot(F.max, "peak")),
    }
    return (
        series.withColumn("block", F.explode(target_blocks))
        # An explicit partition count stops AQE from coalescing based on pre-replication sizes.
        .repartition(get_shuffle_partitions(series.sparkSession), *keys, "block")
        .withColumn("slot", slot)
        .withColumns(current_slot_aggs)
        .withColumn("own", F.explode(F.lit([True, False])))
        .withColumn("second", second + F.when(is_original, 0).otherwise(span))
        .filter(F.col("block") == block)
        .withColumn("slot", slot)
        .withColumns(rolling_aggs)
        .filter(is_original)
        .select(series.columns)
    )


def _block_index(second: Column) -> Column:
    return F.floor(second / BLOCK_SECONDS)


def _merge_runs(
    runs: DataFrame, keys: list[str], max_step: int, can_merge: Column
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("start")
    continues_run = (
        can_merge
        & (F.col("state") == F.lag("state").over(window))
        & (F.col("start") - F.lag("end").over(window) <= max_step)
    )
    return (
        runs.withColumn("begins", F.when(continues_run, 0).otherwise(1))
        .withColumn(
            "run",
            F.sum("begins").over(window.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .groupBy(*keys, "run", "state")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.sum("readings").alias("readings"),
            *[F.max(name).alias(name) for name in ("top", "opens", "closes")],
        )
    )
