"""Partition growing tables by time and location so that a batch reads only affected partitions.

Each partition holds one period, such as a month, of one hash bucket of stations or locations. A
batch covering the last few days reads the latest period. A row that arrives a year late adds just
one bucket of one old period to the read.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotach.joins import null_safe_join
from isotach.sources.store import Store
from isotach.workspace import get_shuffle_partitions

SHUFFLE_PARTITIONS_PER_BUCKET = 100


def period_partition_expr(spark: SparkSession, period_expr: str, *keys: str) -> str:
    """Build a SQL partition expression from ``period_expr`` and a hash bucket of ``keys``.

    The bucket count scales with the session's shuffle partition count, which is sized for the
    data. A table keeps the expression that it was created with.
    """
    num_buckets = math.ceil(
        get_shuffle_partitions(spark) / SHUFFLE_PARTITIONS_PER_BUCKET
    )
    bucket_expr = f"pmod(xxhash64({', '.join(keys)}), {num_buckets})" if keys else "0"
    return f"concat({bucket_expr}, '_', {period_expr})"


def month_partition_expr(spark: SparkSession, time_expr: str, *keys: str) -> str:
    """Build a monthly :func:`period_partition_expr` from a date, timestamp or date-like string."""
    return period_partition_expr(spark, f"left(string({time_expr}), 7)", *keys)


def year_partition_expr(spark: SparkSession, time_expr: str, *keys: str) -> str:
    """Build a yearly :func:`period_partition_expr`, suited to tables loaded from yearly files."""
    return period_partition_expr(spark, f"left(string({time_expr}), 4)", *keys)


def read_matching_rows(
    batch_df: DataFrame,
    store: Store,
    table_name: str,
    keys: Sequence[str],
    onwards: bool = False,
) -> DataFrame:
    """Return stored rows that match the batch on ``keys``, scanning only the batch's partitions.

    With ``onwards``, later periods of the same buckets are also read. ``batch_df`` should be
    materialized. One row per partition is collected to the driver, so the collected size is
    bounded by the number of periods and buckets.
    """
    row_counts = dict(
        batch_df.groupBy(F.expr(store.part(table_name))).count().collect()
    )
    earliest_by_bucket = {
        part.partition("_")[0]: part for part in sorted(row_counts, reverse=True)
    }

    def is_at_or_after_earliest(part: str) -> bool:
        earliest = earliest_by_bucket.get(part.partition("_")[0])
        return earliest is not None and part >= earliest

    stored_df = store.read(
        table_name, is_at_or_after_earliest if onwards else row_counts.__contains__
    )
    return null_safe_join(
        stored_df, batch_df.select(*keys), keys, "left_semi", sum(row_counts.values())
    )
