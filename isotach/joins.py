"""Join and row-selection helpers for nullable or skewed keys.

By default, Spark chooses broadcast joins from size estimates. For a few columns of a wide,
well-compressed table, or after an explode, the estimate can be 100x too low. These joins therefore
broadcast only when the row count is known, and otherwise shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isotach.workspace import checkpoint, get_shuffle_partitions

# About 30 MB for rows with join keys and a few numeric columns.
BROADCAST_ROWS = 200_000
# A key with more rows than this is hot. Hot keys are detected by sampling 1 in SAMPLE_ONE_IN rows.
LANE_ROWS = 1_000
SAMPLE_ONE_IN = 64


def broadcast_if_small(
    df: DataFrame, rows: int | None, limit: int = BROADCAST_ROWS
) -> DataFrame:
    """Hint broadcast for a narrow ``df`` if its row bound ``rows`` is small, else sort-merge."""
    return df.hint("broadcast" if rows is not None and rows <= limit else "merge")


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    right_rows: int | None = None,
    never_null: bool = False,
) -> DataFrame:
    """Equi-join with null-safe equality, as needed for coordinate keys.

    A narrow ``right`` is broadcast if ``right_rows``, an upper bound on its row count, is small.
    Otherwise Spark reshuffles both sides, even one already partitioned by ``keys``. Adaptive query
    execution needs that plan shape to split a hot key across tasks.

    With ``never_null``, keys use plain equality, so an existing partitioning by them is reused.
    """
    if never_null:
        return left.join(broadcast_if_small(right, right_rows), list(keys), how)
    key_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    renamed_right = broadcast_if_small(
        right.withColumnsRenamed(key_aliases), right_rows
    )
    return left.join(renamed_right, conditions, how).drop(*key_aliases.values())


def shuffle_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Sort-merge join on non-null keys, reusing and preserving any partitioning by those keys."""
    return left.join(right.hint("merge"), list(keys), how)


def join_files(
    rows: DataFrame, files: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Like :func:`shuffle_join`, but hash-join narrow rows to whole files to avoid sorting files."""
    return rows.hint("shuffle_hash").join(files, list(keys), how)


def salted_lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    by: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join ``rows`` to a large lookup ``table`` with unique keys, using salting to handle skew.

    Rows are salted by a hash of ``by``. Only distinct (key, salt) pairs are joined to the table,
    so its rows are replicated only for the salts in use. ``rows`` is read twice and should be
    materialized.
    """
    salted_df = rows.withColumn(
        "_lane", F.pmod(F.xxhash64(*by), get_shuffle_partitions(rows.sparkSession))
    )
    replicated_df = null_safe_join(
        salted_df.select(*keys, "_lane").distinct(), table, keys
    )
    return null_safe_join(salted_df, replicated_df, [*keys, "_lane"], how).drop("_lane")


@dataclass(frozen=True)
class HotKeys:
    """Values of ``key`` with too many rows for one task, with their salt counts in ``lanes``.

    Only hot keys are salted, so unlike :func:`salted_lookup`, a join on the key and the ``lane``
    salt shuffles each side once. The choice of hot keys affects partitioning, never the result.
    """

    key: str
    lanes: DataFrame

    @classmethod
    def seen_in(cls, sample_df: DataFrame, key: str) -> "HotKeys":
        """Detect hot keys in :func:`sampled` rows, keeping the hottest to bound the broadcast."""
        num_salts = (
            F.ceil(F.count("*") * SAMPLE_ONE_IN / LANE_ROWS).cast("int").alias("_lanes")
        )
        hot_df = checkpoint(sample_df.groupBy(key).agg(num_salts).filter("_lanes > 1"))
        if hot_df.count() > BROADCAST_ROWS:
            hot_df = hot_df.filter(
                F.col("_lanes")
                > hot_df.agg(F.sum("_lanes")).first()[0] / BROADCAST_ROWS
            )
        return cls(key, F.broadcast(hot_df))

    def deal(self, rows: DataFrame, by: Sequence[str]) -> DataFrame:
        """Add the ``lane`` salt: a 1-based hash bucket of ``by`` for hot keys, otherwise 0."""
        salt = F.zeroifnull(1 + F.pmod(F.hash(*by), F.col("_lanes")))
        return (
            rows.join(self.lanes, self.key, "left")
            .withColumn("lane", salt)
            .drop("_lanes")
        )

    def copy(self, table: DataFrame) -> DataFrame:
        """Replicate each row once per ``lane`` salt of its key."""
        salt = F.explode(F.coalesce(F.sequence(F.lit(1), "_lanes"), F.lit([0])))
        return (
            table.join(self.lanes, self.key, "left")
            .withColumn("lane", salt)
            .drop("_lanes")
        )


def sampled(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """Deterministically sample about 1 in ``SAMPLE_ONE_IN`` rows by a hash of ``by``."""
    return rows.filter(F.pmod(F.xxhash64(*by), SAMPLE_ONE_IN) == 0)


def skew_join(
    rows: DataFrame, table: DataFrame, key: str, by: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a :func:`shuffle_join`, salting the :class:`HotKeys` of ``rows``, which is read twice."""
    hot_keys = HotKeys.seen_in(sampled(rows, [key, *by]), key)
    if hot_keys.lanes.isEmpty():
        return shuffle_join(rows, table, [key], how)
    return shuffle_join(
        hot_keys.deal(rows, by), hot_keys.copy(table), [key, "lane"], how
    ).drop("lane")


def add_salt(
    rows: DataFrame, keys: Sequence[str], by: Sequence[str], size: int
) -> DataFrame:
    """Add each group's row count as ``total`` and a ``part`` salt with about ``size`` rows per value.

    Small groups are not split. The salt is a hash of ``by``, so it is stable across task retries.
    Groups are counted eagerly, in one pass over the key columns.
    """
    if keys:
        counts_df = checkpoint(rows.groupBy(*keys).agg(F.count("*").alias("total")))
        with_total_df = null_safe_join(
            rows, counts_df, keys, right_rows=counts_df.count()
        )
    else:
        with_total_df = rows.withColumn("total", F.lit(rows.count()))
    return with_total_df.withColumn(
        "part", F.pmod(F.xxhash64(*by), F.ceil(F.col("total") / size))
    )


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    count: int = 1,
) -> DataFrame:
    """Return the first ``count`` rows of each group in the given order, with a 1-based ``rank``.

    Spark also applies the limit before the shuffle, so skewed groups are reduced map-side.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("rank", rank).filter(F.col("rank") <= count)


def get_latest_records(
    rows: DataFrame, keys: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Return the latest record for each key by the ``version`` columns; nulls count as oldest."""
    return top_n_per_group(rows, keys, [F.desc(name) for name in version]).drop("rank")


def filter_newer_records(
    rows: DataFrame, stored: DataFrame, keys: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Return rows whose key is missing from ``stored`` or whose version is strictly newer."""
    versions_df = stored.select(*keys, F.struct(*version).alias("_stored"))
    is_newer = F.col("_stored").isNull() | (F.struct(*version) > F.col("_stored"))
    return (
        null_safe_join(rows, versions_df, keys, "left").filter(is_newer).drop("_stored")
    )
