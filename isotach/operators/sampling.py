"""Deterministic, seeded sampling. Randomness comes from hashing the data, so results do not depend
on row order, partitioning or task retries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isotach.joins import salted_lookup, top_n_per_group
from isotach.operators.numbering import hash_blocks, number_rows
from isotach.schema import LOCATION
from isotach.workspace import checkpoint, get_shuffle_partitions

DRAWS_PER_BATCH = 100_000


def sample_files(
    manifest: DataFrame,
    draws: int = 10,
    seed: int = 0,
    by: Sequence[str] = ("data_year",),
) -> DataFrame:
    """Sample each group's distinct ``file_url`` uniformly with replacement, ``draws`` times.

    Prefix sums index the URLs in hash order, and each draw picks one index. The cost is therefore
    proportional to files plus draws, and no task holds all of a group's files or draws.
    """
    _validate_draws(draws)
    urls = manifest.select(*by, "file_url").distinct()
    bucketed = checkpoint(
        hash_blocks(urls.withColumn("hash", F.xxhash64("file_url")), "hash")
    )
    numbered = number_rows(bucketed, by, ["hash", "file_url"]).drop("hash")

    groups = (
        bucketed.groupBy(*by)
        .agg(F.count("*").alias("population"))
        .filter("population > 0")
    )
    batch_start = F.col("first")
    last_draw = F.lit(draws - 1)
    batches = groups.withColumn(
        "first", F.explode(F.sequence(F.lit(0), last_draw, F.lit(DRAWS_PER_BATCH)))
    )
    if draws > DRAWS_PER_BATCH:
        batches = batches.repartition(
            get_shuffle_partitions(manifest.sparkSession), *by, "first"
        )
    draw_ids = F.sequence(
        batch_start,
        batch_start + F.least(last_draw - batch_start, F.lit(DRAWS_PER_BATCH - 1)),
    )
    index = F.pmod(F.xxhash64(F.lit(seed), *by, "draw"), F.col("population"))
    sample_indices = batches.withColumn("draw", F.explode(draw_ids)).withColumn(
        "number", index
    )
    sampled = salted_lookup(
        sample_indices, numbered, [*by, "number"], ["draw"], "inner"
    )
    return sampled.select(*by, "draw", "population", "file_url")


def sample_from_pages(pages: DataFrame, draws: int = 10, seed: int = 0) -> DataFrame:
    """Sample each page's ``names`` uniformly with replacement, exactly ``draws`` times."""
    _validate_draws(draws)
    draw_id = F.explode(F.sequence(F.lit(0), F.lit(draws - 1)))
    index = F.pmod(F.xxhash64(F.lit(seed), "page_id", "draw"), F.size("names")).cast(
        "int"
    )
    sampled = pages.withColumn("draw", draw_id).withColumn(
        "name", F.get("names", index)
    )
    return sampled.select(
        "page_id", "draw", "name", F.concat("url", "name").alias("file_url")
    )


def sample_readings(
    value_counts: DataFrame, size: int = 200, seed: int = 0
) -> DataFrame:
    """Sample ``size`` readings per location uniformly without replacement, or all if it has fewer.

    ``value_counts`` holds the number of ``readings`` per location and distinct ``value``. Each
    reading gets an exponentially distributed sort key, and the smallest keys are selected. Among n
    equal readings, the gaps between successive keys are exponential with rates n, n - 1 and so on,
    so at most ``size`` keys are generated per value.
    """
    copy_index = F.col("copy")
    copy_count = F.col("readings")
    random_bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), *LOCATION, "value", copy_index), 12
    )
    gap = -F.log((random_bits + 0.5) / 2.0**52) / (copy_count - copy_index)
    running_window = Window.partitionBy(*LOCATION, "value").orderBy(copy_index)
    copy_indices = F.explode(F.sequence(F.lit(0), F.least(copy_count, F.lit(size)) - 1))
    candidates = value_counts.withColumn("copy", copy_indices).withColumn(
        "wait", F.sum(gap).over(running_window)
    )
    sampled = top_n_per_group(candidates, LOCATION, ["wait", "value"], size)
    return sampled.select(*LOCATION, (F.col("rank") - 1).alias("draw"), "value")


def _validate_draws(draws: int) -> None:
    if draws < 1:
        raise ValueError(f"the number of draws must be at least 1, not {draws}")
