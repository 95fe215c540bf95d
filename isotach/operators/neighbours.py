"""Compute the exact daily median of each location's neighbours without materializing pairs.

Joining locations to their neighbours would shuffle one row per pair and day, which is too expensive
for a dense network. Instead, each task processes one month for a subset of one tile's locations. It
receives the few boundary candidates, which are in range of only some of those locations. For the
neighbours common to all of them, it receives only the values near each day's median and the counts
of values below and above.
"""

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isotach.arrays import from_matrix, to_matrix
from isotach.functions.clock import month_start
from isotach.functions.geo import arc_to_chord_km
from isotach.joins import null_safe_join
from isotach.operators.observations import on_globe
from isotach.operators.tiles import cell_id_at_level, tile_links
from isotach.schema import LOCATION
from isotach.workspace import checkpoint, get_task_count

LOCATIONS_PER_TASK = 50_000
# Use brute force for up to this many (location, candidate) pairs.
MAX_BRUTE_FORCE_PAIRS = 8192
# Extra ranks retained around each day's median, in addition to one per boundary candidate.
RANK_MARGIN = 6
# The median is located using bins of width 0.1. Values beyond the limit go in the outermost bins.
BINS_PER_UNIT, BIN_LIMIT = 10, 1000.0
MAX_DAYS_PER_MONTH = 31
TASK_KEY = ["tile", "month", "lane"]


def neighbour_medians(
    daily: DataFrame, radius_km: float, locations_per_task: int = LOCATIONS_PER_TASK
) -> DataFrame:
    """Compute the daily median of the other locations within ``radius_km`` of each location.

    Expects one ``value`` per location, ``month`` and ``day``. Returns the locations with valid
    coordinates along with ``day``, ``value``, the number of ``neighbours`` that have a value that
    day, and their ``median``, which is null if there are none.
    """
    reach = arc_to_chord_km(radius_km)
    grouped_locations, grouped_counts = (
        df.repartition(get_task_count(daily.sparkSession), *TASK_KEY).groupBy(*TASK_KEY)
        for df in build_task_inputs(daily, reach, locations_per_task)
    )

    def compute_group_medians(locations: pa.Table, value_counts: pa.Table) -> pa.Table:
        return _compute_tile_medians(locations, value_counts, reach)

    medians = grouped_locations.cogroup(grouped_counts).applyInArrow(
        compute_group_medians,
        "lat string, lon string, month string,"
        " value array<double>, neighbours array<bigint>, median array<double>",
    )
    days = F.posexplode(F.arrays_zip("value", "neighbours", "median")).alias(
        "pos", "slot"
    )
    return (
        medians.select(*LOCATION, month_start("month").alias("first"), days)
        .select(*LOCATION, F.date_add("first", "pos").alias("day"), "slot.*")
        .dropna(subset="value")
        .withColumn("median", F.when(F.col("neighbours") > 0, F.col("median")))
    )


def build_task_inputs(
    daily: DataFrame, reach: float, limit: int
) -> tuple[DataFrame, DataFrame]:
    """Build the query and boundary location-months, and the value counts, for each ``TASK_KEY``."""
    by_day = F.map_from_entries(F.collect_list(F.struct(F.dayofmonth("day"), "value")))
    day_values = F.transform(
        F.sequence(F.lit(1), F.lit(MAX_DAYS_PER_MONTH)),
        lambda n: F.try_element_at("days", n),
    )
    months = daily.groupBy(*LOCATION, "month").agg(by_day.alias("days"))
    months = on_globe(months).select(
        *LOCATION, "month", "position", day_values.alias("value")
    )
    months = checkpoint(months)
    links, levels = tile_links(
        months.select(*LOCATION, "position").distinct(), reach, limit
    )
    links, link_count = (
        links.withColumn("lanes", F.ceil(F.col("size") / limit)),
        links.count(),
    )

    cells = F.explode(
        F.array(*[cell_id_at_level(level, reach) for level in range(levels)])
    )
    sources = months.withColumn("source", cells)
    tiles = links.select("tile", "lanes").distinct()
    queries = null_safe_join(
        months.withColumn("tile", cells), tiles, ["tile"], right_rows=link_count
    )
    boundary = null_safe_join(
        sources, links.filter("NOT whole"), ["source"], right_rows=link_count
    )
    hashed_lane = F.pmod(F.xxhash64(*LOCATION), "lanes")
    all_lanes = F.explode(F.sequence(F.lit(0), F.col("lanes") - 1))
    queries, boundary = (
        df.select(
            *months.columns, "tile", lane.alias("lane"), F.lit(is_query).alias("asks")
        )
        for df, lane, is_query in (
            (queries, hashed_lane, True),
            (boundary, all_lanes, False),
        )
    )
    value_counts = _median_candidate_counts(
        sources, links.filter("whole"), link_count
    ).withColumn("lane", all_lanes)
    # Spark can cogroup DataFrames with shared lineage only if their columns are re-aliased.
    return queries.union(boundary), checkpoint(value_counts.toDF(*value_counts.columns))


def _median_candidate_counts(
    sources: DataFrame, links: DataFrame, link_count: int
) -> DataFrame:
    """Count each ``value`` per tile and day across the source cells that are fully in range.

    Values too far from the middle to be any location's median are counted as -inf or +inf.
    """
    linked_sources = null_safe_join(
        sources, links.select("source"), ["source"], "left_semi", link_count
    )
    values = linked_sources.select(
        "source", "month", F.posexplode("value").alias("day", "value")
    ).dropna()
    clamped = F.least(F.greatest("value", F.lit(-BIN_LIMIT)), F.lit(BIN_LIMIT))
    values = values.withColumn("bin", F.floor(clamped * BINS_PER_UNIT))
    source_bin = ["source", "month", "day", "bin"]
    tile_day = ["tile", "lanes", "month", "day"]

    day_window = Window.partitionBy(*tile_day)
    count_below, count_above = (
        F.sum("count").over(day_window.orderBy(order))
        for order in (F.asc("bin"), F.desc("bin"))
    )
    trim_count = (F.sum("count").over(day_window) - F.col("unsure") - RANK_MARGIN) / 2
    tail_sentinel = F.when(count_below <= trim_count, -np.inf).when(
        count_above <= trim_count, np.inf
    )
    bins = null_safe_join(
        values.groupBy(source_bin).count(), links, ["source"], right_rows=link_count
    )
    bins = bins.withColumn("value", tail_sentinel)
    central_bins = bins.filter(F.isnull("value")).drop("value", "count")
    exact_counts = null_safe_join(
        central_bins, values.groupBy(*source_bin, "value").count(), source_bin
    )
    grouped = (
        bins.filter(F.isnotnull("value"))
        .unionByName(exact_counts)
        .groupBy(*tile_day, "value")
    )
    return grouped.agg(F.sum("count").alias("count"))


def _compute_tile_medians(
    locations: pa.Table, value_counts: pa.Table, reach: float
) -> pa.Table:
    is_query = locations["asks"].to_numpy()
    if not is_query.any():
        return pa.table({})
    positions = np.column_stack(locations["position"].flatten())
    values = to_matrix(locations["value"])
    common, dropped = _expand_value_counts(
        value_counts, np.count_nonzero(~is_query) + RANK_MARGIN
    )
    counts, medians = _compute_medians(
        positions[is_query],
        values[is_query],
        positions[~is_query],
        values[~is_query],
        common,
        reach,
    )
    result = locations.select([*LOCATION, "month", "value"]).filter(is_query)
    result = result.append_column("neighbours", from_matrix(counts + dropped))
    return result.append_column("median", from_matrix(medians))


def _expand_value_counts(
    value_counts: pa.Table, keep: int
) -> tuple[np.ndarray, np.ndarray]:
    """Expand value counts into the result :func:`_trim_extremes` would give for the raw values."""
    days, values, counts = (
        value_counts.sort_by("value")[n].to_numpy() for n in ("day", "value", "count")
    )
    common = np.full((min(keep + 1, counts.sum()), MAX_DAYS_PER_MONTH), np.nan)
    dropped = np.zeros(MAX_DAYS_PER_MONTH, np.int64)
    for day in np.unique(days):
        cumulative = np.cumsum(counts[days == day])
        trim_count = max(cumulative[-1] - keep, 0) // 2
        ranks = np.arange(trim_count, cumulative[-1] - trim_count)
        common[: len(ranks), day] = values[days == day][
            np.searchsorted(cumulative, ranks, "right")
        ]
        dropped[day] = 2 * trim_count
    return common, dropped


def _compute_medians(
    here: np.ndarray,
    own: np.ndarray,
    there: np.ndarray,
    values: np.ndarray,
    common: np.ndarray,
    reach: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute daily neighbour counts and medians for locations at ``here`` with values ``own``.

    Each location uses all rows of ``common``, plus the ``values`` whose position in ``there`` is
    within ``reach``. Candidates in range of every location move to ``common``, whose extremes are
    trimmed because only its central values can still be a median. The locations are bisected
    recursively until the problem is small enough for brute force.
    """
    if (
        len(here) == 1
        or len(here) * (len(there) + len(common)) <= MAX_BRUTE_FORCE_PAIRS
    ):
        in_range = np.linalg.norm(here[:, None] - there, axis=2) <= reach
        in_range = np.pad(in_range, ((0, 0), (0, len(common))), constant_values=True)
        neighbour_values = np.where(
            in_range[:, None], np.vstack([values, common]).T, np.nan
        )
        return _leave_one_out_median(np.sort(neighbour_values), own)

    centre = here.mean(axis=0)
    bounding_radius = np.linalg.norm(here - centre, axis=1).max() + 1e-9
    signed_distance = np.linalg.norm(there - centre, axis=1) - reach
    is_boundary = np.abs(signed_distance) <= bounding_radius
    common = np.vstack([common, values[signed_distance < -bounding_radius]])
    common, dropped = _trim_extremes(common, is_boundary.sum() + RANK_MARGIN)
    recurse = functools.partial(
        _compute_medians,
        there=there[is_boundary],
        values=values[is_boundary],
        common=common,
        reach=reach,
    )
    counts = np.empty(own.shape, np.int64)
    medians = np.empty(own.shape)
    for half in np.array_split(np.argsort(here[:, np.ptp(here, axis=0).argmax()]), 2):
        counts[half], medians[half] = recurse(here[half], own[half])
    return counts + dropped, medians


def _trim_extremes(values: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray]:
    """Trim each day's lowest and highest values symmetrically, leaving at least ``keep``."""
    valid_counts = np.count_nonzero(~np.isnan(values), axis=0)
    trim_counts = np.maximum(valid_counts - keep, 0) // 2
    ranks = trim_counts + np.arange(min(keep + 1, len(values)))[:, None]
    central_values = np.take_along_axis(
        np.sort(values, axis=0), ranks.clip(max=len(values) - 1), axis=0
    )
    return (
        np.where(ranks < valid_counts - trim_counts, central_values, np.nan),
        2 * trim_counts,
    )


def _leave_one_out_median(
    sorted_values: np.ndarray, own: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the count and median of the sorted values, excluding the location's own value."""
    counts = np.count_nonzero(~np.isnan(sorted_values), axis=2) - 1
    median_ranks = np.stack([(counts - 1) // 2, counts // 2], axis=2)
    at_rank, at_next_rank = (
        np.take_along_axis(
            sorted_values, ranks.clip(0, sorted_values.shape[2] - 1), axis=2
        )
        for ranks in (median_ranks, median_ranks + 1)
    )
    return counts, np.where(at_rank < own[:, :, None], at_rank, at_next_rank).mean(
        axis=2
    )
