"""Nearest-neighbour as-of join of requests to recent readings, without a cross join.

Time is bucketed into slots the length of a reading's validity period. A block is one spatial cell
over several slots. Most blocks are small, so their rows are shuffled once and compared locally.

Large blocks use a hierarchical grid search instead. Within a slot, a site has a valid reading
``until`` its last reading from the previous slot expires, and again ``since`` its first reading in
the current slot. The maximum ``until`` and minimum ``since`` give the same bounds for a whole cell.
The search descends only into cells that have a valid reading and may contain the nearest site, so
it examines only a few sites regardless of network density. The reading itself is then looked up
for the nearest site only.
"""

import datetime
import functools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isotach.functions.clock import EPOCH
from isotach.functions.geo import (
    AXES,
    arc_to_chord_km,
    great_circle_km,
    is_valid_coordinate,
    length,
    position,
    chord_distance_km,
    to_point,
)
from isotach.joins import null_safe_join, salted_lookup
from isotach.operators.grid import (
    CELL_COLUMNS,
    bounding_box,
    with_grid_cell,
    explode_nearby_cells,
)
from isotach.operators.proximity import TIE_TOLERANCE_KM
from isotach.schema import LOCATION
from isotach.workspace import checkpoint

# Cells with over CELL_SITES sites are split DIVISIONS ways per axis, unless all sites would tie.
CELL_SITES, DIVISIONS = 32, 4
# A block spans BLOCK_SLOTS slots and is large if its readings and requests exceed BLOCK_ROWS.
BLOCK_SLOTS, BLOCK_ROWS = 8, 4_096
READING = [*LOCATION, "observed_at", "value"]
MOMENT = ["position", "time"]
SLOT_CELL = ["slot", *CELL_COLUMNS]


def nearest_recent_readings(
    requests: DataFrame,
    readings: DataFrame,
    radius_km: float,
    max_age: datetime.timedelta,
    name: str = "value",
) -> DataFrame:
    """Join each row of ``requests`` to the nearest recent reading as of the request time.

    Both inputs have ``lat``, ``lon`` and a timezone-naive ``observed_at``; ``readings`` also has
    ``value``. Each is scanned several times. A reading matches if its great-circle distance is
    within ``radius_km`` and its age is between zero and ``max_age``, inclusive. Matches are ranked
    by shortest distance in whole metres, then latest time, lowest coordinate strings and highest
    value.

    Adds ``source_lat``, ``source_lon``, ``source_at``, ``distance_m`` and the value as ``name``.
    These are null for unmatched requests, including those without a timestamp or valid coordinates.
    Readings without a timestamp, valid coordinates or a value are ignored.
    """
    age = max_age // datetime.timedelta(microseconds=1)
    if age < 0 or not radius_km >= 0:
        raise ValueError("neither the radius nor the age may be negative")
    keyed_requests = _with_position_and_time(requests)
    valid_readings = _with_position_and_time(readings.select(READING)).dropna(
        subset=["_moment", "value"]
    )
    queries, valid_readings = _assign_blocks(
        keyed_requests.dropna(subset="_moment").select("_moment.*"),
        valid_readings.select(*READING, "_moment.*"),
        radius_km,
        age,
    )
    block_sizes = (
        queries.select("block")
        .union(valid_readings.select("block"))
        .groupBy("block")
        .count()
    )
    large_blocks = checkpoint(
        block_sizes.filter(F.col("count") > BLOCK_ROWS).select("block")
    )
    if large_block_count := large_blocks.count():
        sparse, dense = (
            [
                null_safe_join(df, large_blocks, ["block"], how, large_block_count)
                for df in (queries, valid_readings)
            ]
            for how in ("left_anti", "left_semi")
        )
        candidates = _match_small_blocks(*sparse, radius_km, age).unionByName(
            _match_large_blocks(*dense, radius_km, age)
        )
    else:
        candidates = _match_small_blocks(queries, valid_readings, radius_km, age)

    best_candidate = F.min(F.struct("distance_m", "reading")).alias("_best")
    matches = candidates.groupBy(F.struct(*MOMENT).alias("_moment")).agg(best_candidate)
    output_cols = {
        "source_lat": F.col("_best.reading.lat"),
        "source_lon": F.col("_best.reading.lon"),
        "source_at": F.col("_best.reading.observed_at"),
        "distance_m": F.col("_best.distance_m"),
        name: F.col("_best.reading.value"),
    }
    return (
        null_safe_join(keyed_requests, matches, ["_moment"], "left")
        .withColumns(output_cols)
        .drop(*matches.columns)
    )


def _with_position_and_time(rows: DataFrame) -> DataFrame:
    """Add a ``_moment`` struct of ``position`` and ``time`` (microseconds), null if either is missing."""
    point = _point(*map(F.col, LOCATION))
    x, y = F.col("_point.x"), F.col("_point.y")
    position_time = F.struct(position(x, y).alias("position"), _time())
    # Wrap the struct in a generator so it is evaluated once, regardless of predicate pushdown.
    exploded = F.explode_outer(
        F.when(
            is_valid_coordinate(x, y) & F.isnotnull("observed_at"),
            F.array(position_time),
        )
    )
    return (
        rows.withColumn("_point", point).withColumn("_moment", exploded).drop("_point")
    )


def _point(lat: Column, lon: Column) -> Column:
    return to_point(lat.cast("string"), lon.cast("string"))


def _time() -> Column:
    seconds = (F.col("observed_at").cast("timestamp_ntz") - F.expr(EPOCH)).cast(
        "decimal(19, 6)"
    )
    return (seconds * 1_000_000).cast("long").alias("time")


def _time_bucket(time: Column, bucket_width: int) -> Column:
    return F.call_function(
        "div", time - F.pmod(time, bucket_width), F.lit(bucket_width)
    )


def _explode_validity_buckets(age: int) -> Column:
    """Emit one row per time bucket of ``BLOCK_SLOTS`` slots in which a reading is valid."""
    bucket_width = BLOCK_SLOTS * (age + 1)
    time = F.col("time")
    return F.explode(
        F.sequence(
            _time_bucket(time, bucket_width), _time_bucket(time + age, bucket_width)
        )
    )


def _round_to_metres(km: Column) -> Column:
    return F.floor(km * 1000 + 0.5).alias("distance_m")


def _assign_blocks(
    queries: DataFrame, readings: DataFrame, radius_km: float, age: int
) -> list[DataFrame]:
    """Replicate both inputs so that each query shares a ``block`` with every matching reading.

    Block IDs are hashes. A collision merges two blocks but does not affect the result.
    """
    search_radius = arc_to_chord_km(radius_km) + TIE_TOLERANCE_KM
    cell_size = DIVISIONS * search_radius
    period = _time_bucket(F.col("time"), BLOCK_SLOTS * (age + 1))
    queries = explode_nearby_cells(queries, cell_size, search_radius).withColumn(
        "period", period
    )
    readings = with_grid_cell(readings, cell_size).withColumn(
        "period", _explode_validity_buckets(age)
    )
    block_id = F.hash("period", *CELL_COLUMNS)
    return [
        df.withColumn("block", block_id).drop("period", *CELL_COLUMNS)
        for df in (queries, readings)
    ]


def _match_small_blocks(
    queries: DataFrame, readings: DataFrame, radius_km: float, age: int
) -> DataFrame:
    """Find the best ``reading`` per query and small block, with its age as the first field."""
    search_radius = arc_to_chord_km(radius_km) + TIE_TOLERANCE_KM

    def find_best_match(query: Column) -> Column:
        query_position = query["position"]
        query_time = query["time"]

        def is_candidate(reading: Column) -> Column:
            is_recent = (reading["time"] <= query_time) & (
                reading["time"] >= query_time - age
            )
            return is_recent & (
                chord_distance_km(query_position, reading["position"]) <= search_radius
            )

        def build_candidate(reading: Column, index: Column) -> Column:
            distance_km = great_circle_km(query_position, reading["position"])
            lat, lon, *other_fields = (reading[name].alias(name) for name in READING)
            # Readings are sorted descending, so the lower index breaks ties by higher value.
            sort_keys = [
                _round_to_metres(distance_km),
                (query_time - reading["time"]).alias("time"),
                lat,
                lon,
                index,
            ]
            return F.when(
                distance_km <= radius_km,
                F.struct(*sort_keys, *other_fields, query.alias("moment")),
            )

        return F.array_min(
            F.transform(F.filter("known", is_candidate), build_candidate)
        )

    slots = _group_by_slot(queries, readings, age).withColumn(
        "known", _with_positions(F.col("known"))
    )
    candidates = slots.select(
        F.inline(F.array_compact(F.transform("moments", find_best_match)))
    )
    return candidates.select(
        "moment.*", "distance_m", F.struct("time", *READING).alias("reading")
    )


def _group_by_slot(queries: DataFrame, readings: DataFrame, age: int) -> DataFrame:
    """Collect queries (``moments``) and candidate readings (``known``) per block and slot.

    Candidates come from the current and previous slot. To collect them, a task sorts all its rows
    and then all its arrays. Readings are therefore collected per block without their positions,
    and only then replicated by slot, one block at a time.
    """

    def get_slot(row: Column) -> Column:
        return _time_bucket(row["time"], age + 1)

    query_rows = queries.select("block", F.struct(*MOMENT).alias("moment"))
    combined = (
        readings.select("block", *READING)
        .unionByName(query_rows, True)
        .repartition("block")
    )
    block_readings = F.collect_list(
        F.when(F.isnull("moment"), F.struct(_time(), *READING))
    )
    blocks = combined.groupBy("block").agg(
        F.sort_array(block_readings, asc=False).alias("known"),
        F.collect_list("moment").alias("moments"),
    )
    slot = F.col("slot")
    slots = F.array_distinct(F.transform("moments", get_slot))
    return (
        blocks.filter(F.size("known") > 0)
        .withColumn("slot", F.explode(slots))
        .select(
            F.filter("moments", lambda row: get_slot(row) == slot).alias("moments"),
            F.filter("known", lambda row: (slot - get_slot(row)).isin(0, 1)).alias(
                "known"
            ),
        )
    )


def _with_positions(readings: Column) -> Column:
    """Add a ``position`` field to each element of an array of readings."""
    points = F.transform(
        readings, lambda row: row.withField("at", _point(row["lat"], row["lon"]))
    )
    return F.transform(
        points,
        lambda row: row.withField("position", position(row["at"]["x"], row["at"]["y"])),
    )


def _match_large_blocks(
    queries: DataFrame, readings: DataFrame, radius_km: float, age: int
) -> DataFrame:
    """Find each nearest site's latest reading, as :func:`_match_small_blocks` for any block size."""
    queries = queries.select(MOMENT).distinct()
    sites = _site_validity_by_slot(readings, age)
    nearest = checkpoint(_nearest_sites(queries, sites, radius_km, age))
    latest = _latest_readings(nearest.select("site", "time").distinct(), readings, age)
    return salted_lookup(nearest, latest, ["site", "time"], ["position"], "inner").drop(
        "site"
    )


def _site_validity_by_slot(readings: DataFrame, age: int) -> DataFrame:
    """Compute the validity bounds for each position and ``slot`` with a valid reading."""
    time = F.col("time")
    slots = readings.withColumn("later", F.explode(F.lit([0, 1])))
    return slots.groupBy(
        "position", (_time_bucket(time, age + 1) + F.col("later")).alias("slot")
    ).agg(
        F.min(F.when(F.col("later") == 0, time)).alias("since"),
        F.max(F.when(F.col("later") == 1, time + age)).alias("until"),
    )


def _is_usable() -> Column:
    return (F.col("since") <= F.col("time")) | (F.col("until") >= F.col("time"))


def _nearest_sites(
    queries: DataFrame, sites: DataFrame, radius_km: float, age: int
) -> DataFrame:
    """Find each query's nearest ``site`` with a valid reading, keeping ties on ``distance_m``."""
    search_radius = arc_to_chord_km(radius_km) + TIE_TOLERANCE_KM
    cell_size = DIVISIONS * search_radius
    initial_state = {
        "slot": _time_bucket(F.col("time"), age + 1),
        "reach": F.lit(search_radius),
    }
    frontier = explode_nearby_cells(
        checkpoint(queries).withColumns(initial_state), cell_size, search_radius
    )
    sites = with_grid_cell(checkpoint(sites), cell_size)
    cells = _summarise_cells(sites, cell_size)
    candidate_dfs = []
    while True:
        frontier = salted_lookup(frontier, cells, SLOT_CELL, MOMENT, "inner")
        frontier = checkpoint(_prune_candidate_cells(frontier))
        leaves = frontier.filter("NOT crowded")
        frontier = frontier.filter("crowded").drop("crowded")
        site_lookup = sites.withColumnRenamed("position", "site")
        candidate_dfs.append(
            salted_lookup(leaves, site_lookup, SLOT_CELL, MOMENT, "inner")
        )
        if frontier.isEmpty():
            break
        cell_size /= DIVISIONS
        remaining_sites = null_safe_join(
            sites, frontier.select(SLOT_CELL).distinct(), SLOT_CELL, "left_semi"
        )
        sites = with_grid_cell(checkpoint(remaining_sites), cell_size)
        parent_indices = {
            name: _time_bucket(F.col(name), DIVISIONS) for name in CELL_COLUMNS
        }
        cells = _summarise_cells(sites, cell_size).withColumns(parent_indices)

    distance = great_circle_km("position", "site")
    valid_candidates = functools.reduce(
        lambda a, b: a.unionByName(b), candidate_dfs
    ).filter(_is_usable())
    in_range = valid_candidates.filter(distance <= radius_km)
    in_range = in_range.select(*MOMENT, "site", _round_to_metres(distance))
    rank = F.rank().over(Window.partitionBy(*MOMENT).orderBy("distance_m"))
    return in_range.withColumn("rank", rank).filter("rank = 1").drop("rank")


def _summarise_cells(sites: DataFrame, size: float) -> DataFrame:
    """Compute the bounding box and validity bounds of the sites in each slot and ``cell``."""
    needs_split = (F.count("*") > CELL_SITES) & F.lit(size > TIE_TOLERANCE_KM)
    return sites.groupBy(SLOT_CELL).agg(
        F.struct(*CELL_COLUMNS).alias("cell"),
        needs_split.alias("crowded"),
        F.min("since").alias("since"),
        F.max("until").alias("until"),
        *bounding_box(),
    )


def _prune_candidate_cells(frontier: DataFrame) -> DataFrame:
    """Descend into each candidate ``cell`` unless its minimum distance exceeds another's maximum."""
    query_position = F.col("position")
    low = F.col("low")
    high = F.col("high")
    min_distance = length(
        [
            F.greatest(
                low[i] - query_position[i], query_position[i] - high[i], F.lit(0.0)
            )
            for i in AXES
        ]
    )
    max_distance = length(
        [
            F.greatest(query_position[i] - low[i], high[i] - query_position[i])
            for i in AXES
        ]
    )
    search_radius = F.least(
        "reach",
        F.min(max_distance).over(Window.partitionBy(*MOMENT)) + TIE_TOLERANCE_KM,
    )
    is_in_range = min_distance <= F.col("reach")
    pruned = (
        frontier.filter(_is_usable() & is_in_range)
        .withColumn("reach", search_radius)
        .filter(is_in_range)
    )
    return pruned.select(*MOMENT, "reach", "slot", "cell.*", "crowded")


def _latest_readings(
    lookup_keys: DataFrame, readings: DataFrame, age: int
) -> DataFrame:
    """Add the latest ``reading`` per ``site`` as of ``time``, with its age as the first field.

    The window is partitioned by site and time bucket, so a high-volume site does not skew one task.
    """
    bucket_width = BLOCK_SLOTS * (age + 1)
    time = F.col("time")
    periods = _explode_validity_buckets(age).alias("period")
    reading = F.struct("time", *READING).alias("reading")
    candidates = readings.select(
        F.col("position").alias("site"), time, reading, periods
    )
    combined = candidates.unionByName(
        lookup_keys.withColumn("period", _time_bucket(time, bucket_width)), True
    )
    # For equal timestamps, the preferred reading sorts last among readings, followed by requests.
    sort_keys = [
        time,
        *[F.desc_nulls_last(f"reading.{name}") for name in LOCATION],
        "reading.value",
    ]
    window = Window.partitionBy("site", "period").orderBy(*sort_keys)
    last_reading = F.last("reading", True).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    matches = combined.withColumn("last", last_reading).filter(F.isnull("reading"))
    reading_with_age = F.col("last").withField("time", time - F.col("last.time"))
    return matches.select("site", "time", reading_with_age.alias("reading"))
