"""Command-line interface for running jobs from a shell or a scheduler."""

import argparse
import datetime
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotach.functions.measures import DEFAULT_PATTERNS, resolve_measures
from isotach.functions.names import NOAA_BASE_URL
from isotach.operators import wind
from isotach.plans import (
    acquisition,
    analysis,
    cleaning,
    file_store,
    loading,
    version_analysis,
)
from isotach.plans.backfill import backfill_year
from isotach.plans.recovery import load_latest_copies, salvage_archives, update_index
from isotach.queries import catalog
from isotach.session import build_session
from isotach.sources import regions
from isotach.sources.downloads import HostBudget, HttpSource, RecordedSource, Source
from isotach.sources.series import FORMATS, read_series, build_series_schema
from isotach.sources.store import Store, publish
from isotach.sources.tables import SCHEMAS, load_table
from isotach.streaming import deliveries, observations, versions
from isotach.streaming.runner import read_table_stream
from isotach.workspace import checkpoint

# Streaming jobs available to the watch command, each with the name of its input table.
STREAMING_JOBS = {
    "monthly-means": (observations.keep_monthly_means, "observations"),
    "latest-wind": (observations.keep_latest_wind, "observations"),
    "distinct-reports": (observations.keep_distinct_reports, "observations"),
    "wind-windows": (observations.keep_wind_windows, "observations"),
    "sessions": (observations.keep_sessions, "observations"),
    "heatmap": (deliveries.keep_heatmap, "zip_archives"),
    "downloads": (deliveries.keep_current_downloads, "station_files"),
}
OPTIONS = {
    "input": {"required": True, "help": "the folder or table to read"},
    "output": {"required": True, "help": "the folder that receives the results"},
    "fields": {
        "nargs": "+",
        "default": DEFAULT_PATTERNS,
        "help": "parts of measures' names",
    },
    "years": {
        "nargs": "+",
        "type": int,
        "required": True,
        "help": "the data years to fetch",
    },
    "base-url": {
        "default": NOAA_BASE_URL,
        "help": "the site's folder of yearly folders",
    },
    "recorded": {
        "help": "use the listings and answers in this folder of tables, not the network"
    },
    "concurrency": {
        "type": int,
        "default": HttpSource.concurrency,
        "help": "requests at a time",
    },
    "per-host": {
        "type": int,
        "default": HostBudget.connections,
        "help": "of those, to one host",
    },
    "rate": {
        "type": float,
        "default": HostBudget.per_second,
        "help": "per second, to one host",
    },
    "patience": {
        "type": int,
        "help": "failures in a row after which a host is asked more rarely",
    },
    "refresh": {
        "action": "store_true",
        "help": "also renew the files whose year was still open",
    },
    "trust-stamps": {
        "action": "store_true",
        "help": "skip files that kept their size and time",
    },
    "follow-names": {
        "action": "store_true",
        "help": "also log every change under each name",
    },
    "stations": {"nargs": "+", "help": "only the files of these stations"},
    "box": {
        "nargs": 4,
        "type": float,
        "required": True,
        "help": "south, north, west and east",
    },
    "places": {
        "required": True,
        "help": "a Parquet table with lat, lon and observed_at",
    },
    "radius": {"type": float, "default": 100.0, "help": "how far to look, in km"},
    "hours": {"type": float, "default": 3.0, "help": "how far back to look"},
    "timeout": {
        "type": float,
        "default": HttpSource.timeout,
        "help": "seconds per request",
    },
    "draws": {"type": int, "default": 10, "help": "files drawn from each listing"},
    "seed": {"type": int, "default": 0, "help": "fixes the draws"},
    "format": {
        "choices": FORMATS,
        "default": "json",
        "help": "how the series are stored",
    },
    "strict": {
        "action": "store_true",
        "help": "fail on input that would be quarantined",
    },
    "draw": {"action": "store_true", "help": "also write each heatmap as a PNG file"},
    "keep": {
        "required": True,
        "choices": STREAMING_JOBS,
        "help": "what to keep current",
    },
    "every": {
        "help": "keep running, with a batch at this interval, such as '5 minutes'"
    },
    "name": {"required": True, "help": "one of the names that 'list' shows"},
    "tables": {"required": True, "help": "the folder of input tables"},
}
SOURCE_OPTIONS = "years base-url recorded concurrency per-host rate patience timeout"
EMPTY_FILE_CHECK_SECONDS = 300


def acquire(spark: SparkSession, args: argparse.Namespace) -> None:
    """Sample files from each year's listing, then download and zip them."""
    pages, source = _fetch_listings(spark, args)
    acquisition.acquire_station_archives(
        pages, source, args.output, None, args.draws, args.seed
    )


def mirror(spark: SparkSession, args: argparse.Namespace) -> None:
    """Download every listed file, resuming where an earlier run stopped."""
    acquisition.mirror_listed_files(*_fetch_listings(spark, args), args.output)


def sync(spark: SparkSession, args: argparse.Namespace) -> None:
    """Download listed station files missing from the output directory, keeping the valid ones."""
    pages, source = _fetch_listings(spark, args)
    if args.refresh:
        file_store.refresh_growing_files(pages, source, args.output)
    file_store.sync_station_files(pages, source, args.output)


def backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Download, archive and analyse whole years."""
    pages, source = _fetch_listings(spark, args)
    for year in args.years:
        heatmap_df = backfill_year(pages, source, args.output, year, args.fields)
        if args.draw:
            analysis.draw_maps(heatmap_df, f"{args.output}/{year}")
        _print_table_summary(Store(spark, f"{args.output}/{year}"))


def extract(spark: SparkSession, args: argparse.Namespace) -> None:
    """Extract a directory of archives."""
    loading.extract_archives(spark, args.input, args.output)


def restore(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the latest valid copy of each station file from each subdirectory's archives."""
    index = update_index(spark, args.input, args.output)
    if args.stations:
        index = index.filter(
            index.member.isin([f"{station}.csv" for station in args.stations])
        )
    index = index.withColumn(
        "folder", F.regexp_replace("archive_name", r"/?[^/]*\z", "")
    )
    load_latest_copies(index, args.input, args.output, by=["folder", "member"])


def salvage(spark: SparkSession, args: argparse.Namespace) -> None:
    """Recover intact station files from truncated or corrupt archives under a directory."""
    salvage_archives(
        update_index(spark, args.input, args.output), args.input, args.output
    )


def ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append the records of newly landed archives to a table."""
    streaming_query = deliveries.ingest_arrivals(
        spark, args.input, args.output, args.every
    )
    while not streaming_query.awaitTermination(EMPTY_FILE_CHECK_SECONDS):
        deliveries.quarantine_empty_archives(spark, args.input, args.output)


def ingest_versions(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append the records of each new version of archives that are overwritten in place."""
    options = {"trust_stamps": args.trust_stamps, "follow_names": args.follow_names}
    streaming_query = versions.ingest_versions(
        spark, args.input, args.output, args.every, **options
    )
    streaming_query.awaitTermination()


def load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the CSV files under a directory into a table, using its manifest if present."""
    loading.load_station_tree(spark, args.input, args.output)


def watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally update a result as Parquet files arrive in a directory."""
    store = Store(spark, args.output)
    # A different job would resume from this job's checkpoint and skip already processed input.
    if store.notes.setdefault("keeps", args.keep) != args.keep:
        raise ValueError(f"{args.output} already keeps {store.notes['keeps']}")
    store.commit()
    start_job, table = STREAMING_JOBS[args.keep]
    start_job(
        read_table_stream(spark, args.input, SCHEMAS[table]), args.output, args.every
    ).awaitTermination()


def analyse(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build readings, monthly series and heatmaps from a Parquet table of observations."""
    observations_df = spark.read.parquet(args.input)
    heatmap_df = analysis.analyse_observations(
        observations_df, args.output, args.fields
    )
    if args.draw:
        analysis.draw_maps(heatmap_df, args.output)


def analyse_archives(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build readings, monthly series and heatmaps for each archive in a directory."""
    analysis.analyse_archives(spark, args.input, args.output, args.fields)
    if args.draw:
        heatmap_df = Store(spark, args.output).read("heatmap")
        analysis.draw_maps(heatmap_df, args.output, by=["archive_name"])


def analyse_versions(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add monthly series and a heatmap for each version that ingest-versions has newly taken in."""
    version_analysis.analyse_versions(spark, args.input, args.output, args.fields)


def map_archives(spark: SparkSession, args: argparse.Namespace) -> None:
    """Render a map for each archive in a directory."""
    analysis.map_archives(spark, args.input, args.output, args.fields)


def readings(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the raw readings from a directory of CSV files, grouped by location."""
    analysis.collect_location_readings(spark, args.input, args.output, args.fields)


def series(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compute and write monthly series from a directory of CSV files."""
    analysis.store_monthly_series(
        spark, args.input, args.output, args.fields, args.format, args.strict
    )


def merge_series(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a plain directory of series shards from multiple runs into one history per location."""
    schema = (
        f"{analysis.RUN_COLUMNS}, {build_series_schema(resolve_measures(args.fields))}"
    )
    analysis.merge_series_shards(spark, args.input, args.output, schema, args.format)


def heatmap(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build heatmaps from the series in another job's output, or in a plain directory of shards."""
    heatmap_df = analysis.heatmap_from_series(
        spark, args.input, args.output, args.fields, args.format
    )
    if args.draw:
        analysis.draw_maps(heatmap_df, args.output)


def index_series(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write series clustered by location so that 'region' can skip most files."""
    schema = build_series_schema(resolve_measures(args.fields))
    regions.write_series_by_location(
        read_series(spark, args.input, schema, args.format), args.output
    )


def region(spark: SparkSession, args: argparse.Namespace) -> None:
    """Extract the stored series inside a latitude/longitude bounding box."""
    series_df = regions.read_regions(spark, args.input, {"box": args.box})
    publish(series_df.drop("region"), args.output, "series")


def wind_at(spark: SparkSession, args: argparse.Namespace) -> None:
    """Look up the wind at given locations and times in a Parquet table of observations."""
    wind_df = checkpoint(wind.reported_winds(spark.read.parquet(args.input)))
    places_df = spark.read.parquet(args.places)
    max_age = datetime.timedelta(hours=args.hours)
    publish(
        wind.wind_at_places(places_df, wind_df, args.radius, max_age),
        args.output,
        "places",
    )


def clean_temperatures(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish quality-controlled temperatures from a Parquet table of observations."""
    cleaning.publish_clean_temperatures(spark.read.parquet(args.input), args.output)


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query on the input tables and write its output to the 'result' table."""
    query_fn = catalog()[args.name]
    accepts_output = "output" in inspect.signature(query_fn).parameters
    result_df = (
        query_fn(spark, args.tables, output=args.output)
        if accepts_output
        else query_fn(spark, args.tables)
    )
    publish(result_df, args.output, "result")


COMMANDS = {
    acquire: f"{SOURCE_OPTIONS} output draws seed",
    mirror: f"{SOURCE_OPTIONS} output",
    sync: f"{SOURCE_OPTIONS} output refresh",
    backfill: f"{SOURCE_OPTIONS} output fields draw",
    extract: "input output",
    restore: "input output stations",
    salvage: "input output",
    ingest: "input output every",
    ingest_versions: "input output every trust-stamps follow-names",
    load: "input output",
    watch: "keep input output every",
    analyse: "input output fields draw",
    analyse_archives: "input output fields draw",
    analyse_versions: "input output fields",
    map_archives: "input output fields",
    readings: "input output fields",
    series: "input output fields format strict",
    merge_series: "input output fields format",
    heatmap: "input output fields format draw",
    index_series: "input output fields format",
    region: "input output box",
    wind_at: "input places output radius hours",
    clean_temperatures: "input output",
    query: "name tables output",
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, then print the tables in its output directory with their row counts."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        _validate_args(args)
    except ValueError as exc:
        parser.error(str(exc))
    if args.command == "list":
        for name, query_fn in catalog().items():
            print(f"{name:30}{inspect.getdoc(query_fn).splitlines()[0]}")
    elif args.command == "describe":
        print(inspect.getdoc(catalog()[args.name]))
    else:
        spark = spark or build_session()
        args.run(spark, args)
        _print_table_summary(Store(spark, args.output))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="isotach", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    subparsers.add_parser("list", help="Show the named queries.")
    describe_parser = subparsers.add_parser(
        "describe", help="Show what a named query returns."
    )
    describe_parser.add_argument("--name", **OPTIONS["name"])
    for handler, options in COMMANDS.items():
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options.split():
            subparser.add_argument(f"--{option}", **OPTIONS[option])
    return parser


def _validate_args(args: argparse.Namespace) -> None:
    """Validate the arguments before starting Spark."""
    if "fields" in args:
        resolve_measures(args.fields)
    if "name" in args and args.name not in catalog():
        raise ValueError(f"no query is named {args.name!r}")


def _fetch_listings(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[DataFrame, Source]:
    if args.recorded:
        pages = load_table(spark, args.recorded, "listing_pages")
        responses = load_table(spark, args.recorded, "http_responses")
        return pages.filter(pages.data_year.isin(args.years)), RecordedSource(responses)
    rate_limit = HostBudget(args.per_host, args.rate)
    source = HttpSource(
        args.concurrency, args.timeout, budget=rate_limit, patience=args.patience
    )
    return acquisition.fetch_listings(spark, args.years, source, args.base_url), source


def _print_table_summary(store: Store) -> None:
    for name in store.tables():
        print(
            f"{name:20}{store.read(name).count():>12,} rows  {store.folders(name)[-1]}"
        )
