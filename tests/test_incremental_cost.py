"""Test that an incremental batch scans only the affected data, regardless of history size."""

import itertools

import pyarrow.dataset as arrow_dataset
import pytest

from isotach.plans import upkeep
from isotach.sources.store import Store
from isotach.sources.tables import SCHEMAS
from isotach.streaming import deliveries
from isotach.streaming import observations as live
from isotach.streaming.runner import read_table_stream
from tests.support import at, observations, report, make_station_csv, make_zip

# One recent report and one that arrives a year late.
BATCH = {
    2024: [report(date="2024-06-16T12:00:00")],
    2023: [report(date="2023-06-16T12:00:00")],
}


def history(years: int) -> dict[int, list[dict]]:
    return {
        year: [report(date=f"{year}-06-{day}T12:00:00") for day in (14, 15, 16)]
        for year in range(2025 - years, 2025)
    }


def create_source_df(spark, table: str, load: int, by_year: dict[int, list[dict]]):
    loaded_at = at("2025-01-01", days=load)
    by_year = {
        year: [{**row, "HourlyWindSpeed": "5"} for row in by_year[year]]
        for year in by_year
    }
    if table == "observations":
        return observations(spark, itertools.chain(*by_year.values()))
    files = [
        (10 * y + load, "A.csv", y, loaded_at, make_station_csv(*rows))
        for y, rows in by_year.items()
    ]
    archives = [
        (f"{file_id}.zip", loaded_at, make_zip([(name, content)]))
        for file_id, name, *_, content in files
    ]
    return spark.createDataFrame(
        files if table == "station_files" else archives, SCHEMAS[table]
    )


def make_streaming_job(start_query, table: str):
    def run_batch(spark, folder: str, load: int, by_year: dict) -> None:
        create_source_df(spark, table, load, by_year).coalesce(1).write.parquet(
            f"{folder}/in", "append"
        )
        start_query(
            read_table_stream(spark, f"{folder}/in", SCHEMAS[table]), f"{folder}/out"
        ).awaitTermination()

    return run_batch


def merged(spark, folder: str, load: int, by_year: dict) -> None:
    if load:
        upkeep.merge_downloads(
            create_source_df(spark, "station_files", load, by_year), folder
        )
    else:
        upkeep.create_report_table(
            create_source_df(spark, "observations", load, by_year), folder
        )


JOBS = {
    "reports": make_streaming_job(live.keep_distinct_reports, "observations"),
    "windows": make_streaming_job(live.keep_wind_windows, "observations"),
    "sessions": make_streaming_job(live.keep_sessions, "observations"),
    "heatmap": make_streaming_job(deliveries.keep_heatmap, "zip_archives"),
    "downloads": make_streaming_job(deliveries.keep_current_downloads, "station_files"),
    "merge": merged,
}


@pytest.mark.parametrize("job", JOBS)
def test_scanned_row_count_is_constant_when_history_grows_tenfold(
    spark, tmp_path, monkeypatch, job
):
    scanned_paths, original_scan = set(), Store._scan

    def spy_scan(store: Store, folders: list[str], *args):
        scanned_paths.update(f"{store.root}/{folder}" for folder in folders)
        return original_scan(store, folders, *args)

    monkeypatch.setattr(Store, "_scan", spy_scan)

    def count_scanned_rows(years: int) -> int:
        JOBS[job](spark, str(tmp_path / str(years)), 0, history(years))
        scanned_paths.clear()
        JOBS[job](spark, str(tmp_path / str(years)), 1, BATCH)
        return sum(arrow_dataset.dataset(path).count_rows() for path in scanned_paths)

    assert 0 < count_scanned_rows(2) == count_scanned_rows(20)


@pytest.mark.parametrize("years, gathered", [(3, False), (70, True)])
def test_initial_load_shuffles_only_with_many_partitions(
    spark, output, monkeypatch, years, gathered
):
    write_calls = []
    original_write = Store._write
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"

    def spy_write(store: Store, name: str, df, *args):
        plan = df._jdf.queryExecution().sparkPlan().toString()
        write_calls.append(
            ("hashpartitioning(part#" in plan, int(spark.conf.get(conf_key)) <= years)
        )
        return original_write(store, name, df, *args)

    monkeypatch.setattr(Store, "_write", spy_write)
    merged(spark, output, 0, history(years))
    assert write_calls == [(gathered, gathered)] and spark.conf.get(conf_key) == "0"
    store = Store(spark, output)
    assert (
        len(store.folders("reports")) == years
        and store.read("reports").count() == 3 * years
    )
    assert (
        store.read("reports", lambda partition: partition.endswith("_2023")).count()
        == 3
    )
