"""Tests for incremental jobs across micro-batches, failures and restarts."""

import os
import random
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from isotach.plans import upkeep
from isotach.queries import streams
from isotach.schema import FIELDS, WIND_SPEED
from isotach.sources.store import Store
from isotach.sources.tables import SCHEMAS
from isotach.streaming import deliveries
from isotach.streaming import observations as live
from isotach.streaming.runner import (
    CheckpointResetError,
    commit_batches,
    replay_table,
    read_table_stream,
)
from tests import brute_force as slow
from tests.support import (
    assert_same_rows,
    at,
    make_observation_table,
    observations,
    report,
    run_sql,
    make_station_csv,
    make_zip,
)


def make_failing_commit(original_commit, first: bool):
    """Return a ``Store.commit`` stub that raises before committing if ``first``, else after."""

    def commit(store):
        if not first:
            original_commit(store)
        raise RuntimeError("stopped")

    return commit


def run_with_commit_failures(spark, job, rows, folder: Path, monkeypatch) -> Store:
    """Run the job on three shuffled batches, failing the second before and after its commit."""
    rows = random.Random(3).sample(rows, len(rows))
    (folder / "loads").mkdir()

    def run_job():
        stream = spark.readStream.schema(SCHEMAS["observations"]).parquet(
            str(folder / "loads")
        )
        job(stream, str(folder / "output")).awaitTermination()

    for batch in range(3):
        pq.write_table(
            make_observation_table(rows[batch::3]),
            folder / "loads" / f"{batch}.parquet",
        )
        for fail_before_commit in (True, False) if batch == 1 else ():
            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                patch.setattr(
                    Store,
                    "commit",
                    make_failing_commit(Store.commit, fail_before_commit),
                )
                run_job()
        run_job()
    return Store(spark, str(folder / "output"))


@pytest.mark.parametrize(
    "job, table, sql",
    [
        (live.keep_monthly_means, "monthly_means", streams.STREAM_MONTHLY_MEANS_SQL),
        (live.keep_latest_wind, "latest_wind", streams.STREAM_LATEST_WIND_SQL),
        (live.keep_wind_windows, "windows", streams.STREAM_WIND_WINDOWS_SQL),
        (live.keep_sessions, "sessions", streams.STREAM_REPORTING_SESSIONS_SQL),
    ],
    ids=["means", "latest", "windows", "sessions"],
)
def test_rows_are_processed_exactly_once_across_restarts(
    spark, awkward_tables, tmp_path, monkeypatch, job, table, sql
):
    rows = slow.table(awkward_tables, "observations")
    stored_df = run_with_commit_failures(spark, job, rows, tmp_path, monkeypatch).read(
        table
    )
    expected = run_sql(awkward_tables, sql)
    assert_same_rows(stored_df.select(expected.schema.names), expected)


@pytest.mark.parametrize(
    "job, rows",
    [
        (live.keep_distinct_reports, 1),
        (live.keep_wind_windows, 2),
        (live.keep_sessions, 1),
    ],
)
def test_stream_prunes_unused_columns(spark, tmp_path, output, job, rows):
    # REM is written as an integer but declared as a string, so reading it would fail.
    input_df = observations(spark, [report(wind=5)]).withColumn("REM", F.lit(1))
    input_df.write.parquet(str(tmp_path / "loads"))
    stream = read_table_stream(spark, str(tmp_path / "loads"), SCHEMAS["observations"])
    job(stream, output).awaitTermination()
    store = Store(spark, output)
    assert [store.read(table).count() for table in store.tables()] == [rows]


def assert_reports_deduplicated(actual, rows):
    valid = [
        row
        for row in rows
        if row["STATION"] is not None and row["LATITUDE"] != "LATITUDE"
    ]
    by_key = slow.group_by(
        valid, lambda r: (r["STATION"], slow.time(r["DATE"]), r["REPORT_TYPE"])
    )
    actual = actual.select(
        "station", "observed_at", "report_type", "wind_speed"
    ).collect()
    assert_same_rows([row[:3] for row in actual], [key for key in by_key if key[1]])
    assert all(
        row[3] in [version[WIND_SPEED] for version in by_key[row[:3]]] for row in actual
    )


def test_deduplicates_reports_across_restarts(
    spark, awkward_tables, tmp_path, monkeypatch
):
    rows = slow.table(awkward_tables, "observations")
    store = run_with_commit_failures(
        spark, live.keep_distinct_reports, rows, tmp_path, monkeypatch
    )
    assert_reports_deduplicated(store.read("reports"), rows)


def test_deduplicates_reports_from_replayed_table(spark, sample_tables, output):
    deduplicated_df = streams.stream_distinct_reports(spark, sample_tables, output)
    assert_reports_deduplicated(
        deduplicated_df, slow.table(sample_tables, "observations")
    )
    assert Store(spark, output).notes["batch"] >= 1


def run_report_deduplication(spark, folder: Path, *batches: list[dict]):
    for rows in batches:
        observations(spark, rows).coalesce(1).write.parquet(
            str(folder / "loads"), "append"
        )
        stream = read_table_stream(
            spark, str(folder / "loads"), SCHEMAS["observations"]
        )
        live.keep_distinct_reports(stream, str(folder / "output")).awaitTermination()
    return Store(spark, str(folder / "output")).read("reports")


def test_aggregated_batch_joins_stored_reports_without_reshuffle(
    spark, tmp_path, monkeypatch
):
    plans, original_append = [], Store.append

    def append_spy(store: Store, name: str, df, part: str):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_append(store, name, df, part)

    monkeypatch.setattr(Store, "append", append_spy)
    assert (
        run_report_deduplication(spark, tmp_path, [report()], [report()]).count() == 1
    )
    operators = re.findall("SortMergeJoin|Exchange|partial_max", plans[1])
    assert operators[:3] == ["SortMergeJoin", "Exchange", "partial_max"]


def test_deduplication_keeps_first_report_with_null_or_blank_fields(spark, tmp_path):
    timestamp = at("1969-12-31T23:59:59")
    first_batch = [
        report(date=timestamp, type=None, wind=speed) for speed in (3, 5, None)
    ]
    first_batch += [
        report(date=timestamp, station="", type=""),
        report(station=None),
        report(date=None),
    ]
    last_batch = [
        report(date=timestamp, type=text, wind=9) for text in (None, "", "", " ")
    ]
    last_batch += [
        report(date=timestamp, station="", type=text, wind=7) for text in (None, "")
    ]
    expected = [
        ("A", timestamp, None, "5"),
        ("A", timestamp, "", "9"),
        ("A", timestamp, " ", "9"),
        ("", timestamp, "", None),
        ("", timestamp, None, "7"),
    ]
    actual = run_report_deduplication(
        spark, tmp_path, first_batch, [report(date="2023-02-30T00:00:00")], last_batch
    )
    assert_same_rows(actual, [(timestamp.date(), *row) for row in expected])


def test_table_replay_is_idempotent(spark, awkward_tables, output):
    expected = run_sql(awkward_tables, streams.STREAM_MONTHLY_MEANS_SQL)
    for _ in range(2):
        assert_same_rows(
            streams.stream_monthly_means(spark, awkward_tables, output), expected
        )


def test_multi_file_table_is_replayed_in_place(spark, tmp_path, output):
    df = observations(spark, [report(wind=n) for n in range(30)])
    df.repartition(3).write.parquet(str(tmp_path / "observations.parquet"))
    batches = []
    stream = replay_table(spark, str(tmp_path), "observations", output)
    stream = stream.selectExpr("input_file_name() AS file")
    query = commit_batches(
        stream, output, lambda _, batch: batches.append(batch.collect())
    )
    query.awaitTermination()
    assert len(batches) == 2 and sum(map(len, batches)) == 30
    assert all("observations.parquet" in row.file for batch in batches for row in batch)


def test_archives_are_ingested_once(spark, tmp_path, output):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def ingest(**archives: bytes) -> int:
        for name, content in archives.items():
            (landing_dir / f"{name}.zip").write_bytes(content)
        deliveries.ingest_arrivals(spark, str(landing_dir), output).awaitTermination()
        return deliveries.read_ingested(spark, output).count()

    archive = make_zip(
        [
            ("A.csv", make_station_csv(*[report()] * 6)),
            ("B.csv", b""),
            ("notes.txt", b"hello"),
        ]
    )
    assert [
        ingest(),
        ingest(one=archive, broken=archive[:99]),
        ingest(),
        ingest(two=archive),
    ] == [0, 6, 6, 12]
    assert set(FIELDS) < set(deliveries.read_ingested(spark, output).columns)
    assert_same_rows(
        deliveries.read_ingested(spark, output, "quarantined").select(
            "archive_name", "member"
        ),
        [("one.zip", "B.csv"), ("two.zip", "B.csv"), ("broken.zip", None)],
    )


def test_empty_archive_is_quarantined_once_across_restarts(spark, tmp_path, output):
    (tmp_path / "landing").mkdir()
    for name in ("first.zip", "second.zip", "second.zip"):
        (tmp_path / "landing" / name).touch()
        deliveries.ingest_arrivals(
            spark, str(tmp_path / "landing"), output
        ).awaitTermination()
    quarantine_df = deliveries.read_ingested(spark, output, "quarantined")
    assert_same_rows(
        quarantine_df.select("archive_name"), [("first.zip",), ("second.zip",)]
    )


def test_archives_with_same_arrival_time_are_split_into_two_batches(
    spark, tmp_path, output
):
    rows = [
        (name, at("2024-01-01"), make_zip([("A.csv", make_station_csv(report()))]))
        for name in "ab"
    ]
    archives_df = spark.createDataFrame(rows, SCHEMAS["zip_archives"])
    archives_df.write.parquet(str(tmp_path / "zip_archives.parquet"))
    assert streams.ingest_arrivals(spark, str(tmp_path), output).count() == 2
    assert Path(output, "_progress/commits/1").exists()


def test_checkpoint_reset_fails_instead_of_skipping_rows(spark, tmp_path):
    input_dir = str(tmp_path / "loads")
    observations(spark, [report(wind=5)]).write.parquet(input_dir)
    stream = read_table_stream(spark, input_dir, SCHEMAS["observations"])
    jobs = {
        "sessions": lambda output_dir: live.keep_sessions(stream, output_dir),
        "ingested": lambda output_dir: deliveries.ingest_arrivals(
            spark, input_dir, output_dir
        ),
    }
    for name, start_job in jobs.items():
        start_job(str(tmp_path / name)).awaitTermination()
        (tmp_path / name / "_progress").rename(tmp_path / f"progress-of-{name}")
        with pytest.raises(CheckpointResetError):
            start_job(str(tmp_path / name))


def test_archive_with_old_modification_time_is_ingested(spark, tmp_path, output):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for name, modified_at in (
        ("new.zip", at("2024-06-01")),
        ("late.zip", at("2023-01-01")),
    ):
        (landing_dir / name).write_bytes(
            make_zip([("A.csv", make_station_csv(report()))])
        )
        os.utime(landing_dir / name, (modified_at.timestamp(),) * 2)
        deliveries.ingest_arrivals(spark, str(landing_dir), output).awaitTermination()
    ingested_df = deliveries.read_ingested(spark, output).select("archive_name")
    assert_same_rows(ingested_df, [("new.zip",), ("late.zip",)])


def test_heatmap_is_complete_after_every_batch(spark, tmp_path, output):
    def ingest(name: str, day: int, content: bytes):
        row = name, at("2024-01-01", days=day), content
        batch_df = spark.createDataFrame([row], SCHEMAS["zip_archives"])
        batch_df.coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        stream = spark.readStream.schema(batch_df.schema).parquet(str(tmp_path / "in"))
        deliveries.keep_heatmap(stream, output).awaitTermination()
        return Store(spark, output).read("heatmap").select("lat", "value")

    def make_archive(*reports):
        return make_zip([("A.csv", make_station_csv(*reports))])

    february = report(date="2023-02-01T00:00:00", wind=8)
    assert_same_rows(ingest("broken", 9, b"no archive"), [])
    assert_same_rows(
        ingest("middle", 2, make_archive(report(lat="1", wind=2))), [("1", 2)]
    )
    assert_same_rows(
        ingest("old", 1, make_archive(report(wind=9), february)),
        [("1", 2), ("10.5", 8)],
    )
    assert_same_rows(ingest("new", 3, make_archive(report(wind=4))), [("10.5", 6)])
    assert_same_rows(
        Store(spark, output).read("quarantine").select("archive_name"), [("broken",)]
    )


def downloads(spark, *rows):
    rows = [
        (day, name, 2023, at("2025-01-01", days=day), content)
        for day, name, content in rows
    ]
    return spark.createDataFrame(rows, SCHEMAS["station_files"]).coalesce(1)


def test_newer_downloads_replace_older_ones(spark, output):
    def apply(*rows, commit=True):
        store = Store(spark, output)
        upkeep.apply_downloads(store, downloads(spark, *rows))
        if commit:
            store.commit()
        return (
            Store(spark, output).read("means").select("month", "records", "mean_wind")
        )

    february = report(date="2023-02-01T00:00:00", wind=8)
    initial_files = [
        (5, "A.csv", make_station_csv(report(wind=2), february)),
        (6, "B.csv", make_station_csv(report(wind=4))),
    ]
    initial_means = [("2023-01", 2, 3), ("2023-02", 1, 8)]
    assert_same_rows(apply(*initial_files), initial_means)
    assert_same_rows(
        apply(
            initial_files[1], (1, "A.csv", make_station_csv()), (9, "B.csv", b"<html>")
        ),
        initial_means,
    )
    assert_same_rows(
        apply((7, "A.csv", make_station_csv()), commit=False), initial_means
    )
    assert_same_rows(apply((7, "A.csv", make_station_csv())), [("2023-01", 1, 4)])
    assert_same_rows(
        Store(spark, output).read("records").select("file_name"), [("B.csv",)]
    )


def test_merge_upserts_whole_rows_and_is_idempotent(spark, output, monkeypatch):
    existing = [
        report(station=station, name="stored", REM="old")
        for station in ("same", "older")
    ]
    upkeep.create_report_table(observations(spark, existing), output)
    files_df = downloads(
        spark,
        (0, "A.csv", make_station_csv(report(station="same", name="fetched"))),
        (
            1,
            "B.csv",
            make_station_csv(
                *[report(station=s, name="fetched") for s in ("older", "new")]
            ),
        ),
    )
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(Store, "commit", make_failing_commit(Store.commit, first=True))
        upkeep.merge_downloads(files_df, output)
    assert_same_rows(
        Store(spark, output).read("reports").select("NAME"), [("stored",)] * 2
    )

    expected = [
        ("same", "stored", "old"),
        ("older", "fetched", None),
        ("new", "fetched", None),
    ]
    for actions in (["kept", "updated", "inserted"], ["kept"] * 3):
        merged_df = upkeep.reports_with_actions(
            upkeep.merge_downloads(files_df, output), output
        )
        merged_df = merged_df.select("STATION", "NAME", "REM", "action")
        assert_same_rows(
            merged_df, [(*row, action) for row, action in zip(expected, actions)]
        )
