"""Tests for host rate limits, conditional requests and file store refreshes. All hosts are fake."""

import datetime
import hashlib
import itertools
import json
import time
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from isotach.functions.names import url_host
from isotach.plans import file_store
from isotach.sources.downloads import (
    HostBudget,
    HttpSource,
    fetch_urls,
    summarize_host_reliability,
    refresh_urls,
)
from isotach.sources.store import Store
from isotach.sources.tables import SCHEMAS
from tests.brute_force import group_by
from tests.support import assert_same_rows, report, make_station_csv
from tests.test_acquisition import BASE_URL, pages

SHORT = make_station_csv(report())
LONG = make_station_csv(report(), report())
JUNE = datetime.datetime(2023, 6, 1)
JULY = datetime.datetime(2023, 7, 1)
NEXT_YEAR = datetime.datetime(2024, 1, 1)


def site(
    log_path: Path, bodies: dict[str, bytes], stop_after: int | None = None
) -> HttpSource:
    """Return a fake source that serves files with ETags and logs each file name and status code."""
    log_path.write_text("")

    def transport(url, timeout, conditions=None):
        if (
            stop_after is not None
            and len(log_path.read_text().splitlines()) >= stop_after
        ):
            raise RuntimeError("stopped")
        name = url.rsplit("/", 1)[1]
        etag = hashlib.sha1(bodies.get(name, b"")).hexdigest()
        status = (
            404
            if name not in bodies
            else 304 if conditions == {"If-None-Match": etag} else 200
        )
        with log_path.open("a") as file:
            print(name, status, file=file)
        return (200, bodies[name], {"ETag": etag}) if status == 200 else (status, None)

    return HttpSource(concurrency=1, max_attempts=1, transport=transport)


def read_logged_responses(log_path: Path) -> list[str]:
    return sorted(log_path.read_text().splitlines())


def start(spark, output: str, **fetched_at: datetime.datetime) -> None:
    rows = [
        (hash(name), f"{name}.csv", 2023, ts, SHORT) for name, ts in fetched_at.items()
    ]
    file_store.initialise_file_store(
        spark.createDataFrame(rows, SCHEMAS["station_files"]), output
    )


def test_fetch_respects_per_host_rate_limits(spark, tmp_path):
    def transport(url, timeout):
        start_time = time.monotonic()
        time.sleep(0.1)
        (tmp_path / url.rsplit("/", 1)[1]).write_text(
            json.dumps([start_time, time.monotonic()])
        )
        return 200, b""

    url_variants = ["https://big.test", "http://user@BIG.test.:8080"]
    urls = [f"{url_variants[n % 2]}/big-{n}" for n in range(90)]
    urls += [
        f"https://{host}.test/{host}-{n}"
        for host in ("frail", "paced")
        for n in range(12)
    ]
    host_limits = {
        "Frail.test": HostBudget(1),
        "paced.test": HostBudget(2, per_second=4),
    }
    source = HttpSource(
        8, transport=transport, budget=HostBudget(3), budgets=host_limits
    )
    fetched_df = fetch_urls(spark.createDataFrame(zip(urls), "file_url string"), source)
    tasks = (
        fetched_df.select(url_host("file_url"), F.spark_partition_id())
        .distinct()
        .collect()
    )
    partitions_per_host = {
        host: len(rows) for host, rows in group_by(tasks, lambda row: row[0]).items()
    }
    assert partitions_per_host == {"big.test": 3, "frail.test": 1, "paced.test": 2}

    for host, files in group_by(
        tmp_path.iterdir(), lambda path: path.name.split("-")[0]
    ).items():
        intervals = sorted(json.loads(path.read_text()) for path in files)
        events = sorted(
            event for interval in intervals for event in zip(interval, (1, -1))
        )
        assert (
            max(itertools.accumulate(delta for _, delta in events))
            <= partitions_per_host[f"{host}.test"]
        )
        if host == "paced":
            assert all(
                later[0] - earlier[0] >= 1
                for earlier, later in zip(intervals, intervals[4:])
            )


def test_not_modified_is_accepted_only_for_conditional_requests(spark):
    def transport(url, timeout, conditions=None):
        if url == "dated" and conditions != {"If-Modified-Since": "Monday"}:
            return 200, b"body"
        return (200, b"body", {"etag": "new"}) if url == "changed" else (304, None)

    cache_entries = [
        ("dated", None, "Monday"),
        ("changed", "old", None),
        ("unasked", None, None),
    ]
    cache_entries += [("disputed", "one", None), ("disputed", None, None)]
    df = spark.createDataFrame(
        cache_entries, "file_url string, etag string, last_modified string"
    )
    result_df = refresh_urls(df, HttpSource(2, transport=transport))
    assert_same_rows(
        result_df.select(
            "file_url", "attempts", "outcome", "etag", "last_modified", "content"
        ),
        [
            ("dated", 1, "not_modified", None, "Monday", None),
            ("changed", 1, "stored", "new", None, b"body"),
            ("unasked", 2, "http_error", None, None, None),
            ("disputed", 2, "http_error", None, None, None),
        ],
    )


def test_files_are_refreshed_until_fetched_after_year_end(spark, tmp_path, output):
    start(
        spark, output, grows=JUNE, same=JUNE, broken=JUNE, unlisted=JUNE, done=NEXT_YEAR
    )
    pages_df = pages(spark, "grows.csv", "same.csv", "broken.csv", "done.csv")
    log_path = tmp_path / "log"
    bodies = {"grows.csv": LONG, "same.csv": SHORT, "broken.csv": b"<html>"}

    def refresh(now):
        return file_store.refresh_growing_files(
            pages_df, site(log_path, bodies), output, now
        )

    assert_same_rows(
        refresh(JULY).select(
            "file_name", "outcome", "attempts", "records_before", "records"
        ),
        [
            ("grows.csv", "replaced", 1, 1, 2),
            ("same.csv", "unchanged", 1, 1, 1),
            ("broken.csv", "failed", 1, 1, 1),
            ("unlisted.csv", "unlisted", 0, 1, 1),
            ("done.csv", "complete", 0, 1, 1),
        ],
    )
    assert refresh(NEXT_YEAR).filter("outcome = 'unchanged'").count() == 2
    assert read_logged_responses(log_path) == [
        "broken.csv 200",
        "grows.csv 304",
        "same.csv 304",
    ]
    del bodies["broken.csv"]
    assert refresh(NEXT_YEAR).filter("outcome = 'complete'").count() == 3
    assert read_logged_responses(log_path) == ["broken.csv 404"]

    store = Store(spark, output)
    expected = [(BASE_URL + "grows.csv", LONG)] + [(None, SHORT)] * 4
    assert_same_rows(store.read("held").select("file_url", "content"), expected)
    errors = ["bad_header", "bad_header", "not_found"]
    assert_same_rows(store.read("failures").select("error"), zip(errors))


def test_resumed_runs_request_only_remaining_files(spark, tmp_path, output):
    names = [f"{n}.csv" for n in range(6)]
    pages_df = pages(spark, *names)
    stopped_log = tmp_path / "stopped"
    resumed_log = tmp_path / "resumed"
    initial_bodies = dict.fromkeys(names, SHORT)
    updated_bodies = {**initial_bodies, "0.csv": LONG, "5.csv": LONG}
    runs = (file_store.sync_station_files, initial_bodies), (
        file_store.refresh_growing_files,
        updated_bodies,
    )
    for job, bodies in runs:
        tables = Store(spark, output).tables()
        with pytest.raises(PySparkException, match="stopped"):
            job(pages_df, site(stopped_log, bodies, stop_after=4), output, JUNE)
        assert set(Store(spark, output).tables()) == {"held", "held_index", *tables}
        result_df = job(pages_df, site(resumed_log, bodies), output, NEXT_YEAR)
        assert [
            line.split()[0]
            for line in read_logged_responses(stopped_log)
            + read_logged_responses(resumed_log)
        ] == names

    assert_same_rows(
        result_df.groupBy("outcome").count(), [("replaced", 2), ("unchanged", 4)]
    )
    assert read_logged_responses(resumed_log) == ["4.csv 304", "5.csv 200"]
    store = Store(spark, output)
    assert_same_rows(
        store.read("added").select("file_name", "content"), updated_bodies.items()
    )
    assert_same_rows(store.read("added_index").select("fetched_at"), [(JUNE,)] * 6)


def test_backs_off_exponentially_until_unreachable_host_recovers(spark):
    def transport(url, timeout):
        host, number = url.split("/")[2:]
        if host == "dead.test" or (host == "back.test" and int(number) < 10):
            raise TimeoutError("no answer")
        return (404, None) if host == "bare.test" else (200, b"")

    hosts = ["dead.test", "back.test", "bare.test", "fine.test"]
    urls = [
        (f"https://{host}/{number:04}",) for host in hosts for number in range(1000)
    ]
    source = HttpSource(
        2, max_attempts=1, transport=transport, budget=HostBudget(1), patience=3
    )
    fetched_df = fetch_urls(spark.createDataFrame(urls, "file_url string"), source)
    assert_same_rows(
        summarize_host_reliability(fetched_df).select(
            "host", "files", "requests", "succeeded", "unanswered"
        ),
        [
            # Only files 0, 1, 2, 4, 7, 12, 21, 38, 71, 136, 265 and 522 are requested.
            ("dead.test", 1000, 12, 0, 1000),
            ("back.test", 1000, 993, 988, 12),
            ("bare.test", 1000, 1000, 0, 0),
            ("fine.test", 1000, 1000, 1000, 0),
        ],
    )
    skipped_df = fetched_df.filter("attempts = 0").select("outcome", "error").distinct()
    assert_same_rows(skipped_df, [("unreachable", "host_down")])


def test_next_sync_fetches_files_skipped_during_host_outage(spark, tmp_path, output):
    names = [f"{n}.csv" for n in range(6)]
    failing_source = HttpSource(
        1, max_attempts=1, transport=lambda url, timeout: (503, None), patience=1
    )
    first_sync_df = file_store.sync_station_files(
        pages(spark, *names), failing_source, output, JUNE
    )
    expected = [("failed", "server_error", 3), ("failed", "host_down", 3)]
    assert_same_rows(first_sync_df.groupBy("outcome", "error").count(), expected)
    recovered_source = site(tmp_path / "log", dict.fromkeys(names, SHORT))
    second_sync_df = file_store.sync_station_files(
        pages(spark, *names), recovered_source, output, JULY
    )
    assert_same_rows(second_sync_df.groupBy("outcome").count(), [("added", 6)])
