"""Tests for sampling, downloading, mirroring and backfilling, using fake sites and no network."""

import zipfile
from collections import Counter
from html import entities, unescape
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from isotach.functions.markup import decode_entities
from isotach.operators import sampling
from isotach.plans import acquisition, backfill, file_store
from isotach.sources import listings
from isotach.sources.downloads import HttpSource, fetch_urls
from isotach.sources.store import Store
from isotach.sources.tables import SCHEMAS
from tests.odd_tables import make_listing_html
from tests.support import (
    DEFAULT_ARRIVAL_TIME,
    assert_same_rows,
    report,
    make_station_csv,
)

BASE_URL = "https://site.example/2023/"


def pages(spark, *names):
    html = make_listing_html(*[f"<td>{name}</td>" for name in names])
    return spark.createDataFrame(
        [(1, BASE_URL, 2023, DEFAULT_ARRIVAL_TIME, html)], SCHEMAS["listing_pages"]
    )


def site(log_path: Path, stop_after: int | None = None) -> HttpSource:
    """Build a fake source that logs requests and responds by file name. "flaky*" files fail once."""
    body = make_station_csv(report(wind=5, temperature=50))
    log_path.touch()

    def transport(url, timeout):
        name = url.rsplit("/", 1)[1]
        previous_requests = log_path.read_text().split()
        if (
            stop_after is not None
            and len(set(previous_requests) - {name}) >= stop_after
        ):
            raise RuntimeError("stopped")
        log_path.write_text(" ".join([*previous_requests, name]))
        if name.startswith("flaky") and name not in previous_requests:
            return 503, b"busy"
        responses = {
            "gone": (404, b"no"),
            "silent": (None, None),
            "page": (200, b"<html>"),
        }
        return responses.get(name.removesuffix(".csv"), (200, body))

    return HttpSource(concurrency=1, retry_delay=0, transport=transport)


def test_listing_parser_handles_markup_and_trims_header_and_footer(spark):
    html = make_listing_html(
        "<td title=\"a > b\"><img alt='>'>A.csv</td>", "<tdx>no</tdx><td>B.csv</td>"
    )
    page_df = spark.createDataFrame([(BASE_URL, html)], "url string, html string")
    entries_df = listings.listing_entries(page_df).select("pos", "name")
    assert_same_rows(entries_df, enumerate(["A.csv", "B.csv"]))
    assert listings.extract_listing_names(page_df, 0, 0).first().names == [
        "Parent",
        "A.csv",
        "B.csv",
        "Footer",
    ]


def test_entity_decoding_matches_standard_library(spark):
    code_points = [
        *range(300),
        0xD800,
        0xFDD0,
        0xFEFF,
        0xFFFE,
        0x1F642,
        0x10FFFF,
        0x110000,
        10**30,
    ]
    texts = [f"a&{name}b" for name in entities.html5] + [
        f"&#{n};&#X00{n:x}z" for n in code_points
    ]
    texts += [
        "",
        "&",
        "&&amp;amp;",
        "&#;",
        "&#x;",
        "&notit;",
        "&nosuch;",
        "a&b c;",
        "&AMP\n",
    ]
    texts_df = spark.createDataFrame(zip(texts), "text string").coalesce(1)
    decoded_df = texts_df.select("text", decode_entities(F.col("text")))
    assert_same_rows(decoded_df, [(text, unescape(text)) for text in texts])


def test_sync_stores_only_valid_files_and_does_not_refetch_them(
    spark, tmp_path, output
):
    pages_df = pages(spark, "held.csv", "new.csv", "page.csv", "notes.txt")
    existing_files = [(1, "held.csv", 2023, DEFAULT_ARRIVAL_TIME, make_station_csv())]
    file_store.initialise_file_store(
        spark.createDataFrame(existing_files, SCHEMAS["station_files"]), output
    )
    for _ in range(2):
        result_df = file_store.sync_station_files(
            pages_df, site(tmp_path / "log"), output
        )
        assert_same_rows(
            result_df.select("outcome", "attempts", "error", "records"),
            [
                ("held", 0, None, 0),
                ("added", 1, None, 1),
                ("failed", 1, "bad_header", None),
            ],
        )
    assert (tmp_path / "log").read_text().split() == ["new.csv", "page.csv", "page.csv"]
    store = Store(spark, output)
    assert_same_rows(store.read("added").select("file_url"), [(BASE_URL + "new.csv",)])
    assert ["no_header" in row.message for row in store.read("failures").collect()] == [
        True
    ] * 2


def test_fetch_deduplicates_urls_and_retries_failures_once(spark, tmp_path):
    names = ["ok", "ok", "flaky", "gone", "silent"]
    urls_df = spark.createDataFrame(
        [(BASE_URL + name,) for name in names], "file_url string"
    )
    fetched_df = fetch_urls(urls_df, site(tmp_path / "log"))
    assert_same_rows(
        fetched_df.select("attempts", "status", "outcome", F.col("content").isNull()),
        [
            (1, 200, "stored", False),
            (2, 200, "stored", False),
            (2, 404, "http_error", True),
            (2, None, "timeout", True),
        ],
    )
    assert len((tmp_path / "log").read_text().split()) == 7


def test_default_transport_fetches_file_urls(spark, tmp_path):
    (tmp_path / "é 1.csv").write_bytes(b"data")
    urls = [(f"{tmp_path.as_uri()}/{name}",) for name in ("é 1.csv", "missing")] + [
        ("no url",)
    ]
    source = HttpSource(2, retry_delay=0)
    fetched_df = fetch_urls(spark.createDataFrame(urls, "file_url string"), source)
    assert_same_rows(
        fetched_df.select("status", "content"), [(200, b"data"), *[(None, None)] * 2]
    )


def test_listings_are_fetched_by_year(spark):
    html = make_listing_html("<td>A.csv</td>").encode()
    responses = {BASE_URL: (200, html)}
    source = HttpSource(
        2, retry_delay=0, transport=lambda url, _: responses.get(url, (404, html))
    )
    fetched_df = acquisition.fetch_listings(
        spark, [2023, 1800], source, "https://site.example"
    )
    assert fetched_df.dtypes == pages(spark).dtypes and fetched_df.count() == 2
    assert_same_rows(
        listings.listing_entries(fetched_df).select("file_url"), [(BASE_URL + "A.csv",)]
    )


def test_manifest_sampling_is_uniform_independent_and_deterministic(spark):
    rows = [(2023, url) for url in "aaaaaaabcd"]

    def sample_urls(manifest_rows, seed):
        manifest_df = spark.createDataFrame(
            manifest_rows, "data_year int, file_url string"
        )
        samples_df = sampling.sample_files(manifest_df, 4000, seed)
        return [row.file_url for row in sorted(samples_df.collect())]

    sampled_urls = sample_urls(rows, 1)
    assert sampled_urls == sample_urls(rows[::-1], 1) != sample_urls(rows, 2)
    pair_counts = Counter(zip(sampled_urls, sampled_urls[1:]))
    assert len(pair_counts) == 16 and all(
        190 < count < 310 for count in pair_counts.values()
    )


def test_page_sampling_is_uniform_including_first_and_last_entries(spark):
    pages_df = spark.range(300).select(
        F.col("id").alias("page_id"),
        F.lit(BASE_URL).alias("url"),
        F.lit([*"abc"]).alias("names"),
    )
    counts = Counter(row.name for row in sampling.sample_from_pages(pages_df).collect())
    assert set(counts) == set("abc") and all(
        900 < count < 1100 for count in counts.values()
    )


def test_acquisition_is_idempotent_and_excludes_failed_downloads(
    spark, tmp_path, output
):
    pages_df = pages(spark, "a.csv", "b.csv", "gone")
    pages_df = pages_df.union(
        pages_df.withColumns({"page_id": F.lit(2), "data_year": F.lit(2022)})
    )
    archive_contents = set()
    for log_path in (tmp_path / "first", tmp_path / "second"):
        samples_df = acquisition.acquire_station_archives(
            pages_df, site(log_path), output, [2023], draws=40
        )
        assert samples_df.count() == 40
        assert sorted(log_path.read_text().split()) == [
            "a.csv",
            "b.csv",
            "gone",
            "gone",
        ]
        [archive] = Path(output, "archives").iterdir()
        assert zipfile.ZipFile(archive).namelist() == ["a.csv", "b.csv"]
        archive_contents.add(archive.read_bytes())
    assert len(archive_contents) == 1
    failed_df = Store(spark, output).read("failed_downloads")
    expected_error = "http_error", "not_found", "HTTP status 404"
    assert_same_rows(failed_df, [(BASE_URL + "gone", 2, 404, *expected_error)])


def test_file_sampled_from_every_page_is_fetched_once(spark, tmp_path, output):
    num_pages = 3 * acquisition.PAGES_PER_COPY
    page_ids = F.explode(F.sequence(F.lit(1), F.lit(num_pages)))
    pages_df = pages(spark, "a.csv").withColumn("page_id", page_ids)
    samples_df = acquisition.acquire_station_archives(
        pages_df, site(tmp_path / "log"), output, draws=1
    )
    expected = [(page_id + 1, True, 1) for page_id in range(num_pages)]
    assert_same_rows(samples_df.select("page_id", "fetched", "members"), expected)
    assert (tmp_path / "log").read_text() == "a.csv"


def test_interrupted_mirror_resumes_without_refetching(spark, tmp_path, output):
    names = [f"flaky-{n}" for n in range(3)] + ["a", "b", "c"]
    pages_df = pages(spark, *names)
    with pytest.raises(PySparkException, match="stopped"):
        acquisition.mirror_listed_files(
            pages_df, site(tmp_path / "stopped", stop_after=4), output
        )
    resumed_df = acquisition.mirror_listed_files(
        pages_df, site(tmp_path / "resumed"), output
    )
    fetched_before, fetched_after = (
        set((tmp_path / log_name).read_text().split())
        for log_name in ("stopped", "resumed")
    )
    assert len(fetched_before) == 4 and fetched_after == set(names) - fetched_before
    request_counts = Counter((tmp_path / "stopped").read_text().split())
    assert request_counts == {
        name: 1 + name.startswith("flaky") for name in fetched_before
    }

    uninterrupted_df = acquisition.mirror_listed_files(
        pages_df, site(tmp_path / "whole"), f"{output}2"
    )
    assert_same_rows(resumed_df, uninterrupted_df)
    assert sum(path.is_file() for path in Path(output, "files").rglob("*")) == 6


def test_restarted_backfill_skips_completed_stages(
    spark, tmp_path, output, monkeypatch
):
    pages_df = pages(spark, "a.csv", "b.csv", "c", "gone", "page")
    log_path = tmp_path / "log"

    def run_backfill(*patterns):
        heatmap_df = backfill.backfill_year(
            pages_df, site(log_path), output, 2023, patterns, 5000
        )
        return heatmap_df.select("measure", "value")

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(backfill, "build_series", lambda *_: 1 / 0)
        run_backfill("WindSpeed")
    archives = sorted(Path(output).rglob("*.zip"))
    assert len(archives) == 3

    assert_same_rows(run_backfill("WindSpeed"), [("WindSpeed", 5)])
    assert_same_rows(run_backfill("DryBulb"), [("DryBulbTemperature", 50)])
    output_paths = sorted(Path(output).rglob("*"))
    run_backfill("DryBulb")
    assert sorted(Path(output).rglob("*")) == output_paths
    assert (
        sorted(Path(output).rglob("*.zip")) == archives
        and len(log_path.read_text().split()) == 6
    )
    store = Store(spark, f"{output}/2023")
    assert_same_rows(
        store.read("failed_downloads").select("file_url"), [(BASE_URL + "gone",)]
    )
    assert_same_rows(store.read("quarantine").select("problem"), [("no_header",)])
