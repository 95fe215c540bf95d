"""Check that Python tasks hold only a few files in memory, regardless of partition size."""

import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from isotach.operators.deliveries import find_duplicate_members
from isotach.schema import FIELDS
from isotach.sources import files, station_csv, tasks
from isotach.sources.archives import audit_archives
from isotach.streaming.versions import ingest_versions, read_versions
from tests import support

FILES, FILE_BYTES = 48, 1 << 19


@pytest.fixture
def small_batches_only(spark, monkeypatch):
    """Unset the session's Arrow batch size and fail any task that receives a batch over 8 MiB."""
    to_rows = tasks.to_rows

    def to_rows_with_size_check(batches):
        for batch in batches:
            if batch.nbytes > 8 << 20:
                raise MemoryError(f"a batch of {batch.nbytes} bytes")
            yield from to_rows([batch])

    monkeypatch.setattr(tasks, "to_rows", to_rows_with_size_check)
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")


def copies(spark, content: bytes):
    """Return a single-partition DataFrame of identical files, numbered in ``archive_name``."""
    return spark.range(FILES, numPartitions=1).select(
        F.format_string("%02d", "id").alias("archive_name"),
        F.lit("2024-01-01").cast("timestamp_ntz").alias("arrived_at"),
        F.lit(content).alias("content"),
    )


def count_and_peak_bytes(rows) -> tuple[int, int]:
    tracemalloc.start()
    try:
        return sum(1 for _ in rows), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_write_files_uses_small_batches(spark, small_batches_only, tmp_path):
    df = copies(spark, bytes(FILE_BYTES)).withColumnRenamed("archive_name", "path")
    files.write_files(df, str(tmp_path))
    assert [path.stat().st_size for path in tmp_path.iterdir()] == [FILE_BYTES] * FILES


def test_to_rows_does_not_copy_entire_batch():
    batch = pa.record_batch({"content": [bytes(FILE_BYTES)] * FILES})
    count, peak_bytes = count_and_peak_bytes(tasks.to_rows([batch[:0], batch]))
    assert count == FILES and peak_bytes < 8 * FILE_BYTES


def test_configured_arrow_batch_size_is_preserved(spark):
    with support.settings(spark, {tasks.INPUT_BYTES_SETTING: "32m"}):
        tasks.limit_arrow_batch_size(spark)
        assert spark.conf.get(tasks.INPUT_BYTES_SETTING) == "32m"


def test_folder_listing_uses_bounded_memory(spark, tmp_path):
    for index in range(5_000):
        (tmp_path / f"{index}.csv").touch()
    folder = files.SharedFolder(spark, str(tmp_path))
    assert not list(folder.entries("absent"))
    count, peak_bytes = count_and_peak_bytes(folder.entries())
    assert count == 5_000 and peak_bytes < 100_000


def create_large_archives(spark):
    members = [
        ("A.csv", support.make_station_csv(support.report())),
        ("padding", bytes(FILE_BYTES)),
    ]
    return copies(spark, support.make_zip(members))


def test_audit_archives_uses_small_batches(spark, small_batches_only):
    audit_df = audit_archives(create_large_archives(spark)).select(
        "readable", "members", "accepted_members"
    )
    support.assert_same_rows(audit_df, [(True, 2, 1)] * FILES)


@pytest.mark.parametrize(
    ("fields", "accepted"), [(FIELDS, 10), (FIELDS[::-1], 0), (FIELDS[1:], 0)]
)
def test_audit_task_output_excludes_headers(spark, monkeypatch, fields, accepted):
    to_batches = tasks.to_batches

    def to_batches_with_size_check(rows, schema):
        for batch in to_batches(rows, schema):
            if batch.nbytes > 100 * len(batch):
                raise MemoryError(f"{batch.nbytes} bytes for {len(batch)} members")
            yield batch

    monkeypatch.setattr(tasks, "to_batches", to_batches_with_size_check)
    content = support.make_station_csv(
        support.report(), header=support.make_csv_line(fields)
    )
    archives_df = copies(
        spark, support.make_zip((f"{index}.csv", content) for index in range(10))
    )
    audit_df = audit_archives(archives_df).select("station_members", "accepted_members")
    support.assert_same_rows(audit_df, [(10, accepted)] * FILES)


def test_python_header_classification_matches_spark(spark):
    # These headers are synthetic, and most are deliberately malformed.
    templates = [
        b"%s",
        b'"%s"',
        b'"%s',
        b'%s"',
        b'""%s""',
        b" %s",
        b'"%s\xff"',
        b"%s\xe2",
        b"%s,",
    ]
    names = [name.encode() for name in FIELDS]
    headers = [b"", b"<html>", support.HEADER.encode(), b",".join(names[1:])] + [
        b",".join([*columns[:index], template % columns[index], *columns[index + 1 :]])
        for columns in (names, names[::-1], [names[1], *names[1:]])
        for index in (0, 1, len(names) - 1)
        for template in templates
    ]
    lines = [
        ("\ufeff" * bom_count).encode() + header + line_ending
        for bom_count in range(3)
        for header in headers
        for line_ending in (b"", b"\n", b"\r", b"\r\n", b"\r\r\n")
    ]
    df = spark.createDataFrame(
        pa.table({"number": range(len(lines)), "content": lines})
    )
    statuses = [station_csv.judge_header(line) for line in lines]
    assert set(statuses) == {"accepted", "empty", "reordered", "no_header"}
    expected = df.select("number", station_csv.classify_header())
    support.assert_same_rows(enumerate(statuses), expected)


def test_find_duplicate_members_uses_small_batches(spark, small_batches_only):
    duplicates_df = find_duplicate_members(create_large_archives(spark)).drop(
        "md5", "size"
    )
    support.assert_same_rows(duplicates_df, [("A.csv", FILES, "00", str(FILES - 1))])


def test_archives_are_written_and_ingested_in_small_batches(
    spark, small_batches_only, tmp_path, output
):
    landing_dir = str(tmp_path / "landing")
    path = F.format_string("%s/weather.zip", "archive_name")
    files.write_files(
        create_large_archives(spark).select(path.alias("path"), "content"), landing_dir
    )
    ingest_versions(spark, landing_dir, output).awaitTermination()
    assert read_versions(spark, output).count() == FILES
