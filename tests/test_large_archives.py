"""Test streaming large archives to storage and reading them in parallel splits."""

import io
import random
import tracemalloc
import zipfile

import pytest
from pyspark.sql import functions as F

from isotach.schema import FIELDS, WIND_SPEED
from isotach.sources import archives, zip_writer
from isotach.sources.files import SharedFolder
from isotach.sources.ranges import StorageReadError, open_byte_range
from isotach.sources.zip_splits import ZIP_ERRORS
from tests.support import (
    assert_same_rows,
    make_csv_line,
    fail_first_attempt,
    report,
    make_station_csv,
    make_zip,
)
from tests.test_files import read_files

COMPRESSION_METHODS = (
    zipfile.ZIP_STORED,
    zipfile.ZIP_DEFLATED,
    zipfile.ZIP_BZIP2,
    zipfile.ZIP_LZMA,
)


def create_split_and_whole_inputs(
    spark, folder, contents: dict[str, bytes], split_bytes: int
):
    """Return the archives as a splittable file source and as a DataFrame of whole archives."""
    folder.mkdir()
    for name, content in contents.items():
        (folder / name).write_bytes(content)
    whole_df = spark.createDataFrame(
        contents.items(), "archive_name string, content binary"
    )
    return archives.read_archives(spark, str(folder), "", split_bytes), whole_df


def strip_error_details(df):
    return df.withColumn("problem", F.substring_index("problem", ":", 1))


def test_split_reads_match_whole_archive_reads(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(archives, "CHUNK_BYTES", 5000)
    reports = [
        report(wind=n, REM="é" * (8000 if n == 70 else n % 9)) for n in range(150)
    ]
    members = [
        ("A.csv", make_station_csv(report(wind=-1))),
        ("A.csv", make_station_csv(*reports, end="\r\n")[:-2]),
        ("B.csv", make_station_csv(*reports, header=make_csv_line(reversed(FIELDS)))),
        ("C.csv", b""),
        ("folder/", b""),
        ("folder/exact.bin", random.Random(0).randbytes(15_000)),
        ("../out", b"x"),
    ]
    contents = {
        f"method-{method}": make_zip(members, method)
        for method in COMPRESSION_METHODS[:2]
    }
    # Corrupt one byte of member data in a synthetic archive.
    contents["damaged"] = contents["method-0"].replace(b'"149"', b'"148"', 1)
    contents |= {
        "notes": make_zip([("notes.txt", bytes(20_000))]),
        "small": make_zip([]),
        "none": b"",
    }
    split_source, whole_df = create_split_and_whole_inputs(
        spark, tmp_path / "landing", contents, 4000
    )
    assert split_source.whole.count() == 2

    for read in (
        archives.unpack_archives,
        archives.describe_members,
        archives.parse_archives,
    ):
        assert_same_rows(
            strip_error_details(read(split_source)), strip_error_details(read(whole_df))
        )
    records_df = archives.parse_archives(split_source, [WIND_SPEED]).filter(
        "archive_name = 'method-0'"
    )
    assert (
        len(
            set(
                records_df.dropna(subset=WIND_SPEED)
                .select(F.spark_partition_id())
                .collect()
            )
        )
        > 7
    )
    for name, source in (("split", split_source), ("whole", whole_df)):
        archives.extract_members(source, str(tmp_path / name)).collect()
    assert read_files(tmp_path / "split") == read_files(tmp_path / "whole") != {}


def test_split_and_whole_reads_handle_corruption_consistently(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(archives, "CHUNK_BYTES", 10)
    # Corrupt each byte of a synthetic archive in turn.
    corrupted = {
        f"{method}-{offset}-{mask}": valid_zip[:offset]
        + bytes([valid_zip[offset] ^ mask])
        + valid_zip[offset + 1 :]
        for method in COMPRESSION_METHODS
        for valid_zip in [make_zip([("é.csv", b"wind" * 9), ("b", b"")], method)]
        for offset in range(len(valid_zip))
        for mask in (1, 255)
    }
    file_source, whole_df = create_split_and_whole_inputs(
        spark, tmp_path / "landing", corrupted, 1 << 20
    )
    splits = archives.split_archives(file_source.whole, file_source.folder, 1 << 20, 10)
    split_source = archives.StoredArchives(
        file_source.folder, file_source.whole.limit(0), splits
    )
    expected = strip_error_details(archives.unpack_archives(whole_df)).collect()
    for source in (file_source, split_source):
        assert_same_rows(
            strip_error_details(archives.unpack_archives(source)), expected
        )


def test_storage_failure_is_not_reported_as_archive_corruption():
    class UnreachableFile:
        def size(self):
            return 100

        def read_at(self, count, offset):
            raise ConnectionResetError("lost the connection")

    with pytest.raises(StorageReadError) as exc_info:
        zipfile.ZipFile(open_byte_range(UnreachableFile()))
    assert not isinstance(exc_info.value, ZIP_ERRORS)


def test_streamed_archives_match_stdlib_zipfile_output(spark, tmp_path):
    rows = [(f"day{n % 2}", f"é{n}.csv", bytes([n]) * 100 * n) for n in range(10)]
    files_df = spark.createDataFrame(
        [*rows, ("none", "x", None)], ["bundle", "member", "content"]
    )
    written = archives.write_bundles(
        fail_first_attempt(files_df), str(tmp_path)
    ).collect()
    expected = {
        f"day{n}.zip": make_zip(row[1:] for row in rows[n::2]) for n in range(2)
    }
    assert read_files(tmp_path) == (expected := {**expected, "none.zip": make_zip([])})
    assert dict(written) == {name: len(content) for name, content in expected.items()}


def test_archive_writer_uses_bounded_memory(tmp_path):
    rows = (
        {"bundle": "a", "member": str(n), "content": bytes(1 << 20)} for n in range(200)
    )
    tracemalloc.start()
    [written] = zip_writer.stream_archives(
        rows, SharedFolder.at(tmp_path.as_uri()), None
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert written["size"] > 200 << 20 and peak_bytes < 8 << 20


def test_zip64_archive_is_written_and_split(spark, tmp_path, monkeypatch):
    rows = ({"member": str(n), "content": b"%d" % n} for n in range(66_000))
    with monkeypatch.context() as patch:
        # Lower the ZIP64 limit so offsets exceed it, simulating an archive larger than 2 GB.
        patch.setattr(zipfile, "ZIP64_LIMIT", 1 << 20)
        zip_writer.write_zip(rows, buffer := io.BytesIO())
    assert b"PK\x06\x06" in buffer.getvalue()[-100:]
    split_source, _ = create_split_and_whole_inputs(
        spark, tmp_path / "landing", {"a": buffer.getvalue()}, 1 << 18
    )
    members_df = archives.unpack_archives(split_source)
    assert members_df.filter("member = string(content)").count() == 66_000


def test_archive_is_split_when_cores_would_be_idle(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(archives, "MIN_SPLIT_BYTES", 10_000)
    content = make_zip(
        [(f"{n}.bin", random.Random(n).randbytes(2000)) for n in range(80)]
    )
    few_archives, whole_df = create_split_and_whole_inputs(
        spark, tmp_path / "few", {"large": content, "small": make_zip([])}, 1 << 30
    )
    assert_same_rows(few_archives.whole, [("small",)])
    members_df = archives.describe_members(few_archives)
    assert members_df.select(F.spark_partition_id()).distinct().count() > 3
    assert_same_rows(members_df, archives.describe_members(whole_df))
    many_archives, _ = create_split_and_whole_inputs(
        spark, tmp_path / "many", dict.fromkeys("abcdefghi", content), 1 << 30
    )
    assert many_archives.splits is None


def test_large_compressed_member_is_parsed_in_parallel(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(archives, "CHUNK_BYTES", 5000)
    large_csv = make_station_csv(*[report(wind=n) for n in range(1000)])
    content = make_zip([("A.csv", large_csv), ("B.csv", b"")], zipfile.ZIP_DEFLATED)
    split_source, whole_df = create_split_and_whole_inputs(
        spark, tmp_path / "landing", {"a": content}, 1000
    )
    parsed_df = archives.parse_archives(split_source, [WIND_SPEED])
    assert_same_rows(parsed_df, archives.parse_archives(whole_df, [WIND_SPEED]))
    assert (
        len(
            set(
                parsed_df.filter("member = 'A.csv'")
                .select(F.spark_partition_id())
                .collect()
            )
        )
        > 6
    )
