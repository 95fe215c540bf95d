"""Tests for reading individual archive members through an index. All corruption is synthetic."""

import io
import os
import random
import zipfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from isotach.cli import main
from isotach.plans.recovery import update_index
from isotach.schema import FIELDS, WIND_SPEED
from isotach.sources import archives
from isotach.sources.store import Store
from isotach.sources.zip_index import check_members, index_archives, open_members
from tests.support import (
    assert_same_rows,
    fail_first_attempt,
    report,
    make_station_csv,
    make_zip,
)


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path / "archives")


def write_file_with_mtime(
    folder: str, name: str, content: bytes, time: int = 0
) -> None:
    path = Path(folder, name)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)
    os.utime(path, (time, time))


def build_archive_index(spark, folder: str, contents: dict[str, bytes]):
    for name, content in contents.items():
        write_file_with_mtime(folder, name, content)
    archives_df = spark.createDataFrame(zip(contents), "archive_name string")
    return fail_first_attempt(index_archives(archives_df, folder)).checkpoint()


def extract_members(index_df, folder: str):
    members_df = archives.unpack_archives(
        open_members(check_members(index_df, folder), folder)
    )
    return members_df.select("archive_name", "member", "content")


def stations(**wind_speeds: int) -> bytes:
    return make_zip(
        (f"{name}.csv", make_station_csv(report(wind=wind)))
        for name, wind in wind_speeds.items()
    )


def test_archive_truncated_at_any_offset_recovers_only_complete_members(
    spark, folder, monkeypatch
):
    members = [("é.csv", b"wind" * 9), ("empty", b""), ("b", b"calm")]
    intact_archives = {
        "stored": make_zip(members),
        "deflated": make_zip(members, zipfile.ZIP_DEFLATED),
    }
    with monkeypatch.context() as patch:
        # Lower the limit to force ZIP64, simulating members larger than 2 GB.
        patch.setattr(zipfile, "ZIP64_LIMIT", 3)
        intact_archives["large"] = make_zip(members)
    contents, expected = {}, []
    for kind, zip_bytes in intact_archives.items():
        zip_file = zipfile.ZipFile(io.BytesIO(zip_bytes))
        infos = zip_file.infolist()
        end_offsets = [*[info.header_offset for info in infos[1:]], zip_file.start_dir]
        for length in range(len(zip_bytes) + 1):
            contents[f"{kind}-{length}"] = zip_bytes[:length]
            expected += [
                (f"{kind}-{length}", name, data if end <= length else None)
                for (name, data), info, end in zip(members, infos, end_offsets)
                if end - info.compress_size <= length
            ]
    assert_same_rows(
        extract_members(build_archive_index(spark, folder, contents), folder), expected
    )


def test_corrupt_byte_loses_at_most_one_member_and_never_returns_corrupt_data(
    spark, folder
):
    members = [("a", b"wind" * 9), ("b", b"calm"), ("c", b"gale")]
    zip_bytes = make_zip(members)
    contents = {
        f"{offset}-{mask}": zip_bytes[:offset]
        + bytes([zip_bytes[offset] ^ mask])
        + zip_bytes[offset + 1 :]
        for offset in range(len(zip_bytes))
        for mask in (1, 255)
    }
    recovered = (
        extract_members(build_archive_index(spark, folder, contents), folder)
        .dropna()
        .collect()
    )
    assert {bytes(row.content) for row in recovered} == {data for _, data in members}
    for offset in range(zipfile.ZipFile(io.BytesIO(zip_bytes)).start_dir):
        assert sum(row.archive_name == f"{offset}-255" for row in recovered) >= 2


def test_reading_member_requires_only_its_byte_range(spark, folder):
    members = {name: random.Random(name).randbytes(500) for name in "abc"}
    content = make_zip(members.items())
    index_df = build_archive_index(spark, folder, {"x": content})
    [(start, end)] = (
        index_df.filter("member = 'b'").select("entry.offset", "entry.limit").collect()
    )
    write_file_with_mtime(folder, "x", bytes(start) + content[start:end])
    expected = [("x", "a", None), ("x", "b", members["b"]), ("x", "c", None)]
    assert_same_rows(extract_members(index_df, folder), expected)


def test_reads_large_member_in_parallel_and_reports_corrupt_member_once(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(archives, "CHUNK_BYTES", 5000)
    large_csv = make_station_csv(*[report(wind=n) for n in range(300)])
    content = make_zip([("A.csv", large_csv), ("B.csv", large_csv)]).replace(
        b'"149"', b'"148"', 1
    )
    checked_df = check_members(
        build_archive_index(spark, folder, {"x": content}), folder, 5000
    )
    parsed_df = archives.parse_archives(
        open_members(checked_df, folder, 5000), [WIND_SPEED]
    )
    error_type = F.substring_index("problem", ":", 1)
    rows = parsed_df.select(
        "member", error_type, WIND_SPEED, F.spark_partition_id()
    ).collect()
    expected = [("A.csv", "damaged_member", None)] + [
        ("B.csv", None, str(n)) for n in range(300)
    ]
    assert_same_rows([row[:3] for row in rows], expected)
    assert len({row[3] for row in rows}) > 7


def test_incremental_index_update_opens_only_changed_archives(spark, folder, output):
    for name in (
        "kept.zip",
        "2023/changed.zip",
        "gone.zip",
        "_hidden.zip",
        "notes.txt",
    ):
        write_file_with_mtime(folder, name, stations(A=1))
    assert update_index(spark, folder, output).count() == 3
    # Overwrite with the same size and mtime to detect whether the archive is reopened.
    write_file_with_mtime(folder, "kept.zip", stations(Z=1))
    update_index(spark, folder, output)
    assert len(list(Path(output, "_commits").glob("*.json"))) == 1

    write_file_with_mtime(folder, "2023/changed.zip", stations(B=1), time=9)
    write_file_with_mtime(folder, "0.zip", b"")
    Path(folder, "gone.zip").unlink()
    assert_same_rows(
        update_index(spark, folder, output).select(
            "archive_name", "member", "has_directory"
        ),
        [
            ("kept.zip", "A.csv", True),
            ("2023/changed.zip", "B.csv", True),
            ("0.zip", None, False),
        ],
    )


def test_restore_falls_back_to_older_copies_and_salvage_reads_truncated_archives(
    spark, folder, output
):
    write_file_with_mtime(folder, "2022/old.zip", stations(A=100), time=0)
    write_file_with_mtime(
        folder, "2023/1.zip", stations(A=101, B=101, C=101, D=101), time=1
    )
    write_file_with_mtime(folder, "2023/2.zip", stations(A=102, B=102), time=2)
    write_file_with_mtime(
        folder, "2023/3.zip", make_zip([("A.csv", b"<html>")]), time=3
    )
    write_file_with_mtime(folder, "2023/4.zip", stations(B=104, A=104)[:-200], time=4)
    path_args = ["--input", folder, "--output", output]

    main(["restore", *path_args, "--stations", "A", "B", "C"], spark)
    observations_df, members_df = map(
        Store(spark, output).read, ["observations", "members"]
    )
    assert observations_df.columns == ["archive_name", "member", *FIELDS]
    expected_speeds = [
        ("A.csv", "100"),
        ("A.csv", "102"),
        ("B.csv", "104"),
        ("C.csv", "101"),
    ]
    assert_same_rows(observations_df.select("member", WIND_SPEED), expected_speeds)
    assert_same_rows(
        members_df.dropna(subset="problem").selectExpr(
            "archive_name", "split(problem, ':')[0]"
        ),
        [("2023/3.zip", "no_header"), ("2023/4.zip", "damaged_member")],
    )

    main(["salvage", *path_args], spark)
    salvaged_df = (
        Store(spark, output)
        .read("observations")
        .select("archive_name", "member", WIND_SPEED)
    )
    assert_same_rows(salvaged_df, [("2023/4.zip", "B.csv", "104")])
