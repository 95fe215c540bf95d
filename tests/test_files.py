"""Test raw file, archive and CSV I/O, including round trips and unsafe file names."""

import csv
import io
import random
import zipfile
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from isotach.plans import loading
from isotach.schema import FIELDS
from isotach.sources import archives, files, station_csv
from isotach.sources.store import Store
from isotach.sources.tables import SCHEMAS
from tests import brute_force as slow
from tests import support
from tests.support import assert_same_rows, make_zip


def named(spark, rows):
    return spark.createDataFrame(rows, "path string, content binary").coalesce(1)


def read_files(directory) -> dict[str, bytes]:
    paths = [path for path in directory.rglob("*") if path.is_file()]
    return {str(path.relative_to(directory)): path.read_bytes() for path in paths}


def published(spark, output: str, name: str) -> dict[str, bytes]:
    [directory] = Store(spark, output).folders(name)
    return read_files(Path(directory))


def test_write_files_round_trips_and_is_idempotent(spark, tmp_path):
    output_dir = tmp_path / "a folder%20"
    contents = {
        "a.csv": b"\x00\xff",
        "empty": b"",
        "x/.y/_z é:1": b"deep",
        "raw.gz": b"not gzip",
    }
    for _ in range(2):
        files.write_files(
            named(spark, [*contents.items(), ("skipped", None)]), str(output_dir)
        )
        assert read_files(output_dir) == contents
    (output_dir / f"{files.TEMP_FILE_PREFIX}of-a-lost-task").write_bytes(b"half")
    loaded_df = files.load_files(
        files.list_files(spark, str(output_dir)), str(output_dir)
    )
    assert_same_rows(
        loaded_df, [(name, len(data), data) for name, data in contents.items()]
    )


@pytest.mark.parametrize("name", ["../x", "/x", "a/../../x", "a\\x", ".."])
def test_write_files_rejects_path_traversal(spark, tmp_path, name):
    with pytest.raises(PySparkException, match="unsafe_name"):
        files.write_files(named(spark, [(name, b"x")]), str(tmp_path / "inside"))
    assert read_files(tmp_path) == {}


def test_extraction_quarantines_invalid_names_and_corrupt_archives(
    spark, tmp_path, output
):
    # Synthetic member names, including conflicting, overlong and unsafe paths.
    members = [
        "ok",
        "ok/under-a-file",
        "dir/a",
        "dir",
        "./dir//b",
        "n" * 300,
        "../out",
        "dir/.",
    ]
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    (landing_dir / "a.zip").write_bytes(make_zip([(name, b"x") for name in members]))
    corrupt_zip = make_zip([("fine", b"1"), ("bad", b"abc")]).replace(b"abc", b"abd")
    (landing_dir / "b.zip").write_bytes(corrupt_zip)
    for _ in range(2):
        loading.extract_archives(spark, str(landing_dir), output)
        assert set(published(spark, output, "files")) == {
            "a.zip/ok",
            "a.zip/dir/a",
            "a.zip/dir/b",
        }
    invalid_names = ["ok/under-a-file", "dir", "n" * 300, "dir/."]
    assert_same_rows(
        Store(spark, output)
        .read("quarantine")
        .selectExpr("member", "split(problem, ':')[0]"),
        [(name, "impossible_name") for name in invalid_names]
        + [("../out", "unsafe_name"), (None, "unreadable_archive")],
    )


def test_large_group_splits_into_bounded_archives_regardless_of_row_order(spark):
    rows = [("hot", f"{n}.csv", bytes([n]) * 500) for n in range(120)]
    rows += [("cold/..", "0.csv", b""), (None, "huge", b"x" * 9000)]

    def pack(input_rows, num_partitions):
        members_df = spark.createDataFrame(
            input_rows, "day string, member string, content binary"
        )
        return archives.pack_archives(
            members_df.repartition(num_partitions), ["day"], 4000, 30
        )

    packed_df = pack(rows, 1)
    assert_same_rows(packed_df, pack(rows[::-1], 5))
    assert_same_rows(
        archives.unpack_archives(packed_df).select("day", "member", "content"), rows
    )
    archive_rows = packed_df.collect()
    assert len({row.archive_name for row in archive_rows}) == len(archive_rows)
    for row in archive_rows:
        entries = zipfile.ZipFile(io.BytesIO(row.content)).infolist()
        assert len(entries) == 1 or sum(entry.file_size for entry in entries) <= 4000
        assert {entry.compress_type for entry in entries} == {zipfile.ZIP_STORED}


def test_corrupt_archives_do_not_fail_the_job(spark):
    # Corrupt each byte of a synthetic archive in turn.
    methods = (
        zipfile.ZIP_STORED,
        zipfile.ZIP_DEFLATED,
        zipfile.ZIP_BZIP2,
        zipfile.ZIP_LZMA,
    )
    corrupt_zips = [
        (
            f"{method}-{pos}-{mask}",
            valid_zip[:pos] + bytes([valid_zip[pos] ^ mask]) + valid_zip[pos + 1 :],
        )
        for method in methods
        for valid_zip in [make_zip([("é.csv", b"wind" * 9)], method)]
        for pos in range(len(valid_zip))
        for mask in (1, 32, 255)
    ]
    entries = archives.unpack_archives(named(spark, corrupt_zips)).collect()
    assert len(entries) == len(corrupt_zips)
    assert {row.content for row in entries} == {None, b"wind" * 9}


def test_replaced_archive_leaves_no_stale_files(spark, tmp_path, output):
    (tmp_path / "landing").mkdir()
    original_zip = make_zip([("A.csv", b"1"), ("B.csv", b"2")])
    for content, names in (
        (original_zip, "AB"),
        (make_zip([("B.csv", b"3")]), "B"),
        (original_zip[:-9], ""),
    ):
        (tmp_path / "landing/w.zip").write_bytes(content)
        extracted_df = loading.extract_archives(
            spark, str(tmp_path / "landing"), output
        )
        assert_same_rows(
            extracted_df.select("name"), [(f"{name}.csv",) for name in names]
        )
        assert set(published(spark, output, "files")) == {
            f"w.zip/{name}.csv" for name in names
        }


def test_repacking_with_new_size_limit_leaves_no_stale_archives(spark, output):
    rows = [
        (n, f"{n}.csv", 2023, support.DEFAULT_ARRIVAL_TIME, b"x" * 100)
        for n in range(4)
    ]
    downloads_df = spark.createDataFrame(rows, SCHEMAS["station_files"])
    for max_bytes, archive_count in ((150, 4), (10_000, 1)):
        assert loading.pack_downloads(downloads_df, output, max_bytes).count() == 4
        assert len(published(spark, output, "archives")) == archive_count


def test_member_exceeding_row_size_limit_does_not_break_parsing(spark):
    buffer, member_size = io.BytesIO(), 129 << 24
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED, compresslevel=1) as archive:
        archive.writestr("A.csv", support.make_station_csv(support.report()))
        with archive.open("notes.txt", "w", force_zip64=True) as member:
            member.writelines([bytes(1 << 24)] * 129)
    archives_df = named(spark, [("big.zip", buffer.getvalue())]).toDF(
        "archive_name", "content"
    )
    assert_same_rows(
        archives.parse_archives(archives_df).select("member", "problem"),
        [("A.csv", None)],
    )
    assert (
        archives.describe_members(archives_df).collect()[1]["size"]
        == member_size
        > 2**31
    )


def test_small_chunk_size_preserves_member_content(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(archives, "CHUNK_BYTES", 4000)
    monkeypatch.setattr(archives, "HELD_BYTES", 0)
    lines = [support.report(wind=n, REM="é" * 30 * n) for n in range(100)]
    headers = {
        "A.csv": support.HEADER,
        "B.csv": support.make_csv_line(reversed(FIELDS)),
    }
    members = {
        name: support.make_station_csv(*lines, header=headers[name]) for name in headers
    }
    archives_df = named(spark, [("a", make_zip(members.items()))]).toDF(
        "archive_name", "content"
    )
    parsed_df = archives.parse_archives(archives_df).select(
        "problem", "HourlyWindSpeed"
    )
    assert_same_rows(
        parsed_df, [("reordered", None), *[(None, str(n)) for n in range(100)]]
    )
    chunks = archives.unpack_archives(archives_df, "A").orderBy("chunk").collect()
    assert (
        len(chunks) > 9 and b"".join(row.content for row in chunks) == members["A.csv"]
    )
    assert archives.extract_members(archives_df, str(tmp_path)).collect() == []
    assert read_files(tmp_path / "a") == members


def test_rejected_files_are_quarantined_in_the_same_pass(spark, output):
    files_df = named(
        spark,
        [("good", support.make_station_csv(support.report())), ("bad", b"<html>")],
    )
    assert loading.load_station_files(files_df, output).columns == ["path", *FIELDS]
    stored_df = (
        Store(spark, output).read("observations").select("path", "status", "problem")
    )
    assert_same_rows(
        stored_df, [("good", "accepted", None), ("bad", "quarantined", "no_header")]
    )


def test_folder_parser_matches_file_parser_for_special_file_names(
    spark, tmp_path, awkward_tables
):
    downloads = slow.table(awkward_tables, "station_files")
    contents = {f"é {file['file_id']}+%41#.csv": file["content"] for file in downloads}
    for name, content in {**contents, "_hidden.csv": b"x", "other.CSV": b"x"}.items():
        (tmp_path / name).write_bytes(content)
    assert_same_rows(
        station_csv.parse_station_folder(spark, str(tmp_path)),
        station_csv.parse_station_files(named(spark, list(contents.items()))),
    )


def assert_matches_python_parser(spark, lines):
    content = support.make_station_csv(*lines)
    parsed_df = station_csv.read_observations(
        named(spark, [("a", content)]), FIELDS[:6]
    ).drop("path")
    expected = [
        tuple(record[field] for field in FIELDS[:6]) for record in slow.records(content)
    ]
    assert support.to_tuples(parsed_df) == expected


def test_truncated_lines_match_python_parser(spark):
    rng = random.Random(0)
    lines = []
    for _ in range(400):
        fields = [
            "".join(rng.choices('a,"" \\#', k=rng.randrange(4))) for _ in range(4)
        ]
        line = support.make_csv_line(
            fields, rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        )
        lines += [line[:length] for length in range(len(line) + 1)]
    assert_matches_python_parser(spark, lines)


def test_extra_fields_are_ignored(spark):
    assert_matches_python_parser(spark, ["a,b" + ",x" * 50_000, '"c"'])


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.lists(st.text(st.characters(codec="utf-8", exclude_characters="\r\n"))))
)
def test_arbitrary_text_round_trips_through_csv(spark, rows):
    assert_matches_python_parser(
        spark, [support.make_csv_line(fields) for fields in rows]
    )


def test_small_files_are_combined_into_few_partitions(spark, tmp_path):
    for index in range(2_000):
        (tmp_path / f"{index}.csv").write_bytes(
            support.make_station_csv(support.report(name=index))
        )
    with support.settings(spark, {"spark.sql.files.openCostInBytes": "4m"}):
        parsed_df = station_csv.parse_station_folder(spark, str(tmp_path), ["NAME"])
        rows = parsed_df.select("NAME", F.spark_partition_id()).collect()
    assert sorted(int(name) for name, _ in rows) == list(range(2_000))
    assert (
        len({partition_id for _, partition_id in rows})
        <= spark.sparkContext.defaultParallelism
    )


def test_missing_folder_raises_but_empty_folder_returns_no_rows(spark, tmp_path):
    assert station_csv.parse_station_folder(spark, str(tmp_path), ["NAME"]).isEmpty()
    with pytest.raises(FileNotFoundError):
        station_csv.parse_station_folder(spark, str(tmp_path / "absent"))
