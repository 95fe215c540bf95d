"""Tests for atomic file publishing and manifest-based reads."""

import random

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from isotach.sources import files, publishing, station_csv
from isotach.sources.publishing import publish_files, read_manifest
from tests import brute_force as slow
from tests import support
from tests.support import assert_same_rows, fail_first_attempt
from tests.test_files import named, read_files


def visible(folder) -> dict[str, bytes]:
    return {
        name: data for name, data in read_files(folder).items() if "_ledger" not in name
    }


def test_publish_upserts_files_and_updates_manifest(spark, tmp_path):
    folder = tmp_path / "a folder%20"
    initial_df = named(spark, [("a", b"1"), ("x/é b", b""), ("skipped", None)])
    manifest_df = publish_files(initial_df.withColumn("year", F.lit(2023)), str(folder))
    assert_same_rows(manifest_df, [(2023, "a", 1), (2023, "x/é b", 0)])
    publish_files(named(spark, [("a", b"22"), ("c", b"3")]), str(folder))
    assert visible(folder) == {"a": b"22", "x/é b": b"", "c": b"3"}
    for list_fn in (read_manifest, files.list_files):
        assert_same_rows(
            list_fn(spark, str(folder)), [("a", 2), ("x/é b", 0), ("c", 1)]
        )
    assert not list(folder.rglob("staged"))


def test_failed_job_publishes_nothing(spark, tmp_path):
    publish_files(named(spark, [("old", b"kept")]), str(tmp_path))
    # Synthetic malicious paths: a path traversal, then an existing and a new file used as a directory.
    for invalid_path in ("../x", "old/x", "new/x"):
        df = named(spark, [("old", b"lost")]).union(
            named(spark, [("new", b"1"), (invalid_path, b"x")])
        )
        with pytest.raises(Exception, match="unsafe_name|impossible_name"):
            publish_files(df, str(tmp_path))
        assert visible(tmp_path) == {"old": b"kept"}
    assert_same_rows(read_manifest(spark, str(tmp_path)), [("old", 4)])


def test_failed_bundle_job_publishes_no_archive(spark, tmp_path):
    rows = [("fine", "a", b"1"), ("../escapes", "a", b"2")]
    bundles_df = spark.createDataFrame(rows, ["bundle", "member", "content"]).coalesce(
        1
    )
    with pytest.raises(Exception, match="unsafe_name"):
        publishing.publish_bundles(bundles_df, str(tmp_path))
    assert read_files(tmp_path) == {}


@pytest.mark.parametrize(
    "save", [publishing._save_as_format, publishing._save_directly]
)
def test_only_successful_task_attempts_are_published(spark, tmp_path, save):
    class FlakyDataSource(publishing._WholeFileDataSource):
        def stage(self, rows, staged):
            if TaskContext.get().attemptNumber() == 0:
                staged.write("of-a-lost-task", [b"x"])
                raise RuntimeError("executor lost")
            return super().stage(rows, staged)

    df = named(spark, [("a", b"1")])
    publishing._publish(
        df, FlakyDataSource, df.select().schema, str(tmp_path), None, save
    )
    assert visible(tmp_path) == {"a": b"1"} and not list(
        tmp_path.rglob("of-a-lost-task")
    )


def test_next_job_completes_publish_interrupted_after_commit(
    spark, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(publishing._Job, "move_into", lambda *_: 1 / 0)
        publish_files(
            named(spark, [("a", b"1"), ("b", b"2"), ("c", b"3")]), str(tmp_path)
        )
    [staged_path] = tmp_path.rglob("a")
    staged_path.rename(tmp_path / "a")
    publish_files(fail_first_attempt(named(spark, [("c", b"new")])), str(tmp_path))
    assert visible(tmp_path) == {"a": b"1", "b": b"2", "c": b"new"}


def test_split_parsing_matches_whole_file_parsing(spark, tmp_path, awkward_tables):
    downloads = slow.table(awkward_tables, "station_files")
    contents = [
        (f"{file['data_year']}/é {file['file_id']}", file["content"])
        for file in downloads
    ]
    unlisted = "unlisted", support.make_station_csv("x")
    files.write_files(named(spark, [*contents, unlisted]), str(tmp_path))
    rng = random.Random(0)
    sizes = [
        (path, rng.choice([len(data)] * 4 + [None, 0, 99_999]))
        for path, data in contents
    ]
    manifest_df = spark.createDataFrame(sizes, "path string, size long")
    result_df = station_csv.parse_listed_files(
        manifest_df, str(tmp_path), split_bytes=20_011
    )
    assert_same_rows(result_df, station_csv.parse_station_files(named(spark, contents)))


def test_every_line_belongs_to_exactly_one_split(tmp_path):
    content = b"DATE\n1\n\n22\r\n333\n4444"
    (tmp_path / "file").write_bytes(content)
    for split_size in range(1, len(content) + 1):
        bodies = []
        for start in range(0, len(content), split_size):
            with (tmp_path / "file").open("rb") as file:
                parts = station_csv.split_at_line_boundaries(
                    file, ["DATE"], 5, start, start + split_size
                )
                bodies += [part["content"].removeprefix(b"DATE\n") for part in parts]
        assert b"DATE\n" + b"".join(bodies) == content


def test_reads_listed_file_in_parallel_and_reports_missing_files(spark, tmp_path):
    (tmp_path / "a").write_bytes(support.make_station_csv(*map(str, range(30_000))))
    manifest_df = spark.createDataFrame(zip(["a", "gone", "../a", None]), "path string")
    parsed_df = station_csv.parse_listed_files(
        manifest_df, str(tmp_path), ["STATION"], 10_000
    )
    rows = parsed_df.withColumn("task", F.spark_partition_id()).collect()
    assert sorted(int(row.STATION) for row in rows if not row.problem) == list(
        range(30_000)
    )
    assert len({row.task for row in rows if not row.problem}) > 7
    problems = {row.path: row.problem for row in rows if row.problem}
    assert problems == {"gone": "missing", "../a": "unsafe_name", None: "missing"}


def test_sharded_folder_is_listed_in_parallel(spark, tmp_path):
    paths = [
        f"2023/{shard:02}/{name}.csv" for shard in range(40) for name in range(5)
    ] + ["top"]
    files.write_files(named(spark, [(path, b"") for path in paths]), str(tmp_path))
    listing_df = files.list_files(spark, str(tmp_path), levels=2)
    rows = listing_df.withColumn("task", F.spark_partition_id()).collect()
    assert sorted(row.path for row in rows) == paths
    assert max(map(len, slow.group_by(rows, lambda row: row.task).values())) < 70
