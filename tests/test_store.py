"""Tests for the output table store and the shared workspace."""

import random
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from isotach import workspace
from isotach.sources import store as store_module
from isotach.sources.store import Store, publish
from tests.support import assert_same_rows


@pytest.fixture
def rows(spark):
    return lambda *pairs: spark.createDataFrame(
        pairs, "key string, value int"
    ).coalesce(1)


def test_commit_publishes_tables_atomically(spark, rows, output):
    store = Store(spark, output)
    store.replace("a", rows(("x", 1)))
    store.append("b", rows(("y", 2)))
    assert Store(spark, output).tables() == []
    with pytest.raises(KeyError, match="no finished table"):
        Store(spark, output).read("a")
    store.commit()
    assert sorted(Store(spark, output).tables()) == ["a", "b"]


def test_reader_keeps_snapshot_when_table_is_replaced(spark, rows, output):
    snapshot_df = publish(rows(("x", 1)), output, "a")
    publish(rows(("y", 2)), output, "a")
    assert_same_rows(snapshot_df, [("x", 1)])
    assert_same_rows(Store(spark, output).read("a"), [("y", 2)])


def test_partitioned_tables_preserve_schema_even_if_empty(rows, output):
    pairs = [("01", 1), (None, 2)]
    assert_same_rows(publish(rows(*pairs), output, "a", ["key"]), pairs)
    assert publish(rows(), output, "a", ["key"]).columns == ["key", "value"]


@pytest.mark.parametrize("share, rewritten", [(0.1, True), (100, False)])
def test_upsert_replaces_and_deletes_by_key(
    spark, rows, output, monkeypatch, share, rewritten
):
    monkeypatch.setattr(store_module, "MAX_CHANGE_SETS", 2)
    monkeypatch.setattr(store_module, "REWRITE_SHARE", share)
    expected = []
    for changes, deletes in [
        ([("a", 1), ("a", 2), ("b", 1), ("d", 1), (None, 1)], []),
        ([("a", 3), ("c", 1)], ["a", "b", "d"]),
        ([("b", 2), (None, 2), (None, 3)], ["c"]),
        ([], [None]),
        ([("c", 2)], []),
    ]:
        store = Store(spark, output)
        written_df = store.upsert(
            "t", rows(*changes), ["key"], rows(*[(key, 0) for key in deletes])
        )
        store.commit()
        expected = [
            row for row in expected if row[0] not in [*dict(changes), *deletes]
        ] + changes
        assert_same_rows(written_df, changes)
        assert_same_rows(Store(spark, output).read("t"), expected)
        assert len(store.folders("t")) <= 3
    assert ("/v00000001-" not in store.folders("t")[0]) == rewritten


def test_upsert_rejects_schema_mismatch(spark, rows, output):
    store = Store(spark, output)
    store.replace("a", rows(("x", 1)))
    for invalid_df in (
        rows(("x", 1)).drop("value"),
        rows(("x", 1)).withColumn("value", F.lit("1")),
    ):
        with pytest.raises(ValueError, match="has the columns"):
            store.upsert("a", invalid_df, ["key"])


@pytest.mark.parametrize("appending", [True, False])
def test_only_modified_partitions_are_compacted(
    spark, rows, output, monkeypatch, appending
):
    monkeypatch.setattr(store_module, "MAX_CHANGE_SETS", 2)
    store = Store(spark, output)
    store.create("t", rows(("old", 0), ("new", 0)), part="left(key, 3)")
    [unmodified_folder] = [
        folder for folder in store.folders("t") if folder.endswith("=old")
    ]
    for value in range(1, 6):
        df = rows(("new", value))
        written_df = (
            store.append("t", df) if appending else store.upsert("t", df, ["key"])
        )
        assert_same_rows(written_df, df)
        assert unmodified_folder in store.folders("t") and len(store.folders("t")) <= 4
    expected = [("new", value) for value in range(0 if appending else 5, 6)]
    assert_same_rows(store.read("t", lambda partition: partition == "new"), expected)
    assert_same_rows(store.read("t"), [("old", 0), *expected])


def test_store_loads_latest_commit(spark, output):
    for commit_number in range(20):
        store = Store(spark, output)
        assert store.notes.get("number", -1) == commit_number - 1
        store.notes["number"] = commit_number
        store.commit()


def test_conflicting_commit_fails(spark, output):
    first_writer = Store(spark, output)
    second_writer = Store(spark, output)
    first_writer.commit()
    with pytest.raises(FileExistsError):
        second_writer.commit()


def test_intermediate_results_use_configured_checkpoint_dir(spark, rows):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    with workspace.spooled(rows(("x", 1))) as df:
        assert all(str(checkpoint_dir) in file for file in df.inputFiles())
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    df = workspace.checkpoint(rows(("x", 1)))
    assert set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
    assert_same_rows(df, [("x", 1)])


def test_spooled_files_are_cleaned_up_on_error(rows):
    with pytest.raises(RuntimeError, match="stopped"), workspace.spooled(
        rows(("x", 1))
    ) as df:
        [file] = [Path(urlparse(file).path) for file in df.inputFiles()]
        assert file.exists()
        raise RuntimeError("stopped")
    assert not file.parents[1].exists() and file.parents[2].exists()


def test_binary_content_is_stored_in_small_row_groups(spark, output):
    rng = random.Random(0)
    files = pa.table({"content": [rng.randbytes(1 << 20) for _ in range(60)]})
    stored_df = publish(spark.createDataFrame(files).coalesce(1), output, "files")
    [metadata] = [
        pq.read_metadata(urlparse(file).path) for file in stored_df.inputFiles()
    ]
    sizes = [
        metadata.row_group(index).num_rows for index in range(metadata.num_row_groups)
    ]
    assert sum(sizes) == 60 and max(sizes) <= 20


def test_replace_all_commits_nothing_if_any_write_fails(spark, rows, output):
    failing_df = rows(("x", 1)).select(
        F.raise_error("broken").cast("int").alias("value")
    )
    with pytest.raises(PySparkException, match="broken"):
        Store(spark, output).replace_all(good=rows(("x", 1)), bad=failing_df)
    assert Store(spark, output).tables() == []


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
