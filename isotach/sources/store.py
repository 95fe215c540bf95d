"""A job's output folder, holding multiple tables that are committed atomically.

Every write goes to a new subfolder, and a commit is one small JSON file that lists the current
subfolders. An interrupted job therefore leaves the last committed snapshot readable, and a rerun
replaces results without deleting anything::

    output/_commits/00000002.json
    output/series/v00000001-3f9c01ab/part-*.parquet     superseded
    output/series/v00000002-77d04e52/part-*.parquet     current

A growing table can be partitioned by a SQL expression, its ``part``. A job then reads only the
partitions that it selects, and only modified partitions are compacted.

Only one job at a time may write to a folder.
"""

import functools
import json
import uuid
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from isotach.joins import null_safe_join
from isotach.sources import paths
from isotach.workspace import open_writers, run_concurrently, get_writer

# Upserts are stored as change sets and merged on read. After this many writes, affected partitions
# are rewritten. If less than REWRITE_SHARE of their rows changed, only the change sets are merged.
MAX_CHANGE_SETS = 16
REWRITE_SHARE = 0.1
# Below this partition count, a task can keep one output file open per partition.
OPEN_PARTS = 64


@dataclass
class _Entry:
    folders: list[str]
    schema: dict | None = None
    format: str = "parquet"
    key: list[str] = field(default_factory=list)
    changes: list[str] = field(default_factory=list)
    changed_rows: int = 0
    part: str | None = None
    writes: int = 0

    def only(self, partition_filter: Callable[[str], bool]) -> "_Entry":
        folders, changes = (
            [
                folder
                for folder in folder_list
                if partition_filter(_parse_partition_value(folder))
            ]
            for folder_list in (self.folders, self.changes)
        )
        return replace(self, folders=folders, changes=changes)


class Store:
    """The tables in ``root`` as of its last commit, plus this instance's uncommitted writes.

    ``notes`` holds small JSON metadata that is committed with the tables, such as a batch number.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._version = self._last_version()
        state = {"notes": {}, "entries": {}}
        if self._version:
            state = json.loads(paths.read_text(spark, self._commit_path(self._version)))
        self.notes = state["notes"]
        self._entries = {
            name: _Entry(**entry) for name, entry in state["entries"].items()
        }

    def __contains__(self, name: str) -> bool:
        return name in self._entries

    def tables(self) -> list[str]:
        """Return the table names that :meth:`read` accepts."""
        return [name for name, entry in self._entries.items() if entry.schema]

    def folders(self, name: str) -> list[str]:
        """Return the current subfolders of ``name``, the only ones that new readers need."""
        entry = self._entries[name]
        return [f"{self.root}/{folder}" for folder in entry.folders + entry.changes]

    def read(
        self, name: str, partition_filter: Callable[[str], bool] = lambda part: True
    ) -> DataFrame:
        """Read a table's current rows from the partitions whose values match the filter."""
        if name not in self:
            raise KeyError(f"no finished table {name!r} in {self.root}")
        entry = self._entries[name].only(partition_filter)
        rows = self._rows(entry)
        if not entry.changes:
            return rows
        changes = self._changes(entry)
        upserts_df = changes.filter(~F.col("_removed")).drop("_removed")
        return _drop_superseded_rows(
            rows.withColumn("_set", F.lit(0)).unionByName(upserts_df), changes, entry
        )

    def part(self, name: str) -> str:
        """Return the table's SQL partition expression."""
        return self._entries[name].part or "''"

    def replace(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        format: str = "parquet",
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and return it as stored."""
        folder = self._write(name, rows, partition_by, format)
        self._entries[name] = _Entry([folder], rows.schema.jsonValue(), format)
        return self.read(name)

    def create(
        self,
        name: str,
        rows: DataFrame,
        part: str | None,
        max_partitions: int | None = None,
    ) -> DataFrame:
        """Create or replace a table partitioned by the SQL expression ``part``.

        For upserts, the key must determine the partition. If ``max_partitions``, an upper bound on
        the partition count, is small, every task writes its rows directly to each partition. This
        avoids a shuffle and a sort, which suits bulk loads of wide rows.
        """
        skip_shuffle = max_partitions is not None and max_partitions < OPEN_PARTS
        with open_writers(self.spark, OPEN_PARTS if skip_shuffle else 0):
            folders = self._write_parts(name, rows, part, skip_shuffle)
        self._entries[name] = _Entry(folders, rows.schema.jsonValue(), part=part)
        return self.read(name)

    def replace_all(self, **tables: DataFrame) -> None:
        """Overwrite several tables concurrently with :meth:`replace`."""
        writes = [
            functools.partial(self.replace, name, rows) for name, rows in tables.items()
        ]
        run_concurrently(self.spark, *writes)

    def append(self, name: str, rows: DataFrame, part: str | None = None) -> DataFrame:
        """Add rows to an append-only table and return them as stored.

        If the table does not exist, it is created and partitioned by ``part``.
        """
        if name not in self:
            return self.create(name, rows, part)
        entry = self._entry_for_writing(name, rows)
        folders = self._write_parts(name, rows, entry.part)
        entry.folders += folders
        return self._scan(folders, rows.schema, "parquet")

    def upsert(
        self,
        name: str,
        rows: DataFrame,
        key: Sequence[str],
        remove: DataFrame | None = None,
        part: str | None = None,
    ) -> DataFrame:
        """Upsert ``rows``, replacing all stored rows with matching keys; return them as stored.

        Keys in ``remove`` but not in ``rows`` are deleted. Only the changes are written.
        """
        if name not in self:
            return self.create(name, rows, part)
        entry = self._entry_for_writing(name, rows)
        changes = rows.withColumn("_removed", F.lit(False))
        if remove is not None:
            tombstones_df = remove.select(*key, F.lit(True).alias("_removed"))
            changes = changes.unionByName(tombstones_df, allowMissingColumns=True)
        changes = changes.withColumn("_set", F.lit(len(entry.changes) + 1))
        folders = self._write_parts(name, changes, entry.part)
        entry.key = list(key)
        entry.changes += folders
        written_df = self._scan(folders, changes.schema, "parquet")
        entry.changed_rows += written_df.count()
        return written_df.filter(~F.col("_removed")).drop("_removed", "_set")

    def new_folder(self, name: str) -> str:
        """Allocate a new folder for non-tabular artifacts, such as a model or images."""
        self._entries[name] = _Entry([self._unused(name)])
        return self.folders(name)[0]

    def commit(self) -> None:
        """Atomically make all pending writes visible to readers."""
        entries = {name: asdict(entry) for name, entry in self._entries.items()}
        state = json.dumps({"notes": self.notes, "entries": entries})
        paths.create_file(
            self.spark, self._commit_path(self._version + 1), state.encode()
        )
        self._version += 1

    def _entry_for_writing(self, name: str, rows: DataFrame) -> _Entry:
        entry = self._entries[name]
        stored_schema = StructType.fromJson(entry.schema)
        if {
            column.name: column.dataType.simpleString() for column in stored_schema
        } != dict(rows.dtypes):
            raise ValueError(
                f"table {name!r} has the columns {stored_schema.toDDL()}, not {rows.dtypes}"
            )
        if entry.writes >= MAX_CHANGE_SETS:
            self._consolidate(name, entry)
        entry.writes += 1
        return entry

    def _consolidate(self, name: str, entry: _Entry) -> None:
        folder_counts = Counter(map(_parse_partition_value, entry.folders))
        affected_partitions = {
            part for part in folder_counts if folder_counts[part] > 1
        } | set(map(_parse_partition_value, entry.changes))
        pruned_entry = entry.only(affected_partitions.__contains__)
        if (
            entry.changes
            and entry.changed_rows < REWRITE_SHARE * self._rows(pruned_entry).count()
        ):
            changes = self._changes(entry)
            merged_df = _drop_superseded_rows(changes, changes, entry).withColumn(
                "_set", F.lit(1)
            )
            entry.changes, entry.writes = (
                self._write_parts(name, merged_df, entry.part),
                1,
            )
        else:
            compacted_folders = self._write_parts(
                name, self.read(name, affected_partitions.__contains__), entry.part
            )
            entry.folders = (
                entry.only(lambda part: part not in affected_partitions).folders
                + compacted_folders
            )
            entry.changes, entry.changed_rows, entry.writes = [], 0, 0

    def _rows(self, entry: _Entry) -> DataFrame:
        return self._scan(
            entry.folders, StructType.fromJson(entry.schema), entry.format
        )

    def _changes(self, entry: _Entry) -> DataFrame:
        schema = (
            StructType.fromJson(entry.schema)
            .add("_removed", "boolean")
            .add("_set", "integer")
        )
        return self._scan(entry.changes, schema, "parquet")

    def _commit_path(self, version: int) -> str:
        return f"{self.root}/_commits/{version:08d}.json"

    def _last_version(self) -> int:
        """Find the latest commit by exponential search, relying on contiguous version numbers."""
        latest_version, step = 0, 1
        while step:
            if paths.exists(self.spark, self._commit_path(latest_version + step)):
                latest_version = latest_version + step
                step = step * 2
            else:
                step //= 2
        return latest_version

    def _unused(self, name: str) -> str:
        return f"{name}/v{self._version + 1:08d}-{uuid.uuid4().hex[:8]}"

    def _write(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        format: str = "parquet",
    ) -> str:
        folder = self._unused(name)
        writer = get_writer(rows).format(format).option("ignoreNullFields", False)
        writer.partitionBy(list(partition_by)).save(f"{self.root}/{folder}")
        return folder

    def _write_parts(
        self, name: str, rows: DataFrame, part: str | None, skip_shuffle: bool = False
    ) -> list[str]:
        if not part:
            return [self._write(name, rows)]
        rows = rows.withColumn("part", F.expr(part))
        folder = self._write(
            name, rows if skip_shuffle else rows.hint("rebalance", "part"), ["part"]
        )
        partition_folders = paths.list_subfolders(self.spark, f"{self.root}/{folder}")
        return [
            f"{folder}/{partition_folder}" for partition_folder in partition_folders
        ]

    def _scan(self, folders: list[str], schema: StructType, format: str) -> DataFrame:
        reader = self.spark.read.format(format).schema(schema)
        rows = reader.load([f"{self.root}/{folder}" for folder in folders])
        return rows if rows.columns == schema.names else rows.select(schema.names)


def publish(
    rows: DataFrame, output: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite a single table in an output folder, commit, and return it as stored."""
    store = Store(rows.sparkSession, output)
    stored_df = store.replace(name, rows, partition_by)
    store.commit()
    return stored_df


def _parse_partition_value(folder: str) -> str:
    return folder.partition("/part=")[2]


def _drop_superseded_rows(
    rows: DataFrame, changes: DataFrame, entry: _Entry
) -> DataFrame:
    """Drop every row whose key appears in a later change set (a higher ``_set``)."""
    latest_sets_df = changes.groupBy(entry.key).agg(F.max("_set").alias("_newest"))
    joined_df = null_safe_join(
        rows, latest_sets_df, entry.key, "left", entry.changed_rows
    )
    return joined_df.filter(F.col("_set") == F.coalesce("_newest", F.lit(0))).drop(
        "_set", "_newest"
    )
