"""Helpers for running whole-file operations in Python workers: HTTP, ZIP and raw file access."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Rows = Iterator[dict]

BATCH_ROWS = 1024
BATCH_BYTES = 8 << 20
INPUT_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
INPUT_BYTES = 4 << 20
# Approximate number of bytes of a batch converted to Python objects at a time.
SLICE_BYTES = 1 << 20


def map_files(
    rows: DataFrame,
    task: Callable[[Rows], Rows],
    keep: list[str],
    extra_schema: str = "",
) -> DataFrame:
    """Stream each partition through ``task``, which takes and yields rows as dictionaries.

    The result has the input columns in ``keep`` followed by the columns declared in
    ``extra_schema``. Columns missing from a yielded row are null. Input and output are transferred
    in batches of bounded size.
    """
    limit_arrow_batch_size(rows.sparkSession)
    passthrough_fields = [rows.schema[name] for name in keep]
    schema = StructType(
        passthrough_fields
        + (StructType.fromDDL(extra_schema).fields if extra_schema else [])
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return to_batches(task(to_rows(batches)), arrow_schema)

    return rows.mapInArrow(process_partition, schema)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Set an Arrow batch size limit suited to whole files, unless the session already has one.

    A worker needs several times the batch size in memory and retains it for later tasks. Spark
    reads the setting only when a job runs, so it must remain set.
    """
    if spark.conf.get(INPUT_BYTES_SETTING, None) is None:
        spark.conf.set(INPUT_BYTES_SETTING, INPUT_BYTES)


def to_rows(batches: Iterator[pa.RecordBatch]) -> Rows:
    """Yield rows as dictionaries, converting large batches in slices to avoid a full copy."""
    for batch in batches:
        rows_per_slice = max(
            len(batch) * SLICE_BYTES // max(batch.nbytes, SLICE_BYTES), 1
        )
        for start in range(0, len(batch), rows_per_slice):
            yield from batch[start : start + rows_per_slice].to_pylist()


def to_batches(rows: Rows, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Group rows into Arrow batches bounded by row count and content size."""
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += len(row.get("content") or b"")
        if buffered_bytes >= BATCH_BYTES or len(buffer) >= BATCH_ROWS:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)


def force_evaluation(rows: DataFrame) -> None:
    """Evaluate all rows to trigger the side effects of their tasks."""
    rows.write.format("noop").mode("append").save()


def columns_except(rows: DataFrame, *names: str) -> list[str]:
    """Return all column names except ``names``, for use as passthrough columns."""
    return [name for name in rows.columns if name not in names]
