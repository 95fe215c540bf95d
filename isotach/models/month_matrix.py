"""A distributed matrix with one row per location, one column per month, and missing values.

Rows are never collected to the driver, only sums across all rows. These hold a few values per
month, and four-digit years allow fewer than 120,000 months.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotach.arrays import from_matrix, to_matrix
from isotach.schema import LOCATION
from isotach.workspace import checkpoint

# Maximum number of matrix cells that a task materializes at a time.
BLOCK_CELLS = 4_000_000


class MonthMatrix:
    """A matrix of one ``value`` per location and ``month``. ``months`` holds the column labels."""

    def __init__(self, monthly_df: DataFrame):
        entries = F.collect_list(F.struct("month", "value")).alias("entries")
        self.rows = checkpoint(monthly_df.groupBy(*LOCATION).agg(entries))
        months = (
            self.rows.select(F.inline("entries")).agg(F.collect_set("month")).first()[0]
        )
        self.months = sorted(months)

    def total(self, func: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Sum ``func(block)`` over all row blocks. Missing values in a block are NaN."""
        months = self.months
        empty_result = func(np.empty((0, len(months))))

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            total = np.ravel(
                sum((func(block) for _, block in _iter_blocks(batches, months)), 0.0)
            )
            nonzero_indices = np.flatnonzero(total)
            yield pa.record_batch(
                {"cell": nonzero_indices, "sum": total[nonzero_indices]}
            )

        partial_sums_df = self.rows.mapInArrow(sum_partition, "cell bigint, sum double")
        sums = partial_sums_df.groupBy("cell").agg(F.sum("sum").alias("sum")).toArrow()
        total = np.zeros(empty_result.size)
        total[sums["cell"].to_numpy()] = sums["sum"].to_numpy()
        return total.reshape(empty_result.shape)

    def per_month(self, **columns: np.ndarray | pa.Array) -> DataFrame:
        """Create a DataFrame with one row per ``month`` from the given column arrays."""
        table = pa.table({"month": pa.array(self.months, pa.string()), **columns})
        return self.rows.sparkSession.createDataFrame(table)

    def with_arrays(
        self, func: Callable[..., Sequence], *names: str, rows: DataFrame | None = None
    ) -> DataFrame:
        """Return each location with its row of each ``func(block)`` matrix as a named array column.

        Pass ``rows`` to use a different set of rows over the same months. Any array columns after
        ``entries`` are passed to ``func`` as additional matrices.
        """
        months = self.months
        rows = self.rows if rows is None else rows
        extra_cols = rows.columns[rows.columns.index("entries") + 1 :]

        def transform_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk, block in _iter_blocks(batches, months):
                arrays = map(
                    from_matrix,
                    func(block, *[to_matrix(chunk[name]) for name in extra_cols]),
                )
                locations = chunk.select(LOCATION).columns
                yield pa.record_batch([*locations, *arrays], [*LOCATION, *names])

        array_fields = ", ".join(f"{name} array<double>" for name in names)
        return rows.mapInArrow(
            transform_partition, f"lat string, lon string, {array_fields}"
        )


def _iter_blocks(
    batches: Iterator[pa.RecordBatch], months: list[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield slices of each batch together with their dense matrix blocks."""
    max_rows = BLOCK_CELLS // max(len(months), 1)
    month_labels = pa.array(months, pa.string())
    for batch in batches:
        for offset in range(0, batch.num_rows, max_rows):
            chunk = batch.slice(offset, max_rows)
            entries = pc.list_flatten(chunk["entries"])
            rows = np.arange(chunk.num_rows).repeat(
                pc.list_value_length(chunk["entries"])
            )
            columns = pc.index_in(entries.field("month"), month_labels).to_numpy()
            block = np.full((chunk.num_rows, len(months)), np.nan)
            block[rows, columns] = entries.field("value").to_numpy()
            yield chunk, block
