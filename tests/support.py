"""Test data builders and order-insensitive row assertions."""

import contextlib
import csv
import datetime
import io
import math
import warnings
import zipfile
from collections.abc import Iterable, Iterator

import duckdb
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from isotach import schema
from isotach.sources.tables import SCHEMAS, table_path

FIELD_ALIASES = {
    "station": "STATION",
    "date": "DATE",
    "lat": "LATITUDE",
    "lon": "LONGITUDE",
    "name": "NAME",
    "type": "REPORT_TYPE",
    "wind": schema.WIND_SPEED,
    "gust": schema.WIND_GUST,
    "direction": schema.WIND_DIRECTION,
    "temperature": schema.TEMPERATURE,
    "dew_point": schema.DEW_POINT,
    "humidity": schema.HUMIDITY,
    "pressure": schema.PRESSURE,
    "rain": schema.PRECIPITATION,
    "sky": schema.SKY,
    "weather": schema.WEATHER_TYPE,
}
REPORT_DEFAULTS = {
    "station": "A",
    "date": "2023-01-01T00:00:00",
    "lat": "10.5",
    "lon": "-20.25",
    "type": "FM-15",
}
DEFAULT_ARRIVAL_TIME = datetime.datetime(2025, 1, 1)
OBSERVATION_SCHEMA = pa.schema(
    [(field, pa.string()) for field in schema.FIELDS]
    + [("arrived_at", pa.timestamp("us"))]
)


def report(arrived_at: datetime.datetime = DEFAULT_ARRIVAL_TIME, **fields) -> dict:
    """Build an observation from column names or aliases, casting non-null ``fields`` to strings."""
    row = {"arrived_at": arrived_at}
    for name, value in {**REPORT_DEFAULTS, **fields}.items():
        if isinstance(value, datetime.datetime):
            value = value.isoformat()
        row[FIELD_ALIASES.get(name, name)] = None if value is None else str(value)
    return row


def at(start: str, **offset: float) -> datetime.datetime:
    return datetime.datetime.fromisoformat(start) + datetime.timedelta(**offset)


def make_observation_table(reports: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(reports), OBSERVATION_SCHEMA)


def observations(spark: SparkSession, reports: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(
        make_observation_table(reports), SCHEMAS["observations"]
    )


def make_csv_line(fields: Iterable[str | None], quoting: int = csv.QUOTE_ALL) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
    return buffer.getvalue()


def make_record_line(row: dict, quoting: int = csv.QUOTE_ALL) -> str:
    return make_csv_line([row.get(field) for field in schema.FIELDS], quoting)


HEADER = make_csv_line(schema.FIELDS)


def make_station_csv(
    *records: dict | str, header: str = HEADER, end: str = "\n"
) -> bytes:
    lines = [
        record if isinstance(record, str) else make_record_line(record)
        for record in records
    ]
    return "".join(line + end for line in (header, *lines)).encode()


def make_zip(
    members: Iterable[tuple[str, bytes]], compression: int = zipfile.ZIP_STORED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive, warnings.catch_warnings():
        warnings.filterwarnings("ignore", "Duplicate name")
        for name, data in members:
            archive.writestr(zipfile.ZipInfo(name), data, compression)
    return buffer.getvalue()


def fail_first_attempt(df: DataFrame) -> DataFrame:
    """Make each task fail its first attempt after emitting all of its rows."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")

    return df.mapInArrow(yield_then_fail, df.schema)


@contextlib.contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def run_sql(tables_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.sql(
                f"CREATE VIEW {name} AS FROM '{table_path(tables_dir, name)}'"
            )
        return connection.sql(sql).to_arrow_table()


def to_tuples(rows: DataFrame | pa.Table | Iterable) -> list[tuple]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*[column.to_pylist() for column in rows.columns])
    return [tuple(row) for row in rows]


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    actual, expected = (
        sorted(to_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        rows_match = len(actual_row) == len(expected_row) and all(
            _close(a, b, tolerance) for a, b in zip(actual_row, expected_row)
        )
        assert rows_match, f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _close(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b


def _sort_key(row: tuple) -> tuple:
    """Sort by non-numeric values first so that floating-point error does not reorder rows."""
    non_numeric = [repr(value) for value in row if not isinstance(value, (int, float))]
    numeric = [
        round(value + 1.234e-7, 5) for value in row if isinstance(value, (int, float))
    ]
    return non_numeric, [value is None for value in row], numeric
