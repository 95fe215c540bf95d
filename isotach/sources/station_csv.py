"""Parse station CSV from a folder or a binary ``content`` column with Spark's CSV parser.

Input is UTF-8 with an optional byte-order mark, LF or CRLF line endings, and no multiline fields.
Files are therefore split into lines first, so an unbalanced quote can corrupt only its own line.
"""

import math
import re
from collections.abc import Callable, Iterator, Sequence
from typing import BinaryIO

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isotach.functions.clock import is_valid_timestamp
from isotach.functions.names import UNSAFE_PATH_PATTERN
from isotach.schema import FIELDS, is_header, build_string_schema
from isotach.sources import paths
from isotach.sources.files import SharedFolder, list_visible_files
from isotach.sources.ranges import open_byte_range
from isotach.sources.tasks import Rows, columns_except, map_files
from isotach.workspace import checkpoint, get_max_partition_bytes, get_task_count

SPLIT_BYTES = 64 << 20
PART_BYTES = 8 << 20
CSV_OPTIONS = {
    "escape": '"',
    "lineSep": "\n",
    # Lines never contain a line feed, so this disables an escape character that is otherwise NUL.
    "charToEscapeQuoteEscaping": "\n",
    "columnNameOfCorruptRecord": "misfit",
    # A line with more fields than this would fail the job, and corrupt text can contain very many.
    "maxColumns": str(1 << 21),
}
QUOTED_FIELD = r'(?<![^,])"(?:[^"]++|"")*+"?'
QUOTED_NAME = r'(?<![^,])"(\w+)(?:"(?![^,])|(?![\s\S]))'
# Fast path: nearly all files use one of these exact headers, which avoids regex matching.
STANDARD_HEADERS = [
    ",".join(quote + field + quote for field in FIELDS) + line_ending
    for quote in ('"', "")
    for line_ending in ("", "\r")
]


def classify_header() -> Column:
    """Classify a file's header as ``accepted`` if it has exactly the expected fields in order.

    Otherwise the status is ``empty``, ``reordered`` or ``no_header``. Fields are parsed by
    position, so no records are read from such files.
    """
    line = F.substring_index(F.col("content").cast("string"), "\n", 1)
    stripped_line = F.regexp_replace(F.make_valid_utf8(line), r"\A\uFEFF|\r\z", "")
    names = F.regexp_replace(stripped_line, QUOTED_NAME, "$1")
    sorted_names = F.array_join(F.sort_array(F.split(names, ",")), ",")
    return (
        F.when(line.isin(STANDARD_HEADERS), "accepted")
        .when(F.length("content") == 0, "empty")
        .when(names == ",".join(FIELDS), "accepted")
        .when(sorted_names == ",".join(sorted(FIELDS)), "reordered")
        .otherwise("no_header")
    )


def judge_header(line: bytes) -> str:
    """Apply the :func:`classify_header` rules in Python to a first line with its line ending."""
    if line.count(b",") != len(FIELDS) - 1:
        return "no_header" if line else "empty"
    text = line.decode(errors="replace").removeprefix("\ufeff").removesuffix("\n")
    if text in STANDARD_HEADERS:
        return "accepted"
    names = re.sub(QUOTED_NAME, r"\1", text.removesuffix("\r")).split(",")
    if names == FIELDS:
        return "accepted"
    return "reordered" if sorted(names) == sorted(FIELDS) else "no_header"


def filter_accepted_files(files_df: DataFrame) -> DataFrame:
    """Return the files that have a valid header."""
    return files_df.filter(classify_header() == "accepted")


def parse_station_files(
    files_df: DataFrame, fields: Sequence[str] = FIELDS
) -> DataFrame:
    """One row per record and one per rejected file, so that one pass serves table and quarantine.

    The result has the files' other columns, ``problem`` and ``fields``. ``problem`` is null on
    records; a file that already comes with one keeps it and is not read. Texts stay as they are.
    Empty and missing fields are null, surplus ones are ignored and repeated headers are dropped.
    """
    metadata_cols = columns_except(files_df, "content", "problem")
    return _parse_lines(_explode_lines(files_df, metadata_cols), fields)


def parse_station_folder(
    spark: SparkSession, folder: str, fields: Sequence[str] = FIELDS
) -> DataFrame:
    """Apply :func:`parse_station_files` to a folder's ``.csv`` files, identified by ``file``.

    Work is distributed across tasks by size, regardless of file count. Thousands of small files
    can share a task, a large file is split across many, and no file has to fit in memory.
    """
    if not paths.exists(spark, folder):
        raise FileNotFoundError(folder)
    listing_df = list_visible_files(spark, folder, ".csv")
    shared_folder = SharedFolder(spark, folder)
    parsed_df = _parse_ranges(
        listing_df,
        shared_folder,
        fields,
        min(SPLIT_BYTES, get_max_partition_bytes(spark)),
    )
    return parsed_df.withColumnRenamed("path", "file")


def parse_listed_files(
    manifest_df: DataFrame,
    folder: str,
    fields: Sequence[str] = FIELDS,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Apply :func:`parse_station_files` to each ``path`` in a manifest, relative to ``folder``.

    The folder is never listed, so no process needs the full listing, and filtering the manifest
    prunes the read. Large files are read in parallel in splits of ``split_bytes``. A ``size``
    column avoids a size lookup, and an incorrect size causes no data loss. A path that has no file
    or escapes the folder gets the problem ``missing`` or ``unsafe_name``, respectively.
    """
    shared_folder = SharedFolder(manifest_df.sparkSession, folder)
    parallelism = get_task_count(manifest_df.sparkSession)
    metadata_cols = columns_except(manifest_df, "size")

    def get_path_problem(path: str | None) -> str | None:
        if re.search(UNSAFE_PATH_PATTERN, path or ""):
            return "unsafe_name"
        return (
            None if path and "\0" not in path and shared_folder.has(path) else "missing"
        )

    def add_file_sizes(rows: Rows) -> Rows:
        for row in rows:
            yield {
                **row,
                "size": (
                    0
                    if get_path_problem(row["path"])
                    else shared_folder.size(row["path"])
                ),
            }

    if "size" not in manifest_df.columns:
        manifest_df = map_files(
            manifest_df.repartition(parallelism, "path"),
            add_file_sizes,
            metadata_cols,
            "size bigint",
        )
    return _parse_ranges(
        manifest_df, shared_folder, fields, split_bytes, get_path_problem
    )


def _parse_ranges(
    listing_df: DataFrame,
    shared_folder: SharedFolder,
    fields: Sequence[str],
    split_bytes: int,
    get_path_problem: Callable[[str | None], str | None] = lambda path: None,
) -> DataFrame:
    """Parse the files listed by ``path`` and ``size``; a rejected path yields a ``problem`` row."""
    metadata_cols = columns_except(listing_df, "size")
    parallelism = get_task_count(listing_df.sparkSession)

    def read_splits(rows: Rows) -> Rows:
        for row in rows:
            start = row["start"]
            end = start + split_bytes if start + split_bytes < row["size"] else math.inf
            if not (problem := get_path_problem(row["path"])):
                with shared_folder.open(row["path"]) as file:
                    chunks = split_at_line_boundaries(
                        open_byte_range(file), fields, PART_BYTES, start, end
                    )
                    yield from ({**row, **chunk} for chunk in chunks)
            elif not start:
                yield {**row, "problem": problem}

    file_sizes_df = checkpoint(
        listing_df.withColumn("size", F.greatest("size", F.lit(1)))
    )
    num_tasks = max(
        math.ceil((file_sizes_df.agg(F.sum("size")).first()[0] or 0) / split_bytes),
        parallelism,
    )
    start_offsets = F.explode(
        F.sequence(F.lit(0), F.col("size") - 1, F.lit(split_bytes))
    )
    splits_df = file_sizes_df.withColumn("start", start_offsets).repartition(
        num_tasks, "path", "start"
    )
    chunk_schema = "problem string, first boolean, content binary"
    return parse_parts(
        map_files(splits_df, read_splits, metadata_cols, chunk_schema), fields
    )


def split_at_line_boundaries(
    file: BinaryIO,
    fields: Sequence[str],
    chunk_bytes: int,
    start: int = 0,
    end: float = math.inf,
) -> Rows:
    """Yield the lines that start in a byte range as chunks, each prefixed with the file's header.

    The range at offset 0 always yields at least one chunk, with the initial one flagged ``first``.
    """
    header = file.readline(chunk_bytes)

    def read_bodies(offset: int) -> Iterator[bytes]:
        # A file whose header lacks a field name is always rejected, so skip reading its body.
        if not all(name.encode() in header for name in fields):
            return
        if start > offset:
            offset = file.seek(start - 1) + len(file.readline())
        while offset < end and (body := file.read(min(chunk_bytes, end - offset))):
            body += b"" if body.endswith(b"\n") else file.readline()
            offset += len(body)
            yield body

    bodies = read_bodies(len(header))
    if not start:
        yield {"first": True, "content": header + next(bodies, b"")}
    yield from ({"first": False, "content": header + body} for body in bodies)


def parse_parts(chunks_df: DataFrame, fields: Sequence[str] = FIELDS) -> DataFrame:
    """:func:`parse_station_files` for the parts of files, with one problem per rejected file."""
    should_parse = (
        F.col("problem").isNotNull()
        | F.col("first")
        | (classify_header() == "accepted")
    )
    return parse_station_files(chunks_df.filter(should_parse).drop("first"), fields)


def read_observations(files_df: DataFrame, fields: Sequence[str] = FIELDS) -> DataFrame:
    """Return the records from accepted files, each with its file's metadata columns."""
    return records(parse_station_files(files_df, fields))


def records(parsed_df: DataFrame) -> DataFrame:
    """Return the valid parsed rows, without the ``problem`` column."""
    return parsed_df.filter(F.col("problem").isNull()).drop("problem")


def problems(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed rows to quarantine."""
    return parsed_df.filter(F.col("problem").isNotNull())


def flag_undated(parsed_df: DataFrame) -> DataFrame:
    """Flag records without a valid DATE as ``invalid_date``, keeping any existing ``problem``."""
    date_problem = F.when(~is_valid_timestamp("DATE"), "invalid_date")
    return parsed_df.withColumn("problem", F.coalesce("problem", date_problem))


def with_status(parsed_df: DataFrame) -> DataFrame:
    """Add a ``status`` partition column so one write separates accepted and quarantined rows."""
    status = F.when(F.col("problem").isNull(), "accepted").otherwise("quarantined")
    return parsed_df.withColumn("status", status)


def audit_station_files(files_df: DataFrame) -> DataFrame:
    """Return each file's header status and, if accepted, its valid and malformed line counts.

    The columns other than ``content`` must uniquely identify the file.
    """
    metadata_cols = columns_except(files_df, "content")
    # The parser copies lines with too few or too many fields to "misfit". Count fields only there.
    schema_fields = [*FIELDS, "misfit"]
    required_fields = ["DATE", "LATITUDE", "misfit"]
    lines_df = _with_fields(
        _explode_lines(files_df, metadata_cols), schema_fields, required_fields
    )
    field_count = F.array_size(
        F.split(F.regexp_replace("misfit", QUOTED_FIELD, ""), ",")
    )
    is_repeated_header = is_header()
    is_record = (F.col("line") != "") & ~is_repeated_header
    metric_conditions = {
        "records": is_record,
        "header_repeats": is_repeated_header,
        "short_records": is_record & (F.col("width") < len(FIELDS)),
        "long_records": is_record & (F.col("width") > len(FIELDS)),
        "bad_dates": is_record & ~is_valid_timestamp("DATE"),
    }
    is_accepted = F.col("verdict") == "accepted"
    return (
        lines_df.withColumns(
            {"width": field_count, "verdict": F.coalesce("problem", F.lit("accepted"))}
        )
        .groupBy(*metadata_cols, "verdict")
        .agg(
            *[
                F.when(is_accepted, F.count_if(condition)).alias(name)
                for name, condition in metric_conditions.items()
            ]
        )
    )


def _header_problem() -> Column:
    return F.nullif(classify_header(), F.lit("accepted")).alias("problem")


def _explode_lines(files_df: DataFrame, metadata_cols: list[str]) -> DataFrame:
    """Explode files into lines, blanking the header. A rejected file yields a single null line."""
    problem = _header_problem()
    if "problem" in files_df.columns:
        problem = F.coalesce("problem", problem)
    lines = F.split(F.make_valid_utf8(F.col("content").cast("string")), "\n")
    line = F.when(F.col("pos") == 0, "").otherwise(_strip_carriage_return(F.col("col")))
    return (
        files_df.withColumn("problem", problem)
        .select(
            *metadata_cols,
            "problem",
            F.posexplode_outer(F.when(F.col("problem").isNull(), lines)),
        )
        .select(*metadata_cols, "problem", line.alias("line"))
    )


def _strip_carriage_return(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def _parse_lines(lines_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Replace ``line`` with its parsed ``fields``, dropping blank lines and headers."""
    required_fields = fields if "LATITUDE" in fields else [*fields, "LATITUDE"]
    leading_fields = FIELDS[: max(map(FIELDS.index, required_fields)) + 1]
    non_blank_df = lines_df.filter(~F.col("line").eqNullSafe(""))
    parsed_df = (
        _with_fields(non_blank_df, leading_fields, required_fields)
        .filter(~is_header())
        .drop("line")
    )
    return parsed_df if "LATITUDE" in fields else parsed_df.drop("LATITUDE")


def _with_fields(
    lines_df: DataFrame, schema_fields: Sequence[str], required_fields: Sequence[str]
) -> DataFrame:
    """Parse each line's leading fields as ``schema_fields``; add ``required_fields`` as columns."""
    line = F.col("line")
    # A line truncated right after an opening quote ends in an empty field, not a literal quote.
    ends_with_open_quote = (line.endswith(',"') | (line == '"')) & (
        F.size(F.split(line, '"')) % 2 == 0
    )
    repaired_line = F.when(ends_with_open_quote, F.concat(line, F.lit('"'))).otherwise(
        line
    )
    schema = build_string_schema(schema_fields).toDDL()
    parsed_df = lines_df.withColumn(
        "record", F.from_csv(repaired_line, schema, CSV_OPTIONS)
    )
    record = F.col("record")
    if list(required_fields) != list(schema_fields):
        record = F.struct(*[record[name].alias(name) for name in required_fields])
    # The generator acts as a predicate pushdown barrier, so each line is parsed only once.
    return parsed_df.select(*lines_df.columns, F.inline_outer(F.array(record)))
