"""Deduplicate repeated, resent and corrected rows to the latest version of each report."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotach.functions.clock import is_valid_timestamp
from isotach.schema import is_header
from isotach.sources.tasks import columns_except
from isotach.workspace import checkpoint

# A valid DATE has a single canonical format, so the raw string can be used as a key.
REPORT_KEY = ["STATION", "DATE", "REPORT_TYPE"]
# Maximum size of the duplicate-key Bloom filter in 64-bit words: 1% false positives at 10M keys.
FILTER_WORDS = 1 << 21


def rejection_reason() -> Column:
    """Return the reason a row is rejected, or null if it is a valid report."""
    return (
        F.when(is_header(), "header_row")
        .when(F.col("STATION").isNull(), "no_station")
        .when(~is_valid_timestamp("DATE"), "invalid_date")
    )


def filter_valid_reports(observations: DataFrame) -> DataFrame:
    """Filter to valid reports, keeping all columns."""
    return observations.filter(rejection_reason().isNull())


def get_rejected_rows(observations: DataFrame) -> DataFrame:
    """Return the invalid rows, with the rejection reason in ``problem``."""
    return observations.withColumn("problem", rejection_reason()).dropna(
        subset="problem"
    )


def get_latest_reports(observations: DataFrame, version: Sequence[str]) -> DataFrame:
    """Return each report's latest row by ``version``, with its row count in ``versions``.

    Nearly every report occurs once. Duplicates are detected from the key columns alone and
    broadcast as a Bloom filter of bounded size, so only matching rows are shuffled. A false
    positive is harmless: the report is aggregated as a group of one.
    """
    reports = filter_valid_reports(observations)
    counts = reports.groupBy(F.xxhash64(*REPORT_KEY).alias("hash")).count()
    word_index, bitmask = _bloom_filter_bits(F.col("hash"))
    duplicates = counts.filter(F.col("count") > 1).groupBy(word_index.alias("_word"))
    bloom = F.broadcast(checkpoint(duplicates.agg(F.bit_or(bitmask).alias("_bits"))))
    word_index, bitmask = _bloom_filter_bits(F.xxhash64(*REPORT_KEY))
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(bitmask) == bitmask
    )
    unique = reports.join(bloom, might_contain, "left_anti").withColumn(
        "versions", F.lit(1).cast("long")
    )
    return unique.union(
        aggregate_latest_reports(
            reports.join(bloom, might_contain, "left_semi"), version
        )
    )


def aggregate_latest_reports(
    observations: DataFrame, version: Sequence[str]
) -> DataFrame:
    """Deduplicate like :func:`get_latest_reports` in one pass, for heavily duplicated input.

    Uses an aggregation instead of a window, so each task shuffles one row per report regardless of
    how many duplicates it holds. Columns other than the key and ``version`` must be strings: they
    are packed into one array, which is much cheaper to aggregate than a hundred separate fields.
    """
    payload_cols = columns_except(observations, *REPORT_KEY, *version)
    version_key = F.struct(*version)
    unpack_exprs = [
        f"others[{index}] AS `{name}`" for index, name in enumerate(payload_cols)
    ]
    return (
        filter_valid_reports(observations)
        .groupBy(*REPORT_KEY)
        .agg(
            F.max(version_key).alias("version"),
            F.max_by(F.array(payload_cols), version_key).alias("others"),
            F.count("*").alias("versions"),
        )
        .selectExpr(*REPORT_KEY, "version.*", *unpack_exprs, "versions")
        .selectExpr(*observations.columns, "versions")
    )


def report_key_columns() -> list[Column]:
    """Return a raw row's report key as ``station``, ``observed_at`` and ``report_type``."""
    return [
        F.col("STATION").alias("station"),
        F.col("DATE").cast("timestamp_ntz").alias("observed_at"),
        F.col("REPORT_TYPE").alias("report_type"),
    ]


def _bloom_filter_bits(key_hash: Column) -> tuple[Column, Column]:
    """Return a key's Bloom filter word index and three-bit mask. Shift amounts are modulo 64."""
    one = F.lit(1).cast("long")
    first_bit, second_bit, third_bit = (
        F.call_function("shiftleft", one, F.shiftright(key_hash, shift).cast("int"))
        for shift in (40, 46, 52)
    )
    return F.pmod(key_hash, FILTER_WORDS), first_bit.bitwiseOR(second_bit).bitwiseOR(
        third_bit
    )
