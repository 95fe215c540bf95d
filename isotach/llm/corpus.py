"""Helpers for loading corpus tables and for sampling, filtering and deduplicating documents."""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isotach.joins import (
    BROADCAST_ROWS,
    null_safe_join,
    salted_lookup,
    broadcast_if_small,
    top_n_per_group,
)
from isotach.operators.numbering import hash_blocks, number_rows
from isotach.sources.tables import table_path
from isotach.workspace import checkpoint

# Oversampling margin: the chance that pre-filtering leaves a class too few rows is under 1e-20.
SPARE_DRAWS = 64


def load(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Read the corpus table ``name`` from the directory ``tables``."""
    return spark.read.parquet(table_path(tables, name))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(F.col("doc_id").cast("long"), text.alias("text"))


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z and leave all other characters unchanged."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def held_out(num_folds: int = 5) -> Column:
    """Return whether a document is in the holdout fold, which must not be used for training."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == 0


def sample_per_class(rows: DataFrame, label_col: str, size: int) -> DataFrame:
    """Take a stratified sample of ``size`` documents per non-null label, by hash of ``doc_id``.

    Smaller classes are kept in full. A map-side hash threshold pre-filters each class, so only
    about twice as many ids as needed are ranked. Of rows with the same label and id, the one that
    sorts first is kept.
    """
    labelled = rows.filter(F.col(label_col).isNotNull())
    key_cols = [label_col, "doc_id"]
    class_counts = checkpoint(
        labelled.groupBy(label_col).agg(F.count("*").alias("_total"))
    )
    num_classes = class_counts.count()
    hashed = labelled.select(*key_cols, F.xxhash64("doc_id").alias("_key"))
    with_counts = null_safe_join(
        hashed, class_counts, [label_col], right_rows=num_classes
    )
    candidates = with_counts.filter(
        F.pmod("_key", "_total") < 2 * size + SPARE_DRAWS
    ).distinct()
    ranked = number_rows(
        checkpoint(hash_blocks(candidates, "_key")), [label_col], ["_key", "doc_id"]
    )
    sampled_ids = ranked.filter(F.col("number") < size).select(key_cols)
    sampled = null_safe_join(
        labelled, sampled_ids, key_cols, "left_semi", num_classes * size
    )
    return top_n_per_group(sampled, key_cols, rows.columns).select(rows.columns)


def look_up(
    rows: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    by: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join materialised inputs, broadcasting ``lookup_df`` if it is small and salting otherwise."""
    if (row_count := lookup_df.count()) <= BROADCAST_ROWS:
        return null_safe_join(rows, lookup_df, join_keys, how, row_count)
    return salted_lookup(rows, lookup_df, join_keys, by, how)


def drop_documents(docs: DataFrame, excluded_ids: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` whose ``doc_id`` is in ``excluded_ids``, preserving all columns."""
    return _join_on_doc_id(docs, excluded_ids, "left_anti")


def deduplicate_documents(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Return one full row of ``docs`` for each ``doc_id`` marked ``kept`` in ``groups``.

    Of rows that share an id, the one whose JSON sorts first is kept, regardless of input order.
    """
    id_stats = groups.groupBy("doc_id").agg(
        F.max("kept").alias("kept"), F.count("*").alias("rows")
    )
    duplicate_ids = checkpoint(id_stats.filter(~F.col("kept") | (F.col("rows") > 1)))
    unique_docs = drop_documents(docs, duplicate_ids)
    repeated_ids = duplicate_ids.filter("kept")
    if repeated_ids.isEmpty():
        return unique_docs
    candidates = _join_on_doc_id(docs, repeated_ids, "left_semi").select(
        "doc_id", F.struct("*").alias("row")
    )
    first_per_id = candidates.groupBy("doc_id").agg(
        F.min_by("row", F.to_json("row")).alias("row")
    )
    return unique_docs.union(first_per_id.select("row.*"))


def _join_on_doc_id(docs: DataFrame, others: DataFrame, how: str) -> DataFrame:
    ids = checkpoint(others.select(F.col("doc_id").alias("listed")))
    return docs.join(
        broadcast_if_small(ids, ids.count()),
        docs["doc_id"].eqNullSafe(ids["listed"]),
        how,
    )
