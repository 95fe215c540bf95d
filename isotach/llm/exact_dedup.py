"""Exact deduplication using a tree merge of sorted digest runs. No Python runs on the executors.

Documents are hash-partitioned into leaves, and each leaf produces one sorted run of its distinct
digests, each with its smallest id. Each round of a binomial tree merges the runs whose indices
differ only in the last digit (in base ``fan_in``). Runs are range-partitioned by digest into
blocks, and the ranges narrow as the runs grow, so even the final run is distributed across the
cluster. Digests are unique within a run, so a merge sees at most ``fan_in`` entries per digest,
regardless of the number of duplicates.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotach.joins import null_safe_join, shuffle_join
from isotach.llm.corpus import deduplicate_documents, select_texts
from isotach.workspace import (
    checkpoint,
    releasing_shuffles,
    get_shuffle_partitions,
    spooled,
)

BLOCK_ENTRIES = 4096
RANGE_BYTES = 6
IDENTITY = ["digest", "witness"]


def duplicate_groups(docs: DataFrame, fan_in: int = 8) -> DataFrame:
    """Assign each input row to a group of exact duplicates.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are compared after collapsing each run of ASCII whitespace to one space; null is treated
    as empty. In each group, the row with the smallest ``doc_id`` (nulls last) is ``kept``.
    Identical rows each count towards the group size, and at most one of them is kept.

    Matches never rely on the digest alone. At every level, two entries merge only if their
    ``witness`` (the length and an independent hash) also matches. Finally, the texts in each group
    are compared byte for byte, and a collision raises ``RuntimeError`` to prevent data loss.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    texts = select_texts(docs)
    num_leaves = max(get_shuffle_partitions(docs.sparkSession), fan_in**2)
    bucketed = _with_signatures(texts).select(
        "doc_id",
        *IDENTITY,
        F.pmod(F.xxhash64("doc_id"), num_leaves).alias("leaf"),
        F.monotonically_increasing_id().alias("row"),
    )
    with releasing_shuffles(docs.sparkSession), spooled(bucketed) as signatures:
        root = _tree_merge(signatures, num_leaves, fan_in)
        # Replicate each entry per leaf so that a large group does not skew the join.
        leaf_entries = root.select(
            *IDENTITY, "first", "copies", F.explode("leaves").alias("leaf")
        )
        groups = checkpoint(
            shuffle_join(signatures, leaf_entries, [*IDENTITY, "leaf"]).select(
                "doc_id",
                F.col("first.doc_id").alias("keep_id"),
                F.col("copies").alias("group_size"),
                (F.col("row") == F.col("first.row")).alias("kept"),
                F.lower(F.hex("digest")).alias("text_sha256"),
            )
        )
        _check_hash_collisions(
            texts, groups.filter(F.col("group_size") > 1).select("doc_id")
        )
    return groups


def drop_exact_duplicates(docs: DataFrame, fan_in: int = 8) -> DataFrame:
    """Return the rows marked ``kept`` by :func:`duplicate_groups`, preserving all columns."""
    return deduplicate_documents(docs, duplicate_groups(docs, fan_in))


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _witness(text: Column) -> Column:
    return F.struct(
        F.octet_length(text).alias("length"), F.xxhash64(text).alias("hash")
    )


def _with_signatures(texts: DataFrame) -> DataFrame:
    # Single spaces are already normalised, and skipping them avoids most replacements.
    normalised = F.regexp_replace(
        "text", r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " "
    )
    text = F.col("text")
    signature_cols = {"digest": _digest(text), "witness": _witness(text)}
    return texts.withColumn("text", normalised).withColumns(signature_cols)


def _tree_merge(signatures: DataFrame, num_runs: int, fan_in: int) -> DataFrame:
    """Merge all runs into one, with the ``first`` row, ``copies`` and ``leaves`` per signature."""
    num_blocks = max(signatures.count() / BLOCK_ENTRIES, 8 * num_runs)
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "row")
    entries = (
        signatures.groupBy(F.col("leaf").alias("run"), *IDENTITY)
        .agg(F.min(sort_key).alias("first"), F.count("*").alias("copies"))
        .withColumn("leaves", F.array("run"))
    )
    while num_runs > 1:
        num_runs = math.ceil(num_runs / fan_in)
        entries = _merge_round(entries, fan_in, math.ceil(num_blocks / num_runs))
    return entries


def _merge_round(entries: DataFrame, fan_in: int, num_ranges: int) -> DataFrame:
    """Merge every ``fan_in`` runs into one, partitioned into ``num_ranges`` digest ranges."""
    prefix = F.conv(F.hex(F.substring("digest", 1, RANGE_BYTES)), 16, 10).cast("double")
    parent_run = F.floor(F.col("run") / fan_in).alias("run")
    block = F.floor(prefix / 256**RANGE_BYTES * num_ranges).alias("block")
    entry = F.struct(F.struct(*IDENTITY).alias("identity"), "first", "copies", "leaves")
    # The JVM's sort detects presorted runs in its input and merges them.
    sorted_entries = F.sort_array(F.collect_list(entry))
    blocks = entries.groupBy(parent_run, block).agg(sorted_entries.alias("merged"))

    merged, bounds = F.col("merged"), F.col("bounds")
    group_boundaries = F.filter(
        F.sequence(F.lit(0), F.size(merged)),
        lambda i: ~F.get(merged, i)["identity"].eqNullSafe(
            F.get(merged, i - 1)["identity"]
        ),
    )
    group_slices = F.transform(
        F.sequence(F.lit(1), F.size(bounds) - 1),
        lambda i: F.slice(merged, bounds[i - 1] + 1, bounds[i] - bounds[i - 1]),
    )
    groups = blocks.withColumn("bounds", group_boundaries).select(
        "run", F.explode(group_slices).alias("equal")
    )
    first_entry = F.col("equal")[0]
    return groups.select(
        "run",
        *[first_entry["identity"][name].alias(name) for name in IDENTITY],
        first_entry["first"].alias("first"),
        F.aggregate(
            "equal.copies", F.lit(0).cast("long"), lambda acc, x: acc + x
        ).alias("copies"),
        F.flatten("equal.leaves").alias("leaves"),
    )


def _check_hash_collisions(texts: DataFrame, members: DataFrame) -> None:
    duplicates = _with_signatures(
        null_safe_join(texts, members, ["doc_id"], "left_semi", members.count())
    )
    distinct_counts = duplicates.groupBy(*IDENTITY).agg(
        F.count_distinct("text").alias("texts")
    )
    if distinct_counts.filter(F.col("texts") > 1).count():
        raise RuntimeError("different texts share their digest, length and second hash")
