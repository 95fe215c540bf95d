"""Remove passages duplicated from earlier documents, using sharded Aho-Corasick automata.

1. Each sliding window of words gets an anchor: the minimum hash of its half-windows. Identical
   windows have the same anchor and about a dozen adjacent windows share one, so a small shuffle
   filters out most of the corpus.
2. The remaining candidate windows are extracted as blocks and compared by 128-bit keys. Those found
   in multiple documents are confirmed as duplicates, and adjacent ones that always occur together
   are merged into a passage. A confirmed window therefore only ever occurs inside its passage.
3. Documents are hash-partitioned into shards. Each shard compiles its candidate passages into
   automata and streams all its documents through them. Each document is thus scanned once,
   regardless of the number of shards, and only exact word matches are removed.

Texts, blocks and windows are each shuffled once, into buckets that all later steps reuse. The number
of tasks scales with the corpus size, and hot keys from boilerplate are salted across several tasks.
"""

import contextlib
import math
from collections import defaultdict
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isotach.joins import HotKeys, sampled, shuffle_join, skew_join
from isotach.llm.batches import arrow_schema, as_bytes, map_texts, run_starts
from isotach.llm.corpus import select_texts
from isotach.workspace import (
    Spool,
    materialize_bucketed,
    checkpoint,
    releasing_shuffles,
    scratch_folder,
    get_shared_folder,
    get_shuffle_partitions,
    spooled,
    spools,
    widened_shuffles,
)

SHARDS_PER_TASK = 4
# A window's `place` packs its block ID in the high bits and its offset in this many low bits.
OFFSET_BITS = 8
BLOCK_WINDOWS = 1 << OFFSET_BITS
# An automaton uses about 100 bytes per character.
AUTOMATON_CHARACTERS = 1 << 20
# Each word is encoded as two characters. The first is limited to this many values because an
# automaton state searches its transitions linearly.
OPENING_CHARACTERS = 32

RESULT = """
    doc_id long, n_words long, n_removed long, removed array<struct<start long, end long>>,
    text binary
"""


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, shard_bytes: int = 2 << 20
) -> DataFrame:
    """Remove passages that also appear in a document with a smaller ``doc_id``.

    Returns ``doc_id``, ``n_words``, ``n_removed``, the ``removed`` spans and the remaining ``text``
    for each input row. Text is split on ASCII whitespace, and a word is removed if it is part of
    ``window`` consecutive words that also appear in an earlier document. Spans are zero-based,
    end-exclusive word offsets. The remaining words are joined with single spaces.

    Null text has no words. Duplicates within a document or across rows with the same ID are kept.
    A row with a null ID is never deduplicated and never causes removals from other rows.

    ``shard_bytes`` is the amount of text that shares a set of automata. The result is backed by a
    copy of the texts, which remains in the session's shared folder.
    """
    if window < 1:
        raise ValueError("window must be positive")
    spark = docs.sparkSession
    texts = as_bytes(select_texts(docs))
    with releasing_shuffles(spark), spools() as stored, contextlib.ExitStack() as stack:
        with spooled(_compute_anchors(texts, window)) as anchors:
            total_bytes = anchors.agg(F.sum("bytes")).first()[0] or 0
            n_tasks = max(
                math.ceil(total_bytes / shard_bytes / SHARDS_PER_TASK),
                get_shuffle_partitions(spark),
            )
            stack.enter_context(widened_shuffles(spark, n_tasks))
            shard = F.pmod(F.xxhash64("doc_id"), SHARDS_PER_TASK * n_tasks).alias(
                "shard"
            )
            sharded = materialize_bucketed(
                texts.select(shard, "*"), ["shard"], get_shared_folder(spark)
            )
            candidate_blocks = stored(
                _extract_candidate_blocks(
                    sharded, _find_candidate_runs(anchors).select(shard, "*"), window
                )
            )
        patterns = _patterns_by_shard(candidate_blocks, window, stored)

    output_schema = arrow_schema(RESULT)

    def scan(documents: pa.Table, blocks: pa.Table) -> pa.Table:
        return pa.table(_scan_shard(documents, blocks, window), schema=output_schema)

    deduplicated = (
        sharded.groupBy("shard")
        .cogroup(patterns.groupBy("shard"))
        .applyInArrow(scan, RESULT)
    )
    return deduplicated.withColumn("text", F.col("text").cast("string"))


def _make_half_window_hasher(window: int) -> Callable[[list[bytes]], np.ndarray]:
    """Return a hasher for all half-windows. Window ``n`` has halves ``n`` and ``n + window // 2``."""
    multipliers = (
        np.random.default_rng(0).integers(0, 2**64, window - window // 2, np.uint64) | 1
    )

    def hash_half_windows(words: list[bytes]) -> np.ndarray:
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        return (sliding_window_view(hashes, len(multipliers)) @ multipliers).view(
            np.int64
        )

    return hash_half_windows


def _compute_anchors(texts: DataFrame, window: int) -> DataFrame:
    """Return each document's run-length encoded window ``anchors`` and the ``bounds`` of the runs."""
    hash_half_windows = _make_half_window_hasher(window)

    def find_anchor_runs(words: list[bytes]) -> tuple:
        n_windows = len(words) - window + 1
        if n_windows < 1:
            return None, None
        min_hashes = sliding_window_view(hash_half_windows(words), n_windows).min(
            axis=0
        )
        starts = run_starts(min_hashes)
        return min_hashes[starts], np.append(starts, n_windows).astype(np.int32)

    def process_batch(batch: pa.RecordBatch) -> list:
        batch_texts = batch["text"].to_pylist()
        anchors, bounds = zip(*[find_anchor_runs(text.split()) for text in batch_texts])
        return [
            batch["doc_id"],
            [len(text) + 64 for text in batch_texts],
            anchors,
            bounds,
        ]

    schema = "doc_id long, bytes long, anchors array<long>, bounds array<int>"
    return map_texts(texts, process_batch, schema)


def _find_candidate_runs(anchors: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``start`` and ``end`` of runs whose anchor is hot or in several documents."""
    n_runs = F.size("anchors")
    run_structs = F.arrays_zip(
        "anchors", F.slice("bounds", 1, n_runs), F.slice("bounds", 2, n_runs)
    )
    runs = anchors.select("doc_id", F.inline(run_structs)).toDF(
        "doc_id", "anchor", "start", "end"
    )
    run_key = ["doc_id", "start"]
    by_anchor = Window.partitionBy("anchor", "lane")
    salted = HotKeys.seen_in(sampled(runs, run_key), "anchor").deal(runs, run_key)
    is_shared = F.min("doc_id").over(by_anchor) < F.max("doc_id").over(by_anchor)
    return (
        salted.withColumn("shared", is_shared)
        .filter("shared OR lane > 0")
        .select(*run_key, "end")
    )


def _extract_candidate_blocks(
    sharded: DataFrame, candidate_runs: DataFrame, window: int
) -> DataFrame:
    """Return each ``shard``'s distinct ``text`` blocks of up to ``BLOCK_WINDOWS`` candidate windows."""
    schema = "shard long, text binary, first_doc long, last_doc long"
    output_schema = arrow_schema(schema)

    def extract_blocks(key: tuple, documents: pa.Table, runs: pa.Table) -> pa.Table:
        spans_by_doc = defaultdict(list)
        docs_by_block = defaultdict(list)
        for run in runs.drop_null().to_pylist():
            spans_by_doc[run["doc_id"]].append((run["start"], run["end"]))
        for doc_id, text in zip(documents["doc_id"].to_pylist(), documents["text"]):
            if doc_id in spans_by_doc:
                for block in _iter_blocks(
                    text.as_py().split(), spans_by_doc[doc_id], window
                ):
                    docs_by_block[block].append(doc_id)
        doc_id_bounds = [list(map(agg, docs_by_block.values())) for agg in (min, max)]
        return pa.table(
            [
                pa.repeat(key[0], len(docs_by_block)),
                list(docs_by_block),
                *doc_id_bounds,
            ],
            schema=output_schema,
        )

    return (
        sharded.groupBy("shard")
        .cogroup(candidate_runs.groupBy("shard"))
        .applyInArrow(extract_blocks, schema)
    )


def _iter_blocks(
    words: list[bytes], spans: list[tuple[int, int]], window: int
) -> Iterator[bytes]:
    for start, end in _merged(spans):
        # Clamp the span, since it may come from a longer row with the same ID.
        end = min(end, len(words) - window + 1)
        for first in range(start, end, BLOCK_WINDOWS):
            last = min(first + BLOCK_WINDOWS, end) - 1
            yield b" ".join(words[first : last + window])


def _patterns_by_shard(
    candidate_blocks: DataFrame, window: int, stored: Spool
) -> DataFrame:
    """For each ``shard``, return the ``passages`` it may duplicate, along with their block's ``text``."""
    content_hash = F.xxhash64("text").alias("content")
    distinct_blocks = candidate_blocks.groupBy("text").agg(
        F.min("first_doc").alias("first_doc"),
        (F.min("first_doc") < F.max("last_doc")).alias("shared"),
    )
    block_id = F.monotonically_increasing_id().alias("block")
    with scratch_folder(candidate_blocks.sparkSession, "spool") as folder:
        # Materialize the block IDs before the shuffle, or a retried task could assign different ones.
        with spooled(distinct_blocks.select("*", content_hash, block_id)) as with_ids:
            blocks = materialize_bucketed(with_ids, ["block"], folder)
        block_hashes = blocks.select(F.col("block").alias("user"), "content")
        block_passages = shuffle_join(
            _find_repeated_passages(blocks, window, stored), block_hashes, ["user"]
        )
        shard_passages = (
            skew_join(
                candidate_blocks.select(content_hash, "shard", "last_doc"),
                block_passages,
                "content",
                ["shard"],
            )
            .withColumn("passage", F.explode("passages"))
            .filter(F.col("passage.first_doc") < F.col("last_doc"))
            .groupBy("shard", "block")
            .agg(F.collect_set("passage").alias("passages"))
        )
        with_text = skew_join(stored(shard_passages), blocks, "block", ["shard"])
        return checkpoint(with_text.select("shard", "text", "passages"))


def _find_repeated_passages(blocks: DataFrame, window: int, stored: Spool) -> DataFrame:
    """Return the repeated ``passages`` in each block (``user``), grouped by their source ``block``."""
    hot_keys = HotKeys.seen_in(
        _hash_windows(sampled(blocks, ["content"]), window), "key"
    )
    with scratch_folder(blocks.sparkSession, "spool") as folder:
        windows = materialize_bucketed(
            hot_keys.deal(_hash_windows(blocks, window), ["place"]),
            ["key", "lane"],
            folder,
        )
        passages = _merge_windows_into_passages(_find_repeated_windows(windows, stored))
        window_keys = windows.select(
            "key", "lane", F.shiftright("place", OFFSET_BITS).alias("user")
        )
        grouped = shuffle_join(
            window_keys, hot_keys.copy(passages), ["key", "lane"]
        ).groupBy("user", "block")
        return stored(grouped.agg(F.collect_set("passage").alias("passages")))


def _hash_windows(blocks: DataFrame, window: int) -> DataFrame:
    """Hash each window, recording its ``place`` and a hash of the ``next`` one in its block (or 0).

    ``key`` combines the two half-window hashes; ``key`` and ``check`` together determine both.
    """
    hash_half_windows = _make_half_window_hasher(window)
    half_offset = window // 2

    def process_batch(batch: pa.RecordBatch) -> list:
        hashes = [
            hash_half_windows(text.split(b" ")) for text in batch["text"].to_pylist()
        ]
        counts = np.array([len(block) - half_offset for block in hashes])
        left = np.concatenate([block[:count] for block, count in zip(hashes, counts)])
        right = np.concatenate([block[half_offset:] for block in hashes])
        next_hashes = np.roll(right, -1) >> 32 | 1
        block_ends = np.cumsum(counts)
        next_hashes[block_ends - 1] = 0
        base_offsets = (batch["block"].to_numpy() << OFFSET_BITS) - (
            block_ends - counts
        )
        positions = np.repeat(base_offsets, counts) + np.arange(len(left))
        block_metadata = batch.select(["first_doc", "shared"])
        window_metadata = block_metadata.take(np.repeat(np.arange(len(batch)), counts))
        return [
            left ^ right >> 1,
            right,
            next_hashes.astype(np.int32),
            positions,
            *window_metadata.columns,
        ]

    schema = (
        "key long, check long, next int, place long, first_doc long, shared boolean"
    )
    return map_texts(blocks, process_batch, schema)


def _find_repeated_windows(windows: DataFrame, stored: Spool) -> DataFrame:
    """Return one ``place`` for each window that appears in multiple documents.

    ``steady`` is true if the same window always follows it. Most windows are fully aggregated
    within a single bucket; only salted hot keys need a second aggregation.
    """
    aggregations = [
        F.min("first_doc").alias("first_doc"),
        (F.bool_or("shared") | (F.min("first_doc") < F.max("first_doc"))).alias(
            "shared"
        ),
        F.min("place").alias("place"),
        F.sum("places").alias("places"),
        F.when(F.min("next") == F.max("next"), F.min("next"))
        .otherwise(0)
        .alias("next"),
    ]
    is_shared = F.col("shared")
    is_hot = F.col("lane") > 0
    partials = (
        windows.withColumn("places", F.lit(1))
        .groupBy("key", "lane", "check")
        .agg(*aggregations)
    )
    partials = stored(partials.filter(is_shared | is_hot))
    hot_windows = (
        partials.filter(is_hot)
        .groupBy("key", "check")
        .agg(*aggregations)
        .filter(is_shared)
    )
    repeated = partials.filter(~is_hot).drop("lane").unionByName(hot_windows)
    return repeated.select(
        "key", "place", "first_doc", "places", (F.col("next") != 0).alias("steady")
    )


def _merge_windows_into_passages(repeated_windows: DataFrame) -> DataFrame:
    """Merge adjacent windows in a ``block`` into a ``passage`` with its first window's ``key``."""
    by_block = Window.partitionBy("block").orderBy("place")
    continues_passage = (
        F.lag("steady").over(by_block)
        & (F.lag("place").over(by_block) == F.col("place") - 1)
        & (F.lag("places").over(by_block) == F.col("places"))
    )
    with_passage_ids = (
        repeated_windows.withColumn("block", F.shiftright("place", OFFSET_BITS))
        .withColumn("opens", ~continues_passage.eqNullSafe(True))
        .withColumn("chain", F.count_if("opens").over(by_block))
    )
    passage = F.struct(
        (F.min("place") % BLOCK_WINDOWS).cast("int").alias("offset"),
        F.count("*").cast("int").alias("windows"),
        F.min("first_doc").alias("first_doc"),
    )
    grouped = with_passage_ids.groupBy("block", "chain")
    return grouped.agg(
        F.min_by("key", "place").alias("key"), passage.alias("passage")
    ).drop("chain")


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _scan_shard(documents: pa.Table, blocks: pa.Table, window: int) -> list:
    """Return the result columns for one shard. Word indices cover the documents, then the blocks."""
    words, bounds = _split_words([*documents["text"].chunks, *blocks["text"].chunks])
    encoded = _encode_words(words)
    n_docs = len(documents)
    removed_spans = [[] for _ in range(n_docs)]
    for automaton in _build_automata(
        encoded, bounds[n_docs:], blocks["passages"], window
    ):
        for row, doc_id in enumerate(documents["doc_id"].to_pylist()):
            matches = automaton.iter(encoded[2 * bounds[row] : 2 * bounds[row + 1]])
            duplicate_spans = [
                (end_index // 2 + 1 - length, end_index // 2 + 1)
                for end_index, (length, first_doc) in matches
                if doc_id is not None and first_doc < doc_id
            ]
            removed_spans[row] = _merged(removed_spans[row] + duplicate_spans)

    keep_mask = np.ones(len(words), bool)
    for doc_start, spans in zip(bounds, removed_spans):
        for start, end in spans:
            keep_mask[doc_start + start : doc_start + end] = False
    bounds = bounds[: n_docs + 1]
    kept_words = pa.LargeListArray.from_arrays(
        np.append(0, keep_mask.cumsum())[bounds], words.filter(keep_mask)
    )
    word_counts = np.diff(bounds)
    texts = pc.binary_join(kept_words, pa.scalar(b" ", words.type))
    return [
        documents["doc_id"],
        word_counts,
        word_counts - np.diff(kept_words.offsets),
        removed_spans,
        texts,
    ]


def _split_words(chunks: list[pa.Array]) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of words and each text's start offset, followed by the final end offset."""
    texts = pa.concat_arrays([chunk.cast(pa.large_binary()) for chunk in chunks])
    tokens = pc.ascii_split_whitespace(texts.view(pa.large_string()))
    is_nonempty = pc.binary_length(tokens.values).to_numpy() > 0
    words = tokens.values.view(pa.large_binary()).filter(is_nonempty)
    return words, np.append(0, is_nonempty.cumsum())[tokens.offsets]


def _encode_words(words: pa.Array) -> str:
    """Encode each word as two characters from disjoint ranges, so only identical whole words match."""
    high, low = np.divmod(
        words.dictionary_encode().indices.to_numpy(), OPENING_CHARACTERS
    )
    codes = np.column_stack([low, high + OPENING_CHARACTERS]) + 1
    return codes.astype("<u4").tobytes().decode("utf-32-le", "surrogatepass")


def _build_automata(
    encoded: str, block_starts: np.ndarray, passages: pa.ChunkedArray, window: int
) -> Iterator[ahocorasick.Automaton]:
    """Compile a shard's passages into automata, starting a new one at the size limit."""
    automaton, n_chars = ahocorasick.Automaton(), 0
    for block_start, block_passages in zip(block_starts.tolist(), passages):
        for offset, n_windows, first_doc in map(dict.values, block_passages.as_py()):
            start = block_start + offset
            length = n_windows + window - 1
            automaton.add_word(
                encoded[2 * start : 2 * (start + length)], (length, first_doc)
            )
            n_chars += 2 * length
            if n_chars >= AUTOMATON_CHARACTERS:
                automaton.make_automaton()
                yield automaton
                automaton.clear()
                n_chars = 0
    if n_chars:
        automaton.make_automaton()
        yield automaton
