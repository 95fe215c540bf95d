"""Detect benchmark contamination in training documents. No Python runs on the executors.

The hashes of the benchmark's normalised n-grams are broadcast as a set. Every sliding window of
every document is checked against it map-side, and the few hits are verified word by word. For a
large benchmark, the set is broadcast in shards of bounded size, with one pass over the documents
per shard. As a result, only hits are shuffled.
"""

import functools
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isotach.joins import null_safe_join, salted_lookup
from isotach.llm.corpus import drop_documents, look_up, lower_ascii, select_texts
from isotach.workspace import Spool, checkpoint, spools

# Words are separated by non-alphanumeric ASCII characters.
SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
WORD = f"[^{SEPARATORS}]+"

BROADCAST_HASHES = 4_000_000
BROADCAST_NGRAM_BYTES = 64 << 20
DOCUMENT = ["doc_id", "version"]


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Report the n-gram overlap between each input row and the benchmark.

    Returns ``doc_id``, ``n_words``, ``n_hit``, ``item_ids``, ``spans`` and ``contaminated``.

    Matching ignores ASCII case. An n-gram is ``window`` consecutive words of an item in
    ``benchmark`` (``item_id``, ``text``), or the whole item if it is shorter. A word is a hit if a
    matching n-gram covers it. ``spans`` are the runs of such words, as zero-based, end-exclusive
    ranges. ``item_ids`` are the sorted, distinct ids of the matching items.

    Null text is treated as empty in both tables. An item with a null id counts as contamination
    but is omitted from ``item_ids``. Duplicate rows get the same result, and a null ``doc_id`` is
    treated as a regular key.
    """
    with spools() as stored:
        ngrams = stored(_extract_ngrams(benchmark, window))
        ngram_index = stored(_assign_ngram_ids(ngrams))
        occurrences = _find_occurrences(docs, ngram_index, stored)
        ngram_items = stored(
            salted_lookup(ngrams, ngram_index, ["ngram"], ["item_id"]).drop("ngram")
        )
        # Many items can share an n-gram, so deduplicate hits per document to limit join fan-out.
        distinct_hits = (
            occurrences.dropna(subset="number").select(*DOCUMENT, "number").distinct()
        )
        items_by_doc = look_up(
            distinct_hits, ngram_items, ["number"], DOCUMENT
        ).groupBy(DOCUMENT)
        item_ids = items_by_doc.agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids")
        )
        summary = checkpoint(
            null_safe_join(_summarised(occurrences), item_ids, DOCUMENT, "left")
        )
    return summary.withColumn("rows", F.explode(F.sequence(F.lit(1), "rows"))).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        "spans",
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop documents that contain any benchmark n-gram, preserving all columns."""
    with spools() as stored:
        hits = _find_hits(docs, benchmark, window, stored)
        return drop_documents(docs, hits.select("doc_id").distinct())


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Return each row's ``doc_id`` and ``text`` with the contaminated words removed.

    Each word is removed along with its trailing separators; all other text is unchanged.
    """
    with spools() as stored:
        summary = _summarised(_find_hits(docs, benchmark, window, stored))
        hits = checkpoint(summary.select(*DOCUMENT, "spans"))
    num_spans = hits.agg(F.sum(F.size("spans"))).first()[0] or 0
    with_spans = null_safe_join(
        _with_text_version(docs), hits, DOCUMENT, "left", num_spans
    )

    tokens = F.regexp_extract_all("text", F.lit(f"{WORD}[{SEPARATORS}]*"), 0)
    starts = F.array_prepend("spans.end", 0)
    ends = F.array_append("spans.start", F.size("pieces"))
    clean_segments = F.zip_with(
        starts, ends, lambda start, end: F.slice("pieces", start + 1, end - start)
    )
    leading_separators = F.regexp_extract("text", f"^[{SEPARATORS}]*", 0)
    clean_text = F.concat(
        leading_separators, F.array_join(F.flatten(clean_segments), "")
    )
    with_tokens = with_spans.withColumn(
        "pieces", F.when(F.col("spans").isNotNull(), tokens)
    )
    return with_tokens.select("doc_id", F.coalesce(clean_text, "text").alias("text"))


def _words(text: Column) -> Column:
    return F.regexp_extract_all(lower_ascii(text), F.lit(WORD), 0)


def _with_text_version(docs: DataFrame) -> DataFrame:
    """``version`` keeps apart different texts that share an id."""
    return select_texts(docs).withColumn("version", F.xxhash64("text"))


def _extract_ngrams(benchmark: DataFrame, window: int) -> DataFrame:
    if window < 1:
        raise ValueError("window must be positive")
    items = benchmark.select(
        "item_id", _words(F.col("text").cast("string")).alias("words")
    )
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    ngrams = F.transform(starts, lambda start: F.slice("words", start, window))
    non_empty_items = items.filter(F.size("words") > 0)
    return non_empty_items.select(
        "item_id", F.explode(ngrams).alias("ngram")
    ).distinct()


def _assign_ngram_ids(ngrams: DataFrame) -> DataFrame:
    return (
        ngrams.select("ngram")
        .distinct()
        .withColumn("number", F.monotonically_increasing_id())
    )


def _find_hits(
    docs: DataFrame, benchmark: DataFrame, window: int, stored: Spool
) -> DataFrame:
    ngram_index = stored(_assign_ngram_ids(_extract_ngrams(benchmark, window)))
    return _find_occurrences(docs, ngram_index, stored).dropna(subset="number")


def _find_occurrences(
    docs: DataFrame, ngram_index: DataFrame, stored: Spool
) -> DataFrame:
    """Return the verified hits (``start``, ``length``, ``number``).

    Each input row also produces a sentinel row with a ``start`` of -1.
    """
    row_bytes = F.octet_length(F.concat_ws("", "ngram")) + 16 * F.size("ngram") + 64
    num_ngrams, total_bytes = ngram_index.agg(
        F.count("*"), F.coalesce(F.sum(row_bytes), F.lit(0))
    ).first()
    num_shards = max(math.ceil(num_ngrams / BROADCAST_HASHES), 1)
    shard_results = []
    for shard in range(num_shards):
        ngrams = ngram_index.filter(F.pmod(F.xxhash64("ngram"), num_shards) == shard)
        candidates = _find_candidate_windows(
            _with_text_version(docs), ngrams, first_start=0 if shard else -1
        )
        if total_bytes <= BROADCAST_NGRAM_BYTES:
            joined = candidates.join(F.broadcast(ngrams), "ngram", "left")
        else:
            joined = salted_lookup(
                stored(candidates), ngrams, ["ngram"], [*DOCUMENT, "start"]
            )
        shard_results.append(
            stored(joined.filter("start < 0 OR number IS NOT NULL").drop("ngram"))
        )
    return functools.reduce(DataFrame.unionByName, shard_results)


def _find_candidate_windows(
    texts: DataFrame, ngrams: DataFrame, first_start: int
) -> DataFrame:
    """Return the windows whose hash matches an n-gram in the shard, with their own ``ngram``."""
    ngram, start = F.col("ngram"), F.col("start")
    # Join on the first word to prune positions early and get the n-gram lengths to check.
    first_words = ngrams.select(
        F.xxhash64(ngram[0]).alias("opening"), F.size(ngram).alias("length")
    )
    hashes = ngrams.select(F.xxhash64(ngram).alias("hash"), F.lit(True).alias("listed"))
    positions = (
        texts.select(*DOCUMENT, _words(F.col("text")).alias("words"))
        .withColumn("start", F.explode(F.sequence(F.lit(-1), F.size("words") - 1)))
        .filter(start >= first_start)
        .withColumn("opening", F.xxhash64(F.get("words", start)))
        .join(F.broadcast(first_words.distinct()), "opening", "left")
    )
    windows = positions.filter(
        (start < 0) | (start + F.col("length") <= F.size("words"))
    ).select(
        *DOCUMENT,
        F.size("words").cast("long").alias("n_words"),
        "start",
        "length",
        F.when(start >= 0, F.slice("words", start + 1, F.col("length"))).alias("ngram"),
    )
    return (
        windows.withColumn("hash", F.xxhash64(ngram))
        .join(F.broadcast(hashes.distinct()), "hash", "left")
        .filter((start < 0) | F.col("listed"))
        .drop("hash", "listed")
    )


def _summarised(occurrences: DataFrame) -> DataFrame:
    """Merge hits into spans, with one row per distinct document and its input count in ``rows``."""
    start = F.col("start")
    end = F.col("end")
    prev_max_end = F.col("reach")
    doc_window = Window.partitionBy(DOCUMENT).orderBy(start, end)
    preceding_rows = doc_window.rowsBetween(Window.unboundedPreceding, -1)
    intervals = occurrences.withColumn(
        "end", F.when(start >= 0, start + F.col("length"))
    ).withColumn("reach", F.max(end).over(preceding_rows))
    is_span_start = (start >= 0) & (prev_max_end.isNull() | (start > prev_max_end))
    starts = F.sort_array(F.collect_list(F.when(is_span_start, start)))
    ends = F.array_append(
        F.sort_array(F.collect_list(F.when(is_span_start, prev_max_end))), F.max(end)
    )
    spans = F.zip_with(
        starts,
        F.array_compact(ends),
        lambda a, b: F.struct(a.alias("start"), b.alias("end")),
    )
    return intervals.groupBy(DOCUMENT).agg(
        F.count_if(start < 0).alias("rows"),
        F.max("n_words").alias("n_words"),
        F.sum(F.greatest(end - F.greatest(start, prev_max_end), F.lit(0))).alias(
            "n_hit"
        ),
        spans.alias("spans"),
    )
