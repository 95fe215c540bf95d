"""Mix data sources according to target weights. No Python runs on the executors.

Each document gets a pseudorandom hash key. Each source is range-partitioned and sorted by that key,
and prefix sums give each document's word offset. A source then contributes exactly its budget: as
many full epochs as fit, followed by one partial epoch.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotach.joins import BROADCAST_ROWS, null_safe_join, salted_lookup
from isotach.operators.numbering import (
    block_offsets,
    hash_blocks,
    number_rows,
    prefix_sums,
)
from isotach.operators.timeline import with_balanced_blocks
from isotach.workspace import checkpoint, spooled

SPACE = r"\x20\x09-\x0D"
# Sort columns that determine a document's position within its source.
ORDER = ["key", "doc_id", "size"]


@dataclass(frozen=True)
class MixConfig:
    """Mix settings: target ``share`` times the corpus size, with at most ``max_epochs`` per source."""

    share: float = 1.0
    max_epochs: float = 4.0
    seed: int = 0

    def __post_init__(self):
        if not (0 <= self.share < float("inf") and 0 <= self.max_epochs < float("inf")):
            raise ValueError("share and max_epochs must be finite and not negative")


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    config: MixConfig = MixConfig(),
    size: str | None = None,
) -> DataFrame:
    """Compute how many words to sample from each row of ``docs``, summed over all epochs.

    ``weights`` has a ``weight`` for each ``source``, and the mix is allocated proportionally. Any
    allocation beyond a source's ``max_epochs`` is redistributed to the others; if all are capped,
    the mix is smaller than requested. A source's budget is its ``target``, rounded to whole words.

    Returns ``doc_id``, ``source``, ``size`` (word count, split on ASCII whitespace),
    ``source_size``, ``target``, ``offset`` (word offset within each epoch) and ``taken``. One
    document per source is truncated so that ``taken`` sums to the budget.

    To budget in tokens, pass the name of a token count column as ``size``. The text is then not
    read, and null or negative counts are treated as zero.

    Null text has zero words, and a null source or ``doc_id`` is treated as a regular value. Weights
    are summed per source; a source without a positive, finite weight contributes nothing. Duplicate
    rows are all counted and get the same result, so truncating them may undershoot the budget by
    less than one word per row. The result depends only on the seed and the rows, not on row order.
    """
    copy_index = F.explode(F.sequence(F.lit(1), "copies"))
    size_expr = F.col(size) if size else _word_count()
    plan = _plan_epochs(docs, weights, config, size_expr).withColumn("copy", copy_index)
    taken = (F.col("epochs") * F.col("size") + F.col("extra")).alias("taken")
    return plan.select(
        "doc_id", "source", "size", "source_size", "target", "offset", taken
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Build the mix from :func:`plan_mix`: ``doc_id``, ``source``, ``epoch``, ``size`` and ``text``.

    A document with words appears once per epoch that samples it. The truncated document ends at its
    last sampled word. Only each source's cutoff is joined to the texts, so they are not shuffled
    unless there are too many sources to broadcast.
    """
    sort_key = F.struct(*ORDER)
    size = F.col("size")
    epochs = F.col("epochs")
    cutoffs = _plan_epochs(docs, weights, config, _word_count()).filter("cut")
    cutoffs = checkpoint(
        cutoffs.select("source", sort_key.alias("cut"), "epochs", "extra")
    )
    texts = _with_sampling_key(
        docs, config.seed, _word_count(), F.col("text").cast("string")
    )
    if (num_sources := cutoffs.count()) <= BROADCAST_ROWS:
        joined = null_safe_join(texts, cutoffs, ["source"], right_rows=num_sources)
    else:
        joined = salted_lookup(texts, cutoffs, ["source"], ["doc_id"], "inner")

    last_size = F.when(sort_key < F.col("cut"), size).when(
        sort_key == F.col("cut"), F.col("extra")
    )
    epoch_sizes = F.array_append(F.array_repeat(size, epochs.cast("int")), last_size)
    exploded = joined.select(
        "*", F.posexplode(epoch_sizes).alias("epoch", "words")
    ).filter("words > 0")
    words = F.regexp_extract_all("text", F.lit(rf"\G[{SPACE}]*+[^{SPACE}]+"), 0)
    truncated = F.array_join(F.slice(words, 1, F.col("words").cast("int")), "")
    text = (
        F.when(F.col("words") == size, F.col("text")).otherwise(truncated).alias("text")
    )
    return exploded.select(
        "doc_id", "source", "epoch", F.col("words").alias("size"), text
    )


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign weights from ``pattern`` round-robin to sources in code-point order, nulls last."""
    sort_cols = ["unnamed", "source"]
    sources = (
        docs.select(_source()).distinct().withColumn("unnamed", F.isnull("source"))
    )
    numbered = number_rows(with_balanced_blocks(sources, sort_cols), [], sort_cols)
    index = (F.col("number") % len(pattern)).cast("int")
    return numbered.select(
        "source", F.get(F.lit(list(map(float, pattern))), index).alias("weight")
    )


def compute_source_targets(
    sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute the ``target`` for each ``source`` that has a ``source_size`` in ``sizes``.

    This is water-filling: each source ends up at its cap or at a common level times its weight. With
    sources sorted by the level at which they saturate, prefix sums give that level in one pass.
    """
    weight, cap = F.col("weight"), F.col("cap")
    raw_weights = weights.select(_source(), weight.cast("double"))
    valid_weights = raw_weights.filter((weight > 0) & (weight < float("inf")))
    source_weights = valid_weights.groupBy("source").agg(F.sum(weight).alias("weight"))
    sources = null_safe_join(sizes, source_weights, ["source"], "left")
    sources = sources.withColumn("cap", F.col("source_size") * float(config.max_epochs))
    sort_cols = ["fullness", "source"]
    sources = with_balanced_blocks(
        sources.withColumn("fullness", -cap / weight), sort_cols
    )

    # Candidate level, assuming this source and all earlier ones are uncapped and the rest are capped.
    capped_total = F.col("cap_total") - F.col("cap_before") - cap
    target_total = F.col("source_size_total") * float(config.share)
    level = (target_total - capped_total) / (F.col("weight_before") + weight)
    sums = prefix_sums(sources, [], sort_cols, ["source_size", "cap", "weight"])
    common_level = sums.agg(F.max(level)).first()[0] or 0.0
    return sources.select(
        "source", F.least(cap, F.zeroifnull(weight * common_level)).alias("target")
    )


def _source() -> Column:
    return F.col("source").cast("string").alias("source")


def _word_count() -> Column:
    return F.regexp_count(F.col("text").cast("string"), F.lit(f"[^{SPACE}]+"))


def _with_sampling_key(
    docs: DataFrame, seed: int, size_expr: Column, *extra_cols: Column
) -> DataFrame:
    doc_id = F.col("doc_id").cast("long")
    size = F.greatest(size_expr.cast("long"), F.lit(0))
    key = F.xxhash64(F.lit(seed), doc_id)
    return docs.select(
        doc_id, _source(), *extra_cols, key.alias("key"), size.alias("size")
    )


def _plan_epochs(
    docs: DataFrame, weights: DataFrame, config: MixConfig, size_expr: Column
) -> DataFrame:
    """Compute ``copies``, full ``epochs`` and partial-epoch ``extra`` words per distinct document."""
    copies, size = F.col("copies"), F.col("size")
    keyed = _with_sampling_key(docs, config.seed, size_expr)
    doc_counts = keyed.groupBy("source", *ORDER).agg(F.count("*").alias("copies"))
    with spooled(doc_counts) as spooled_counts:
        bucketed = hash_blocks(spooled_counts.withColumn("words", copies * size), "key")
        offsets = checkpoint(block_offsets(bucketed, ["source"], ["words"]))
        sizes = offsets.select(
            "source", F.col("words_total").alias("source_size")
        ).distinct()
        offsets = null_safe_join(
            offsets, compute_source_targets(sizes, weights, config), ["source"]
        )
        sums = checkpoint(prefix_sums(bucketed, ["source"], ORDER, ["words"], offsets))

    with_offsets = sums.withColumnsRenamed(
        {"words_before": "offset", "words_total": "source_size"}
    )
    max_budget = F.floor(F.col("source_size") * float(config.max_epochs))
    budget = F.least(F.floor(F.col("target") + 0.5), max_budget)
    epoch_size = F.greatest("source_size", F.lit(1))
    remaining = budget % epoch_size - F.col("offset")
    return with_offsets.withColumns(
        {
            "epochs": _integer_divide(budget, epoch_size),
            "extra": F.least(
                _integer_divide(F.greatest(remaining, F.lit(0)), copies), size
            ),
            "cut": (remaining >= 0) & (remaining < F.col("words")),
        }
    )


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)
