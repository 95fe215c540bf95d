"""Normalize spelling using the variant groups found by :mod:`~isotach.llm.spelling`."""

import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotach.joins import skew_join
from isotach.llm.batches import as_unicode, map_texts
from isotach.llm.corpus import look_up, lower_ascii
from isotach.llm.spelling import LATIN_LETTERS
from isotach.workspace import checkpoint


def normalize_spelling(
    docs: DataFrame, groups: DataFrame, letters: str = LATIN_LETTERS
) -> DataFrame:
    """Replace each ``word`` listed in ``groups`` with its ``root``, returning ``doc_id``, the
    updated ``text`` and ``n_respelled`` for each row.

    A word is a maximal run of ``letters``, matched case-insensitively for A-Z. Uppercase words and
    leading capitals are preserved, as is everything between words. Each text is joined only with
    the variants it contains, so no task needs the whole vocabulary.

    Null text stays null, and duplicate rows get the same result. If a word has multiple roots, the
    first in code-point order is used. Null words and roots are ignored.
    """
    variants = (
        groups.groupBy("word").agg(F.min("root").alias("root")).filter("word != root")
    )
    texts = as_unicode(
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    )
    # Hash collisions are harmless: the texts just share variants, which changes neither result.
    texts = texts.withColumn("hash", F.xxhash64("text"))
    pattern = re.compile(f"([{letters}]+)")
    tokens = F.regexp_extract_all(lower_ascii(F.col("text")), F.lit(pattern.pattern))
    words = texts.select("hash", F.explode(F.array_distinct(tokens)).alias("word"))
    matches = look_up(words, checkpoint(variants), ["word"], ["hash"], "inner")
    edits = matches.groupBy("hash").agg(
        F.collect_set(F.array("word", "root")).alias("edits")
    )

    def normalize_batch(batch: pa.RecordBatch) -> list:
        rows = zip(batch["text"].to_pylist(), batch["edits"].to_pylist())
        results = [
            _replace_variants(text, dict(pairs), pattern) if pairs else (text, 0)
            for text, pairs in rows
        ]
        return [batch["doc_id"], *map(list, zip(*results))]

    joined = skew_join(texts, edits, "hash", ["doc_id"], "left")
    return map_texts(
        joined, normalize_batch, "doc_id long, text string, n_respelled long"
    )


def _replace_variants(
    text: str, roots: dict[str, str], pattern: re.Pattern
) -> tuple[str, int]:
    parts, count = pattern.split(text), 0
    for i in range(1, len(parts), 2):
        # Use bytes so that case checks and conversions only apply to A-Z.
        word = parts[i].encode()
        if (root := roots.get(word.lower().decode())) is None:
            continue
        replacement, count = root.encode(), count + 1
        if word.isupper():
            replacement = replacement.upper()
        elif word[:1].isupper():
            replacement = replacement.capitalize()
        parts[i] = replacement.decode()
    return "".join(parts), count
