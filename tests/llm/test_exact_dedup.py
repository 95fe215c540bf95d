import collections
import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from isotach.llm import exact_dedup
from isotach.llm.exact_dedup import drop_exact_duplicates, duplicate_groups
from tests.llm.support import EDGE_CASE_TEXTS, documents
from tests.support import assert_same_rows


def brute_force(rows):
    groups = collections.defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return [
        (
            doc_id,
            min(ids),
            len(ids),
            doc_id == min(ids),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in groups.items()
        for doc_id in ids
    ]


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("ab \t\n\u00a0", k=rng.randrange(7))) for _ in range(1200)
    ]
    texts += (
        ["one hot text"] * 600
        + EDGE_CASE_TEXTS * 2
        + ["y" * 300_000 + suffix for suffix in "aab"]
    )
    return list(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))


@pytest.mark.parametrize("fan_in", [2, 3, 8])
def test_duplicate_groups_match_brute_force_for_any_fan_in(spark, corpus, fan_in):
    assert_same_rows(
        duplicate_groups(documents(spark, corpus), fan_in), brute_force(corpus)
    )


def test_secondary_hash_resolves_digest_collisions(spark, corpus, monkeypatch):
    monkeypatch.setattr(
        exact_dedup, "_digest", lambda text: F.unhex(F.md5(text).substr(1, 2))
    )
    result_df = duplicate_groups(documents(spark, corpus)).drop("text_sha256")
    assert_same_rows(result_df, [row[:4] for row in brute_force(corpus)])


def test_raises_when_digest_and_secondary_hash_both_collide(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "_digest", lambda text: F.lit(b"same"))
    monkeypatch.setattr(exact_dedup, "_witness", F.length)
    with pytest.raises(RuntimeError, match="different texts"):
        duplicate_groups(documents(spark, [(1, "a"), (2, "b")]))


def test_keeps_one_row_per_group_and_orders_null_ids_last(spark):
    docs = documents(
        spark, [(5, "a"), (5, "a"), (None, "a"), (7, "b"), (9, "b  c"), (8, "b\nc")]
    )
    groups_df = duplicate_groups(docs).drop("text_sha256")
    expected_subset = [
        (5, 5, 3, True),
        (5, 5, 3, False),
        (None, 5, 3, False),
        (7, 7, 1, True),
    ]
    assert_same_rows(groups_df, [*expected_subset, (8, 8, 2, True), (9, 8, 2, False)])
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"), [(5, "a"), (7, "b"), (8, "b\nc")]
    )
