import math
import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from isotach.llm import mixing, queries
from isotach.llm.mixing import MixConfig, assign_cyclic_weights, mix_sources, plan_mix
from isotach.sources.tables import table_path
from tests.brute_force import group_by
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, fail_first_attempt, settings

WEIGHTS = {"hot": 1.0, "small": 9.0, "middle": 2.0, None: 0.5, "wordless": 4.0}


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def compute_capped_allocation(sizes: dict, weights: dict, config: MixConfig) -> dict:
    """Allocate the budget by weight, repeatedly capping sources and redistributing the excess."""
    targets = {source: 0.0 for source in sizes if not weights.get(source)}
    while uncapped_sources := [source for source in sizes if source not in targets]:
        remaining_budget = config.share * sum(sizes.values()) - sum(targets.values())
        budget_per_weight = remaining_budget / sum(map(weights.get, uncapped_sources))
        allocations = {
            source: budget_per_weight * weights[source] for source in uncapped_sources
        }
        caps = {
            source: config.max_epochs * sizes[source] for source in uncapped_sources
        }
        targets |= {
            source: cap for source, cap in caps.items() if allocations[source] > cap
        } or allocations
    return targets


def assert_valid_mixture(plan, rows, weights, config):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(words(text))
    targets = compute_capped_allocation(sizes, weights, config)
    expected = [
        (n, len(words(text)), sizes[source], targets[source])
        for n, text, source in rows
    ]
    assert_same_rows(
        [(r.doc_id, r.size, r.source_size, r.target) for r in plan], expected
    )
    for source, source_rows in group_by(plan, lambda row: row.source).items():
        assert (
            abs(sum(row.taken for row in source_rows) - targets[source]) <= 0.5 + 1e-6
        )
        epochs = [row.taken / row.size for row in source_rows if row.size]
        assert sum(not count.is_integer() for count in epochs) <= 1
        assert not epochs or max(epochs) <= min(
            min(epochs) + 1, math.ceil(config.max_epochs)
        )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    sources = (
        ["hot"] * 300
        + ["middle"] * 120
        + ["small"] * 9
        + [None] * 60
        + ["unweighted"] * 9
    )
    texts = [
        (" ".join(generate_words(n, rng.randrange(60))), name)
        for n, name in enumerate(sources)
    ]
    texts += [(text, "middle") for text in EDGE_CASE_TEXTS] + [(None, "wordless")]
    texts += [("\t" + "word\n" * 40_000, "hot")]
    return [(doc_id, text, source) for doc_id, (text, source) in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return documents(spark, rows, "source string")


def make_weights_df(spark, pairs=tuple(WEIGHTS.items())):
    return with_conflicting_columns(
        spark.createDataFrame(list(pairs), "source string, weight double")
    )


@pytest.mark.parametrize(
    "recipe", [MixConfig(0.05), MixConfig(1.5, 2), MixConfig(9, 3), MixConfig(0)]
)
def test_each_source_matches_its_target_allocation(spark, rows, docs, recipe):
    assert_valid_mixture(
        plan_mix(docs, make_weights_df(spark), recipe).collect(), rows, WEIGHTS, recipe
    )


def test_last_epoch_is_prefix_of_shuffled_order(spark, docs):
    plan = (
        plan_mix(docs, make_weights_df(spark), MixConfig(0.05))
        .filter("source = 'middle'")
        .collect()
    )
    plan.sort(key=lambda row: (row.offset, row.size))
    assert all(a.offset + a.size == b.offset for a, b in zip(plan, plan[1:]))
    fractions = [row.taken / row.size for row in plan if row.size]
    assert fractions == sorted(fractions, reverse=True) and (
        fractions[0],
        fractions[-1],
    ) == (1, 0)
    assert [row.doc_id for row in plan] != sorted(row.doc_id for row in plan)


def test_mix_depends_on_seed_but_not_partitioning_or_retries(spark, docs):
    weights = make_weights_df(spark)
    baseline = sorted(plan_mix(docs, weights, MixConfig(0.1)).collect())
    with settings(spark, {"spark.sql.shuffle.partitions": "23"}):
        assert_same_rows(
            plan_mix(fail_first_attempt(docs.repartition(3)), weights, MixConfig(0.1)),
            baseline,
        )
    assert sorted(plan_mix(docs, weights, MixConfig(0.1, seed=1)).collect()) != baseline


@pytest.mark.parametrize("broadcast_rows", [mixing.BROADCAST_ROWS, 0])
def test_mixed_texts_match_plan(spark, rows, docs, monkeypatch, broadcast_rows):
    monkeypatch.setattr(mixing, "BROADCAST_ROWS", broadcast_rows)
    weights = make_weights_df(spark)
    config = MixConfig(0.25, 3)
    plan = plan_mix(docs, weights, config).collect()
    planned_sizes = {row.doc_id: row.taken for row in plan if row.taken}
    copies_by_id = group_by(
        sorted(mix_sources(docs, weights, config).collect()), lambda row: row.doc_id
    )
    assert {
        n: sum(copy.size for copy in copies) for n, copies in copies_by_id.items()
    } == planned_sizes
    for doc_id, copies in copies_by_id.items():
        *full_copies, last_copy = copies
        assert [copy.epoch for copy in copies] == list(range(len(copies)))
        assert all(copy.text == rows[doc_id][1] for copy in full_copies)
        assert (
            rows[doc_id][1].startswith(last_copy.text)
            and len(words(last_copy.text)) == last_copy.size
        )


def test_duplicate_rows_are_all_counted_and_truncated_equally(spark):
    docs = documents(spark, [(None, "a b c d", None)] * 3, "source string")
    weights = make_weights_df(spark, [(None, 1.0)])
    config = MixConfig(19 / 12)
    assert_same_rows(
        plan_mix(docs, weights, config), [(None, None, 4, 12, 19.0, 0, 6)] * 3
    )
    texts = mix_sources(docs, weights, config).select("epoch", "text")
    assert_same_rows(texts, [(0, "a b c d"), (1, "a b")] * 3)


def test_sums_weights_per_source_and_ignores_invalid_weights(spark):
    invalid_weights = [
        ("c", None),
        ("d", math.nan),
        ("e", -1.0),
        ("f", math.inf),
        ("g", 0.0),
    ]
    weights = make_weights_df(
        spark, [("a", 1.0), ("a", 2.0), ("b", 1.0), ("absent", 9.0), *invalid_weights]
    )
    docs = documents(
        spark, [(ord(name), "w " * 4, name) for name in "abcdefgh"], "source string"
    )
    plan = plan_mix(docs, weights, MixConfig(0.5)).filter("taken > 0 OR target != 0")
    assert_same_rows(plan.select("source", "taken"), [("a", 12), ("b", 4)])
    assert mix_sources(docs, weights.limit(0)).collect() == []
    assert mix_sources(docs.limit(0), weights).collect() == []


def test_assigns_cyclic_weights_in_code_point_order_with_nulls_last(spark):
    sources = ["", "B", "a", "a10", "a2", "é", chr(0xFFFF), "🙂", None]
    docs = documents(spark, [(1, "", name) for name in sources * 2], "source string")
    assert_same_rows(
        assign_cyclic_weights(docs, [5, 2, 1]), zip(sources, [5, 2, 1] * 3)
    )


def test_source_mix_query_returns_valid_mixture_on_sample_data(spark, sample_tables):
    table = pq.read_table(table_path(sample_tables, "documents"))
    rows = [(row["doc_id"], row["text"], row["source"]) for row in table.to_pylist()]
    weights = {
        name: (5, 2, 1)[n % 3]
        for n, name in enumerate(sorted({row[2] for row in rows}))
    }
    assert_valid_mixture(
        queries.source_mix(spark, sample_tables).collect(),
        rows,
        weights,
        MixConfig(1.5, 2),
    )


def test_supports_token_budgets_without_text_column(spark, rows):
    counts = [(doc_id, len(text or "") // 3, source) for doc_id, text, source in rows]
    counts += [(-1, None, "hot"), (-2, -7, "small")]
    token_counts_df = with_conflicting_columns(
        spark.createDataFrame(counts, "doc_id long, n_tokens int, source string")
    )
    config = MixConfig(1.5, 2)
    plan = plan_mix(
        token_counts_df, make_weights_df(spark), config, size="n_tokens"
    ).collect()
    text_rows = [
        (doc_id, "w " * (count or 0), source) for doc_id, count, source in counts
    ]
    assert_valid_mixture(plan, text_rows, WEIGHTS, config)
