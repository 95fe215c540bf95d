import random

import pytest

from isotach import joins
from isotach.llm import substring_dedup
from isotach.llm.substring_dedup import remove_repeated_passages
from isotach.workspace import get_shuffle_partitions
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_words,
)
from tests.support import assert_same_rows


def brute_force(rows, window):
    tokenized = [
        (doc_id, tuple((text or "").encode().split())) for doc_id, text in rows
    ]
    first_doc_by_ngram = {}
    for doc_id, words in sorted(row for row in tokenized if row[0] is not None):
        for start in range(len(words) - window + 1):
            first_doc_by_ngram.setdefault(words[start : start + window], doc_id)
    for doc_id, words in tokenized:
        removed_positions = set()
        for start in range(len(words) - window + 1):
            if (
                doc_id is not None
                and first_doc_by_ngram[words[start : start + window]] < doc_id
            ):
                removed_positions.update(range(start, start + window))
        deduplicated = b" ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        yield doc_id, len(words), len(removed_positions), deduplicated.decode()


def check(spark, rows, window):
    result_df = remove_repeated_passages(documents(spark, rows), window).drop("removed")
    assert_same_rows(result_df, brute_force(rows, window))


def test_overlapping_passages_match_brute_force(spark):
    rng = random.Random(3)
    sources = [generate_words(n, 700) for n in range(3)] + [
        ["la"] * 400,
        ["é", "x" * 5000, "\0"] * 40,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *[" ".join(sources[0])] * 40,
        *[" ".join(generate_words("long", 30_000))] * 2,
    ]
    for _ in range(150):
        words = []
        for source in rng.choices(sources, k=rng.randrange(4)):
            start = rng.randrange(len(source))
            words += generate_words(rng.random(), rng.randrange(3))
            words += source[start : start + rng.choice([49, 50, 51, 120, 400])]
        texts.append("".join(word + rng.choice([" ", "\n", " \t"]) for word in words))
    check(spark, list(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts)), 50)


@pytest.mark.parametrize("window", [1, 4, 7])
def test_small_vocabulary_across_many_automata_matches_brute_force(
    spark, window, monkeypatch
):
    monkeypatch.setattr(substring_dedup, "AUTOMATON_CHARACTERS", 300)
    rows = [(n, " ".join(generate_words(n, n * 3, vocabulary=4))) for n in range(110)]
    check(spark, [*rows, rows[60], (60, rows[90][1]), (None, rows[50][1])], window)


def test_skewed_boilerplate_with_salting_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(joins, "LANE_ROWS", 4)
    monkeypatch.setattr(joins, "SAMPLE_ONE_IN", 2)
    footer = generate_words("footer", 40)
    rows = [
        (n, " ".join(generate_words(n, n % 9) + footer[n % 3 : 40 - n % 5]))
        for n in range(300)
    ]
    check(spark, rows, 8)


def test_partitions_scale_with_corpus_and_scan_does_not_shuffle_documents(spark):
    rows = [(n, " ".join(generate_words(n % 150, 200))) for n in range(200)]
    num_partitions = get_shuffle_partitions(spark)
    result_df = remove_repeated_passages(documents(spark, rows), shard_bytes=3000).drop(
        "removed"
    )
    assert (
        result_df._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    )
    assert (
        result_df.rdd.getNumPartitions() > 2 * num_partitions
        and get_shuffle_partitions(spark) == num_partitions
    )
    assert_same_rows(result_df, brute_force(rows, 50))


def test_removed_spans_contain_word_offsets(spark):
    rows = [(1, "a b c d a b c d"), (2, "x a b c d y b c d"), (3, "A B C D")]
    docs_by_id = collect_by_doc_id(
        remove_repeated_passages(documents(spark, rows), window=3)
    )
    assert [tuple(span) for span in docs_by_id[2].removed] == [(1, 5), (6, 9)]
    assert [docs_by_id[n].text for n in (1, 2, 3)] == [rows[0][1], "x y", rows[2][1]]
