"""Tests for spelling variant grouping and normalization. All words and misspellings are synthetic."""

import itertools
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from isotach.llm import corpus, count_trie, queries
from isotach.llm.count_trie import CountTrie, WordBatch
from isotach.llm.respelling import normalize_spelling
from isotach.llm.spelling import group_spelling_variants, extract_words
from isotach.sources.tables import table_path
from tests.llm.support import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import assert_same_rows, fail_first_attempt


def near_by_comparing(words):
    def is_one_edit_apart(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        shorter, longer = sorted([a, b], key=len)
        deletion_positions = (
            range(len(longer)) if len(longer) == len(shorter) + 1 else ()
        )
        return any(
            longer[:pos] + longer[pos + 1 :] == shorter for pos in deletion_positions
        )

    return {a: [b for b in words if is_one_edit_apart(a, b)] for a in words}


def near_by_editing(words):
    """Find neighbors at edit distance 1 in vocabularies too large for pairwise comparison."""
    neighbors = defaultdict(set)
    substitution_index = defaultdict(list)
    for word, pos in ((word, pos) for word in words for pos in range(len(word))):
        substitutions = substitution_index[word[:pos], word[pos + 1 :]]
        deletion = word[:pos] + word[pos + 1 :]
        for neighbor in substitutions + [deletion] * (deletion in words):
            neighbors[word].add(neighbor)
            neighbors[neighbor].add(word)
        substitutions.append(word)
    return neighbors


def brute_force(counts, min_length=6, min_count=5, dominance=5, find=near_by_comparing):
    freqs = {
        word: n
        for word, n in counts.items()
        if len(word) >= min_length and n >= min_count
    }
    neighbors, parents = find(freqs), {}
    for word in freqs:
        best = min(
            neighbors[word],
            key=lambda neighbor: (-freqs[neighbor], neighbor),
            default=None,
        )
        parents[word] = (
            best
            if best is not None and freqs[best] >= dominance * freqs[word]
            else None
        )

    def find_root(word):
        return word if parents[word] is None else find_root(parents[word])

    return [
        (
            w,
            parents[w],
            find_root(w),
            freqs[w],
            len(neighbors[w]),
            freqs.get(parents[w]),
        )
        for w in freqs
    ]


def extract_lowercase_words(text):
    words = re.findall("[A-Za-zÀ-ÿ]+", text or "")
    return [word.encode().lower().decode() for word in words]


def occurrences(spark, counts):
    words = pa.array(list(Counter(counts).elements()), pa.string())
    return with_conflicting_columns(spark.createDataFrame(pa.table({"word": words})))


@pytest.fixture(scope="module")
def dense():
    """Return word counts over a small alphabet, so most words have many neighbors.

    The letters a, q and á map to the same character group.
    """
    rng = random.Random(4)
    words = ["".join(rng.choices("aqábcp🙂", k=rng.randrange(7))) for _ in range(900)]
    return {word: rng.choice([1, 1, 2, 2, 4, 8, 16, 32]) for word in words}


@pytest.mark.parametrize(
    "subtree_words, leaf_words", [(50_000, 128), (40, 128), (25, 3)]
)
def test_variants_match_brute_force_for_any_trie_partitioning(
    spark, dense, subtree_words, leaf_words
):
    result_df = group_spelling_variants(
        occurrences(spark, dense), 0, 1, 2, subtree_words, leaf_words
    )
    assert_same_rows(result_df, brute_force(dense, 0, 1, 2))


def test_trie_search_returns_exactly_the_leaves_within_edit_budget(dense, monkeypatch):
    monkeypatch.setattr(count_trie, "SEARCHES_AT_ONCE", 50)
    counts = WordBatch(pa.array(list(dense))).counts
    actual_pairs = [
        pair for a, b, _ in CountTrie(counts).search(counts) for pair in zip(a, b)
    ]
    differences = counts[None] - counts[:, None]
    within_budget = (differences.clip(min=0).sum(2) <= 1) & (
        differences.clip(max=0).sum(2) >= -1
    )
    pairs = map(tuple, np.argwhere(within_budget))
    assert sorted(actual_pairs) == [
        (a, b) for a, b in pairs if tuple(counts[a]) <= tuple(counts[b])
    ]


def test_finds_all_pairs_in_large_anagram_leaf(spark):
    counts = dict.fromkeys(map("".join, itertools.permutations("abcdefgh")), 1)
    counts |= {"abcdefg": 5, "abcdefgx": 9, "hgfedcbaz": 5, "bbcdefgh": 1}
    result_df = group_spelling_variants(occurrences(spark, counts), min_count=1)
    assert_same_rows(result_df, brute_force(counts, min_count=1, find=near_by_editing))


def test_variant_chains_resolve_to_root_and_ties_break_lexicographically(spark):
    chain = {"abcdefghijk"[: 6 + step]: 5 ** (step + 1) for step in range(6)}
    other_counts = {
        "zzzzzé": 25,
        "zzzzzy": 25,
        "zzzzzz": 5,
        "seldom": 4,
        "short": 9,
        None: 9,
    }
    results = group_spelling_variants(
        fail_first_attempt(occurrences(spark, chain | other_counts))
    ).collect()
    assert {row.root for row in results if row.word in chain} == {"abcdefghijk"}
    expected_ties = [("zzzzzz", "zzzzzy", "zzzzzy", 5, 2, 25)]
    expected_ties += [(word, None, word, 25, 2, None) for word in ("zzzzzé", "zzzzzy")]
    assert_same_rows([row for row in results if row.word not in chain], expected_ties)


def test_handles_edge_case_and_duplicate_texts(spark):
    texts = [*EDGE_CASE_TEXTS, "x" * 69_999, "ÉCOLES écoles Écoles2école×s"]
    docs = documents(spark, [(None, text) for text in texts] * 5)
    counts = Counter(
        word for text in texts * 5 for word in extract_lowercase_words(text)
    )
    assert_same_rows(extract_words(docs).select("word"), zip(counts.elements()))
    assert_same_rows(group_spelling_variants(extract_words(docs)), brute_force(counts))


def test_spelling_variants_query_matches_brute_force_on_sample_data(
    spark, sample_tables
):
    texts = pq.read_table(table_path(sample_tables, "documents"))["text"].to_pylist()
    counts = Counter(word for text in texts for word in extract_lowercase_words(text))
    result_df = queries.spelling_variants(spark, sample_tables)
    assert_same_rows(result_df, brute_force(counts, find=near_by_editing))


def test_normalize_spelling_preserves_case_and_separators(spark):
    pairs = [
        ("wether", "weather"),
        ("wether", "whether"),
        ("écoes", "écoles"),
        ("kept", "kept"),
    ]
    pairs += [(None, "nothing"), ("rootless", None)]
    groups = with_conflicting_columns(
        spark.createDataFrame(pairs, "word string, root string")
    )
    input_text = "Wether,\tWETHER 2wether wethers 🙂écoes kept rootless"
    expected_text = "Weather,\tWEATHER 2weather wethers 🙂écoles kept rootless"
    rows = [(None, input_text), (None, input_text), *enumerate(EDGE_CASE_TEXTS)]
    expected = [(None, expected_text, 4)] * 2 + [
        (*row, 0) for row in enumerate(EDGE_CASE_TEXTS)
    ]
    assert_same_rows(normalize_spelling(documents(spark, rows), groups), expected)
    assert normalize_spelling(documents(spark, []), groups.limit(0)).collect() == []


@pytest.mark.parametrize("broadcast_rows", [0, corpus.BROADCAST_ROWS])
def test_normalize_spelling_matches_brute_force(
    spark, dense, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(corpus, "BROADCAST_ROWS", broadcast_rows)
    counts = {word: n for word, n in dense.items() if word.isalpha()}
    roots = {word: root for word, _, root, *_ in brute_force(counts, 1, 1, 2)}
    rng = random.Random(1)
    texts = [rng.choices(list(roots), k=length) for length in [*range(60), 50_000]]
    texts += [texts[20]] * 5000
    docs = documents(spark, enumerate(map(" ".join, texts)))
    result_df = normalize_spelling(
        docs, spark.createDataFrame(roots.items(), "word string, root string")
    )
    expected = [
        (
            doc_id,
            " ".join(map(roots.get, words)),
            sum(roots[word] != word for word in words),
        )
        for doc_id, words in enumerate(texts)
    ]
    assert_same_rows(result_df, expected)
