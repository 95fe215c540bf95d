import itertools
import random
import re

import pytest

from isotach.llm import corpus, decontamination
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force(rows, items):
    ngrams = [
        (item_id, words[start : start + 10])
        for item_id, words in ((item_id, split_words(text)) for item_id, text in items)
        for start in range(max(len(words) - 9, bool(words)))
    ]
    for doc_id, text in rows:
        words, hit_positions, matched_ids = split_words(text), set(), set()
        for (item_id, ngram), start in itertools.product(ngrams, range(len(words))):
            if words[start] == ngram[0] and words[start : start + len(ngram)] == ngram:
                hit_positions.update(range(start, start + len(ngram)))
                matched_ids.add(item_id)
        starts = [pos for pos in sorted(hit_positions) if pos - 1 not in hit_positions]
        ends = [
            pos + 1 for pos in sorted(hit_positions) if pos + 1 not in hit_positions
        ]
        spans = [{"start": start, "end": end} for start, end in zip(starts, ends)]
        yield doc_id, len(words), len(hit_positions), sorted(
            matched_ids - {None}
        ), spans, bool(hit_positions)


def benchmark(spark, items):
    return with_conflicting_columns(
        spark.createDataFrame(items, "item_id long, text string")
    )


@pytest.mark.parametrize("in_shards", [False, True])
def test_find_contamination_matches_brute_force(spark, in_shards, monkeypatch):
    if in_shards:
        monkeypatch.setattr(decontamination, "BROADCAST_HASHES", 15)
        monkeypatch.setattr(corpus, "BROADCAST_ROWS", 0)
        monkeypatch.setattr(decontamination, "BROADCAST_NGRAM_BYTES", 0)
    rng = random.Random(4)
    items = [(n, " ".join(generate_words(n, n + 1, vocabulary=300))) for n in range(16)]
    items += [
        (20, items[15][1]),
        items[14],
        (21, None),
        (22, "?!"),
        (None, "no id"),
        (23, "Été 1"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "NO_ID",
        "été 1",
        "ÉTé-1",
        " ".join(generate_words("long", 20_000)) + " no id",
    ]
    for _ in range(200):
        words = generate_words(rng.random(), rng.randrange(5), vocabulary=300)
        for _, item in rng.choices(items[:16], k=rng.randrange(4)):
            words += item.upper().split()[rng.randrange(3) :]
        texts.append(rng.choice([" ", ", ", "\n"]).join(words))
    rows = [*enumerate(texts), (30, texts[30]), (30, texts[31]), (None, texts[32])]
    result_df = decontamination.find_contamination(
        documents(spark, rows), benchmark(spark, items)
    )
    assert_same_rows(result_df, brute_force(rows, items))


def test_shared_preamble_does_not_cause_row_explosion(spark, monkeypatch):
    row_counts = []
    original_summarize = decontamination._summarised

    def summarize_spy(occurrences):
        row_counts.append(occurrences.count())
        return original_summarize(occurrences)

    monkeypatch.setattr(decontamination, "_summarised", summarize_spy)
    preamble = " ".join(generate_words("preamble", 10))
    items = benchmark(spark, [(n, f"{preamble} question{n}") for n in range(3000)])
    docs = documents(spark, [(1, f"{preamble} and " * 1000)])
    [result] = decontamination.find_contamination(docs, items).collect()
    assert (result.n_hit, result.item_ids, row_counts) == (
        10_000,
        list(range(3000)),
        [1001],
    )


def test_removes_contaminated_spans_or_whole_documents(spark):
    rows = [
        (1, "“Keep, the LEAKED answer! Rest... leaked answer"),
        (2, "- leaked answer"),
    ]
    docs = documents(spark, [*rows, (3, "ok."), (4, None)])
    items = benchmark(spark, [(1, "Leaked answer?")])
    trimmed_df = decontamination.remove_contaminated_spans(docs, items)
    assert_same_rows(
        trimmed_df, [(1, "“Keep, the Rest... "), (2, "- "), (3, "ok."), (4, "")]
    )
    clean_df = decontamination.drop_contaminated(docs, items)
    assert clean_df.columns == docs.columns
    assert_same_rows(clean_df.select("doc_id", "text"), [(3, "ok."), (4, None)])


def test_empty_benchmark_reports_no_contamination(spark):
    result_df = decontamination.find_contamination(
        documents(spark, [(1, "a b")]), benchmark(spark, [])
    )
    assert_same_rows(result_df, [(1, 2, 0, [], [], False)])
