import hashlib
import inspect
import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from isotach.llm import queries
from isotach.sources.tables import table_path
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_words, run_sql
from tests.support import assert_same_rows

QUERIES = [
    query
    for _, query in inspect.getmembers(queries, inspect.isfunction)
    if query.__module__ == queries.__name__
    and "tables" in inspect.signature(query).parameters
]


@pytest.mark.parametrize(
    "name", ["repeated_passages", "benchmark_contamination", "exact_duplicates"]
)
def test_queries_match_reference_sql(spark, sample_tables, name):
    result_df = getattr(queries, name)(spark, sample_tables)
    expected = run_sql(sample_tables, getattr(queries, f"{name.upper()}_SQL"))
    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, expected)


def test_token_digests_match_reference_tokenizer(spark, sample_tables):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )
    expected = []
    for row in pq.read_table(table_path(sample_tables, "documents")).to_pylist():
        ids = tokenizer.encode(row["text"] or "", add_special_tokens=False).ids
        contents = (
            np.array(ids, "<u4"),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        digests = [hashlib.sha256(content).hexdigest() for content in contents]
        expected.append((row["doc_id"], len(ids), *digests))
    assert_same_rows(queries.token_digests(spark, sample_tables), expected)


def test_fingerprints_are_formatted_as_16_hex_digits(spark, tmp_path):
    texts = [f"one two w{n}" for n in range(40)]
    docs = pa.table({"doc_id": range(41), "text": [*texts, None]})
    pq.write_table(docs, table_path(tmp_path, "documents"))
    expected = [xxhash.xxh64_hexdigest(text.encode(), 42) for text in texts] + [
        "0" * 16
    ]
    result_df = queries.near_duplicates(spark, str(tmp_path)).select(
        "doc_id", "fingerprint"
    )
    assert_same_rows(result_df, enumerate(expected))


def test_rules_take_precedence_over_url_classifier(spark):
    # These sites are fictional.
    blocked_by_keyword = {"casino": True, "news": False}
    labels = [
        (f"https://{word}{n}.net/", blocked_by_keyword[word])
        for word in blocked_by_keyword
        for n in range(30)
    ]
    labelled = spark.createDataFrame(labels, "url string, blocked boolean")
    urls = [
        "https://casino.org/",
        "https://a.example.org/es/1",
        "https://casino99.net/",
    ]
    pages = spark.createDataFrame(enumerate(urls), "page_id long, url string")
    result_df = queries.page_verdicts(pages, labelled).select("rule", "verdict")
    assert_same_rows(
        result_df, [("org/", "allow"), ("example.org/es/", "block"), (None, "block")]
    )
    assert queries.page_verdicts(pages.limit(0), labelled.limit(0)).collect() == []


@pytest.mark.parametrize(
    "query", [*QUERIES, corpus_pipeline.run], ids=lambda query: query.__name__
)
def test_empty_tables_return_no_rows(spark, sample_tables, tmp_path, query):
    for name in ("documents", "benchmark", "labels", "pages", "embeddings"):
        empty_table = pq.read_schema(table_path(sample_tables, name)).empty_table()
        pq.write_table(empty_table, table_path(tmp_path, name))
    assert query(spark, str(tmp_path)).collect() == []


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean_texts = [" ".join(generate_words(n, 2000)) for n in range(8)]
    leaked_text = " ".join(generate_words("leak", 12))
    rejected_texts = [
        None,
        "1 2 3",
        clean_texts[0].replace(" ", "\n"),
        clean_texts[1] + " more",
        f"some {leaked_text}",
    ]
    texts = [*clean_texts, *rejected_texts]
    docs = {"doc_id": range(len(texts)), "text": texts, "lang": ["en"] * len(texts)}
    pq.write_table(pa.table(docs), table_path(tmp_path, "documents"))
    pq.write_table(
        pa.table({"item_id": [0], "text": [leaked_text]}),
        table_path(tmp_path, "benchmark"),
    )
    result_df = corpus_pipeline.run(spark, str(tmp_path)).select(
        "doc_id", "decoded_sha256"
    )
    digests = [hashlib.sha256(text.encode()).hexdigest() for text in clean_texts]
    assert_same_rows(result_df, enumerate(digests))


@pytest.mark.parametrize(
    "stage, dropped",
    [
        ("language_id", [0, 1, 2, 3, 4]),
        ("exact_dedup", [1, 10]),
        ("simhash_near_dedup", [1, 2, 10]),
        ("decontamination", []),
        ("bpe_encoding", []),
    ],
)
def test_each_stage_handles_edge_case_rows(spark, sample_tables, stage, dropped):
    rows = [
        (doc_id, text, None, None, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [(10, "sent twice", "en", "web", 10)] * 2 + [
        (None, "has no id", "en", None, None)
    ]
    docs = documents(spark, rows, "lang string, source string, n_chars long")
    result_df = dict(corpus_pipeline.STAGES)[stage](spark, docs, sample_tables)
    id_counts = Counter(row.doc_id for row in result_df.collect())
    assert id_counts + Counter(dropped) == Counter(row[0] for row in rows)
    assert stage == "bpe_encoding" or result_df.dtypes == docs.dtypes
