"""Corpus operators with production settings, run from a Spark session and a table directory.

The directory contains ``documents``, ``benchmark``, ``labels`` and ``embeddings``; URL labels and
file paths are passed as DataFrames. Where a query can be expressed in SQL, a constant next to the
function holds the DuckDB reference query that the tests compare it against.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotach.llm import bpe
from isotach.llm.corpus import held_out, load
from isotach.llm.decontamination import find_contamination
from isotach.llm.exact_dedup import duplicate_groups
from isotach.llm.hard_negatives import mine_hard_negatives
from isotach.llm.language_id import fit_language_model, identify_languages
from isotach.llm.licenses import scan_licenses
from isotach.llm.mixing import MixConfig, assign_cyclic_weights, plan_mix
from isotach.llm.quality import score_quality
from isotach.llm.simhash import near_duplicate_groups
from isotach.llm.spelling import group_spelling_variants, extract_words
from isotach.llm.substring_dedup import remove_repeated_passages
from isotach.llm.surrogates import replace_personal_data
from isotach.llm.url_filter import ALLOW, BLOCK, Rule, fit_url_model, classify_urls
from isotach.llm.vocabulary import Vocabulary

TOKENIZER_FILE = "byte_bpe_50k.json"
SURROGATE_KEY_SETTING = "spark.isotach.surrogates.secret"
# This key is public and open to dictionary attacks. It only makes trial runs reproducible.
TRIAL_KEY = "isotach trial key"
# Shorter words are too often one edit away from a different word.
VARIANT_LENGTH = 6
URL_RULES = [
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
]


def pseudonymized_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Replace personal data in every document, using the key from the session config."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, TRIAL_KEY)
    return replace_personal_data(load(spark, tables, "documents"), key.encode())


def page_verdicts(pages: DataFrame, labelled_urls: DataFrame) -> DataFrame:
    """Classify each page's URL by the longest matching rule, falling back to a trained classifier."""
    return classify_urls(pages, fit_url_model(labelled_urls), URL_RULES)


def file_licenses(files: DataFrame) -> DataFrame:
    """Detect the declared or inherited licence of each repository file."""
    return scan_licenses(files, min_similarity=0.7)


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Remove 50-word windows seen in earlier documents; return word counts and a digest of the rest."""
    cleaned = remove_repeated_passages(load(spark, tables, "documents"), window=50)
    digest = F.sha2("text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


REPEATED_PASSAGES_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT *, if(count(*) OVER ahead = 50, string_agg(word, ' ') OVER ahead, NULL) AS passage
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
), judged AS (
    SELECT *, passage IS NOT NULL AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS repeated
    FROM windows
), covered AS (
    SELECT doc_id, place, word,
        bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Group documents by SimHash of 3-word shingles, linking those within Hamming distance 3."""
    docs = load(spark, tables, "documents")
    groups = near_duplicate_groups(docs, shingle_words=3, max_distance=3)
    fingerprint_hex = F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias(
        "fingerprint"
    )
    return groups.select("doc_id", fingerprint_hex, "component_id", "kept")


def token_digests(
    spark: SparkSession, tables: str, tokenizer: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return tokenized(load(spark, tables, "documents"), tokenizer).drop("ids")


def tokenized(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Tokenize each document and return its ``ids``, token count and digests for verification.

    ``tokenizer`` is a file path and defaults to the standard tokenizer in ``TOKENIZER_DIR``.
    """
    vocabulary = Vocabulary(
        tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    return bpe.round_trip(docs, vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2("packed", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def benchmark_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """Report each document's 10-gram word overlap with the benchmark and the items it leaks."""
    docs = load(spark, tables, "documents")
    benchmark = load(spark, tables, "benchmark")
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return find_contamination(docs, benchmark, window=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


BENCHMARK_CONTAMINATION_SQL = r"""
WITH split AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME FROM benchmark)
), windows AS (
    SELECT doc_id, item_id, len(words) AS size, generate_subscripts(words, 1) AS place,
        unnest([words[n : n + 9] FOR n IN range(1, len(words) + 1)]) AS ngram
    FROM split
), tests AS (
    SELECT item_id, ngram FROM windows
    WHERE doc_id IS NULL AND (len(ngram) = 10 OR place = 1)
), tried AS (
    SELECT doc_id, place, ngram[:size] AS ngram
    FROM (
        SELECT doc_id, place, ngram, unnest((SELECT list(DISTINCT len(ngram)) FROM tests)) AS size
        FROM windows WHERE doc_id IS NOT NULL
    )
), hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + len(ngram))) AS place
    FROM tried JOIN tests USING (ngram)
)
SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM split WHERE doc_id IS NOT NULL)
LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predict every document's language with a model trained without the ``held_out`` 20%."""
    docs = load(spark, tables, "documents")
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out())))
    num_segments = F.size("segments").alias("n_segments")
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", num_segments
    )


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score every document's quality, using ``source`` as the host and ``lang`` as the path."""
    docs = load(spark, tables, "documents")
    labels = load(spark, tables, "labels")
    return score_quality(docs, labels, host=F.col("source"), path=F.col("lang"))


def exact_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Group documents with identical whitespace-normalized text and flag the one to keep."""
    return duplicate_groups(load(spark, tables, "documents"))


EXACT_DUPLICATES_SQL = r"""
SELECT doc_id, min(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
    doc_id = keep_id AS kept, sha256(spaced) AS text_sha256
FROM (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS spaced
    FROM documents
)
WINDOW equal AS (PARTITION BY spaced)
"""


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the words sampled per document for a mix of 150% of the corpus, capped at two epochs.

    Sources are sorted in code-point order, nulls last, and assigned the repeating weights 5, 2, 1.
    """
    docs = load(spark, tables, "documents")
    plan = plan_mix(
        docs, assign_cyclic_weights(docs, [5, 2, 1]), MixConfig(share=1.5, max_epochs=2)
    )
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def spelling_variants(spark: SparkSession, tables: str) -> DataFrame:
    """Run :func:`variant_groups` on the words of all documents."""
    return variant_groups(
        extract_words(load(spark, tables, "documents"), VARIANT_LENGTH)
    )


def variant_groups(occurrences: DataFrame) -> DataFrame:
    """Group each long word with 5+ occurrences under a similar word at least 5 times as frequent."""
    return group_spelling_variants(
        occurrences, VARIANT_LENGTH, min_count=5, dominance=5
    )


def hard_negatives(spark: SparkSession, tables: str) -> DataFrame:
    """Run :func:`training_triplets` on all embeddings."""
    return training_triplets(load(spark, tables, "embeddings"))


def training_triplets(embeddings: DataFrame) -> DataFrame:
    """Mine five positives for every 100th id, each with ten negatives at 30-90% of its score."""
    is_anchor = F.col("vec_id") % 100 == 0
    return mine_hard_negatives(
        embeddings, is_anchor, positives=5, negatives=10, band=(30, 90)
    )
