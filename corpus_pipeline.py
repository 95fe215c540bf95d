"""Pipeline that cleans raw documents and encodes them as token ids for training.

Every stage takes the session, the output of the previous stage and the input table directory. All
stages except the last preserve the input schema, whatever its columns.

Empty input produces empty output, and texts may have any length. Null or empty texts have no
language, so the first stage drops them; when run standalone, later stages treat them as having no
words. Both deduplication stages keep one of each set of duplicate rows, and the other stages treat
duplicates identically. A null ``lang`` only excludes a document from training, and a null
``doc_id`` sorts last.

Usage: ``spark-submit corpus_pipeline.py TABLES OUTPUT``.
"""

import sys

from pyspark.sql import DataFrame, SparkSession

from isotach.llm.corpus import held_out, load
from isotach.llm.decontamination import drop_contaminated
from isotach.llm.exact_dedup import drop_exact_duplicates
from isotach.llm.language_id import fit_language_model, filter_by_language_score
from isotach.llm.queries import tokenized
from isotach.llm.simhash import drop_near_duplicates
from isotach.session import build_session
from isotach.sources.store import publish
from isotach.workspace import new_folder, spools


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no letters, or where no language covers at least half of the words."""
    return filter_by_language_score(
        docs, fit_language_model(docs.filter(~held_out())), min_score=0.5
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that are identical apart from whitespace, keeping the first."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each SimHash cluster, linked by Hamming distance of at most 3."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word-level 10-gram with a benchmark item."""
    return drop_contaminated(docs, load(spark, sf_dir, "benchmark"), window=10)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every document, with digests of its token ids and of the decoded text."""
    return tokenized(docs)


STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet.

    Intermediate tables stay in the session's shared directory until the run ends. The final table
    is published as ``tokens`` in ``output``, which defaults to a new subdirectory there.
    """
    *filter_stages, (_, final_stage) = STAGES
    docs = load(spark, sf_dir, "documents")
    with spools() as materialize:
        for _, stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return publish(
            final_stage(spark, docs, sf_dir),
            output or new_folder(spark, "corpus"),
            "tokens",
        )


if __name__ == "__main__":
    print(f"{run(build_session(), *sys.argv[1:]).count():,} documents encoded")
