import pytest
from pyspark.sql import functions as F

from isotach.llm.corpus import sample_per_class
from isotach.llm.exact_dedup import duplicate_groups
from isotach.llm.simhash import near_duplicate_groups
from isotach.llm.substring_dedup import remove_repeated_passages
from tests.llm.support import documents, generate_words
from tests.support import assert_same_rows, fail_first_attempt


def test_sample_caps_each_class_and_keeps_all_rare_class_rows(spark):
    label = F.expr(
        "CASE WHEN id < 7 THEN 'rare' WHEN id < 9000 THEN 'common' END"
    ).alias("label")
    df = spark.range(10_000).select(F.col("id").alias("doc_id"), label)
    sample_df = sample_per_class(df, "label", 100)
    assert_same_rows(sample_df.groupBy("label").count(), [("rare", 7), ("common", 100)])
    assert_same_rows(sample_per_class(df.repartition(3), "label", 100), sample_df)


def test_sample_does_not_undersample_classes_near_limit(spark):
    df = spark.range(901).select(
        F.col("id").alias("doc_id"), (F.col("id") < 400).alias("small")
    )
    sample_df = sample_per_class(df.union(df), "small", 500)
    assert_same_rows(sample_df.groupBy("small").count(), [(True, 400), (False, 500)])


@pytest.mark.parametrize(
    "find", [duplicate_groups, near_duplicate_groups, remove_repeated_passages]
)
def test_deduplication_is_unaffected_by_task_retries(spark, find):
    docs_df = documents(
        spark, [(n, " ".join(generate_words(n % 7, 60))) for n in range(30)]
    ).coalesce(2)
    assert_same_rows(find(fail_first_attempt(docs_df)), find(docs_df))
