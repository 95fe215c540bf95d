"""Allow or block URLs using explicit rules, falling back to a trained classifier.

The classifier is a logistic regression on hashed character n-grams of the host and path.
Classification is one narrow pass in the JVM with no shuffle, so host skew adds no cost.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotach.llm.corpus import lower_ascii
from isotach.workspace import checkpoint

ALLOW, BLOCK = "allow", "block"
NGRAM_LENGTHS = [3, 4, 5]
EXAMPLES_PER_TASK = 1_000
HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"


def url_host(url: Column | str) -> Column:
    """Extract the host with A-Z lowercased, or an empty string if there is none.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``.
    """
    return lower_ascii(F.coalesce(F.regexp_extract(url, HOST_AND_PATH, 1), F.lit("")))


def url_path(url: Column | str) -> Column:
    """Extract the path up to ``?`` or ``#``; empty if the URL is null or has no ``://``."""
    return F.coalesce(F.regexp_extract(url, HOST_AND_PATH, 2), F.lit(""))


def fit_url_model(
    labelled_urls: DataFrame, num_features: int = 1 << 16, penalty: float = 1e-4
) -> PipelineModel | None:
    """Train the classifier on a small table of ``url`` and boolean ``blocked``.

    Null labels are skipped and duplicate rows are kept. Returns None unless both classes appear.
    """
    examples = checkpoint(
        _with_host_and_path(
            labelled_urls.select("url", F.col("blocked").cast("double").alias("label"))
        )
        .dropna(subset="label")
        .select("label", _ngrams().alias("ngrams"))
    )
    class_counts = [count for _, count in examples.groupBy("label").count().collect()]
    if len(class_counts) < 2:
        return None
    stages = [
        HashingTF(
            inputCol="ngrams", outputCol="hashed", numFeatures=num_features, binary=True
        ),
        Normalizer(inputCol="hashed", outputCol="features"),
        LogisticRegression(regParam=penalty, standardization=False, tol=1e-5),
    ]
    return Pipeline(stages=stages).fit(
        examples.coalesce(sum(class_counts) // EXAMPLES_PER_TASK + 1)
    )


def classify_urls(
    pages: DataFrame,
    model: PipelineModel | None,
    rules: Sequence[Rule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Classify each row's ``url`` as allowed or blocked.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability``. The
    longest matching rule applies, and block rules take precedence on ties. If no rule matches,
    ``rule`` is null and the URL is blocked when its probability exceeds ``threshold``. Without a
    model the probability is 0. A null or malformed URL is classified with an empty host and path.
    Rows are classified independently, regardless of ``page_id``.
    """
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"a rule's verdict is {ALLOW!r} or {BLOCK!r}")
    parsed_urls = _with_host_and_path(
        pages.select("page_id", F.col("url").cast("string"))
    )
    probability = F.lit(0.0)
    if model:
        parsed_urls = model.transform(parsed_urls.withColumn("ngrams", _ngrams()))
        probability = vector_to_array(F.col("probability"))[1]
    scored = parsed_urls.select(
        "page_id",
        "host",
        "path",
        _best_rule(rules).alias("best"),
        probability.alias("chance"),
    )
    model_verdict = F.when(F.col("chance") > threshold, BLOCK).otherwise(ALLOW)
    return scored.select(
        "page_id",
        "host",
        "path",
        "best.rule",
        F.coalesce("best.verdict", model_verdict).alias("verdict"),
        F.round("chance", 4).alias("block_probability"),
    )


def _with_host_and_path(urls: DataFrame) -> DataFrame:
    return urls.withColumns({"host": url_host("url"), "path": url_path("url")})


def _ngrams() -> Column:
    def extract_prefixed_ngrams(col_name: str) -> Column:
        padded = F.concat(F.lit("^"), col_name, F.lit("$"))
        ngrams = [
            F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{n}}}))"))
            for n in NGRAM_LENGTHS
        ]
        return F.transform(
            F.concat(*ngrams), lambda ngram: F.concat(F.lit(col_name[0]), ngram)
        )

    return F.concat(extract_prefixed_ngrams("host"), extract_prefixed_ngrams("path"))


def _best_rule(rules: Sequence[Rule]) -> Column:
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK)
    )
    dotted_host = F.concat(F.lit("."), "host")
    matches = [
        F.when(
            dotted_host.endswith(lower_ascii(F.lit(f".{host}")))
            & F.col("path").startswith(path),
            F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict")),
        )
        for verdict, host, path in sorted_rules
    ]
    return F.coalesce(*matches, F.lit(None).cast("struct<rule string, verdict string>"))
