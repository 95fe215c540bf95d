"""Score document quality with hierarchical empirical Bayes.

A logistic regression estimates each document's log-likelihood ratio from text statistics and the
frequencies of its hashed words in good and bad documents. Its prior is the fraction of good
documents under its path, shrunk toward the host's rate, which is shrunk toward the corpus rate.
Shrinkage at each level is estimated from all documents by the method of moments: when sites vary
widely they keep their own rates, while a site with few documents stays close to its parent.
"""

import math
import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotach.arrays import from_matrix, to_matrix
from isotach.joins import null_safe_join, salted_lookup, top_n_per_group
from isotach.llm.batches import (
    LETTER,
    NUMBER,
    OTHER,
    SPACE,
    CodePointBatch,
    as_unicode,
    changes,
    character_classes,
    map_texts,
)
from isotach.llm.corpus import sample_per_class
from isotach.workspace import Spool, checkpoint, spools

# Prior strength in documents when there is no between-group variance. The minimum strength is 1.
FULL_POOLING = 1e12
LOGIT_EPSILON = 1e-6
WORD_BUCKETS = 1 << 19


class TextModel(NamedTuple):
    """Linear model of the good-to-bad log-likelihood ratio, plus the labels' prior log-odds.

    ``usage`` holds the document frequency of each word hash in the bad and the good examples.
    """

    usage: np.ndarray
    weights: list[float]
    offset: float
    base_odds: float


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    samples_per_class: int = 20_000,
    threshold: float = 0.5,
) -> DataFrame:
    """Return ``doc_id``, ``host``, ``path``, four quality probabilities and ``keep`` for each row.

    ``text_score`` uses only the text. ``host_prior`` and ``path_prior`` are the leave-one-out
    posterior rates of good documents at each level, using the other documents' labels where
    available. ``score`` combines the text evidence with ``path_prior``, and ``keep`` is true when
    it is at least ``threshold``.

    The text model is fitted on at most ``samples_per_class`` rows of each class in ``labels``
    (``doc_id``, ``quality`` 1 or 0); all other steps use every document. Null labels are ignored,
    and conflicting labels count as bad. Unless both classes are labelled, the text adds no evidence.
    Text that is null or has no words scores 0. A null host or path forms its own group, duplicate
    rows are all counted, and rows with a null ``doc_id`` are scored normally.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    site_cols = [host.cast("string").alias("host"), path.cast("string").alias("path")]
    texts = docs.select(F.col("doc_id").cast("long"), *site_cols, text)
    valid_labels = labels.select("doc_id", "quality").dropna()
    with spools() as spool:
        doc_labels = spool(
            valid_labels.groupBy("doc_id").agg(
                F.min(F.col("quality") > 0).alias("good")
            )
        )
        model = _fit_text_model(texts, doc_labels, samples_per_class, spool)
        scored = salted_lookup(
            spool(_score_texts(texts, model)), doc_labels, ["doc_id"], ["evidence"]
        )
        priors = _with_site_priors(spool(scored), spool)
        posterior = _sigmoid(F.col("evidence") + _logit(F.col("path_prior")))
        scores = priors.withColumn("score", F.coalesce(posterior, F.lit(0.0)))
        score_cols = ["text_score", "host_prior", "path_prior", "score"]
        rounded = scores.select(
            "doc_id", "host", "path", *[F.round(c, 6).alias(c) for c in score_cols]
        )
        return checkpoint(rounded.withColumn("keep", F.col("score") >= threshold))


def _distinct_word_hashes(
    encoded: pa.DictionaryArray, word_rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (row index, word hash bucket) pairs as two arrays."""
    normalized = pc.utf8_trim(pc.utf8_lower(encoded.dictionary), string.punctuation)
    word_bytes = normalized.view(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh32_intdigest, word_bytes), np.int64, len(normalized)
    )
    buckets = (hashes % WORD_BUCKETS)[encoded.indices.to_numpy()]
    pairs = np.sort(word_rows * WORD_BUCKETS + buckets)
    return np.divmod(pairs[changes(pairs)], WORD_BUCKETS)


def _count_document_frequencies(sample: DataFrame) -> np.ndarray:
    class_table = character_classes()

    def count_batch(batch: pa.RecordBatch) -> list:
        chars = CodePointBatch(batch["text"])
        words, starts, _ = chars.runs(chars.kinds(class_table) != SPACE)
        bucket_rows, buckets = _distinct_word_hashes(
            words.dictionary_encode(), chars.owners(starts)
        )
        flat_indices = np.asarray(batch["good"])[bucket_rows] * WORD_BUCKETS + buckets
        return list(np.unique(flat_indices, return_counts=True))

    counts = (
        map_texts(sample, count_batch, "cell long, texts long")
        .groupBy("cell")
        .sum("texts")
        .toArrow()
    )
    doc_freqs = np.zeros(2 * WORD_BUCKETS, np.int32)
    doc_freqs[counts[0].to_numpy()] = counts[1].to_numpy()
    return doc_freqs.reshape(2, -1)


def _text_statistics(
    texts: pa.Array,
    class_table: np.ndarray,
    doc_freqs: np.ndarray,
    labels: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word count and a language-independent feature vector for each text.

    For training examples, pass ``labels`` to exclude each text's own contribution to ``doc_freqs``.
    """
    chars = CodePointBatch(texts)
    char_classes = chars.kinds(class_table)
    words, starts, ends = chars.runs(char_classes != SPACE)
    word_rows = chars.owners(starts)
    encoded = words.dictionary_encode()
    word_counts = np.bincount(word_rows, minlength=len(texts))
    char_counts = np.bincount(word_rows, ends - starts, len(texts)).clip(min=1)

    def word_fraction(flags) -> np.ndarray:
        return np.bincount(
            word_rows, np.asarray(flags, float), len(texts)
        ) / word_counts.clip(min=1)

    def char_fraction(char_class: int) -> np.ndarray:
        return (
            np.diff(
                np.searchsorted(
                    np.flatnonzero(char_classes == char_class), chars.starts
                )
            )
            / char_counts
        )

    word_keys = word_rows << 32 | encoded.indices.to_numpy()
    unique_keys, term_freqs = np.unique(word_keys, return_counts=True)
    max_repeats = np.zeros(len(texts), np.int64)
    np.maximum.at(max_repeats, unique_keys >> 32, term_freqs - 1)
    fractions = [
        char_fraction(OTHER),
        char_fraction(NUMBER),
        word_fraction(pc.utf8_is_upper(encoded.dictionary).take(encoded.indices)),
        word_fraction(~np.logical_or.reduceat(char_classes == LETTER, starts)),
        word_fraction(~changes(word_keys)),
        np.bincount(unique_keys >> 32, term_freqs - 1, len(texts))
        / word_counts.clip(min=1),
        max_repeats / word_counts.clip(min=1),
    ]
    log_features = [
        np.log1p(word_counts),
        np.log1p(char_counts / word_counts.clip(min=1)),
    ]
    bucket_rows, buckets = _distinct_word_hashes(encoded, word_rows)
    distinct_counts = np.bincount(bucket_rows, minlength=len(texts)).clip(min=1)
    for label, freqs in enumerate(doc_freqs[:, buckets]):
        adjusted_freqs = (
            freqs if labels is None else freqs - (labels[bucket_rows] == label)
        )
        log_features.append(
            np.bincount(bucket_rows, np.log1p(adjusted_freqs), len(texts))
            / distinct_counts
        )
    return word_counts, np.column_stack(
        [*log_features, *fractions, *np.sqrt(fractions)]
    )


def _fit_text_model(
    texts: DataFrame, doc_labels: DataFrame, sample_size: int, spool: Spool
) -> TextModel:
    examples = spool(
        null_safe_join(
            doc_labels, texts.select("doc_id").distinct(), ["doc_id"], "left_semi"
        )
    )
    class_counts = dict(examples.groupBy("good").count().collect())
    prior_log_odds = math.log(
        (class_counts.get(True, 0) + 1) / (class_counts.get(False, 0) + 1)
    )
    sampled_labels = sample_per_class(examples, "good", sample_size)
    sample = null_safe_join(
        texts.select("doc_id", "text"),
        sampled_labels,
        ["doc_id"],
        right_rows=2 * sample_size,
    )
    sample = spool(as_unicode(top_n_per_group(sample, ["doc_id"], ["text"])))
    class_table = character_classes()
    doc_freqs = _count_document_frequencies(sample)

    def extract_features(batch: pa.RecordBatch) -> list:
        word_counts, features = _text_statistics(
            batch["text"], class_table, doc_freqs, np.asarray(batch["good"])
        )
        return [batch["doc_id"], batch["good"], word_counts > 0, from_matrix(features)]

    schema = "doc_id long, good boolean, worded boolean, statistics array<double>"
    train = (
        spool(map_texts(sample, extract_features, schema))
        .filter("worded")
        .toArrow()
        .sort_by("doc_id")
    )
    labels = train["good"].to_numpy()
    if labels.all() or not labels.any():
        return TextModel(doc_freqs, [], 0.0, prior_log_odds)
    weights, intercept = _fit_logistic_regression(
        to_matrix(train["statistics"]), labels
    )
    return TextModel(
        doc_freqs,
        weights,
        intercept - math.log(labels.sum() / (~labels).sum()),
        prior_log_odds,
    )


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray
) -> tuple[list[float], float]:
    """Fit weights and intercept by Newton's method, with a unit L2 penalty on standardised features."""
    mean = features.mean(axis=0)
    scale = features.std(axis=0).clip(min=0.01)
    design = np.column_stack([(features - mean) / scale, np.ones(len(features))])
    signs = np.where(labels, 1.0, -1.0)

    def loss(params: np.ndarray) -> float:
        return np.logaddexp(0, -signs * (design @ params)).sum() + params @ params / 2

    coefs = np.zeros(design.shape[1])
    step = np.ones(1)
    while np.abs(step).max() > 1e-7:
        probs = (1 + np.tanh(design @ coefs / 2)) / 2
        hessian = (design.T * probs * (1 - probs)) @ design + np.eye(len(coefs))
        step = np.linalg.solve(hessian, design.T @ (labels - probs) - coefs)
        while loss(coefs + step) > loss(coefs):
            step /= 2
        coefs += step
    weights = coefs[:-1] / scale
    return weights.tolist(), float(coefs[-1] - weights @ mean)


def _score_texts(texts: DataFrame, model: TextModel) -> DataFrame:
    class_table = character_classes()

    def score_batch(batch: pa.RecordBatch) -> list:
        word_counts, features = _text_statistics(
            batch["text"], class_table, model.usage
        )
        evidence = features[:, : len(model.weights)] @ model.weights + model.offset
        return [
            *batch.drop_columns("text").columns,
            pa.array(evidence, mask=word_counts == 0),
        ]

    schema = "doc_id long, host string, path string, evidence double"
    text_score = F.coalesce(_sigmoid(F.col("evidence") + model.base_odds), F.lit(0.0))
    return map_texts(as_unicode(texts), score_batch, schema).withColumn(
        "text_score", text_score
    )


def _with_site_priors(scored: DataFrame, spool: Spool) -> DataFrame:
    """Add ``host_prior`` and ``path_prior``, using sums that are pre-aggregated before each shuffle."""
    soft_label = F.coalesce(F.col("good").cast("double"), "text_score")
    path_stats = spool(
        scored.groupBy("host", "path").agg(
            F.count("*").cast("double").alias("path_docs"),
            F.sum(soft_label).alias("path_good"),
            F.sum(soft_label * soft_label).alias("squares"),
        )
    )
    host_stats = spool(
        path_stats.groupBy("host").agg(
            F.sum("path_docs").alias("host_docs"),
            F.sum("path_good").alias("host_good"),
            F.sum("squares").alias("squares"),
        )
    )
    num_docs, num_good = map(
        F.lit, host_stats.agg(F.sum("host_docs"), F.sum("host_good")).first()
    )
    corpus_totals = {"corpus_docs": num_docs, "corpus_good": num_good}
    site_stats = spool(
        salted_lookup(path_stats, host_stats.drop("squares"), ["host"], ["path"])
    )
    host_strength = _prior_strength(
        host_stats.withColumns(corpus_totals), "host", "corpus"
    )
    path_strength = _prior_strength(site_stats, "path", "host")

    def shrink_rate(level: str, strength: float, parent_rate: Column) -> Column:
        other_good = F.col(f"{level}_good") - soft_label
        other_docs = F.col(f"{level}_docs") - 1
        return (other_good + strength * parent_rate) / (other_docs + strength)

    return (
        salted_lookup(scored, site_stats.drop("squares"), ["host", "path"], ["doc_id"])
        .withColumn(
            "host_prior",
            shrink_rate("host", host_strength, (num_good + 1) / (num_docs + 2)),
        )
        .withColumn(
            "path_prior", shrink_rate("path", path_strength, F.col("host_prior"))
        )
    )


def _prior_strength(groups: DataFrame, level: str, parent: str) -> float:
    """Estimate the prior's pseudo-count as the ratio of within-group to between-group variance."""
    num_docs = F.col(f"{level}_docs")
    num_good = F.col(f"{level}_good")
    group_fraction = num_docs / F.col(f"{parent}_docs")
    parent_rate = F.col(f"{parent}_good") / F.col(f"{parent}_docs")
    sums = groups.agg(
        F.sum(F.col("squares") - num_good * num_good / num_docs),
        F.sum(num_docs - 1),
        F.sum(num_docs * (num_good / num_docs - parent_rate) ** 2),
        F.sum(1 - group_fraction),
        F.sum(num_docs * (1 - group_fraction)),
    ).first()
    ss_within, dof_within, ss_between, dof_between, effective_size = (
        value or 0.0 for value in sums
    )
    if not (dof_within and effective_size):
        return FULL_POOLING
    var_within = ss_within / dof_within
    var_between = (ss_between - dof_between * var_within) / effective_size
    return (
        max(var_within / var_between, 1.0)
        if var_between > 1 / FULL_POOLING
        else FULL_POOLING
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _logit(prob: Column) -> Column:
    return F.log((prob + LOGIT_EPSILON) / (1 - prob + LOGIT_EPSILON))
