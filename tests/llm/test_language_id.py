import dataclasses
import itertools
import random

import numpy as np
import pytest
import regex

from isotach.llm import crf, language_id
from isotach.llm.corpus import held_out, load
from isotach.llm.language_id import (
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)
from tests.llm.support import collect_by_doc_id, documents
from tests.support import assert_same_rows

# Three synthetic languages that share the words "la" and "no".
SYLLABLES = {"aa": "ka ti mo ru la", "bb": "sch eng ter ü no", "cc": "да не ко ми la"}


def generate_text(language, num_words, seed=0):
    rng = random.Random(f"{language}{seed}")
    syllables = SYLLABLES[language].split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(2, 3))) for _ in range(num_words)
    ]
    return " ".join(
        rng.choice(["la", "no"]) if n % 4 == 2 else w for n, w in enumerate(words)
    )


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (n, generate_text(lang, 60, n), lang)
        for n, lang in enumerate([*SYLLABLES] * 20)
    ]
    edge_case_rows = [
        (90, None, "aa"),
        (91, "123", "dd"),
        (92, generate_text("bb", 9), None),
        (None, "kati", "aa"),
    ]
    return documents(spark, [*rows, *edge_case_rows, rows[0]], "lang string")


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled)


@pytest.mark.parametrize("lane_length", [2, 128])
def test_forward_backward_matches_sum_over_all_label_sequences(
    lane_length, monkeypatch
):
    monkeypatch.setattr(crf, "LANE_LENGTH", lane_length)
    rng = np.random.default_rng(7)
    scores = rng.normal(size=(3, 8))
    transitions = 3 * rng.normal(size=(3, 3))
    is_sequence_start = np.array([1, 0, 0, 0, 0, 1, 1, 0], bool)
    label_weights = np.zeros((3, 8))
    transition_weights = np.zeros((3, 3))
    for path in map(np.array, itertools.product(range(3), repeat=8)):
        edges = path[:-1][~is_sequence_start[1:]], path[1:][~is_sequence_start[1:]]
        weight = np.exp(scores[path, range(8)].sum() + transitions[edges].sum())
        label_weights[path, range(8)] += weight
        np.add.at(transition_weights, edges, weight)
    marginals = crf.forward_backward(scores, transitions, is_sequence_start)
    assert np.allclose(marginals.labels, label_weights / label_weights[:, 0].sum())
    assert np.allclose(
        marginals.transitions, transition_weights / label_weights[:, 0].sum()
    )


def reference_scores(model, word):
    def hash_ngram(ngram):
        powers = enumerate(reversed(ngram))
        return sum(ord(char) * multiplier**power for power, char in powers)

    multiplier = int(language_id.HASH_MULTIPLIER)
    lexicon = model.lexicon.to_pylist()
    feature_groups = [
        [int(model.entries[lexicon.index(word) if word in lexicon else -1])]
    ]
    for length in (1, 2, 3, 4):
        ngrams = [
            hash_ngram(word[pos : pos + length])
            for pos in range(len(word) - length + 1)
        ]
        feature_groups += [ngrams] * (length < 4) + [ngrams[:1], ngrams[-1:]]
    keys = [
        value * len(feature_groups) + n
        for n, group in enumerate(feature_groups)
        for value in group
    ]
    feature_indices = [
        key * multiplier % 2**64 >> 64 - language_id.FEATURE_BITS for key in keys
    ]
    return model.weights[:, feature_indices].sum(axis=1, dtype=float)


def reference_identification(model, text):
    words = [
        w
        for w in regex.finditer(r"[\p{L}\p{M}\p{N}]+", text)
        if regex.search(r"\p{L}", w[0])
    ]
    scores = np.array([reference_scores(model, word[0].lower()) for word in words])
    forward = scores.copy()
    backward = np.zeros_like(scores)
    logsumexp = np.logaddexp.reduce
    for n in range(1, len(words)):
        forward[n] += logsumexp(forward[n - 1][:, None] + model.transitions, axis=0)
        backward[-n - 1] = logsumexp(
            model.transitions + scores[-n] + backward[-n], axis=1
        )
    probabilities = np.exp(forward + backward - logsumexp(forward[-1]))
    segments = []
    for label, run in itertools.groupby(
        zip(probabilities.argmax(axis=1), words), lambda w: w[0]
    ):
        spans = [word.span() for _, word in run]
        segments.append((spans[0][0], spans[-1][1], model.languages[label]))
    mean_probs = probabilities.mean(axis=0).round(6)
    return (
        model.languages[mean_probs.argmax()],
        pytest.approx(mean_probs.max(), abs=2e-6),
        segments,
    )


def test_identification_matches_brute_force(spark, model):
    rng, texts = random.Random(5), []
    for seed in range(40):
        languages = rng.choices(list(SYLLABLES), k=rng.randint(1, 6))
        parts = [
            generate_text(language, rng.choice([1, 2, 7, 150]), seed)
            for language in languages
        ]
        texts.append(
            rng.choice([" ", ", 12 ", " No7\n"]).join(map(str.capitalize, parts))
        )
    predictions = collect_by_doc_id(
        identify_languages(documents(spark, enumerate(texts)), model)
    )
    for doc_id, text in enumerate(texts):
        assert tuple(predictions[doc_id][1:]) == reference_identification(model, text)


def test_segments_code_switched_text_at_language_boundaries(spark, model):
    parts = [
        (lang, generate_text(lang, n, "x"))
        for lang, n in (("aa", 20), ("cc", 8), ("bb", 12))
    ]
    text = "... ".join(part for _, part in parts)
    prediction = identify_languages(documents(spark, [(1, text)]), model).first()
    assert [
        (lang, text[start:end]) for start, end, lang in prediction.segments
    ] == parts
    assert (prediction.lang_pred, round(prediction.score, 1)) == ("aa", 0.5)


def test_model_learns_to_favor_self_transitions(model):
    assert model.languages == list(SYLLABLES)
    assert (model.transitions.argmax(axis=1) == range(3)).all()


def test_fit_is_independent_of_partitioning(labelled, model):
    assert np.array_equal(
        fit_language_model(labelled.repartition(3)).weights, model.weights
    )


def test_texts_without_letters_are_undetermined_and_dropped(spark, model):
    long_text = generate_text("aa", 50) + " " + generate_text("bb", 200_000)
    mixed_text = " ".join(generate_text(language, 12) for language in SYLLABLES)
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + \u0301"),
        (4, long_text),
        (5, mixed_text),
        (None, "KATIMO"),
    ]
    docs = documents(spark, [*rows, (6, "komi ко"), (6, "komi ко")])
    predictions = collect_by_doc_id(identify_languages(docs.coalesce(1), model))
    assert {tuple(predictions[n][1:3]) for n in (1, 2, 3)} == {("und", 0.0)}
    assert (predictions[4].lang_pred, predictions[None].lang_pred) == ("bb", "aa")
    filtered_df = filter_by_language_score(docs, model, min_score=0.45)
    assert filtered_df.columns == docs.columns
    assert_same_rows(filtered_df.select("doc_id"), [(4,), (6,), (6,), (None,)])


def test_long_alphanumeric_token_counts_as_one_word(spark, model):
    text = generate_text("cc", 6) + " " + "7".join(["ka", "ti", "mo"] * 9)
    assert (
        identify_languages(documents(spark, [(1, text)]), model).first().lang_pred
        == "cc"
    )


def test_unspaced_text_is_weighted_by_length_and_unseen_script_scores_zero(spark):
    def generate_unspaced_text(seed):
        return "".join(random.Random(seed).choices("天地人山水火木金土日月风", k=120))

    rows = [
        (
            (n, generate_unspaced_text(n), "zz")
            if n % 2
            else (n, generate_text("aa", 60, n), "aa")
        )
        for n in range(40)
    ]
    model = fit_language_model(documents(spark, rows, "lang string"))
    texts = [
        f"{generate_unspaced_text('x')} {generate_text('aa', 5)}",
        "совсем другой язык",
    ]
    predictions = collect_by_doc_id(
        identify_languages(documents(spark, enumerate(texts)), model)
    )
    assert predictions[0].lang_pred == "zz" and predictions[0].score > 0.9
    assert tuple(predictions[1][1:]) == ("aa", 0, [(0, 18, "und")])


def test_ties_resolve_to_first_language(spark, model):
    zero_model = dataclasses.replace(
        model, weights=0 * model.weights, transitions=0 * model.transitions
    )
    prediction = identify_languages(
        documents(spark, [(1, generate_text("cc", 9))]), zero_model
    ).first()
    assert (prediction.lang_pred, prediction.score) == (
        "aa",
        pytest.approx(1 / 3, abs=1e-6),
    )


def test_raises_when_max_languages_is_exceeded(labelled):
    with pytest.raises(ValueError, match="more than 3"):
        fit_language_model(labelled, max_languages=3)


def test_without_labels_texts_are_undetermined_but_not_rejected(spark):
    docs = documents(spark, [(1, "words", None), (2, "12", None)], "lang string")
    model = fit_language_model(docs)
    assert_same_rows(
        identify_languages(docs, model), [(1, "und", 0.0, []), (2, "und", 0.0, [])]
    )
    assert_same_rows(filter_by_language_score(docs, model).select("doc_id"), [(1,)])


def test_held_out_accuracy(spark, sample_tables):
    docs = load(spark, sample_tables, "documents")
    predictions_df = identify_languages(
        docs.filter(held_out()), fit_language_model(docs.filter(~held_out()))
    )
    ground_truth = collect_by_doc_id(docs.select("doc_id", "lang"))
    assert (
        np.mean(
            [
                row.lang_pred == ground_truth[row.doc_id].lang
                for row in predictions_df.collect()
            ]
        )
        >= 0.98
    )
