"""Word- and document-level language identification with a linear-chain conditional random field.

A word is a lower-cased run of letters, marks and digits with at least one letter. Its features are
its prefixes, suffixes, character n-grams and lexicon entry, all hashed into one weight table.
Learned transition scores add context from neighbouring words, and forward-backward computes the
per-word probabilities. Only document-level labels are available, so training concatenates sampled
phrases into synthetic code-switched text.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotach.llm.batches import (
    LETTER,
    OTHER,
    SPACE,
    CodePointBatch,
    as_unicode,
    changes,
    character_classes,
    map_texts,
)
from isotach.llm.corpus import drop_documents, sample_per_class, select_texts
from isotach.llm.crf import Posterior, forward_backward

UNDETERMINED = "und"

FEATURE_BITS = 17
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
NGRAM_LENGTH = 3
AFFIX_LENGTH = 4
# Entries for rarer words would leak their training labels, so the model would overfit the lexicon.
LEXICON_MIN_COUNT = 3

PHRASE_WORDS = 12
PHRASES_PER_STEP = 512
SWITCH_PROBABILITY = 0.15
RESTART_PROBABILITY = 0.15
LEARNING_RATE = 0.2
STEPS_PER_LANGUAGE = 10

# Most scripts occupy their own block of 128 code points. These ranges map to a canonical block:
# two extended Latin ranges, three ranges of Chinese characters, and Hangul.
SCRIPT_BLOCK_SIZE = 128
SCRIPT_RANGES = {
    range(0x80, 0x300): 0,
    range(0x1E00, 0x1F00): 0,
    range(0x3400, 0xA000): 0x3400,
    range(0xF900, 0xFB00): 0x3400,
    range(0x20000, 0x40000): 0x3400,
    range(0xAC00, 0xD800): 0xAC00,
}
# Blocks of scripts without spaces: Thai, Lao, Tibetan, Burmese, Khmer, both kana and Chinese.
UNSPACED_SCRIPTS = [0xE00, 0xE80, 0xF00, 0x1000, 0x1780, 0x3000, 0x3080, 0x3400]
CHARACTERS_PER_UNSPACED_WORD = 2

RESULT_SCHEMA = """
    doc_id long, lang_pred string, score double,
    segments array<struct<start long, end long, lang string>>
"""


@dataclass
class LanguageModel:
    """CRF parameters: per-language feature weights, transition scores and lexicon entries."""

    languages: list[str]
    scripts: np.ndarray
    lexicon: pa.Array
    entries: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def features(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the word index and hashed weight index of each feature of the distinct ``words``."""
        characters = CodePointBatch(words)
        starts = characters.starts[:-1]
        ends = characters.starts[1:]
        word_idx = np.arange(len(words))
        char_to_word = np.repeat(word_idx, ends - starts)
        chars_left = ends[char_to_word] - np.arange(len(char_to_word))
        lexicon_idx = (
            pc.index_in(words, self.lexicon).fill_null(len(self.lexicon)).to_numpy()
        )

        groups = [(word_idx, self.entries[lexicon_idx])]
        ngrams = np.zeros(len(char_to_word), np.uint64)
        for length in range(1, max(NGRAM_LENGTH, AFFIX_LENGTH) + 1):
            ngrams = ngrams * HASH_MULTIPLIER + np.roll(characters.codes, 1 - length)
            if length <= NGRAM_LENGTH:
                groups.append(
                    (char_to_word[chars_left >= length], ngrams[chars_left >= length])
                )
            if length <= AFFIX_LENGTH:
                eligible = word_idx[ends - starts >= length]
                groups += [
                    (eligible, ngrams[starts[eligible]]),
                    (eligible, ngrams[ends[eligible] - length]),
                ]
        keys = [
            values * len(groups) + group_id
            for group_id, (_, values) in enumerate(groups)
        ]
        feature_idx = np.concatenate(keys) * HASH_MULTIPLIER >> 64 - FEATURE_BITS
        return np.concatenate([indices for indices, _ in groups]), feature_idx.view(
            np.int64
        )


class _SequenceBatch:
    """A batch of featurized word sequences. Features are computed once per distinct word."""

    def __init__(self, model: LanguageModel, words: pa.Array, is_start: np.ndarray):
        encoded = words.dictionary_encode()
        self._model = model
        self._fresh = is_start
        self._words = encoded.indices.to_numpy()
        self._owners, self._places = model.features(pc.utf8_lower(encoded.dictionary))

    def posterior(self) -> Posterior:
        scores = [
            np.bincount(self._owners, row[self._places]) for row in self._model.weights
        ]
        emissions = np.array(scores).take(self._words, axis=1)
        return forward_backward(emissions, self._model.transitions, self._fresh)

    def gradients(self, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
        """Return log-likelihood gradients for weights and transitions, and the expected error."""
        expected = self.posterior()
        one_hot = (labels == np.arange(len(self._model.languages))[:, None]).astype(
            float
        )
        word_grads = [
            np.bincount(self._words, row) for row in one_hot - expected.labels
        ]
        weight_grads = [
            np.bincount(self._places, row[self._owners], 2**FEATURE_BITS)
            for row in word_grads
        ]
        transition_counts = (one_hot[:, :-1] * ~self._fresh[1:]) @ one_hot[:, 1:].T
        error = 1 - (one_hot * expected.labels).sum() / len(labels)
        return np.array(weight_grads), transition_counts - expected.transitions, error


def fit_language_model(
    docs: DataFrame,
    sample_documents: int = 500,
    sample_phrases: int = 16,
    tolerance: float = 0.002,
    max_languages: int = 500,
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, ignoring rows with a null ``lang`` or no letters.

    Training uses a bounded sample: up to ``sample_documents`` per language, and up to
    ``sample_phrases`` evenly spaced phrases per document. Raises ``ValueError`` if there are more
    than ``max_languages`` labels. AdaGrad maximizes the conditional log-likelihood until a round of
    ``STEPS_PER_LANGUAGE`` steps per language no longer lowers the expected error rate by
    ``tolerance``. The result does not depend on row order or partitioning.
    """
    if docs.select("lang").dropna().distinct().count() > max_languages:
        raise ValueError(f"there are more than {max_languages} values of lang")
    sample = _sample_phrases(docs, sample_documents, sample_phrases)
    languages, language_ids = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    phrases = pc.split_pattern(
        sample["phrase"].combine_chunks().cast(pa.large_string()), " "
    )
    model = LanguageModel(
        languages.tolist(),
        np.unique(_get_script_ids(CodePointBatch(phrases.flatten()).codes)),
        *_build_lexicon(phrases, language_ids, len(languages)),
        weights=np.zeros((len(languages), 2**FEATURE_BITS), np.float32),
        transitions=np.zeros((len(languages), len(languages))),
    )
    rng = np.random.default_rng(0)
    parameters = [model.weights, model.transitions]
    accumulators = [np.ones_like(param) for param in parameters]

    def train_step() -> float:
        words, labels, is_start = _generate_code_switched_sequences(
            phrases, language_ids, rng
        )
        *grads, error = _SequenceBatch(model, words, is_start).gradients(labels)
        # Transitions use a higher learning rate: each is one weight, while a word's score sums dozens.
        for param, accumulator, grad, lr_scale in zip(
            parameters, accumulators, grads, (1, 5)
        ):
            accumulator += grad**2
            param += lr_scale * LEARNING_RATE * grad / np.sqrt(accumulator)
        return error

    prev_error, curr_error = np.inf, 1.0
    while model.languages and prev_error - curr_error > tolerance:
        prev_error = curr_error
        curr_error = np.mean(
            [train_step() for _ in range(STEPS_PER_LANGUAGE * len(languages))]
        )
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``segments`` per row, using only its text.

    ``lang_pred`` is the language with the highest expected fraction of the words, and ``score`` is
    that fraction; ties are broken by name. ``segments`` are runs of words with the same most
    probable language, as 0-based, end-exclusive character offsets. A text that is null or has no
    letters gets ``und`` with score 0, as does every text if the model has no languages.

    A run in a script without spaces counts as one word per two characters. Words in a script not
    seen in training add to no language's score, and their segments are labelled ``und``.
    """
    char_classes = character_classes()
    label_names = pa.array([*model.languages, UNDETERMINED], pa.string())

    def predict_batch(batch: pa.RecordBatch) -> list:
        words, doc_idx, starts, ends, scripts = _words(batch["text"], char_classes)
        if not (len(words) and model.languages):
            return [
                batch["doc_id"],
                *[[value] * len(batch) for value in (UNDETERMINED, 0.0, [])],
            ]
        probabilities = (
            _SequenceBatch(model, words, changes(doc_idx)).posterior().labels
        )
        unspaced_counts = (
            np.isin(scripts, UNSPACED_SCRIPTS)
            * (ends - starts)
            / CHARACTERS_PER_UNSPACED_WORD
        )
        word_weights = unspaced_counts.clip(min=1)
        is_known_script = np.isin(scripts, model.scripts)
        word_counts = np.bincount(doc_idx, word_weights, len(batch))
        weighted_probs = probabilities * (word_weights * is_known_script)
        expected_counts = np.array(
            [np.bincount(doc_idx, row, len(batch)) for row in weighted_probs]
        )
        scores = (expected_counts / word_counts.clip(min=1)).round(6)
        doc_labels = np.where(
            word_counts > 0, scores.argmax(axis=0), len(model.languages)
        )

        word_labels = np.where(
            is_known_script, probabilities.argmax(axis=0), len(model.languages)
        )
        first_idx = np.flatnonzero(changes(word_labels) | changes(doc_idx))
        last_idx = np.append(first_idx[1:], len(word_labels)) - 1
        fields = [
            starts[first_idx],
            ends[last_idx],
            label_names.take(word_labels[first_idx]),
        ]
        segments = pa.ListArray.from_arrays(
            np.searchsorted(doc_idx[first_idx], np.arange(len(batch) + 1)).astype(
                np.int32
            ),
            pa.StructArray.from_arrays(fields, ["start", "end", "lang"]),
        )
        return [
            batch["doc_id"],
            label_names.take(doc_labels),
            scores.max(axis=0),
            segments,
        ]

    return map_texts(as_unicode(select_texts(docs)), predict_batch, RESULT_SCHEMA)


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep documents whose top language scores at least ``min_score``, preserving all columns.

    A model with no languages cannot score anything, so every text containing a letter is kept.
    """
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    is_low_confidence = (F.col("lang_pred") == UNDETERMINED) | (
        F.col("score") < min_score
    )
    return drop_documents(
        docs, identify_languages(docs, model).filter(is_low_confidence)
    )


def _words(texts: pa.Array, char_classes: np.ndarray) -> tuple:
    """Tokenize texts into words, with each word's text index, start and end offsets, and script."""
    characters = CodePointBatch(texts)
    char_types = characters.kinds(char_classes)
    is_letter = char_types == LETTER
    words, starts, ends = characters.runs((char_types != OTHER) & (char_types != SPACE))
    has_letter = np.logical_or.reduceat(is_letter, starts)
    starts = starts[has_letter]
    ends = ends[has_letter]
    doc_idx = characters.owners(starts)
    doc_starts = characters.starts[doc_idx]
    scripts = _get_script_ids(characters.codes[(starts + ends) // 2])
    return (
        words.filter(has_letter),
        doc_idx,
        starts - doc_starts,
        ends - doc_starts,
        scripts,
    )


def _get_script_ids(code_points: np.ndarray) -> np.ndarray:
    """Map each code point to its script id, the first code point of the script's canonical block."""
    scripts = code_points - code_points % SCRIPT_BLOCK_SIZE
    for code_range, script_id in SCRIPT_RANGES.items():
        scripts[(code_points >= code_range.start) & (code_points < code_range.stop)] = (
            script_id
        )
    return scripts


def _sample_phrases(
    docs: DataFrame, docs_per_language: int, phrases_per_doc: int
) -> pa.Table:
    char_classes = character_classes()

    def extract_phrases(batch: pa.RecordBatch) -> list:
        words, doc_idx, *_ = _words(batch["text"], char_classes)
        offsets = np.searchsorted(doc_idx, np.arange(len(batch) + 1))
        languages, phrases = [], []
        for language, doc_start, doc_end in zip(
            batch["lang"].to_pylist(), offsets, offsets[1:]
        ):
            for start in range(
                doc_start,
                doc_end,
                max(PHRASE_WORDS, -((doc_start - doc_end) // phrases_per_doc)),
            ):
                languages.append(language)
                phrases.append(
                    " ".join(
                        words[start : min(start + PHRASE_WORDS, doc_end)].to_pylist()
                    )
                )
        return [languages, phrases]

    labelled = docs.select(
        "doc_id", *[F.col(name).cast("string") for name in ("lang", "text")]
    )
    sample = as_unicode(
        sample_per_class(labelled, "lang", docs_per_language).dropna(subset="text")
    )
    table = map_texts(sample, extract_phrases, "lang string, phrase string").toArrow()
    return table.sort_by([("lang", "ascending"), ("phrase", "ascending")])


def _build_lexicon(
    phrases: pa.Array, language_ids: np.ndarray, count: int
) -> tuple[pa.Array, np.ndarray]:
    """Return the frequent words and their entries, with a final entry for out-of-vocabulary words.

    An entry encodes a word's dominant language, bucketed language purity and bucketed frequency.
    """
    encoded = pc.utf8_lower(phrases.flatten()).dictionary_encode()
    word_counts = np.zeros((len(encoded.dictionary), max(count, 1)), np.float32)
    np.add.at(
        word_counts, (encoded.indices, language_ids[phrases.value_parent_indices()]), 1
    )
    is_frequent = word_counts.sum(axis=1) >= LEXICON_MIN_COUNT
    rates = word_counts[is_frequent] / word_counts.sum(axis=0)
    purity_bucket = np.floor(4 * rates.max(axis=1) / rates.sum(axis=1))
    frequency_bucket = (
        np.log10(word_counts[is_frequent].sum(axis=1)).astype(int).clip(max=3)
    )
    entries = 1 + (rates.argmax(axis=1) * 5 + purity_bucket) * 4 + frequency_bucket
    return encoded.dictionary.filter(is_frequent), np.append(entries, 0).astype(
        np.uint64
    )


def _generate_code_switched_sequences(
    phrases: pa.Array, language_ids: np.ndarray, rng: np.random.Generator
) -> tuple:
    """Sample words, labels and a sequence-start mask. ``phrases`` must be sorted by language."""
    phrase_counts = np.bincount(language_ids)
    restarts = rng.random(PHRASES_PER_STEP) < RESTART_PROBABILITY
    restarts[0] = True
    segment_ids = np.cumsum(
        restarts | (rng.random(PHRASES_PER_STEP) < SWITCH_PROBABILITY)
    )
    labels = rng.integers(len(phrase_counts), size=segment_ids[-1] + 1)[segment_ids]
    sampled = phrases.take(
        (np.cumsum(phrase_counts) - phrase_counts)[labels]
        + rng.integers(phrase_counts[labels])
    )
    phrase_idx = sampled.value_parent_indices().to_numpy()
    # Truncate phrases at random so the model also learns to classify single words.
    position = np.arange(len(phrase_idx)) - sampled.offsets.to_numpy()[phrase_idx]
    keep_mask = (
        position <= rng.integers(PHRASE_WORDS, size=PHRASES_PER_STEP)[phrase_idx]
    )
    is_start = restarts[phrase_idx] & (position == 0)
    return (
        sampled.flatten().filter(keep_mask),
        labels[phrase_idx][keep_mask],
        is_start[keep_mask],
    )
