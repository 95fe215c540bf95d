import os
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from isotach.llm import bpe
from isotach.llm.lexicon import Lexicon, compile_lexicon
from isotach.llm.queries import TOKENIZER_FILE
from isotach.llm.vocabulary import Vocabulary
from tests.llm.support import EDGE_CASE_TEXTS, documents
from tests.support import assert_same_rows

TEXT_FRAGMENTS = [
    *[
        "'",
        "s",
        "t",
        "re",
        "ve",
        "m",
        "ll",
        "d",
        "S",
        "the",
        "a",
        "1",
        "½",
        "!",
        "é",
        "e\u0301",
    ],
    *[
        " ",
        " ",
        "  ",
        "\n",
        "\u00a0",
        "\x1c",
        "\x85",
        "字",
        "🙂",
        "\u088f",
        "<|endoftext|>",
        "<|",
    ],
]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@pytest.fixture(scope="module")
def vocabulary(path):
    return Vocabulary(path)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=2)).map("".join),
        max_size=6,
    )
)
def test_split_and_merge_match_reference_tokenizer(vocabulary, library, texts):
    words, offsets = vocabulary.split(pa.array(texts, pa.string()))
    ids = vocabulary.merge(words)
    actual = [
        ids[start:end].flatten().to_pylist() for start, end in zip(offsets, offsets[1:])
    ]
    assert actual == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("max_words", [0, 30, 100_000])
def test_encode_matches_reference_tokenizer_for_any_lexicon_size(
    spark, vocabulary, library, max_words
):
    rng = random.Random(5)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(200))) for _ in range(150)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "".join(rng.choices("etaoinshr", k=20_000)),
        "so long " * 200_000,
    ]
    rows = [*enumerate(texts), (3, texts[3]), (None, "no id")]
    docs_df = documents(spark, rows)
    encoded_df = bpe.encode(
        docs_df, vocabulary, bpe.build_lexicon(docs_df, vocabulary, max_words)
    )
    expected = [
        (doc_id, library.encode(text or "", add_special_tokens=False).ids, text or "")
        for doc_id, text in rows
    ]
    assert_same_rows(
        encoded_df.withColumn("text", bpe.decode("ids", vocabulary)), expected
    )


def test_decode_matches_reference_tokenizer_for_arbitrary_ids(
    spark, vocabulary, library
):
    rng = random.Random(6)
    id_lists = [
        rng.choices([*range(90, 260), 50256, 60000], k=n % 9) for n in range(400)
    ]
    df = spark.createDataFrame(zip([*id_lists, None, [None, -1, 64]]), "ids array<int>")
    actual = [text for text, in df.select(bpe.decode("ids", vocabulary)).collect()]
    assert actual == [
        *(library.decode(ids, skip_special_tokens=False) for ids in id_lists),
        "",
        "a",
    ]


def test_round_trip_packs_ids_little_endian(spark, vocabulary):
    actual_df = bpe.round_trip(
        documents(spark, [(1, '"he'), (2, ""), (3, None)]), vocabulary
    )
    expected = [
        (1, [1, 258], b"\1\0\0\0\2\1\0\0", '"he'),
        (2, [], b"", ""),
        (3, [], b"", ""),
    ]
    assert_same_rows(actual_df, expected)


def test_transducer_shares_suffixes_and_matches_only_known_words(tmp_path):
    stems = {b"walk": 1, b"talk": 2}
    suffixes = {b"ed": 3, b"ing": 4}
    entries = [
        (stem + suffix, [stems[stem], suffixes[suffix]])
        for stem in stems
        for suffix in suffixes
    ]
    (tmp_path / "lexicon").write_bytes(compile_lexicon(entries))
    lexicon = Lexicon(str(tmp_path / "lexicon"))
    # The start state, one state after each of w|t, a, l, k, e, i, n and d|g, and the final state.
    assert lexicon.states == 10
    is_known, ids = lexicon.look_up(
        pa.array(["talking", "walk", "walkeds", "walked", "zed"])
    )
    assert is_known.tolist() == [True, False, False, True, False]
    assert ids.to_pylist() == [[2, 4], [1, 3]]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
