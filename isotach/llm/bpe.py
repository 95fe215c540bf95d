"""Byte-level BPE encoding and decoding of a corpus, using a lexicon of its frequent words.

Spark counts all words and applies BPE merges to the frequent ones once. The results are compiled
into a transducer that every executor memory-maps. Encoding uses it as a cache and runs BPE only on
misses, so the token ids do not depend on the lexicon's contents.
"""

import itertools
from collections.abc import Callable

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isotach.llm.batches import as_unicode, map_texts
from isotach.llm.corpus import select_texts
from isotach.llm.lexicon import Lexicon, compile_lexicon
from isotach.llm.vocabulary import Vocabulary, interleave
from isotach.sources.paths import create_file, qualified_uri
from isotach.workspace import new_folder, spooled

MAX_LEXICON_WORD_BYTES = 64
ENCODED_SCHEMA = "doc_id long, ids array<int>"


def count_words(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Pre-tokenize the documents and return the ``count`` of each word (``text``)."""

    def count_batch(batch: pa.RecordBatch) -> list:
        words, _ = vocabulary.split(batch["text"])
        return words.value_counts().flatten()

    partial_counts = map_texts(
        as_unicode(select_texts(docs)), count_batch, "text string, count long"
    )
    return partial_counts.groupBy("text").agg(F.sum("count").alias("count"))


def build_lexicon(
    docs: DataFrame, vocabulary: Vocabulary, max_words: int = 100_000
) -> str:
    """Compile the most frequent words into a new file in the shared folder, and return its path.

    The lexicon holds at most ``max_words`` short words that occur more than once. If a frequency
    tie crosses that limit, all tied words are excluded. The file can be reused for any corpus with
    the same vocabulary.
    """
    is_eligible = (F.col("count") > 1) & (
        F.octet_length("text") <= MAX_LEXICON_WORD_BYTES
    )
    with spooled(count_words(docs, vocabulary).filter(is_eligible)) as counts:
        histogram = counts.groupBy(F.col("count").alias("frequency")).count()
        bins = histogram.orderBy(F.desc("frequency")).limit(max_words + 1).collect()
        running_totals = itertools.accumulate(num_words for _, num_words in bins)
        cutoff = next(
            (row[0] for row, total in zip(bins, running_totals) if total > max_words), 0
        )
        entries = map_texts(
            counts.filter(F.col("count") > cutoff),
            lambda batch: [batch["text"], vocabulary.merge(batch["text"])],
            "word binary, ids array<int>",
        ).toArrow()
    path = f"{new_folder(docs.sparkSession, 'lexicon')}.arrow"
    compiled = compile_lexicon(
        zip(entries["word"].to_pylist(), entries["ids"].to_pylist())
    )
    create_file(docs.sparkSession, path, compiled)
    return path


def encode(
    docs: DataFrame, vocabulary: Vocabulary, lexicon_path: str | None = None
) -> DataFrame:
    """Return each row's ``doc_id`` and token ``ids``, matching ``tokenizers`` on the full text.

    A null or empty text yields no ids. Special tokens are not added, but any that appear literally
    in the text are encoded. Rows are encoded independently, regardless of ``doc_id``. If
    ``lexicon_path`` is omitted, a lexicon is built from ``docs``.
    """
    encoder = _make_encoder(
        docs.sparkSession, vocabulary, lexicon_path or build_lexicon(docs, vocabulary)
    )

    def encode_batch(batch: pa.RecordBatch) -> list:
        return [batch["doc_id"], encoder(batch["text"])]

    return map_texts(as_unicode(select_texts(docs)), encode_batch, ENCODED_SCHEMA)


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, lexicon_path: str | None = None
) -> DataFrame:
    """Encode as in :func:`encode`, and also return the ``packed`` ids and the ``decoded`` text.

    Packed ids are little-endian unsigned 32-bit integers, the format training loaders read. Fusing
    the three steps uses one Python worker per core, whereas chaining them would use two.
    """
    encoder = _make_encoder(
        docs.sparkSession, vocabulary, lexicon_path or build_lexicon(docs, vocabulary)
    )

    def round_trip_batch(batch: pa.RecordBatch) -> list:
        ids = encoder(batch["text"])
        packed = [row.values.to_numpy().astype("<u4").tobytes() for row in ids]
        return [batch["doc_id"], ids, packed, vocabulary.decode(ids)]

    return map_texts(
        as_unicode(select_texts(docs)),
        round_trip_batch,
        f"{ENCODED_SCHEMA}, packed binary, decoded string",
    )


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to text, including special tokens.

    A null array decodes to an empty string. Null and unknown ids are skipped, and invalid byte
    sequences are replaced with U+FFFD.
    """

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return vocabulary.decode(id_lists)

    return F.arrow_udf(decode_batch, "string")(ids)


def _make_encoder(
    spark: SparkSession, vocabulary: Vocabulary, lexicon_path: str
) -> Callable[[pa.Array], pa.ListArray]:
    """Distribute the lexicon to the executors and return a function that encodes texts with it."""
    spark.sparkContext.addFile(qualified_uri(spark, lexicon_path))
    file_name = lexicon_path.rpartition("/")[2]

    def encode_texts(texts: pa.Array) -> pa.ListArray:
        words, doc_offsets = vocabulary.split(texts)
        dict_encoded = words.dictionary_encode()
        is_cached, cached_ids = Lexicon(SparkFiles.get(file_name)).look_up(
            dict_encoded.dictionary
        )
        uncached_ids = vocabulary.merge(dict_encoded.dictionary.filter(~is_cached))
        ids = interleave(is_cached, cached_ids, uncached_ids).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(doc_offsets), ids.values)

    return encode_texts
