"""Pass texts to Python tasks in size-bounded chunks and expose them as flat arrays."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Regex, pre_tokenizers

# Vectorized processing needs roughly 40x the size of the input text in memory.
CHUNK_BYTES = 1 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20

OTHER, LETTER, MARK, NUMBER, SPACE = range(5)
CLASS_PATTERNS = {LETTER: r"\p{L}+", MARK: r"\p{M}+", NUMBER: r"\p{N}+", SPACE: r"\s+"}
# Unicode has no letters, numbers or spaces beyond its first four planes.
CLASSIFIED_CODE_POINTS = 0x40000
SURROGATES = range(0xD800, 0xE000)
# A functools.cache wrapper would be pickled by reference, and executors may lack this package.
_CHARACTER_CLASS_CACHE: list[np.ndarray] = []


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], list], schema: str
) -> DataFrame:
    """Apply ``func``, which returns the columns of ``schema``, to all rows in chunks.

    Each chunk holds whole rows with about ``CHUNK_BYTES`` of ``text``. If the session has no Arrow
    batch size configured, this sets one suitable for full documents.
    """
    if df.sparkSession.conf.get(BATCH_BYTES_SETTING, None) is None:
        df.sparkSession.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    output_schema = arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets, _ = get_string_buffers(batch["text"])
            starts = run_starts(offsets[:-1] // CHUNK_BYTES)
            for start, end in zip(starts, [*starts[1:], len(batch)]):
                yield pa.record_batch(func(batch[start:end]), schema=output_schema)

    return df.mapInArrow(process_batches, schema)


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def as_bytes(df: DataFrame) -> DataFrame:
    """Cast ``text`` to binary for tasks that process UTF-8 bytes."""
    return df.withColumn("text", F.col("text").cast("binary"))


def as_unicode(df: DataFrame) -> DataFrame:
    """Replace invalid UTF-8 sequences in ``text`` with U+FFFD for tasks that process characters."""
    return df.withColumn("text", F.make_valid_utf8("text"))


def get_string_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a string array's offsets, including the final end offset, and its data buffer."""
    values = values.cast(pa.large_binary())
    if not len(values):
        return np.zeros(1, np.int64), np.zeros(0, np.uint8)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask of values that differ from the previous value; the first is always true."""
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return changed


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(changes(values))


def character_classes() -> np.ndarray:
    """Return the cached lookup table from code point to character class."""
    if not _CHARACTER_CLASS_CACHE:
        _CHARACTER_CLASS_CACHE.append(_classify_code_points())
    return _CHARACTER_CLASS_CACHE[0]


def _classify_code_points() -> np.ndarray:
    """Build the lookup table from code point to character class.

    Uses the ``tokenizers`` regex engine. Python's engines follow different Unicode versions and
    would split thousands of characters differently.
    """
    code_points = range(CLASSIFIED_CODE_POINTS)
    all_chars = "".join(
        "\0" if code in SURROGATES else chr(code) for code in code_points
    )
    classes = np.full(len(code_points), OTHER, np.uint8)
    for char_class, pattern in CLASS_PATTERNS.items():
        matcher = pre_tokenizers.Split(Regex(pattern), "removed", invert=True)
        for _, (start, end) in matcher.pre_tokenize_str(all_chars):
            classes[start:end] = char_class
    return classes


class CodePointBatch:
    """A batch of texts as one flat array of code points, with each text's offset in ``starts``."""

    def __init__(self, texts: pa.Array):
        offsets, self._data = get_string_buffers(texts)
        self._offsets = np.flatnonzero(np.append(self._data & 0xC0 != 0x80, True))
        self.codes = np.frombuffer(
            self._data.tobytes().decode().encode("utf-32-le"), "<u4"
        )
        self.starts = np.searchsorted(self._offsets, offsets)

    def kinds(self, classes: np.ndarray) -> np.ndarray:
        """Look up each character's class in the table from :func:`character_classes`."""
        return classes.take(self.codes, mode="clip")

    def cut(self, split_mask: np.ndarray) -> tuple[pa.Array, np.ndarray]:
        """Split before each text and where ``split_mask`` is true; return segments and bounds."""
        split_mask = np.append(split_mask, True)
        split_mask[self.starts] = True
        bounds = np.flatnonzero(split_mask)
        buffers = [None, pa.py_buffer(self._offsets[bounds]), pa.py_buffer(self._data)]
        return (
            pa.Array.from_buffers(pa.large_string(), len(bounds) - 1, buffers),
            bounds,
        )

    def runs(self, mask: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return each text's maximal runs where ``mask`` is true, with start and end offsets."""
        segments, bounds = self.cut(changes(mask))
        is_selected = mask[bounds[:-1]]
        return (
            segments.filter(is_selected),
            bounds[:-1][is_selected],
            bounds[1:][is_selected],
        )

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each position. Positions must be ascending."""
        counts = np.diff(np.searchsorted(positions, self.starts))
        return np.repeat(np.arange(len(counts)), counts)
