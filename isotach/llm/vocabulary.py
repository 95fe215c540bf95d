"""Vectorized byte-level BPE encoding and decoding, configured from a tokenizer file."""

import functools
import heapq
import json
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from isotach.llm.batches import (
    MARK,
    OTHER,
    SPACE,
    CodePointBatch,
    get_string_buffers,
    changes,
    character_classes,
)

# Contraction suffixes that byte-level tokenizers split off along with their apostrophe.
CONTRACTIONS = ["s", "t", "re", "ve", "m", "ll", "d"]
# Bytes that map to their own code point in a tokenizer file; the rest map to U+0100 onwards.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# Vectorized merging takes one pass per byte of the longest word, so longer words use a heap.
SHORT_WORD_BYTES = 512


class Vocabulary:
    """Tokens and merges loaded from a ``tokenizers`` JSON file. Rejects unsupported tokenizers."""

    def __init__(self, path: str):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _require_plain_byte_level(config)
        vocab = config["model"]["vocab"]
        non_printable = [byte for byte in range(256) if byte not in PRINTABLE_BYTES]
        byte_map = {chr(byte): byte for byte in PRINTABLE_BYTES}
        byte_map |= {chr(0x100 + n): byte for n, byte in enumerate(non_printable)}

        self.specials = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        id_to_bytes = {
            id: bytes(map(byte_map.get, token)) for token, id in vocab.items()
        }
        id_to_bytes |= {id: text.encode() for text, id in self.specials.items()}
        self._gap = max(id_to_bytes) + 1
        self._tokens = pa.array(
            [id_to_bytes.get(id, b"") for id in range(self._gap + 1)]
        )
        self._byte_ids = np.array(
            [vocab[char] for char in sorted(byte_map, key=byte_map.get)]
        )

        merges = [
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        ]
        pairs = np.array(
            [*(vocab[a] << 32 | vocab[b] for a, b in merges), np.iinfo(np.int64).max]
        )
        self._merged = np.array([vocab[a + b] for a, b in merges], np.int32)
        self._pairs = np.sort(pairs)
        self._pair_ranks = np.argsort(pairs).astype(np.int32)
        self._classes = character_classes()

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Pre-tokenize texts into a flat word array and per-text offsets, including the end offset.

        A word is a special token, a contraction, whitespace, or a run of letters, digits or other
        characters with an optional leading space.
        """
        segments, text_offsets, special_indices = self._around_specials(texts)
        chars = CodePointBatch(segments)
        is_word_start = _word_start_mask(chars, chars.kinds(self._classes))
        for segment_idx in special_indices:
            is_word_start[chars.starts[segment_idx] : chars.starts[segment_idx + 1]] = (
                False
            )
        words, word_offsets = chars.cut(is_word_start)
        return words, np.searchsorted(word_offsets, chars.starts[text_offsets])

    def merge(self, words: pa.Array) -> pa.ListArray:
        """Encode each word as token ids by applying BPE merges to its bytes in rank order."""
        is_special = pc.is_in(words, pa.array(list(self.specials), words.type))
        is_long = pc.greater(pc.binary_length(words), SHORT_WORD_BYTES)
        use_fallback = pc.or_(is_special, is_long).to_numpy(zero_copy_only=False)
        fallback_ids = [
            (
                [self.specials[word]]
                if word in self.specials
                else self._merge_by_heap(word.encode())
            )
            for word in words.filter(use_fallback).to_pylist()
        ]
        vectorized_ids = self._merge_in_step(words.filter(~use_fallback))
        return interleave(
            use_fallback, pa.array(fallback_ids, vectorized_ids.type), vectorized_ids
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each id list to text. Unknown ids are skipped; invalid UTF-8 becomes U+FFFD."""
        flat_ids = ids.flatten().fill_null(self._gap).to_numpy()
        lookup_ids = np.where(
            (flat_ids >= 0) & (flat_ids < self._gap), flat_ids, self._gap
        )
        offsets, data = get_string_buffers(self._tokens.take(lookup_ids))
        bounds = offsets[np.append(0, np.cumsum(ids.value_lengths().fill_null(0)))]
        byte_strings = [
            data[start:end].tobytes() for start, end in zip(bounds, bounds[1:])
        ]
        return pa.array(
            [text.decode(errors="replace") for text in byte_strings], pa.string()
        )

    def _around_specials(
        self, texts: pa.Array
    ) -> tuple[pa.Array, list[int], list[int]]:
        """Split on special tokens; return segments, per-text offsets and special token indices."""
        longest_first = sorted(self.specials, key=len, reverse=True)
        pattern = re.compile(f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})")
        segments = []
        text_offsets = [0]
        special_indices = []
        for text in texts.to_pylist():
            segments += pattern.split(text)
            special_indices += range(text_offsets[-1] + 1, len(segments), 2)
            text_offsets.append(len(segments))
        return pa.array(segments, pa.large_string()), text_offsets, special_indices

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merge rank, or the number of merges as a sentinel if it has none."""
        pairs = left << 32 | right
        i = self._pairs.searchsorted(pairs)
        return np.where(
            self._pairs[i] == pairs, self._pair_ranks[i], np.int64(len(self._merged))
        )

    def _merge_in_step(self, words: pa.Array) -> pa.ListArray:
        offsets, data = get_string_buffers(words)
        # End each word with a sentinel id so that merges cannot cross word boundaries.
        ids = np.insert(self._byte_ids[data], offsets[1:], self._gap)
        ranks = self._ranks(ids, np.roll(ids, -1))
        word_indices = np.arange(len(words))
        lengths = np.diff(offsets) + 1
        finished = [(word_indices[:0], lengths[:0], ids[:0])]
        while len(word_indices):
            sort_keys = ranks << 32 | np.arange(len(ids))
            min_keys = np.minimum.reduceat(sort_keys, np.cumsum(lengths) - lengths)
            can_merge = min_keys >> 32 < len(self._merged)
            keep_mask = np.repeat(can_merge, lengths)
            finished.append(
                (word_indices[~can_merge], lengths[~can_merge] - 1, ids[~keep_mask])
            )
            pos = min_keys[can_merge] & 0xFFFFFFFF
            ids[pos] = self._merged[ranks[pos]]
            ranks[pos - 1] = self._ranks(ids[pos - 1], ids[pos])
            ranks[pos] = self._ranks(ids[pos], ids[pos + 2])
            keep_mask[pos + 1] = False
            ids, ranks = ids[keep_mask], ranks[keep_mask]
            word_indices = word_indices[can_merge]
            lengths = lengths[can_merge] - 1
        word_indices, lengths, ids = map(np.concatenate, zip(*finished))
        bounds = np.append(0, np.cumsum(lengths)).astype(np.int32)
        merged = pa.ListArray.from_arrays(
            bounds, ids[ids != self._gap].astype(np.int32)
        )
        return merged.take(np.argsort(word_indices))

    def _merge_by_heap(self, word: bytes) -> list[int]:
        initial_ids = np.append(
            self._byte_ids[np.frombuffer(word, np.uint8)], self._gap
        )
        ids = initial_ids.tolist()
        ranks = self._ranks(initial_ids, np.roll(initial_ids, -1)).tolist()
        prev_pos = list(range(-1, len(word)))
        next_pos = list(range(1, len(ids) + 1))
        heap = sorted((rank, pos) for pos, rank in enumerate(ranks))
        get_rank = functools.cache(lambda left, right: int(self._ranks(left, right)))
        while heap and heap[0][0] < len(self._merged):
            rank, pos = heapq.heappop(heap)
            if rank == ranks[pos]:
                ids[pos], ids[next_pos[pos]] = int(self._merged[rank]), self._gap
                ranks[next_pos[pos]], next_pos[pos] = None, next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                for left, right in ((prev_pos[pos], pos), (pos, next_pos[pos])):
                    ranks[left] = get_rank(ids[left], ids[right])
                    heapq.heappush(heap, (ranks[left], left))
        return [id for id in ids if id != self._gap]


def interleave(
    mask: np.ndarray, true_values: pa.Array, false_values: pa.Array
) -> pa.Array:
    """Recombine two arrays that were split by ``mask``, restoring the original order."""
    indices = np.where(mask, np.cumsum(mask), len(true_values) + np.cumsum(~mask)) - 1
    return pa.concat_arrays([true_values, false_values]).take(indices)


def _word_start_mask(chars: CodePointBatch, classes: np.ndarray) -> np.ndarray:
    codes = chars.codes
    classes = np.where(classes == MARK, OTHER, classes)
    is_word_start = changes(classes)
    continues_segment = np.ones(len(codes) + 1, bool)
    continues_segment[chars.starts] = False
    is_word_start |= ~continues_segment[:-1]

    # Split off the last whitespace character before a word; a plain space attaches to that word.
    is_whitespace = classes == SPACE
    last_spaces = np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & continues_segment[1:-1]
    )
    is_word_start[last_spaces] = True
    is_word_start[last_spaces[codes[last_spaces] == ord(" ")] + 1] = False

    apostrophes = np.flatnonzero(is_word_start & (codes == ord("'")))
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, char in enumerate(suffix, 1):
            matches = matches[continues_segment[matches + offset]]
            matches = matches[codes[matches + offset] == ord(char)]
        is_word_start[matches + 1] = False
        match_ends = matches + len(suffix) + 1
        is_word_start[match_ends[match_ends < len(is_word_start)]] = True
    return is_word_start


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported = [
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    ]
    token_flags = ["single_word", "lstrip", "rstrip"]
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or (pre_tokenizer["add_prefix_space"], pre_tokenizer.get("use_regex", True))
        != (False, True)
        or config["normalizer"]
        or any(map(model.get, unsupported))
        or any(token[flag] for token in config["added_tokens"] for flag in token_flags)
    ):
        raise ValueError(
            "only byte-level BPE without a normalizer or prefix space is supported"
        )
