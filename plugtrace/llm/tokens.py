"""Compute token ids and token counts for full texts, exactly matching a ``tokenizers`` file.

Texts are split at boundaries that no token can cross, and the segments are encoded in batches of
equal byte size. A very long text therefore spans several batches. Most segments are words that
the worker has already cached, so the tokenizer processes only a small part of the corpus.
"""

import os
import re
import unicodedata
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import lru_cache, reduce
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from plugtrace.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    get_bytes_and_offsets,
    iter_batch_ranges,
    make_text_udf,
)
from plugtrace.llm.words import RaggedArray, mix64

ENCODING_BATCH_BYTES = 1 << 20

# Per-worker cache limits: slot count, and maximum bytes and ids per segment. About 25 MB in total.
_MEMO_SLOTS = 1 << 19
_MEMO_PIECE_BYTES = 23
_MEMO_PIECE_IDS = 12

# Latin, Greek and Cyrillic letters that remain a single character when composed or lowercased.
_PLAIN_LETTERS = "".join(
    letter
    for letter in map(chr, range(0x530))
    if unicodedata.category(letter) in ("Ll", "Lu") and len(letter.lower()) == 1
)
_PLAIN_WORD = re.compile(f" ?[{_PLAIN_LETTERS}]+")

# UTF-8 lead bytes of non-ASCII whitespace characters.
_MULTIBYTE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)

# Covers every boundary type in every context, to test a tokenizer's pre-tokenization rules.
_PROBE_TEXT = (
    "It's  a b.c, e.g.'s 12 345,6 (x).\n\n Y?\nz \t é Σ   w,,\n1\n\n- 'll end.  "
)


def find_safe_split_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the offsets of the texts in ``data``, plus every offset where a split is safe.

    A split is safe before a word's leading space, between an ASCII letter and a comma or period,
    before a newline that follows a visible ASCII character, and after such a newline if a word
    follows.
    """
    is_split = np.zeros(len(data) + 1, bool)
    left, right = data[:-1], data[1:]
    starts_word = right > ord(" ")
    for lead_byte in _MULTIBYTE_SPACE_LEAD_BYTES:
        starts_word &= right != lead_byte
    is_split[: len(left)] = (left == ord(" ")) & starts_word
    is_split[offsets - 1] = False

    is_letter = (left | 0x20) - ord("a") < 26
    ends_line = (left > ord(" ")) & (left < 0x7F) & (right == ord("\n"))
    is_split[1:-1] |= ends_line | is_letter & (
        (right == ord(",")) | (right == ord("."))
    )
    is_split[2:-1] |= ends_line[:-1] & starts_word[1:]
    is_split[offsets] = True
    return np.flatnonzero(is_split)


def _split_text(text: str) -> list[str]:
    data, offsets = get_bytes_and_offsets(pa.array([text]))
    return (
        to_binary_array(data, find_safe_split_offsets(data, offsets))
        .cast(pa.string())
        .to_pylist()
    )


def _pad_or_truncate(sequences: RaggedArray, width: int) -> np.ndarray:
    """Return one row per sequence, truncated or zero-padded to ``width`` values."""
    rows = sliding_window_view(np.pad(sequences.values, (0, width)), width)[
        sequences.bounds[:-1]
    ]
    return rows * (np.arange(width) < sequences.sizes[:, None])


class _TokenCache:
    """Direct-mapped cache of token ids for short segments. A collision evicts the old entry."""

    def __init__(self, id_dtype: np.dtype, slots: int = _MEMO_SLOTS):
        self.keys = np.zeros((slots, (_MEMO_PIECE_BYTES + 1) // 8), np.uint64)
        self.ids = np.zeros((slots, _MEMO_PIECE_IDS), id_dtype)
        self.counts = np.zeros(slots, np.uint8)

    def recall(
        self, segments: pa.Array, encode: Callable[[bytes], list[int]]
    ) -> tuple[RaggedArray, np.ndarray]:
        """Return the token ids of distinct segments, and each segment's index in that result.

        Only cache misses are passed to ``encode``.
        """
        data = RaggedArray(*get_bytes_and_offsets(segments))
        # A key holds the entire segment and its length, so there are no false cache hits.
        keys = _pad_or_truncate(data, _MEMO_PIECE_BYTES + 1)
        keys[:, -1] = np.minimum(data.sizes, _MEMO_PIECE_BYTES + 1)
        keys = keys.view(np.uint64)
        hashes = reduce(lambda acc, x: mix64(acc + x), keys.T, np.uint64(0))
        slots = (hashes % len(self.keys)).view(np.int64)
        is_hit = (self.keys.take(slots, axis=0) == keys).all(axis=1)
        hits = np.flatnonzero(is_hit)
        misses = np.flatnonzero(~is_hit)

        counts = self.counts.take(slots[hits])
        hit_ids = self.ids.take(slots[hits], axis=0)[
            np.arange(_MEMO_PIECE_IDS) < counts[:, None]
        ]
        encoded = list(
            map(encode, segments.take(misses).to_numpy(zero_copy_only=False))
        )
        miss_ids = RaggedArray(
            np.fromiter(chain(*encoded), hit_ids.dtype),
            sizes_to_offsets(list(map(len, encoded))),
        )

        is_cacheable = (data.sizes[misses] <= _MEMO_PIECE_BYTES) & (
            miss_ids.sizes <= _MEMO_PIECE_IDS
        )
        cacheable = np.flatnonzero(is_cacheable)
        write_slots, first_indices = np.unique(
            slots[misses[cacheable]], return_index=True
        )
        self.keys[write_slots] = keys[misses[cacheable[first_indices]]]
        self.ids[write_slots] = _pad_or_truncate(miss_ids, _MEMO_PIECE_IDS)[
            cacheable[first_indices]
        ]
        self.counts[write_slots] = miss_ids.sizes[cacheable[first_indices]]

        indices = np.empty(len(segments), np.int64)
        indices[np.concatenate([hits, misses])] = np.arange(len(segments))
        return (
            RaggedArray(
                np.append(hit_ids, miss_ids.values),
                sizes_to_offsets(np.append(counts, miss_ids.sizes)),
            ),
            indices,
        )


class _Encoder:
    """Per-worker tokenizer that caches the token ids of previously seen segments."""

    def __init__(self, tokenizer_json: str, id_dtype: np.dtype):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.can_cut = self._honours_cuts()
        self.spelling = self._spelling() if self.can_cut else None
        self.memo = _TokenCache(id_dtype)

    def _split(self, text: str) -> list[str]:
        """Normalize and pre-tokenize ``text`` into the words passed to the tokenizer's model."""
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [text]
            if pre_tokenizer is None
            else [word for word, _ in pre_tokenizer.pre_tokenize_str(text)]
        )

    def _honours_cuts(self) -> bool:
        """Check that the tokenizer also splits at the safe offsets. If not, texts are not split."""
        for token in self.tokenizer.get_added_tokens_decoder().values():
            needs_context = token.lstrip or token.rstrip or token.single_word
            spans_split = (
                len(_split_text(f"{token.content}x")) > 1 or "\n" in token.content
            )
            if (
                needs_context
                or spans_split
                or _PLAIN_WORD.fullmatch(f"{token.content}x")
            ):
                return False
        segment_words = [
            word
            for segment in _split_text(_PROBE_TEXT)
            for word in self._split(segment)
        ]
        return segment_words == self._split(_PROBE_TEXT)

    def _spelling(self) -> dict[int, str] | None:
        """Build a translation table that preprocesses plain words, or None if no table can.

        The library takes four times as long to normalize and pre-tokenize a word as to encode it.
        """
        table = {ord(letter): "".join(self._split(letter)) for letter in _PLAIN_LETTERS}
        table[ord(" ")] = "".join(self._split(" a")).removesuffix("a")
        probe_words = [f" {_PLAIN_LETTERS}", _PLAIN_LETTERS[::-1]]
        matches_tokenizer = all(
            self._split(word) == [word.translate(table)] for word in probe_words
        )
        return table if matches_tokenizer else None

    def _encode_piece(self, segment: bytes) -> list[int]:
        text = segment.decode()
        if self.spelling and _PLAIN_WORD.fullmatch(text):
            return [
                token.id for token in self.model.tokenize(text.translate(self.spelling))
            ]
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def encode(self, texts: pa.Array, batch_bytes: int, keep_ids: bool) -> RaggedArray:
        """Return the token ids of each text, or only their offsets if ``keep_ids`` is false."""
        data, offsets = get_bytes_and_offsets(texts)
        splits = (
            find_safe_split_offsets(data, offsets)
            if self.can_cut
            else np.unique(offsets)
        )
        counts = np.zeros(len(splits) - 1, np.int64)
        ids = [np.empty(0, self.memo.ids.dtype)]
        for start, end in iter_batch_ranges(splits, batch_bytes):
            segments = to_binary_array(
                data, splits[start : end + 1]
            ).dictionary_encode()
            encoded, indices = self.memo.recall(segments.dictionary, self._encode_piece)
            indices = indices.take(segments.indices.to_numpy())
            counts[start:end] = encoded.sizes.take(indices)
            if keep_ids:
                ids.append(
                    get_bytes_and_offsets(to_binary_array(*encoded).take(indices))[
                        0
                    ].view(ids[0].dtype)
                )
        return RaggedArray(
            np.concatenate(ids),
            sizes_to_offsets(counts)[np.searchsorted(splits, offsets)],
        )


_get_encoder = lru_cache(maxsize=1)(_Encoder)


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer that is serialized with the tasks, so executors do not need its file."""

    definition: str = field(repr=False)
    size: int

    @classmethod
    def load(cls, path: str | Path) -> "Vocabulary":
        """Load a ``tokenizers`` JSON file."""
        tokenizer_json = Path(path).read_text(encoding="utf-8")
        return cls(
            tokenizer_json,
            max(Tokenizer.from_str(tokenizer_json).get_vocab().values()) + 1,
        )

    def id_type(self, end_id: int) -> np.dtype:
        """Return the narrowest little-endian dtype that holds every token id and ``end_id``."""
        return np.dtype("<u2" if max(self.size - 1, end_id) < 1 << 16 else "<u4")

    def count(
        self, texts: pa.Array, batch_bytes: int = ENCODING_BATCH_BYTES
    ) -> np.ndarray:
        """Count the tokens in each text without materializing its token ids."""
        encoder = _get_encoder(self.definition, self.id_type(0))
        return encoder.encode(texts, batch_bytes, keep_ids=False).sizes

    def encode(self, texts: pa.Array, end_id: int) -> RaggedArray:
        """Return the token ids of each text, followed by ``end_id``."""
        encoder = _get_encoder(self.definition, self.id_type(end_id))
        ids, offsets = encoder.encode(texts, ENCODING_BATCH_BYTES, keep_ids=True)
        return RaggedArray(
            np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
        )


def with_token_counts(
    documents: DataFrame,
    vocabulary: Vocabulary,
    text_column: str = "text",
    batch_bytes: int = ENCODING_BATCH_BYTES,
) -> DataFrame:
    """Add ``n_tokens``, the token count of the full text, without a shuffle.

    No special tokens are added, and there is no truncation or padding; a special token's string
    inside a text counts as that token. Null and empty texts have 0 tokens. Long texts are encoded
    ``batch_bytes`` at a time, except for spans with no safe split offset. Rows are counted
    independently, including duplicates, and empty input gives empty output. An existing
    ``n_tokens`` column is replaced, and all other columns are preserved.
    """

    def count_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(vocabulary.count(texts, batch_bytes))

    return documents.withColumn(
        "n_tokens", make_text_udf(count_tokens, "long", batch_bytes)(text_column)
    )
