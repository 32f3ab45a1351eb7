"""Byte-level word tokenization for operators that need exact equality rather than hash equality."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit

from plugtrace.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    get_bytes_and_offsets,
)
from plugtrace.llm.words import RaggedArray, hash_segments


def to_utf8_bytes(column: Column | str) -> Column:
    """Cast a string column to binary without validating UTF-8, treating null as empty."""
    return coalesce(column, lit("")).cast("binary")


def hash_binary_values(values: pa.Array) -> np.ndarray:
    """Hash non-empty binary values to 64 bits."""
    data, offsets = get_bytes_and_offsets(values)
    return hash_segments(data, offsets[:-1])


def extract_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Copy possibly overlapping byte ranges into a binary array."""
    ranges = pa.LargeListViewArray.from_arrays(starts, ends - starts, pa.array(data))
    return to_binary_array(ranges.flatten().to_numpy(), sizes_to_offsets(ends - starts))


class WordSpans(NamedTuple):
    """Words in a batch of texts, with byte spans in the shared buffer and per-text word offsets."""

    values: pa.Array
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text containing each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.sizes)

    def hashed(self) -> RaggedArray:
        """Return the hash of every word."""
        return RaggedArray(hash_binary_values(self.values), self.bounds)


class ByteAlphabet:
    """The set of bytes allowed in a word. All other bytes are delimiters."""

    def __init__(self, letters: bytes):
        self._table = bytes(byte in letters for byte in range(256))

    def split(self, texts: pa.Array) -> WordSpans:
        """Tokenize non-null texts into maximal sequences of bytes from this alphabet."""
        data, offsets = get_bytes_and_offsets(texts)
        is_word_byte = np.frombuffer(data.tobytes().translate(self._table), bool)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
        continues_word[offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        values = to_binary_array(data[is_word_byte], sizes_to_offsets(ends - starts))
        return WordSpans(values, starts, ends, np.searchsorted(starts, offsets))
