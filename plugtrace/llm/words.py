"""Characters, words and word n-grams of a batch of texts, as flat numpy arrays.

A word is a run of letters, digits and combining marks. Case and punctuation are ignored.
"""

import sys
import unicodedata
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from plugtrace.llm.batches import sizes_to_offsets

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MIXERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_GOLDEN_INVERSE = np.uint64(pow(int(GOLDEN), -1, 1 << 64))

# Steps with high per-character memory use process long texts in blocks of this many characters.
BLOCK_CHARACTERS = 1 << 18


class RaggedArray(NamedTuple):
    """The concatenated values of several texts, and the offsets that delimit each text."""

    values: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The number of values in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each value belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.sizes)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to uint64 values, so each bit depends on every input bit."""
    values = (values ^ (values >> 30)) * _MIXERS[0]
    values ^= values >> 27
    values *= _MIXERS[1]
    values ^= values >> 31
    return values


def all_characters() -> np.ndarray:
    """Return every Unicode character, indexed by its code point."""
    return np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")


@cache
def word_characters() -> np.ndarray:
    """Return a code point lookup table that lowercases word characters and maps the rest to 0."""
    characters = all_characters()
    table = np.where(np.strings.isalnum(characters), characters.view(np.uint32), 0)
    marks = [
        code
        for code in range(0x300, 0x20000)
        if unicodedata.category(chr(code))[0] == "M"
    ]
    table[marks] = marks
    uppercase = np.flatnonzero(np.strings.istitle(characters) & (table > 0))
    table[uppercase] = [ord(chr(code).lower()[0]) for code in uppercase]
    return table


def decode_code_points(texts: pa.Array) -> RaggedArray:
    """Decode texts to code points, appending a newline to each to separate it from the next."""
    lines = [text + "\n" for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(lines).encode("utf-32-le"), np.uint32)
    return RaggedArray(code_points, sizes_to_offsets([len(line) for line in lines]))


@cache
def _powers(base: np.uint64) -> np.ndarray:
    return np.cumprod(np.broadcast_to(base, BLOCK_CHARACTERS + 2))


def hash_segments(codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hash the codes from each start offset to the next, ignoring a segment's trailing zeros.

    The hash is polynomial, so the part of a segment that falls in later blocks can be carried
    into an earlier block as one extra code at its end.
    """
    hashes = np.empty(len(starts), np.uint64)
    inverse_powers = _powers(_GOLDEN_INVERSE)
    zero = carry = np.zeros(1, np.uint64)
    for block_start in reversed(range(0, len(codes), BLOCK_CHARACTERS)):
        block_segments = slice(
            *np.searchsorted(starts, [block_start, block_start + BLOCK_CHARACTERS])
        )
        terms = np.concatenate(
            [zero, codes[block_start : block_start + BLOCK_CHARACTERS], carry]
        )
        terms *= _powers(GOLDEN)[: len(terms)]
        offsets = starts[block_segments] - block_start + 1
        sums = np.add.reduceat(terms, np.append(0, offsets))
        carry, hashes[block_segments] = (
            sums[:1] * inverse_powers[1],
            sums[1:] * inverse_powers[offsets],
        )
    return mix64(hashes)


def split_words(characters: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
    """Return the hash and the length of every word."""
    normalized = word_characters().take(characters.values)
    boundaries = np.flatnonzero(np.diff(normalized > 0, prepend=False))
    starts, ends = boundaries[0::2], boundaries[1::2]
    offsets = np.searchsorted(starts, characters.bounds)
    return RaggedArray(hash_segments(normalized, starts), offsets), ends - starts


def words_of(texts: pa.Array) -> RaggedArray:
    """Return the hash of every word."""
    return split_words(decode_code_points(texts))[0]


def hash_ngrams(words: RaggedArray, size: int) -> RaggedArray:
    """Hash every n-gram of ``size`` words in each text. Shorter texts produce no n-grams."""
    num_windows = max(0, len(words.values) - size + 1)
    hashes = np.zeros(num_windows, np.uint64)
    for shift in range(size):
        hashes *= GOLDEN
        hashes += words.values[shift : shift + num_windows]
    text_indices = words.owners
    is_same_text = (
        text_indices[:num_windows] == text_indices[size - 1 : size - 1 + num_windows]
    )
    return RaggedArray(
        mix64(hashes[is_same_text]),
        sizes_to_offsets(np.maximum(0, words.sizes - size + 1)),
    )


def count_hashes(
    hashes: np.ndarray, text_indices: np.ndarray, texts: int
) -> tuple[RaggedArray, np.ndarray]:
    """Return each text's distinct hashes, truncated to 48 bits and ascending, and their counts."""
    if texts >= 1 << 16:
        raise ValueError("too many texts in one batch")
    keys, counts = np.unique(
        text_indices.astype(np.uint64) << 48 | hashes >> 16, return_counts=True
    )
    offsets = np.searchsorted(keys, np.arange(texts + 1, dtype=np.uint64) << 48)
    return RaggedArray(keys & np.uint64((1 << 48) - 1), offsets), counts
