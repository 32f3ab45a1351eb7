"""Tests that processing long texts in blocks limits memory use without changing results."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from plugtrace.llm import language, words
from plugtrace.llm.quality import extract_text_features
from tests.llm.corpus import EDGE_CASE_TEXTS, plain_words, prose

TEXTS = pa.array(
    [text or "" for text in [*EDGE_CASE_TEXTS, prose(1), prose(2, language="ru")]]
)


def features():
    ngrams, counts, letters = language._count_ngrams(TEXTS)
    return [
        *words.words_of(TEXTS),
        extract_text_features(TEXTS),
        *ngrams,
        counts,
        letters,
    ]


@pytest.mark.parametrize("characters", [1, 7, 1000])
def test_features_are_independent_of_block_size(monkeypatch, characters):
    expected = features()
    for module in (words, language):
        monkeypatch.setattr(module, "BLOCK_CHARACTERS", characters)
    assert all(map(np.array_equal, features(), expected))


def test_word_hash_is_independent_of_position():
    long_word = "z" * (2 * words.BLOCK_CHARACTERS)
    text = f"{long_word} {prose(3, words=100_000)} {long_word}y {long_word}"
    tokens = plain_words(text)
    hashes = words.words_of(pa.array([text])).values.tolist()
    assert (
        len(set(zip(tokens, hashes, strict=True)))
        == len(set(tokens))
        == len(set(hashes))
    )


@pytest.mark.parametrize("step", [words.words_of, language._count_ngrams])
def test_long_text_peak_memory_is_under_twenty_bytes_per_character(step):
    text = prose(4) * 10_000
    texts = pa.array([text])
    step(TEXTS)
    tracemalloc.start()
    step(texts)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < 20 * len(text)
