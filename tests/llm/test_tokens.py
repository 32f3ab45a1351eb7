"""Tests that splitting and batching produce the same tokens as tokenizing each full text."""

import json

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from plugtrace.llm import tokens
from plugtrace.llm.batches import slice_by_bytes
from plugtrace.llm.queries import COUNTING_TOKENIZER, TRAINING_TOKENIZER
from plugtrace.llm.tokens import Vocabulary, with_token_counts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    reference_token_ids,
    prose,
    table,
    tokenizer_file,
    with_conflicting_columns,
)

TEXT_FRAGMENTS = [
    *" \n\t.,'aBs1é!\xa0\u2003\u3000\u0301\x1c\x85Σ漢",
    "  ",
    "'ll",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join),
    min_size=1,
    max_size=6,
)


@pytest.fixture(scope="module", params=[COUNTING_TOKENIZER, TRAINING_TOKENIZER])
def named_vocabulary(request):
    return request.param, Vocabulary.load(tokenizer_file(request.param))


@settings(max_examples=400, deadline=None)
@given(texts=TEXTS)
def test_token_ids_match_full_text_tokenization(named_vocabulary, texts):
    name, vocabulary = named_vocabulary
    token_ids, offsets = vocabulary.encode(pa.array(texts), end_id=1)
    actual = [part.tolist() for part in np.split(token_ids, offsets[1:-1])]
    assert actual == [[*reference_token_ids(name, text), 1] for text in texts]


@settings(max_examples=100, deadline=None)
@given(
    text=st.text(st.characters(max_codepoint=0x600, categories=["L"]) | st.just(" "))
)
def test_token_ids_match_reference_across_scripts(named_vocabulary, text):
    name, vocabulary = named_vocabulary
    assert vocabulary.encode(pa.array([text]), 1).values.tolist() == [
        *reference_token_ids(name, text),
        1,
    ]


@pytest.mark.parametrize("batch_bytes", [100, 1 << 20])
def test_token_counts_for_edge_case_long_and_duplicate_texts(
    spark, named_vocabulary, batch_bytes
):
    name, vocabulary = named_vocabulary
    texts = [*EDGE_CASE_TEXTS, prose(1, words=20_000), prose(2), prose(2)]
    counts_df = with_token_counts(
        table(spark, texts), vocabulary, batch_bytes=batch_bytes
    )
    actual = [row.n_tokens for row in sorted(counts_df.collect())]
    assert actual == [len(reference_token_ids(name, text)) for text in texts]


def test_token_cache_handles_slot_collisions():
    cache = tokens._TokenCache(np.dtype("<u2"), slots=4)
    pieces = [
        b"a",
        b"a\0",
        b"b" * 12,
        b"b" * 13,
        b"c" * 30 + b"x",
        b"c" * 30 + b"y",
        b"d",
        b"e",
    ]
    for batch in (pieces, pieces[::-1], pieces[1::2], pieces):
        token_ids, indices = cache.recall(
            pa.array(batch), lambda piece: list(piece[-13:])
        )
        actual = np.split(token_ids.values, token_ids.bounds[1:-1])
        assert [actual[index].tolist() for index in indices] == [
            list(piece[-13:]) for piece in batch
        ]


def test_texts_are_not_split_for_incompatible_pre_tokenizer(tmp_path):
    tokenizer_config = json.loads(
        tokenizer_file(COUNTING_TOKENIZER).read_text(encoding="utf-8")
    )
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    path = tmp_path / "prefixed.json"
    path.write_text(json.dumps(tokenizer_config))
    text = "One, two.\nThree"
    token_ids = Vocabulary.load(path).encode(pa.array([text]), end_id=0).values
    assert token_ids[:-1].tolist() == Tokenizer.from_file(str(path)).encode(text).ids


def test_batches_are_balanced_by_bytes():
    texts = pa.array(["x" * 9000, *["y" * 488] * 8, "z" * 20_000])
    batch_ranges = [
        (batch_slice.start, batch_slice.stop)
        for batch_slice in slice_by_bytes(texts, limit=4000)
    ]
    assert batch_ranges == [(0, 1), (1, 5), (5, 9), (9, 10)]


def test_invalid_utf8_counts_as_replacement_character(spark, vocabulary):
    # Synthetic input with deliberately invalid UTF-8.
    df = spark.sql("SELECT CAST(X'61FF62' AS STRING) AS text")
    row = with_token_counts(df, vocabulary).select("n_tokens").first()
    assert row.n_tokens == len(reference_token_ids(TRAINING_TOKENIZER, "a\ufffdb"))


def test_preserves_other_columns_and_overwrites_existing_count(spark, vocabulary):
    df = with_conflicting_columns(table(spark, ["a b"])).selectExpr(
        "*", "'old' AS n_tokens"
    )
    assert with_token_counts(df, vocabulary).first().asDict() == {
        **df.first().asDict(),
        "n_tokens": 2,
    }


def test_empty_table(spark, vocabulary):
    assert with_token_counts(table(spark, []), vocabulary).collect() == []
