"""Tests for passage deduplication against a single-pass, set-based reference on synthetic texts."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from plugtrace.llm import repeated_passages, super_kmers
from plugtrace.llm.repeated_passages import PassageDedupConfig, remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_near_duplicate,
    prose,
    table,
    with_conflicting_columns,
)


def words_in(text):
    return re.findall(r"[^ \t-\r]+", text or "")


def reference_passage_removal(texts, window_size):
    """Yield each text's words and the indices of the words to remove, in input order."""
    seen = set()
    for words in map(words_in, texts):
        removed_indices = set()
        for start in range(len(words) - window_size + 1):
            passage = tuple(words[start : start + window_size])
            if passage in seen:
                removed_indices.update(range(start, start + window_size))
            seen.add(passage)
        yield words, removed_indices


def assert_matches_reference_removal(spark, texts, config=PassageDedupConfig()):
    rows = (
        remove_repeated_passages(table(spark, texts).repartition(5), config)
        .orderBy("doc_id")
        .collect()
    )
    assert len(rows) == len(texts)
    for row, text, (words, removed_indices) in zip(
        rows, texts, reference_passage_removal(texts, config.window)
    ):
        assert (row.n_words, row.n_removed) == (len(words), len(removed_indices))
        assert [index for span in row.removed for index in range(*span)] == sorted(
            removed_indices
        )
        assert words_in(row.text) == [
            word for index, word in enumerate(words) if index not in removed_indices
        ]
        assert removed_indices or row.text == text


def make_record_batch(texts, first_id=0):
    ids = first_id + np.arange(len(texts))
    return pa.record_batch(
        {"doc": ids, "twin": ids, "text": [text.encode() for text in texts]}
    )


def test_removal_matches_reference_for_varied_duplicate_patterns(spark):
    shared_passage = prose(1, 55)
    long_text = prose(2, 150_000)
    texts = [
        f"{prose(seed, 40)} {shared_passage}\n{prose(-seed, 7)}"
        for seed in range(10, 40)
    ]
    texts += [make_near_duplicate(prose(3, 300), 45, seed) for seed in range(12)] + [
        prose(4)
    ] * 5
    texts += [" ".join(shared_passage.split()[:length]) for length in (19, 20, 21)]
    texts += [
        "\t \v".join(shared_passage.split()),
        shared_passage.upper(),
        shared_passage.replace(" ", "\xa0"),
    ]
    texts += [
        "ha " * 500,
        "one two three " * 40,
        prose(5, 30, "ru") * 3,
        long_text,
        long_text[300_000:],
    ]
    assert_matches_reference_removal(spark, texts + EDGE_CASE_TEXTS * 2)


@pytest.mark.parametrize("window, minimiser", [(1, 1), (3, 1), (6, 6), (9, 2)])
def test_removal_matches_reference_across_window_sizes_with_skewed_buckets(
    spark, monkeypatch, window, minimiser
):
    monkeypatch.setattr(
        repeated_passages, "_crowded_buckets", lambda *_: np.arange(5) < 2
    )
    rng = random.Random(window)
    texts = [
        " ".join(rng.choices(["a", "b", "ab"], k=rng.randrange(60))) for _ in range(150)
    ]
    assert_matches_reference_removal(
        spark, texts + EDGE_CASE_TEXTS, PassageDedupConfig(window, minimiser, 500)
    )


def test_hash_collisions_are_not_treated_as_duplicates(spark):
    # Thue-Morse words collide under any 64-bit polynomial hash, as do words differing by trailing NULs.
    colliding_words = [
        "".join(pair[n.bit_count() % 2] for n in range(2048)) for pair in ("ab", "ba")
    ]
    texts = [
        f"{prose(1, 12)} {word} {prose(2, 12)}"
        for word in [*colliding_words, "x", "x\0"]
    ]
    assert_matches_reference_removal(spark, texts)


def test_preserves_remaining_whitespace_and_input_columns(spark):
    texts = ["a b c", " x\n\ny a  b c\tz\n"]
    documents_df = with_conflicting_columns(table(spark, texts)).selectExpr(
        "*", "'old' AS n_words"
    )
    deduplicated_df = remove_repeated_passages(documents_df, PassageDedupConfig(3, 1))
    assert deduplicated_df.columns == [*documents_df.columns, "n_removed", "removed"]
    last_row = deduplicated_df.orderBy("doc_id").collect()[-1]
    assert (last_row.text, last_row.n_words, last_row.row, last_row.key) == (
        " x\n\ny z\n",
        6,
        "row",
        "key",
    )


def test_null_and_duplicate_ids(spark):
    text, other_text = prose(1, 25), prose(2, 25)
    rows = [
        (None, text),
        (5, text),
        (5, text),
        (9, text),
        (9, text),
        (7, other_text),
        (7, other_text + " x"),
    ]
    deduplicated_df = remove_repeated_passages(
        spark.createDataFrame(rows, "doc_id long, text string")
    )
    expected = {(None, 25): 1, (5, 0): 2, (9, 25): 2, (7, 0): 1, (7, 25): 1}
    assert (
        Counter((row.doc_id, row.n_removed) for row in deduplicated_df.collect())
        == expected
    )


@pytest.mark.parametrize("texts", [[], [None]])
def test_tables_without_words(spark, texts):
    assert_matches_reference_removal(spark, texts)


def test_windows_are_grouped_into_super_kmers_and_deduplicated_before_shuffle():
    config = PassageDedupConfig()
    texts = [prose(seed, 2000) for seed in range(5)]
    batches = [make_record_batch(texts, 5 * batch_index) for batch_index in range(30)]
    ((distinct, duplicates),) = config.rounds(batches, np.zeros(7, bool))
    assert sum(distinct["windows"].to_pylist()) == 5 * 1981
    assert (
        len(distinct) < 5 * 1981 / 8
        and len(super_kmers.join_ranges(duplicates)) == 5 * 29
    )
    assert super_kmers.unpack(super_kmers.pack(distinct)) == distinct.drop_columns(
        "bucket"
    )


def test_bucket_skewed_by_common_phrase_is_redistributed(spark, setting):
    setting("spark.sql.shuffle.partitions", 50)
    config = PassageDedupConfig()
    phrase = prose(0, 16)
    texts = [
        f"{prose(seed, 10)} {phrase} {prose(-seed, 10, 'oo')}"
        for seed in range(1, 20_000)
    ]
    batch = make_record_batch(texts)

    def max_bucket_fraction(is_skewed):
        buckets = [
            part["bucket"]
            for part in super_kmers.split_super_kmers(batch, 20, 4, is_skewed)
        ]
        counts = np.bincount(np.concatenate(buckets))
        return counts.max() / counts.sum()

    is_skewed = repeated_passages._crowded_buckets(
        spark.createDataFrame(pa.table(batch)), config
    )
    assert (
        max_bucket_fraction(np.zeros(50, bool)) > 0.15
        and max_bucket_fraction(is_skewed) < 0.05
    )
