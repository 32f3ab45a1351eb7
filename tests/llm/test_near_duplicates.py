"""Tests for weighted MinHash and near-duplicate clustering against brute-force references."""

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from plugtrace.llm import near_duplicates
from plugtrace.llm.dart_minhash import ShinglingConfig, paired_similarity, signatures
from plugtrace.llm.near_duplicates import (
    NearDuplicateConfig,
    cluster_near_duplicates,
    drop_near_duplicates,
)
from plugtrace.llm.queries import near_duplicate_classes
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    make_near_duplicate,
    plain_words,
    prose,
    reference_connected_components,
    table,
    with_conflicting_columns,
)


def weighted_shingles(text):
    words = plain_words(text)
    counts = Counter(tuple(words[n : n + 5]) for n in range(max(1, len(words) - 4)))
    return Counter({shingle: 1 + math.log(count) for shingle, count in counts.items()})


def jaccard_similarity(left, right):
    return (left & right).total() / (left | right).total()


def reference_clusters(texts):
    shingle_sets = [weighted_shingles(text) for text in texts]
    ids = range(len(texts))
    edges = [
        (a, b)
        for a, b in combinations(ids, 2)
        if jaccard_similarity(shingle_sets[a], shingle_sets[b]) >= 0.8
    ]
    return reference_connected_components(ids, edges)


def make_overlapping_texts():
    """Build variants above and below the threshold, sliding windows, and texts sharing a passage."""
    texts = [prose(n) for n in range(15)] + [prose(0)] * 10
    texts += [
        make_near_duplicate(prose(n % 3), every=24 + 3 * (n % 20), seed=n)
        for n in range(90)
    ]
    source_words = prose(50, words=400).split()
    texts += [
        " ".join(source_words[start : start + 100]) for start in range(0, 300, 10)
    ]
    texts += [f"{prose(60, words=100)} {prose(n, words=25)}" for n in range(100, 130)]
    long_text = prose(70, words=8000)
    return [
        *texts,
        long_text,
        make_near_duplicate(long_text, every=100),
        f"{long_text[:15_000]} {prose(71, words=6000)}",
    ]


@pytest.mark.parametrize(
    ("left", "right", "expected"),
    [
        ("a b c d", "a b c e", 3 / 5),
        ("a a a b", "a b b b", 1 / 3),
        ("a", "a a a a", 1 / 4),
    ],
)
def test_signature_match_rate_approximates_weighted_jaccard(left, right, expected):
    shingle_sets = ShinglingConfig(words=1, weigh=np.abs).sets_of(
        pa.array([left, right])
    )
    assert np.equal(*signatures(shingle_sets, 4096)).mean() == pytest.approx(
        expected, abs=0.03
    )


def test_estimated_and_exact_similarity_with_fractional_weights():
    texts = [prose(1) + f" {prose(2, words=30)}" * repeats for repeats in (2, 9)]
    expected = jaccard_similarity(*map(weighted_shingles, texts))
    left, right = (ShinglingConfig().sets_of(pa.array([text])) for text in texts)
    assert paired_similarity(left, right) == pytest.approx([expected])
    match_rate = (signatures(left, 4096) == signatures(right, 4096)).mean()
    assert match_rate == pytest.approx(expected, abs=0.02)


@pytest.mark.parametrize("tile_bytes", [1 << 20, 12_000])
def test_clusters_match_all_pairs_reference(spark, tile_bytes):
    texts = make_overlapping_texts()
    actual = cluster_near_duplicates(
        table(spark, texts), NearDuplicateConfig(tile_bytes=tile_bytes)
    ).collect()
    assert sorted(actual) == [
        (doc_id, root, doc_id == root)
        for doc_id, root in reference_clusters(texts).items()
    ]


def test_shared_boilerplate_does_not_inflate_tile_grid(spark, monkeypatch):
    config = NearDuplicateConfig(tile_bytes=12_000)
    grid_heights = []
    original_compare = near_duplicates.compare_in_tiles

    def compare_spy(members_df, *args):
        bucket_sizes = (
            members_df.filter("is_row").groupBy("bucket").sum("size").collect()
        )
        grid_heights.extend(
            math.ceil(size / config.tile_bytes) for _, size in bucket_sizes
        )
        return original_compare(members_df, *args)

    monkeypatch.setattr(near_duplicates, "compare_in_tiles", compare_spy)
    texts = [f"{prose(60, words=100)} {prose(n, words=30)}" for n in range(100, 400)]
    texts += [f"{text} and more" for text in texts[:10]]
    actual = cluster_near_duplicates(table(spark, texts), config).collect()
    assert [row.class_id for row in sorted(actual)] == [*range(300), *range(10)]
    assert max(grid_heights) <= 4


def test_finds_duplicates_that_only_share_a_skewed_bucket(spark):
    config = NearDuplicateConfig(bands=1, rows=1, tile_bytes=4000)
    texts = [f"{prose(60, words=100)} {prose(n, words=30)}" for n in range(100, 160)]
    texts += [f"{text} and more" for text in texts[:20]]
    buckets = [bucket for (bucket,) in config.buckets_of(pa.array(texts)).to_pylist()]
    texts = [text for text, bucket in zip(texts, buckets) if buckets.count(bucket) > 40]
    actual = cluster_near_duplicates(table(spark, texts), config).collect()
    assert {row.doc_id: row.class_id for row in actual} == reference_clusters(texts)
    assert sum(not row.kept for row in actual) >= 10


def test_short_wordless_and_borderline_texts(spark):
    words = [f"w{n}" for n in range(14)]
    texts = [None, "", "Hi there!", "hi, THERE", "there hi", "!!!", "???", "!!!"]
    texts += [" ".join(words), " ".join(words[:12]), " ".join(words[3:])]
    actual = cluster_near_duplicates(
        with_conflicting_columns(table(spark, texts))
    ).collect()
    assert [row.class_id for row in sorted(actual)] == [
        0,
        0,
        2,
        2,
        4,
        5,
        6,
        5,
        8,
        8,
        10,
    ]


def test_keeps_one_row_per_cluster_with_null_and_duplicate_ids(spark):
    expected = [
        (1, prose(1), "a", "s"),
        (1, prose(2), None, None),
        (None, prose(3), "a", "s"),
    ]
    duplicates = [
        expected[0],
        (1, prose(1), "b", "s"),
        (None, prose(2), "a", "s"),
        expected[2],
    ]
    duplicates += [
        (9, make_near_duplicate(prose(1), every=100), "a", "s"),
        (None, make_near_duplicate(prose(2), 100), "a", "s"),
    ]
    documents_df = with_conflicting_columns(
        spark.createDataFrame(duplicates + expected, DOCUMENTS_SCHEMA)
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.dtypes == documents_df.dtypes
    assert Counter(row[:4] for row in deduplicated_df.collect()) == Counter(expected)


def test_empty_table(spark):
    assert cluster_near_duplicates(table(spark, [])).collect() == []


def test_job_matches_all_pairs_reference(spark, tmp_path):
    texts = make_overlapping_texts()[:60]
    table(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    actual_df = near_duplicate_classes(spark, str(tmp_path)).select(
        "doc_id", "class_id"
    )
    assert dict(actual_df.collect()) == reference_clusters(texts)


def test_config_rejects_tiles_too_large_to_index():
    with pytest.raises(ValueError, match="tile_bytes"):
        NearDuplicateConfig(tile_bytes=1 << 30)
