"""Tests that shard sizes are proportional to weights and resharding moves only the necessary rows."""

import math
from collections import Counter

import pytest
from xxhash import xxh64_intdigest

from plugtrace.llm.sharding import (
    find_moved_rows,
    assign_shard,
    with_shards,
    write_shards,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, table, with_conflicting_columns

NUM_KEYS = 20_000


@pytest.fixture
def keys(spark):
    return spark.range(NUM_KEYS).toDF("doc_id")


def assert_contiguous_slots(rows):
    shard_sizes = Counter(row.shard for row in rows)
    assignments = sorted((row.shard, row.slot) for row in rows)
    assert assignments == [
        (shard, slot)
        for shard in sorted(shard_sizes)
        for slot in range(shard_sizes[shard])
    ]


def reference_shard(key, weights):
    """Return the shard with the highest weighted rendezvous hashing score.

    Spark hashes columns in order, seeding each hash with the previous result.
    """
    key_hash = xxh64_intdigest(str(key), 42).to_bytes(8, "little")

    def score_shard(shard):
        shard_hash = xxh64_intdigest(
            shard.to_bytes(4, "little"), xxh64_intdigest(key_hash, 42)
        )
        return -weights[shard] / math.log(((shard_hash >> 12) + 0.5) / 2**52)

    return max(range(len(weights)), key=score_shard)


def test_shards_match_reference_rendezvous_hashing(keys):
    weights = [1, 2.5, 0, 4, 1]
    actual = sorted(keys.select("doc_id", assign_shard("doc_id", weights)).collect())
    assert actual == [(key, reference_shard(key, weights)) for key in range(NUM_KEYS)]


def test_shard_sizes_match_weights_and_slots_are_contiguous(keys):
    rows = with_shards(keys, [1, 3, 0, 4]).collect()
    shard_fractions = {
        shard: size / NUM_KEYS
        for shard, size in Counter(row.shard for row in rows).items()
    }
    assert shard_fractions == pytest.approx({0: 1 / 8, 1: 3 / 8, 3: 4 / 8}, abs=0.015)
    assert_contiguous_slots(rows)


def test_adding_shard_moves_rows_only_to_new_shard(keys):
    moved_rows = find_moved_rows(keys, [1] * 8, [1] * 9).collect()
    assert {row.new_shard for row in moved_rows} == {8}
    assert len(moved_rows) == pytest.approx(NUM_KEYS / 9, rel=0.08)


def test_removing_shard_moves_only_its_rows(keys):
    moved_rows = find_moved_rows(keys, [1, 2, 1], [1, 0, 1]).collect()
    assert {(row.old_shard, row.new_shard) for row in moved_rows} == {(1, 0), (1, 2)}


def test_assignments_are_independent_of_partitioning_and_key_type(keys, setting):
    baseline = sorted(with_shards(keys, [1, 1, 1]).collect())
    setting("spark.sql.shuffle.partitions", 7)
    assert sorted(with_shards(keys.repartition(5), [1, 1, 1]).collect()) == baseline
    int_key_df = keys.selectExpr("int(doc_id) AS doc_id").select(
        "doc_id", assign_shard("doc_id", [1] * 3)
    )
    assert sorted(int_key_df.collect()) == [row[:2] for row in baseline]


def test_null_and_duplicate_keys_get_same_shard_and_distinct_slots(spark):
    rows = [(key, text) for key in (None, 5) for text in EDGE_CASE_TEXTS * 2]
    documents_df = spark.createDataFrame(rows, "doc_id long, text string")
    actual = with_shards(documents_df, [1] * 4, ties=["text"]).collect()
    assert Counter(row[:2] for row in actual) == Counter(rows)
    assert len({(row.doc_id, row.shard) for row in actual}) == 2
    assert_contiguous_slots(actual)


def test_preserves_other_columns_and_overwrites_existing_slot(spark):
    df = with_conflicting_columns(table(spark, ["a"])).selectExpr("*", "'old' AS slot")
    expected = df.first().asDict() | {"shard": 0, "slot": 0}
    assert with_shards(df, [1]).first().asDict() == expected


def test_write_shards_round_trip(spark, keys, tmp_path):
    sharded_df = with_shards(keys, [1, 1])
    output_dir = str(tmp_path / "shards")
    write_shards(sharded_df, output_dir)
    assert sorted(
        spark.read.parquet(output_dir).select(sharded_df.columns).collect()
    ) == sorted(sharded_df.collect())


def test_empty_table(spark):
    assert with_shards(table(spark, []), [1, 1]).collect() == []


@pytest.mark.parametrize("weights", [[], [0, 0], [1, -1], [1, float("nan")]])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError, match="weights"):
        assign_shard("doc_id", weights)
