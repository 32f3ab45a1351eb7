"""Tests that each row-column pair in a bucket is compared once, regardless of batch boundaries."""

import pyarrow as pa
import pytest

from plugtrace.llm.tables import Workspace
from plugtrace.llm.tiles import compare_in_tile_batches

TILE_SIZE = 16
MEMBERS_SCHEMA = (
    "bucket long, node long, family long, size int, is_row boolean, is_column boolean"
)


@pytest.mark.parametrize("batch_rows, most_calls", [(1, 200), (7, 200), (10_000, 60)])
def test_batches_contain_complete_tiles(spark, setting, batch_rows, most_calls):
    def list_pairs(tiles):
        members = tiles.to_pylist()
        pairs = [
            [row["node"], column["node"]]
            for row in members
            for column in members
            if row["is_row"] and column["is_column"] and row["tile"] == column["tile"]
        ]
        is_bounded = len(members) <= TILE_SIZE or len(tiles["tile"].unique()) == 1
        pairs_array = pa.array([pairs], pa.list_(pa.list_(pa.int64())))
        return pa.table({"met": pairs_array, "is_bounded": [is_bounded]})

    setting("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    buckets = [0] * 60 + [1 + node // 2 for node in range(300)]
    rows = [
        (bucket, node, node, 1, True, node % 2 == 0)
        for node, bucket in enumerate(buckets)
    ]
    members_df = spark.createDataFrame(rows, MEMBERS_SCHEMA)
    contents_df = spark.range(len(rows)).toDF("node")
    schema = "met array<array<long>>, is_bounded boolean"
    calls = compare_in_tile_batches(
        members_df, contents_df, list_pairs, schema, TILE_SIZE, Workspace(2)
    )
    calls = calls.collect()

    nodes = range(len(rows))
    expected = [[a, b] for a in nodes for b in nodes[::2] if buckets[a] == buckets[b]]
    assert sorted(pair for call in calls for pair in call.met) == expected
    assert all(call.is_bounded for call in calls) and len(calls) <= most_calls
