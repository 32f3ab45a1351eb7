"""Test connected components and tiled comparisons against brute-force references."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from plugtrace.llm.components import connected_components, find_local_roots
from plugtrace.llm.tables import Workspace
from plugtrace.llm.tiles import compare_in_tiles
from tests.llm.corpus import reference_connected_components

NUM_NODES = 400


def make_graph_edges():
    rng = random.Random(0)
    chain_edges = [(node, node + 1) for node in range(40)]
    star_edges = [(199, node) for node in range(100, 200)]
    random_edges = [
        (rng.randrange(200, NUM_NODES), rng.randrange(200, NUM_NODES))
        for _ in range(110)
    ]
    return chain_edges + star_edges + random_edges + random_edges[:5]


@pytest.mark.parametrize("edges_per_task", [50, 1000])
def test_components_match_reference_for_chain_star_and_random_edges(
    spark, setting, edges_per_task
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 20)
    edges = make_graph_edges()
    edges_df = spark.createDataFrame(edges, "a long, b long").repartition(4)
    actual = connected_components(edges_df, edges_per_task).collect()
    expected = reference_connected_components(range(NUM_NODES), edges)
    assert sorted(actual) == [
        (node, root) for node, root in expected.items() if node != root
    ]
    assert find_local_roots(NUM_NODES, *np.array(edges).T).tolist() == list(
        expected.values()
    )


def test_tiles_are_bounded_and_cover_each_pair_exactly_once(spark):
    members = [(0, node, node, 1, node % 3 > 0, node % 2 > 0) for node in range(90)]
    members += [(1, node, 7, 1, True, True) for node in range(5)]
    schema = "bucket int, node long, family long, size int, is_row boolean, is_column boolean"

    def list_tile_nodes(tile):
        rows, columns = (
            tile["node"].filter(tile[role]) for role in ("is_row", "is_column")
        )
        return pa.table(
            {"rows": [str(rows.to_pylist())], "columns": [str(columns.to_pylist())]}
        )

    tiles = compare_in_tiles(
        spark.createDataFrame(members, schema),
        spark.range(90).toDF("node"),
        list_tile_nodes,
        "rows string, columns string",
        side=10,
        workspace=Workspace(2),
    ).selectExpr("from_json(rows, 'array<int>')", "from_json(columns, 'array<int>')")
    tiles = tiles.collect()
    pair_counts = Counter(
        (row, column) for rows, columns in tiles for row in rows for column in columns
    )
    assert pair_counts == Counter(
        (a, b) for a in range(90) for b in range(90) if a % 3 and b % 2
    )
    assert max(len(side) for tile in tiles for side in tile) <= 20
