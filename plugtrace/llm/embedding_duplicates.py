"""Groups of nearly parallel embeddings, by multi-probe lattice hashing and exact cosines.

Equal vectors are reduced to one node. In every table, the nodes that probe a cell are compared
with those that lie in it, in tiles. A close pair is counted only where it first meets, so a tile
can report a count and one link per node, and pairs never become rows.

Cells of a fixed size would fill with unrelated vectors as a group grows. So the cells are cut by as
many lattices as the data calls for, and tables are added to keep the share of links that is found.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_contains,
    array_max,
    array_min,
    arrow_udf,
    coalesce,
    col,
    count,
    floor,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from plugtrace.llm.batches import (
    list_array_to_matrix,
    configure_workers,
    matrix_to_list_array,
)
from plugtrace.llm.components import connected_components, find_local_roots, with_root
from plugtrace.llm.lattice import LatticeHash
from plugtrace.llm.tables import Workspace, fingerprint, materialize_parquet, uniform
from plugtrace.llm.tiles import compare_in_tile_batches
from plugtrace.runtime import settle

_HASHING_BATCH_ROWS = 256

# Sending a vector to a tile moves about as many bytes as this number of probes.
_PROBES_PER_SHUFFLE = 16

# Vectors that so many lattices cannot part are nearly linked. Tiles compare those more cheaply.
_MAX_LATTICES = 8


def _normalize_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    matrix = list_array_to_matrix(vectors).astype(np.float64)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _within_group_cosines(
    vectors: pa.Array, groups: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """List each sampled vector's cosines with the others of its group, and whose they are."""
    owners, cosines = [], []
    for group in np.unique(groups):
        places = np.flatnonzero(groups == group)
        units = _normalize_vectors(vectors.take(places))
        owners.append(np.repeat(places, len(places) - 1))
        cosines.append((units @ units.T)[~np.eye(len(places), dtype=bool)])
    return np.concatenate(owners), np.concatenate(cosines)


@dataclass(frozen=True)
class NeighbourSearch:
    """The cosine from which vectors are linked, and the tables that find such pairs.

    ``hashing`` is the coarsest index that may be used, and sets the share of links that is found.
    A finer one is chosen from at most ``sample_vectors`` distinct vectors; 0 keeps it as it is.
    ``tile_vectors`` bounds a task's memory.
    """

    threshold: float = 0.98
    hashing: LatticeHash = LatticeHash()
    tile_vectors: int = 512
    sample_vectors: int = 1024

    def fitted(
        self, vectors: pa.Array, groups: np.ndarray, population: int
    ) -> "NeighbourSearch":
        """Choose the index that moves the least data, from a sample of ``population`` vectors.

        ``groups`` numbers the sampled vectors so that those which may link have the same number.
        """
        if len(vectors) < 2:
            return self
        owners, cosines = _within_group_cosines(vectors, groups)
        scale = (population - 1) / (len(vectors) - 1)

        def cost(hashing: LatticeHash) -> float:
            met = (
                2
                * scale
                * np.bincount(owners, hashing.chance_of_meeting(cosines), len(vectors))
            )
            deliveries = np.minimum(1, met) + met / self.tile_vectors
            return (
                hashing.tables
                * hashing.probes
                * (1 + _PROBES_PER_SHUFFLE * deliveries.mean())
            )

        best, lowest = self.hashing, cost(self.hashing)
        for lattices in range(self.hashing.lattices + 1, _MAX_LATTICES + 1):
            finer = self.hashing.deepened(lattices, self.threshold)
            if finer.tables * finer.probes >= lowest:
                break
            if (price := cost(finer)) < lowest:
                best, lowest = finer, price
        return replace(self, hashing=best)

    def cells_of(self, vectors: pa.Array) -> pa.Array:
        """Return the cells that each vector probes, table after table."""
        lengths = pc.list_value_length(vectors).to_numpy()
        cells = np.empty(
            (len(vectors), self.hashing.tables, self.hashing.probes), np.int64
        )
        for length in np.unique(lengths):
            places = np.flatnonzero(lengths == length)
            for first in range(0, len(places), _HASHING_BATCH_ROWS):
                part = places[first : first + _HASHING_BATCH_ROWS]
                cells[part] = self.hashing.cells(_normalize_vectors(vectors.take(part)))
        return matrix_to_list_array(cells.reshape(len(vectors), -1))

    def count_links(self, tiles: pa.Table) -> pa.Table:
        """Return for the nodes of each tile their links that are found there first, and a root."""
        lengths = pc.list_value_length(tiles["vector"]).to_numpy()
        alike = (tiles.filter(lengths == length) for length in np.unique(lengths))
        return pa.concat_tables(map(self._links_of_one_length, alike))

    def _links_of_one_length(self, tiles: pa.Table) -> pa.Table:
        nodes, copies, numbers = (
            tiles[name].to_numpy() for name in ("node", "copies", "tile")
        )
        visitors, residents = (
            np.flatnonzero(tiles[is_in]) for is_in in ("is_row", "is_column")
        )
        units = _normalize_vectors(tiles["vector"])
        is_close = units[visitors] @ units[residents].T >= self.threshold
        left, right = np.nonzero(
            is_close & (numbers[visitors, None] == numbers[residents])
        )
        left, right = visitors[left], residents[right]

        cells = list_array_to_matrix(tiles["cells"]).reshape(
            len(nodes), self.hashing.tables, -1
        )

        def probes(
            table: np.ndarray | int, guest: np.ndarray, host: np.ndarray
        ) -> np.ndarray:
            return (cells[guest, table] == cells[host, table, :1]).any(axis=1)

        own_table = pc.struct_field(tiles["bucket"], "table").to_numpy()
        is_first = (nodes[left] < nodes[right]) | ~probes(own_table[left], right, left)
        left, right = left[is_first], right[is_first]
        for table in range(own_table[left].max(initial=0)):
            meet = probes(table, left, right) | probes(table, right, left)
            is_first = ~meet | (own_table[left] <= table)
            left, right = left[is_first], right[is_first]

        links = np.zeros(len(nodes), np.int64)
        np.add.at(links, left, copies[right])
        np.add.at(links, right, copies[left])
        roots = nodes[find_local_roots(len(nodes), left, right)]
        linked = links > 0
        return pa.table(
            {"node": nodes[linked], "root": roots[linked], "links": links[linked]}
        )


def _is_finite_nonzero(vector: Column) -> Column:
    # Lambdas would not be compiled. NaN is the greatest number, and a search among nulls is null.
    lowest = array_min(vector)
    highest = array_max(vector)
    is_finite = (
        (lowest > -np.inf) & (highest < np.inf) & ~array_contains(vector, np.inf)
    )
    return is_finite & ((lowest != 0) | (highest != 0))


def _fit_index(usable: DataFrame, search: NeighbourSearch) -> NeighbourSearch:
    """Size the index by a sample that is the same however the rows are partitioned."""
    draw = uniform("content")
    population = usable.agg(approx_count_distinct(draw)).first()[0]
    drawn = usable.filter(draw * population < 2 * search.sample_vectors).select(
        draw.alias("draw"), xxhash64("group", size("vector")).alias("group"), "vector"
    )
    sample = drawn.distinct().orderBy("draw").limit(search.sample_vectors).toArrow()
    vectors = sample["vector"].combine_chunks()
    groups = sample["group"].to_numpy()
    return search.fitted(vectors, groups, max(population, len(sample)))


def _search_lsh_tables(
    nodes: DataFrame, search: NeighbourSearch, workspace: Workspace
) -> DataFrame:
    probes = search.hashing.probes
    visits = nodes.select(
        "node", "group", "length", posexplode("cells").alias("place", "cell")
    )
    table = floor(col("place") / probes).alias("table")
    members = visits.select(
        struct("group", "length", table, "cell").alias("bucket"),
        "node",
        col("node").alias("family"),
        lit(1).alias("size"),
        lit(True).alias("is_row"),
        (col("place") % probes == 0).alias("is_column"),
    )
    contents = nodes.select("node", "copies", "vector", "cells")
    compare = search.count_links
    schema = "node long, root long, links long"
    return compare_in_tile_batches(
        members, contents, compare, schema, search.tile_vectors, workspace
    )


def cluster_duplicate_embeddings(
    embeddings: DataFrame,
    search: NeighbourSearch = NeighbourSearch(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    group_column: str | None = None,
) -> DataFrame:
    """Return for every row ``vec_id``, ``n_links``, ``component_id`` and whether it is ``kept``.

    Rows of one group are linked when the tables find them and their cosine, in double precision,
    reaches the threshold. ``n_links`` counts a row's direct links, ``component_id`` is the
    smallest id that links lead to, and the row with that id is kept.

    A row links with nothing if its group is null, or if its vector is null, empty, zero, or holds a
    null or non-finite number. Vectors of different lengths do not link. Repeated rows count as
    vectors of their own and get the same answer. A row with a null id links like any other but is
    never kept. An empty table gives no rows. Other columns are not read.
    """
    group = col(group_column) if group_column else lit(0)
    vector = col(vector_column)
    is_usable = group.isNotNull() & _is_finite_nonzero(vector)
    rows = embeddings.select(
        col(id_column).cast("long").alias("vec_id"),
        when(is_usable, fingerprint(group, vector)).alias("content"),
        group.alias("group"),
        vector.alias("vector"),
    )
    usable = rows.filter(col("content").isNotNull())
    search = _fit_index(usable, search)
    distinct = usable.groupBy("content", "group", "vector").agg(
        count("*").alias("copies"), F.min("vec_id").alias("first_id")
    )

    def cells_of(vectors: pa.Array) -> pa.Array:
        return search.cells_of(vectors)

    configure_workers()
    hashed = {
        "node": monotonically_increasing_id(),
        "length": size("vector"),
        "cells": arrow_udf(cells_of, "array<long>")("vector"),
    }
    nodes = materialize_parquet(distinct.withColumns(hashed), "hashed-vectors")

    workspace = Workspace.sized_like(nodes)
    found = settle(_search_lsh_tables(nodes, search, workspace)).coalesce(
        workspace.tasks
    )
    components = connected_components(found.select("node", "root"))
    grouped = with_root(nodes.drop("vector", "cells"), components, "node", "root")
    names = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    answers = grouped.join(links, "node", "left").join(workspace.keep(names), "root")

    n_links = coalesce("links", lit(0)) + col("copies") - 1
    linked = usable.select("vec_id", "content").join(answers, "content")
    linked = linked.select("vec_id", n_links.alias("n_links"), "component_id")
    alone = rows.filter(col("content").isNull()).select("vec_id", lit(0), "vec_id")
    is_kept = coalesce(col("vec_id") == col("component_id"), lit(False))
    return linked.union(alone).withColumn("kept", is_kept)
