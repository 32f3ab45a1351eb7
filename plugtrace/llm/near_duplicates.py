"""Exact and near-duplicate text clustering with banded DartMinHash LSH and exact verification.

1. Deduplicate identical texts into a single node.
2. Assign nodes whose signatures match in a band to the same bucket.
3. Compare each bucket member with the bucket's leader, its most central member. This links nearly
   all of a large duplicate cluster at linear cost.
4. Compare members outside the leader's cluster with the rest of the bucket, in tiles. Buckets that
   span many tiles are first pruned of texts with too little overlap to be duplicates, such as
   those that only share boilerplate.

Two texts that share a bucket and meet the similarity threshold therefore always end up in the same
cluster, and no step enumerates all pairs within a cluster.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bit_xor,
    col,
    count,
    explode,
    expr,
    inline,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    struct,
    to_json,
    xxhash64,
)

from plugtrace.llm.batches import (
    to_list_array,
    map_batches,
    matrix_to_list_array,
    make_text_udf,
)
from plugtrace.llm.components import connected_components, with_root
from plugtrace.llm.dart_minhash import (
    ShinglingConfig,
    compute_band_keys,
    weighted_jaccard,
    paired_similarity,
)
from plugtrace.llm.tables import (
    Workspace,
    to_keyed_rows,
    to_keyed_texts,
    materialize_parquet,
)
from plugtrace.llm.tiles import compare_in_tiles
from plugtrace.runtime import broadcast_if_small, settle

# Fixed overhead added to each text's size, which also caps the number of texts per tile.
_TEXT_OVERHEAD_BYTES = 1024

# Two strips of this size stay well below the limit of 65,536 texts that one batch can index.
_MAX_TILE_BYTES = 16 << 20

# Counting a text's shingles shuffles about as many bytes as replicating it to this many tiles.
_TILES_PER_COUNT = 4


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    A pair with similarity ``s`` is missed with probability ``(1 - s ** rows) ** bands``: by default
    6 in 100,000 at 0.8, and 3 in 10 million at 0.85. ``tile_bytes`` does not affect results.
    """

    threshold: float = 0.8
    shingling: ShinglingConfig = ShinglingConfig()
    bands: int = 32
    rows: int = 6
    tile_bytes: int = 1 << 20

    def __post_init__(self) -> None:
        if not 0 < self.tile_bytes <= _MAX_TILE_BYTES:
            raise ValueError(f"tile_bytes must lie from 1 to {_MAX_TILE_BYTES}")

    def buckets_of(self, texts: pa.Array) -> pa.Array:
        """Return each text's LSH bucket key for every band."""
        return matrix_to_list_array(
            compute_band_keys(self.shingling.sets_of(texts), self.bands, self.rows)
        )

    def are_copies(self, left: pa.Array, right: pa.Array) -> pa.Array:
        """Return whether the exact similarity of each pair of texts meets the threshold."""
        similarity = paired_similarity(
            self.shingling.sets_of(left), self.shingling.sets_of(right)
        )
        return pa.array(similarity >= self.threshold)

    def list_shingles(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Replace the ``text`` column with its shingle hashes and their normalized weights."""
        for batch in batches:
            shingles, weights, totals = self.shingling.sets_of(batch["text"])
            hashes = to_list_array(shingles.values.view(np.int64), shingles.bounds)
            normalized_weights = to_list_array(
                weights / totals[shingles.owners], shingles.bounds
            )
            with_shingles = batch.drop_columns("text").append_column("shingle", hashes)
            yield with_shingles.append_column("share", normalized_weights)

    def merge_families(self, tile: pa.Table) -> pa.Table:
        """Return a minimal set of edges to merge the components with similar texts in a tile."""
        shingles, weights, totals = self.shingling.sets_of(
            tile["text"].combine_chunks()
        )
        vocabulary, shingle_ids, doc_freqs = np.unique(
            shingles.values, return_inverse=True, return_counts=True
        )
        # Skip texts whose shared shingles carry too little weight to reach the threshold.
        doc_indices = shingles.owners
        is_shared = doc_freqs[shingle_ids] > 1
        is_candidate = (
            np.bincount(doc_indices, weights * is_shared)
            >= (self.threshold - 1e-9) * totals
        )
        mask = is_shared & is_candidate[doc_indices]
        doc_indices = doc_indices[mask]
        shingle_ids = shingle_ids[mask]
        weights = weights[mask]

        components = tile["family"].to_numpy()
        roots = components.copy()
        is_column = tile["is_column"].to_numpy() & is_candidate
        for row in np.flatnonzero(tile["is_row"].to_numpy() & is_candidate):
            should_compare = is_column & (roots != roots[row])
            if not should_compare.any():
                continue
            row_slice = slice(*np.searchsorted(doc_indices, [row, row + 1]))
            row_weights = np.zeros(len(vocabulary))
            row_weights[shingle_ids[row_slice]] = weights[row_slice]
            overlap = np.bincount(
                doc_indices, np.minimum(row_weights[shingle_ids], weights), len(totals)
            )
            is_duplicate = should_compare & (
                weighted_jaccard(overlap, totals, totals[row]) >= self.threshold
            )
            roots[np.isin(roots, roots[is_duplicate])] = roots[row]
        _, first_indices = np.unique(components, return_index=True)
        first_indices = first_indices[components[first_indices] != roots[first_indices]]
        return pa.table(
            {"node": components[first_indices], "root": roots[first_indices]}
        )


def _find_candidate_buckets(nodes: DataFrame, workspace: Workspace) -> DataFrame:
    """Return the members of multi-node buckets, deduplicating buckets with identical members."""
    members = nodes.select("node", "size", explode("buckets").alias("bucket"))
    bucket_stats = members.groupBy("bucket").agg(
        count("*").alias("members"),
        F.min("node").alias("first"),
        bit_xor(xxhash64("node")).alias("roster"),
    )
    by_membership = bucket_stats.filter("members > 1").groupBy(
        "members", "first", "roster"
    )
    unique_buckets = by_membership.agg(F.min("bucket").alias("bucket")).select(
        "bucket", "members"
    )
    return workspace.keep(members.join(workspace.lookup(unique_buckets), "bucket"))


def _prune_skewed_buckets(
    members: DataFrame,
    node_texts: DataFrame,
    config: NearDuplicateConfig,
    workspace: Workspace,
) -> DataFrame:
    """Remove texts from skewed buckets if they cannot match any other component there.

    The similarity of two texts is at most the fraction of either one's weight in shared shingles.
    A single linear-cost aggregation over the texts in skewed buckets therefore bounds every pair.
    """
    row_bytes = (
        members.filter("is_row").groupBy("bucket").agg(F.sum("size").alias("crowd"))
    )
    skewed_buckets = workspace.keep(
        row_bytes.filter(col("crowd") > _TILES_PER_COUNT * config.tile_bytes)
    )
    if skewed_buckets.isEmpty():
        return members
    flagged = members.join(broadcast_if_small(skewed_buckets), "bucket", "left")
    skewed_nodes = (
        flagged.filter("crowd IS NOT NULL").select("node", "family").distinct()
    )
    texts = node_texts.join(workspace.lookup(skewed_nodes), "node")
    schema = "node long, family long, shingle array<long>, share array<double>"
    shingle_arrays = map_batches(texts, config.list_shingles, schema)
    entries = inline(arrays_zip("shingle", "share"))
    shingles = materialize_parquet(shingle_arrays, "crowded-shingles").select(
        "node", "family", entries
    )

    shingle_flags = shingles.groupBy("shingle").agg(
        (F.min("family") < F.max("family")).alias("is_shared")
    )
    shared_shingles = shingles.join(
        workspace.lookup(shingle_flags.filter("is_shared")), "shingle", "left_semi"
    )
    upper_bounds = shared_shingles.groupBy("node").agg(F.sum("share").alias("bound"))
    candidates = workspace.lookup(
        upper_bounds.filter(col("bound") >= config.threshold - 1e-9)
    )
    retained = flagged.join(candidates, "node", "left").filter(
        "crowd IS NULL OR bound IS NOT NULL"
    )
    return workspace.keep(retained.select(*members.columns))


def _find_duplicate_components(
    nodes: DataFrame,
    texts: DataFrame,
    config: NearDuplicateConfig,
    workspace: Workspace,
) -> DataFrame:
    """Return the connected components of the near-duplicate graph."""
    members = _find_candidate_buckets(nodes, workspace)
    centrality = workspace.lookup(
        members.groupBy("node").agg(F.sum("members").alias("company"))
    )
    candidate_keys = workspace.lookup(
        nodes.join(centrality, "node").select("key", "node")
    )
    matched = (
        texts.join(candidate_keys, "key")
        .select("node", "text")
        .dropDuplicates(["node"])
    )
    node_texts = materialize_parquet(
        matched.coalesce(workspace.tasks), "candidate-texts"
    )

    leader = F.max(struct("company", "node"))["node"].alias("leader")
    leaders = workspace.lookup(
        members.join(centrality, "node").groupBy("bucket").agg(leader)
    )
    non_leaders = members.join(leaders, "bucket").filter("node != leader")
    pairs = non_leaders.select("node", "leader").distinct().join(node_texts, "node")
    pairs = pairs.join(node_texts.toDF("leader", "leader_text"), "leader")
    is_duplicate = make_text_udf(config.are_copies, "boolean")("text", "leader_text")
    components = connected_components(
        settle(pairs.filter(is_duplicate).select("node", "leader"))
    )

    candidates = with_root(non_leaders, components, "node", "family")
    candidates = with_root(candidates, components, "leader", "leading_family")
    tile_flags = {
        "is_row": col("family") != col("leading_family"),
        "is_column": lit(True),
    }
    candidates = workspace.keep(
        candidates.withColumns(tile_flags).drop("members", "leader", "leading_family")
    )
    candidates = _prune_skewed_buckets(candidates, node_texts, config, workspace)
    merge = config.merge_families
    schema = "node long, root long"
    edges = compare_in_tiles(
        candidates, node_texts, merge, schema, config.tile_bytes, workspace
    )
    return connected_components(components.unionByName(settle(edges)))


def _assign_representatives(texts: DataFrame, config: NearDuplicateConfig) -> DataFrame:
    """Return each row's ``key`` and the key of its cluster representative as ``survivor``."""
    signatures = texts.select(
        "key",
        (octet_length("text") + _TEXT_OVERHEAD_BYTES).alias("size"),
        make_text_udf(config.buckets_of, "array<long>")("text").alias("buckets"),
    )
    signatures = materialize_parquet(signatures, "signatures")
    workspace = Workspace.sized_like(signatures)
    by_content = signatures.select("key.*", "size", "buckets").groupBy(
        "content", "size", "buckets"
    )
    nodes = by_content.agg(
        struct(F.min("doc_id").alias("doc_id"), "content").alias("key")
    )
    nodes = nodes.coalesce(workspace.tasks).withColumn(
        "node", monotonically_increasing_id()
    )
    nodes = materialize_parquet(nodes, "distinct-texts")

    components = _find_duplicate_components(nodes, texts, config, workspace)
    clustered = with_root(
        nodes.select("node", "content", "key"), components, "node", "root"
    )
    min_key = F.min(struct(isnull("key.doc_id"), "key"))["key"].alias("survivor")
    representatives = clustered.join(
        workspace.keep(clustered.groupBy("root").agg(min_key)), "root"
    )
    rows = signatures.select("key", "key.content")
    return rows.join(representatives.select("content", "survivor"), "content").drop(
        "content"
    )


def cluster_near_duplicates(
    documents: DataFrame,
    config: NearDuplicateConfig = NearDuplicateConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, cluster id ``class_id`` and representative flag ``kept``.

    Texts are linked when the weighted Jaccard similarity of their shingles meets the threshold.
    Each cluster is a connected component, identified by its smallest document id.

    Texts are never truncated. A text too short for a shingle matches texts with the same words,
    and one without words matches only identical texts. Null text is treated as empty, and null ids
    sort last. Rows that share an id are clustered by their own texts, ties are broken by text hash,
    and duplicate rows get the same result. Empty input gives empty output. Other columns are not
    read.
    """
    return _assign_representatives(
        to_keyed_texts(documents, id_column, text_column), config
    ).select(
        "key.doc_id",
        col("survivor.doc_id").alias("class_id"),
        (col("key") == col("survivor")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    config: NearDuplicateConfig = NearDuplicateConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, per cluster from ``cluster_near_duplicates``.

    If several rows share the representative's id and text, keep the one whose JSON sorts first.
    """
    assignments = _assign_representatives(
        to_keyed_texts(documents, id_column, text_column), config
    )
    duplicates = (
        assignments.groupBy("key", "survivor")
        .count()
        .filter("key != survivor OR count > 1")
    )
    duplicates = settle(
        duplicates.select("key", expr("key = survivor").alias("is_repeated"))
    )

    rows = to_keyed_rows(documents, id_column, text_column)
    deduped = rows.join(broadcast_if_small(duplicates), "key", "left_anti")
    repeated_keys = duplicates.filter("is_repeated")
    if not repeated_keys.isEmpty():
        tied_rows = rows.join(
            broadcast_if_small(repeated_keys), "key", "left_semi"
        ).groupBy("key")
        deduped = deduped.unionByName(
            tied_rows.agg(min_by("row", to_json("row")).alias("row"))
        )
    return deduped.select("row.*")
