"""Mine hard negatives: rows with a different label that score almost as high as a true positive.

Vectors are quantized to integers so that scores and ties are exact. Two tiled passes score the
anchors against all rows. The first finds each anchor's positives. Each positive defines a score
range, and the second pass selects the top-k rows with a different label in that range.
Each tile emits only its local top-k, so neither pass materializes all pairs.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    collect_list,
    desc,
    floor,
    forall,
    length,
    monotonically_increasing_id,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    transform,
)

from plugtrace.llm.batches import expand_counts
from plugtrace.llm.query_blocks import BLOCK_BYTES, scan_with_queries
from plugtrace.llm.residues import NO_SCORE, inner_products
from plugtrace.llm.tables import materialize_parquet

_TILE_SIZE = 1024
_ROW_BYTES = 128
_MAX_SCORE = np.iinfo(np.int64).max
_CANDIDATE_SCHEMA = "anchor long, slot int, id long, score long"


def _iter_tile_slices(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    return (rows.slice(start, _TILE_SIZE) for start in range(0, len(rows), _TILE_SIZE))


def _equality_mask(
    anchors: pa.RecordBatch, rows: pa.RecordBatch, column: str
) -> np.ndarray:
    """Return a boolean matrix marking the anchor-row pairs with equal values in ``column``."""
    values = pc.unique(anchors[column])
    left, right = (
        pc.index_in(side[column], values).fill_null(-1) for side in (anchors, rows)
    )
    return left.to_numpy()[:, None] == right.to_numpy()


def _select_candidates(
    anchors: pa.RecordBatch,
    rows: pa.RecordBatch,
    scores: np.ndarray,
    bounds: tuple[np.ndarray, np.ndarray],
    k: int,
) -> Iterator[pa.RecordBatch]:
    """Select the top ``k`` rows per anchor and score range. ``rows`` must be sorted by id.

    ``bounds`` holds the lower and upper score bounds, with one row per anchor and one column per
    slot. Only the few scores within an anchor's overall bounds are sorted.
    """
    lower, upper = bounds
    is_candidate = (scores >= lower.min(axis=1)[:, None]) & (
        scores <= upper.max(axis=1)[:, None]
    )
    anchor_idx, row_idx = np.nonzero(is_candidate)
    sort_order = np.lexsort((-scores[anchor_idx, row_idx], anchor_idx))
    anchor_idx = anchor_idx[sort_order]
    row_idx = row_idx[sort_order]
    pair_scores = scores[anchor_idx, row_idx]
    for slot in range(lower.shape[1]):
        hits = np.flatnonzero(
            (pair_scores >= lower[anchor_idx, slot])
            & (pair_scores <= upper[anchor_idx, slot])
        )
        ranks = np.arange(len(hits)) - np.searchsorted(
            anchor_idx[hits], anchor_idx[hits]
        )
        top_k = hits[ranks < k]
        yield pa.record_batch(
            {
                "anchor": anchors["anchor"].take(anchor_idx[top_k]),
                "slot": np.full(len(top_k), slot, np.int32),
                "id": rows["id"].take(row_idx[top_k]),
                "score": pair_scores[top_k],
            }
        )


@dataclass(frozen=True)
class MiningConfig:
    """Settings for positives per anchor, negatives per positive, and the negative score range.

    Each component ``x`` is quantized to ``floor(scale * x)``. A negative must score between
    ``low_percent`` and ``high_percent`` of its positive's score, inclusive. ``block_bytes`` does
    not affect the results.
    """

    positives: int = 5
    negatives: int = 5
    low_percent: int = 80
    high_percent: int = 100
    scale: float = 256
    block_bytes: int = BLOCK_BYTES

    def __post_init__(self) -> None:
        if min(self.positives, self.negatives) < 1:
            raise ValueError("at least one positive and one negative must be asked for")
        if not 0 <= self.low_percent <= self.high_percent <= 100:
            raise ValueError("the percentages must be in order, from 0 to 100")

    def window_of(self, score: Column) -> list[Column]:
        """Return the ``low`` and ``high`` score bounds for negatives, given a positive's score."""
        decimal_score = score.cast("decimal(20, 0)")
        return [
            ceil(decimal_score * self.low_percent / 100).cast("long").alias("low"),
            floor(decimal_score * self.high_percent / 100).cast("long").alias("high"),
        ]

    def pick_positives(
        self, block: pa.RecordBatch, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield each tile's top positives. Sorting anchors by label lets tiles skip other labels."""
        block = block.sort_by("label")
        for batch in batches:
            batch = batch.sort_by("id")
            for anchors in _iter_tile_slices(block):
                for rows in _iter_tile_slices(
                    batch.filter(pc.is_in(batch["label"], anchors["label"]))
                ):
                    scores = inner_products(anchors["vector"], rows["vector"])
                    scores[
                        ~_equality_mask(anchors, rows, "label")
                        | _equality_mask(anchors, rows, "id")
                    ] = NO_SCORE
                    kth = max(0, len(rows) - self.positives)
                    lower = np.maximum(
                        np.partition(scores, kth)[:, [kth]], NO_SCORE + 1
                    )
                    bounds = lower, np.full_like(lower, _MAX_SCORE)
                    yield from _select_candidates(
                        anchors, rows, scores, bounds, self.positives
                    )

    def pick_negatives(
        self, block: pa.RecordBatch, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield each tile's top negatives for every positive."""
        tiles = [
            (anchors, self._windows(anchors["positives"]))
            for anchors in _iter_tile_slices(block)
        ]
        for batch in batches:
            for rows in _iter_tile_slices(batch.sort_by("id")):
                for anchors, bounds in tiles:
                    scores = inner_products(anchors["vector"], rows["vector"])
                    scores[
                        _equality_mask(anchors, rows, "label")
                        | _equality_mask(anchors, rows, "id")
                    ] = NO_SCORE
                    yield from _select_candidates(
                        anchors, rows, scores, bounds, self.negatives
                    )

    def _windows(self, positives: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bound matrices, padded with empty ranges for missing positives."""
        shape = len(positives), self.positives
        lower = np.full(shape, _MAX_SCORE)
        upper = np.full(shape, NO_SCORE)
        slots = expand_counts(pc.list_value_length(positives).to_numpy())
        flat = positives.flatten()
        lower[slots], upper[slots] = (
            flat.field("low").to_numpy(),
            flat.field("high").to_numpy(),
        )
        return lower, upper


def _top_k_candidates(candidates: DataFrame, k: int) -> DataFrame:
    # Spark also applies this limit before the shuffle, so each task writes at most ``k`` rows per
    # (anchor, slot).
    rank = row_number().over(
        Window.partitionBy("anchor", "slot").orderBy(desc("score"), "id")
    )
    return candidates.withColumn("rank", rank).filter(col("rank") <= k)


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    config: MiningConfig = MiningConfig(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """Return training triplets for the rows matching ``is_anchor``, mined from all rows.

    Rows are ranked by descending integer inner product with the anchor, with ties broken by
    smallest id. Positives are the top rows with the anchor's label, excluding the anchor itself.
    Each positive is paired with the top rows with a different label in its score range, which is
    empty if the positive's score is below zero. The output columns are ``anchor_id``,
    ``positive_id``, the negative's 1-based ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score``.

    A row is excluded if its id, label or vector is null, or if a component is null, non-finite or
    overflows 64 bits after scaling. Pairs whose score overflows 64 bits are also excluded. Vectors
    can have any length: shorter or empty ones are treated as zero-padded. Identical rows are
    deduplicated. Distinct rows that share an id are treated separately but never paired with each
    other. Other columns are not read. Input that is empty or has no anchors returns no rows.
    """
    scaled = transform(
        vector_column, lambda component: component.cast("double") * config.scale
    )
    is_valid = forall(scaled, lambda component: F.abs(component) < 2.0**63)
    rows = embeddings.filter(is_valid).select(
        col(id_column).cast("long").alias("id"),
        col(label_column).cast("string").cast("binary").alias("label"),
        transform(scaled, lambda component: floor(component)).alias("vector"),
        is_anchor.alias("is_anchor"),
    )
    rows = rows.dropna(subset=["id", "label"]).groupBy("id", "label", "vector")
    rows = materialize_parquet(
        rows.agg(bool_or("is_anchor").alias("is_anchor")), "integer-vectors"
    )
    content_bytes = size("vector").cast("long") * 8 + length("label")
    rows = rows.withColumn("size", content_bytes + _ROW_BYTES)
    anchors = rows.filter("is_anchor").withColumn(
        "anchor", monotonically_increasing_id()
    )
    anchors = materialize_parquet(anchors, "anchors")

    candidates = scan_with_queries(
        rows, anchors, config.pick_positives, _CANDIDATE_SCHEMA, config.block_bytes
    )
    positive = struct("rank", "id", "score", *config.window_of(col("score")))
    positives = _top_k_candidates(candidates, config.positives).groupBy("anchor")
    positives = positives.agg(sort_array(collect_list(positive)).alias("positives"))
    anchors = materialize_parquet(anchors.join(positives, "anchor"), "positives")

    candidates = scan_with_queries(
        rows, anchors, config.pick_negatives, _CANDIDATE_SCHEMA, config.block_bytes
    )
    slots = posexplode("positives").alias("slot", "positive")
    pairs = anchors.select("anchor", col("id").alias("anchor_id"), slots)
    return (
        _top_k_candidates(candidates, config.negatives)
        .join(pairs, ["anchor", "slot"])
        .select(
            "anchor_id",
            col("positive.id").alias("positive_id"),
            "rank",
            col("id").alias("negative_id"),
            col("positive.score").alias("positive_score"),
            col("score").alias("negative_score"),
        )
    )
