"""Scheduling of any number of sources on a shared queue, in proportion to their token counts.

The sources are the leaves of a binary tree, and each node runs deficit round-robin over its two
subtrees: of the first ``n`` tokens it emits, ``n * left // both`` come from the left one. A source
needs only the token counts along its own path to compute its deficit and its position in each
turn, so the full set of sources is never held in memory.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    lit,
    sequence,
    sort_array,
    struct,
    when,
)

from plugtrace.llm.batches import expand_counts
from plugtrace.operators.ordered import with_row_number
from plugtrace.runtime import settle

TREE_PATH_TYPE = "array<struct<level: int, left: long, both: long, is_right: boolean>>"


def build_tree_paths(sources_df: DataFrame, num_sources: int) -> DataFrame:
    """Build each ``lane``'s leaf-to-root ``path`` from ``tokens``. Requires at least two lanes."""
    leaves_df = with_row_number(sources_df, [], ["lane"], "leaf")
    levels = explode(sequence(lit(0), lit((num_sources - 1).bit_length() - 1))).alias(
        "level"
    )
    steps_df = settle(leaves_df).select("*", levels)
    steps_df = steps_df.selectExpr(
        "*",
        "shiftright(leaf - 1, level + 1) AS node",
        "getbit(leaf - 1, level) = 1 AS is_right",
    )
    nodes_df = steps_df.groupBy("level", "node").agg(
        F.sum(when(~col("is_right"), col("tokens"))).alias("left"),
        F.sum("tokens").alias("both"),
    )
    path = sort_array(collect_list(struct("level", "left", "both", "is_right")))
    return (
        steps_df.join(settle(nodes_df), ["level", "node"])
        .groupBy("lane")
        .agg(path.alias("path"))
    )


@dataclass(frozen=True)
class Paths:
    """The tree path of each row's source, stored as matrices with one column per level."""

    left: np.ndarray
    both: np.ndarray
    is_right: np.ndarray

    @classmethod
    def of(cls, paths: pa.Array) -> "Paths":
        """Convert paths to matrices. A null path is a queue's only source and gets every token."""
        depths = pc.list_value_length(paths).fill_null(0).to_numpy()
        shape = (len(paths), depths.max())
        indices = expand_counts(depths)
        steps = paths.flatten()
        left = np.ones(shape, int)
        total = np.ones(shape, int)
        is_right = np.zeros(shape, bool)
        for name, matrix in {"left": left, "both": total, "is_right": is_right}.items():
            matrix[indices] = steps.field(name).to_numpy(zero_copy_only=False)
        # Use Python integers when the product of two token counts could overflow int64.
        dtype = object if total.max(initial=0) >= 1 << 31 else np.int64
        return cls(left.astype(dtype), total.astype(dtype), is_right)

    def divide(
        self, rows: np.ndarray, emitted: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Count a queue's ``emitted`` tokens from preceding sources and from each row's source."""
        preceding = np.zeros_like(emitted)
        for level in reversed(range(self.left.shape[1])):
            left = emitted * self.left[rows, level]
            is_right = self.is_right[rows, level]
            left = (left // self.both[rows, level]).astype(np.int64)
            preceding = preceding + left * is_right
            emitted = np.where(is_right, emitted - left, left)
        return preceding, emitted

    def lift(self, rows: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Map token positions within a source to their positions in the shared queue."""
        for level in range(self.left.shape[1]):
            left = self.left[rows, level]
            total = self.both[rows, level]
            from_left = ((positions + 1) * total - 1) // left
            from_right = positions * total // np.maximum(1, total - left)
            positions = np.where(
                self.is_right[rows, level], from_right, from_left
            ).astype(np.int64)
        return positions
