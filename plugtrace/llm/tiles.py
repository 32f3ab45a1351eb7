"""Pairwise comparison within hash buckets of any size, using tiles of bounded size."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    col,
    explode,
    pmod,
    sequence,
    when,
    xxhash64,
)

from plugtrace.llm.batches import configure_workers, iter_batch_ranges
from plugtrace.llm.tables import Workspace, fingerprint


def _assign_tiles(
    members: DataFrame, contents: DataFrame, side: int, workspace: Workspace
) -> DataFrame:
    def count_blocks(flag_column: str) -> Column:
        return ceil(F.sum(when(col(flag_column), col("size"))) / side)

    grids_df = members.groupBy("bucket").agg(
        count_blocks("is_row").alias("height"),
        count_blocks("is_column").alias("width"),
        (F.min("family") < F.max("family")).alias("is_mixed"),
    )
    grids_df = grids_df.filter("is_mixed AND height > 0 AND width > 0").drop("is_mixed")

    height = col("height")
    width = col("width")
    tile = col("tile")
    row = pmod(xxhash64("node"), height)
    column = pmod(xxhash64("node"), width)
    row_tiles = when(col("is_row"), sequence(row * width, (row + 1) * width - 1))
    column_tiles = when(col("is_column"), sequence(column, height * width - 1, width))
    member_tiles = array_union(
        row_tiles.otherwise(array()), column_tiles.otherwise(array())
    )
    role_flags = {
        "is_row": col("is_row") & (tile - tile % width == row * width),
        "is_column": col("is_column") & (tile % width == column),
    }
    joined_df = members.join(workspace.lookup(grids_df), "bucket").join(
        contents, "node"
    )
    tiled_df = joined_df.withColumn("tile", explode(member_tiles)).withColumns(
        role_flags
    )
    return tiled_df.drop("height", "width", "size")


def compare_in_tiles(
    members: DataFrame,
    contents: DataFrame,
    compare: Callable[[pa.Table], pa.Table],
    schema: str,
    side: int,
    workspace: Workspace,
) -> DataFrame:
    """Compare each row member of a bucket with each of its column members in exactly one tile.

    ``members`` has ``bucket``, ``node``, ``family``, ``size``, ``is_row`` and ``is_column``. A
    bucket's rows and columns are each hash-partitioned into blocks with a total size of about
    ``side``, and a tile pairs one row block with one column block. Buckets with only one family
    are skipped before joining ``contents``, which holds the large columns of each ``node``.

    ``compare`` receives the members of one tile with their contents, and with ``is_row`` and
    ``is_column`` set to their roles in that tile. It should return a summary, not pairs.
    """

    def compare_tile(table: pa.Table) -> pa.Table:
        return compare(table)

    configure_workers()
    tiled_df = _assign_tiles(members, contents, side, workspace)
    return tiled_df.groupBy("bucket", "tile").applyInArrow(compare_tile, schema)


def _tile_offsets(table: pa.Table) -> np.ndarray:
    keys = np.stack([field.to_numpy() for field in table["tile"].flatten()])
    return np.r_[0, 1 + np.flatnonzero(np.diff(keys).any(axis=0)), len(table)]


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch input that is sorted by tile so that no tile is split across batches."""
    buffer = []
    for batch in filter(len, batches):
        table = pa.concat_tables([*buffer, pa.table(batch)]).combine_chunks()
        if last_tile_start := _tile_offsets(table)[-2]:
            yield table[:last_tile_start]
        buffer = [table[last_tile_start:]]
    yield from buffer


def compare_in_tile_batches(
    members: DataFrame,
    contents: DataFrame,
    compare: Callable[[pa.Table], pa.Table],
    schema: str,
    side: int,
    workspace: Workspace,
) -> DataFrame:
    """Like ``compare_in_tiles``, but batched to reduce call overhead when most tiles are small.

    ``compare`` receives one large tile, or several complete tiles with at most ``side`` members in
    total. Members of the same tile share an integer id in ``tile``.
    """

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_tile(batches):
            offsets = _tile_offsets(table)
            tile_ids = pa.array(np.repeat(offsets[:-1], np.diff(offsets)))
            indexed_table = table.drop_columns("tile").append_column("tile", tile_ids)
            for start, stop in iter_batch_ranges(offsets, side):
                yield from compare(
                    indexed_table[offsets[start] : offsets[stop]]
                ).to_batches()

    configure_workers()
    tiled_df = _assign_tiles(members, contents, side, workspace)
    keyed_df = tiled_df.withColumn("tile", fingerprint("bucket", "tile"))
    return (
        keyed_df.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(compare_batches, schema)
    )
