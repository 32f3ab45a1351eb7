"""Helpers for running NumPy code on Arrow batches limited by byte size rather than row count."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

# Sized so that the arrays derived from one batch of text fit in a CPU core's cache.
BATCH_BYTES = 256 << 10

# Fixed per-row overhead, so that batches of empty strings are also bounded.
_ROW_BYTES = 512

_ARROW_MAX_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_MAX_BYTES = 3 << 20


def text_of(column: Column | str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with the replacement character."""
    return coalesce(make_valid_utf8(column), lit(""))


def configure_workers() -> None:
    """Add the source checkout to the workers' ``PYTHONPATH`` and limit the Arrow batch size.

    By default a batch can reach 64 MB and use several times that outside the executor heap. A
    limit already set on the session is preserved.
    """
    spark = SparkSession.active()
    if spark.conf.get(_ARROW_MAX_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_MAX_BYTES_CONF, _ARROW_MAX_BYTES)
    environment = spark.sparkContext.environment
    root = str(Path(__file__).resolve().parents[2])
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, root])


def iter_batch_ranges(offsets: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Yield ``(start, end)`` index ranges of items whose total size is at most ``limit``.

    Consecutive ``offsets`` delimit each item. An item larger than the limit gets its own batch.
    """
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield start, end
        start = end


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all index pairs ``(i, j)`` with ``0 <= j < counts[i]`` as two arrays."""
    group_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        group_indices,
        np.arange(len(group_indices)) - sizes_to_offsets(counts)[group_indices],
    )


def slice_by_bytes(*columns: pa.Array, limit: int = BATCH_BYTES) -> Iterator[slice]:
    """Split rows into slices of about ``limit`` bytes across the string or binary ``columns``."""
    sizes = sum(
        pc.binary_length(column).to_numpy().astype(np.int64) for column in columns
    )
    return (
        slice(*span)
        for span in iter_batch_ranges(sizes_to_offsets(sizes + _ROW_BYTES), limit)
    )


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat byte view of a string or binary array and the offsets of its values."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap flat ``values`` as an Arrow binary array, split at the element ``offsets``."""
    byte_offsets = (offsets * values.itemsize).astype(np.int64)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap flat ``values`` as an Arrow list array, split at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Wrap a matrix as an Arrow list array with one list per row."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def list_array_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack one or more lists of the same length into a matrix."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str, limit: int = BATCH_BYTES
) -> Callable[..., Column]:
    """Create a UDF from a function that maps Arrow string arrays to ``return_type`` values.

    ``func`` receives about ``limit`` bytes per call, with nulls replaced by empty strings.
    """

    def apply_in_batches(*columns: pa.Array) -> pa.Array:
        slices = slice_by_bytes(*columns, limit=limit)
        return pa.concat_arrays(
            [func(*(texts[row_slice] for texts in columns)) for row_slice in slices]
        )

    configure_workers()
    udf = arrow_udf(apply_in_batches, return_type)
    return lambda *columns: udf(*map(text_of, columns))


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
    column: str = "text",
    limit: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``mapInArrow`` with batches holding about ``limit`` bytes of a non-null column."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from func(
            batch[row_slice]
            for batch in batches
            for row_slice in slice_by_bytes(batch[column], limit=limit)
        )
        # Python workers are reused and would otherwise retain their peak memory allocation.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    configure_workers()
    return df.mapInArrow(process_partition, schema)
