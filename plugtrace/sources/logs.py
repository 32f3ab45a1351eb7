"""Read log files into DataFrames with one row per line.

Each row includes ``file_name`` and ``split_start``, the sort key for the file's input splits.
Within a split, lines are in file order.
"""

import re
from collections.abc import Sequence
from functools import partial, reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, replace, url_decode

from plugtrace.runtime import empty_dataframe, tuned
from plugtrace.sources import byte_ranges, files

LOG_PATTERN = "ocpp-data-*.txt"
FILES_PER_LOAD = 1_000

# Minimum and maximum input split size, in bytes.
SPLIT_BYTES_BOUNDS = 1 << 18, 1 << 25

_LINES_SCHEMA = "file_name string, split_start bigint, line_text string"
_GLOB_CHARACTER = r"[\\*?\[\]{}]"

# File names that Spark would treat as hidden, misparse, expand as a glob or try to decompress.
_SPARK_UNSUPPORTED_NAME = re.compile(
    rf"^[_.]|:|{_GLOB_CHARACTER}|\.(?i:gz|gzip|bz2|deflate|lz4|snappy|zst|zstd|_COPYING_)$"
)


class ByteRange(NamedTuple):
    """The byte range ``[start, stop)`` of a file. ``is_last`` means no more data will follow."""

    path: str
    start: int
    stop: int
    is_last: bool


def _base_name(path: str) -> str:
    return path.rsplit("/", 1)[-1]


def file_names(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return a DataFrame with one ``file_name`` row per path."""
    names = pa.array([_base_name(path) for path in paths], pa.string())
    return spark.createDataFrame(pa.table({"file_name": names}))


def list_logs(spark: SparkSession, path: str, pattern: str) -> DataFrame:
    """Return the ``file_name`` and ``size`` of a file, or of a folder's files matching a pattern.

    The listing runs on an executor on every action. Hidden and empty files are included.
    """
    list_files = partial(
        byte_ranges.list_files, files.qualify_path(spark, path), pattern
    )
    return spark.range(0, 1, 1, 1).mapInArrow(
        list_files, "file_name string, size bigint"
    )


def list_existing_files(
    spark: SparkSession, folder: str, names: Sequence[str]
) -> list[str]:
    """Return the sorted paths of the named files that still exist in ``folder``.

    The check runs on an executor, saving the driver about a dozen JVM calls per file.
    """
    filter_existing = partial(byte_ranges.keep_files, files.qualify_path(spark, folder))
    existing = (
        file_names(spark, names)
        .coalesce(1)
        .mapInArrow(filter_existing, "file_name string")
    )
    return sorted(f"{folder}/{name}" for (name,) in existing.collect())


def read_byte_ranges(
    spark: SparkSession, ranges: Sequence[ByteRange], name: str | None = None
) -> DataFrame:
    """Read the lines that end within ``ranges``. If set, ``name`` overrides every ``file_name``."""
    total_bytes = sum(byte_range.stop - byte_range.start for byte_range in ranges)
    split_size = min(
        max(
            total_bytes // spark.sparkContext.defaultParallelism, SPLIT_BYTES_BOUNDS[0]
        ),
        SPLIT_BYTES_BOUNDS[1],
    )
    splits = []
    for path, start, stop, is_last in ranges:
        file_info = {
            "file_name": name or _base_name(path),
            "path": files.qualify_path(spark, path),
        }
        for offset in range(start, max(stop, start + 1), split_size):
            end = min(offset + split_size, stop)
            bounds = {"start": offset, "stop": end, "is_last": is_last and end == stop}
            splits.append(file_info | bounds | {"split_start": len(splits)})
    lines = spark.createDataFrame(pa.Table.from_pylist(splits)).mapInArrow(
        byte_ranges.read_lines, "file_name string, split_start bigint, line_text binary"
    )
    return lines.withColumn("line_text", col("line_text").cast("string"))


def _scan(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    escaped_paths = [re.sub(_GLOB_CHARACTER, r"\\\g<0>", path) for path in paths]
    # Spark URI-encodes the file name. Escape "+" so url_decode does not turn it into a space.
    name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    # By default, Spark launches one task per path just to get the file size.
    cores = spark.sparkContext.defaultParallelism
    with tuned(
        spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", cores
    ):
        lines = spark.read.text(escaped_paths)
    return lines.select(
        name.alias("file_name"),
        col("_metadata.file_block_start").alias("split_start"),
        col("value").alias("line_text"),
    )


def read_logs(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read lines from uncompressed UTF-8 log files. Names are unrestricted but must be unique.

    Files whose names Spark's text reader cannot handle are read in place by byte range.
    """
    names = [_base_name(path) for path in paths]
    if len(set(names)) < len(names):
        raise ValueError("log files that are read together need distinct names")
    unsupported, supported = [], []
    for name, path in zip(names, paths):
        (unsupported if _SPARK_UNSUPPORTED_NAME.search(name) else supported).append(
            path
        )

    dfs = [_scan(spark, supported)] if supported else []
    if unsupported:
        ranges = [
            ByteRange(path, 0, files.size(spark, path), is_last=True)
            for path in unsupported
        ]
        dfs.append(read_byte_ranges(spark, ranges))
    return (
        reduce(DataFrame.union, dfs) if dfs else empty_dataframe(spark, _LINES_SCHEMA)
    )
