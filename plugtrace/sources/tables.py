"""Partitioned Parquet tables with idempotent writes."""

import re
import time
from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    lit,
    spark_partition_id,
    substring_index,
)

from plugtrace.operators.matching import anti_join
from plugtrace.runtime import empty_dataframe, settle
from plugtrace.schemas import column_names, column_types
from plugtrace.sources import files

# Present only in compacted files: the name of the file the row was originally written to.
ORIGIN_COLUMN = "first_file"
# Streaming reads ignore files whose names start with this character.
UNPUBLISHED_MARKER = "~"

# Rebalance an append if its output files would average fewer rows than this.
SMALL_FILE_ROWS = 10_000

# Characters that Spark escapes in partition directory names.
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")


def _origin_file() -> Column:
    return coalesce(ORIGIN_COLUMN, "_metadata.file_name")


@dataclass(frozen=True)
class Table:
    """A directory of Parquet files with a declared schema. Supports one writer at a time.

    Partition values must be non-null and low-cardinality, such as dates or batch ids. Files are
    sorted by ``sort_by`` to enable data skipping on those columns. File names start with the
    write timestamp, so the clock must not move backwards between writes.
    """

    spark: SparkSession
    path: str
    schema: str
    partition_by: tuple[str, ...]
    sort_by: tuple[str, ...] = ()
    is_compacted: bool = False

    @property
    def columns(self) -> list[str]:
        """The column names in the declared schema."""
        return column_names(self.schema)

    def below(self, *partition_values: object) -> "Table":
        """Return the sub-table at the given leading partition values, without those columns."""
        partition_spec = dict(zip(self.partition_by, partition_values))
        path = self.path
        for column, value in partition_spec.items():
            path += f"/{column}={_PARTITION_ESCAPE_PATTERN.sub(lambda match: f'%{ord(match[0]):02X}', str(value))}"
        types = column_types(self.schema)
        fields = [
            f"{column} {dtype}"
            for column, dtype in types.items()
            if column not in partition_spec
        ]
        subpartition_cols = self.partition_by[len(partition_spec) :]
        return replace(
            self, path=path, schema=", ".join(fields), partition_by=subpartition_cols
        )

    def _folders(self, partitions: Collection | None) -> list[str]:
        paths = (
            {self.path}
            if partitions is None
            else {self.below(p).path for p in partitions}
        )
        return [path for path in sorted(paths) if files.exists(self.spark, path)]

    def _scan(self, schema: str, paths: Sequence[str]) -> DataFrame:
        return (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )

    def _in_path(self) -> dict[str, Column]:
        def parse_partition_value(name: str) -> Column:
            path_suffix = substring_index("_metadata.file_path", f"/{name}=", -1)
            return substring_index(path_suffix, "/", 1).cast(
                column_types(self.schema)[name]
            )

        return {
            name: parse_partition_value(name)
            for name in self.columns
            if name in self.partition_by
        }

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read the given top-level partitions (all by default) without listing other directories.

        Returns an empty DataFrame if the table does not exist.
        """
        if paths := self._folders(partitions):
            return self._scan(self.schema, paths).select(*self.columns)
        return empty_dataframe(self.spark, self.schema)

    def read_nested(self, partitions: Collection[tuple]) -> DataFrame:
        """Like ``read``, for nested partitions, each given as a full tuple of partition values."""
        paths = sorted({self.below(*partition).path for partition in partitions})
        if existing_paths := [path for path in paths if files.exists(self.spark, path)]:
            return self._scan(self.schema, existing_paths).select(*self.columns)
        return empty_dataframe(self.spark, self.schema)

    def read_with_origins(self, partitions: Collection) -> DataFrame:
        """Read existing partitions with the ``file_name`` and ``first_file`` lineage columns."""
        df = self._scan(
            f"{self.schema}, {ORIGIN_COLUMN} string", self._folders(partitions)
        )
        return df.select(
            *self.columns, "_metadata.file_name", _origin_file().alias(ORIGIN_COLUMN)
        )

    def data_files(self, partitions: Collection | None = None) -> DataFrame:
        """List the partition, ``file_name`` and ``size`` of each data file without opening it."""
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        files_df = reader.load(self._folders(partitions)).withColumns(self._in_path())
        return files_df.selectExpr(
            *self.partition_by, "_metadata.file_name", "length AS size"
        )

    def stream(self) -> DataFrame:
        """Read the table as a stream. An overwritten partition is redelivered in full.

        Adds ``folder``, the path of the row's top-level partition. If ``is_compacted`` is set, also
        adds ``first_file`` and ``is_merged``, which flags rows read from a compacted file.
        """
        files.make_folder(self.spark, self.path)
        file_schema = (
            empty_dataframe(self.spark, self.schema).drop(*self.partition_by).schema
        )
        reader = self.spark.readStream.option("recursiveFileLookup", True)
        # Spark discovers partition columns only if the table is non-empty when the stream starts.
        derived_cols = self._in_path()
        partition_col = self.partition_by[0]
        derived_cols["folder"] = concat(
            lit(f"{self.path}/{partition_col}="),
            derived_cols[partition_col].cast("string"),
        )
        if self.is_compacted:
            file_schema = file_schema[:].add(ORIGIN_COLUMN, "string")
            derived_cols |= {
                ORIGIN_COLUMN: _origin_file(),
                "is_merged": col(ORIGIN_COLUMN).isNotNull(),
            }
            # A compacted file reuses an old name, which must not expire from the seen-files cache.
            reader = reader.options(
                pathGlobFilter=f"[!{UNPUBLISHED_MARKER}]*", maxFileAge="36500d"
            )
        else:
            # A missing file means its partition was overwritten; the new files are read later.
            reader = reader.option("ignoreMissingFiles", True)
        return reader.schema(file_schema).parquet(self.path).withColumns(derived_cols)

    def within(self, df: DataFrame, partitions: Collection | None) -> DataFrame:
        """Filter ``df`` to the given top-level partitions; ``None`` keeps all rows."""
        if partitions is None:
            return df
        partition_col = self.partition_by[0]
        # Pass values as strings because year-1 dates (from an unset clock) fail to convert.
        literals = [
            lit(str(value)).cast(column_types(self.schema)[partition_col])
            for value in partitions
        ]
        return df.filter(col(partition_col).isin(literals))

    def partitions_of(self, df: DataFrame) -> set:
        """Return the distinct top-level partition values in ``df``."""
        return {row[0] for row in df.select(self.partition_by[0]).distinct().collect()}

    def stored_partitions(self) -> list:
        """List non-empty top-level partitions in ascending order, using only directory listings."""
        partition_col = self.partition_by[0]
        values = [
            unquote(name.removeprefix(f"{partition_col}="))
            for name in files.list_visible_names(self.spark, self.path)
            if files.has_data_files(self.spark, f"{self.path}/{name}")
        ]
        typed_values = lit(values).cast(
            f"array<{column_types(self.schema)[partition_col]}>"
        )
        return sorted(self.spark.range(1).select(typed_values).first()[0])

    def _writer(self, df: DataFrame, mode: str, prefix: str = "") -> DataFrameWriter:
        if self.sort_by:
            df = df.sortWithinPartitions(*self.partition_by, *self.sort_by)
        writer = df.write.option(
            "mapreduce.output.basename", f"{prefix}part-{time.time_ns()}"
        )
        return writer.mode(mode).partitionBy(*self.partition_by)

    def overwrite(self, df: DataFrame, prefix: str = "") -> None:
        """Like ``write``, but keep all columns and write one file per task and partition."""
        writer = self._writer(df, "overwrite", prefix).option("maxRecordsPerFile", 0)
        writer.option("partitionOverwriteMode", "dynamic").parquet(self.path)

    def _publish(self, df: DataFrame, depth: int) -> None:
        """Stage ``df``, then move each new directory or file at ``depth`` into place, in order."""
        with files.StagingFolder(self.spark, self.path) as staging:
            self._writer(df, "errorifexists").parquet(staging)
            for name in files.list_paths_at_depth(self.spark, staging, depth):
                if not files.exists(self.spark, f"{self.path}/{name}"):
                    files.publish(
                        self.spark, f"{staging}/{name}", f"{self.path}/{name}"
                    )

    def add_partitions(self, df: DataFrame) -> None:
        """Add each partition of ``df`` atomically, skipping those that already exist.

        Existing data is never modified, so concurrent writes to different partitions are safe.
        """
        self._publish(df.select(*self.columns), len(self.partition_by))

    def write(self, df: DataFrame, regroup: bool = True) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite).

        Spark commits the partitions only after every task has succeeded, so ``df`` may be read
        from this table. ``regroup`` rebalances rows into evenly sized files, splitting large
        partitions across tasks; it can be disabled if the input is already ordered by partition.
        """
        df = df.select(*self.columns)
        self.overwrite(df.hint("rebalance", *self.partition_by) if regroup else df)

    def add_missing(self, df: DataFrame, key: str) -> None:
        """Append rows whose integer ``key`` is not yet in their partition, without rewriting files.

        Keys mostly increase, so min/max statistics let the lookup skip older files.
        ``df`` is read twice, and rebalanced only if it would otherwise produce small files.
        """
        partition_col = self.partition_by[0]
        file_stats = df.groupBy(partition_col, spark_partition_id()).agg(
            F.min(key).alias("lowest"),
            F.max(key).alias("highest"),
            count("*").alias("size"),
        )
        agg_exprs = (
            F.min("lowest"),
            F.max("highest"),
            collect_set(partition_col),
            avg("size"),
        )
        min_key, max_key, partitions, avg_rows_per_file = file_stats.agg(
            *agg_exprs
        ).first()
        if not partitions:
            return
        existing_keys = (
            self.read(partitions).filter(col(key).between(min_key, max_key)).select(key)
        )
        all_keys_new = existing_keys.isEmpty()
        new_df = df if all_keys_new else df.join(existing_keys, key, "left_anti")
        new_df = new_df.select(*self.columns)
        if not all_keys_new or avg_rows_per_file < SMALL_FILE_ROWS:
            new_df = new_df.hint("rebalance", *self.partition_by)
        self._publish(new_df, len(self.partition_by) + 1)

    def clear_all(self, partitions: DataFrame) -> None:
        """Truncate the given partitions in one job by overwriting each with a hidden marker file."""
        markers = partitions.select(*self.partition_by, lit(True).alias("cleared"))
        writer = markers.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer = writer.option("mapreduce.output.basename", "_cleared")
        writer.partitionBy(*self.partition_by).json(self.path)

    def clear(self, *partition_values: object) -> None:
        """Truncate the partition identified by the given leading partition values."""
        subtable = self.below(*partition_values)
        writer = empty_dataframe(self.spark, subtable.schema).write.partitionBy(
            list(subtable.partition_by)
        )
        writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
            subtable.path
        )

    def replace(self, df: DataFrame, partitions: Collection) -> None:
        """Overwrite the given partitions with ``df``, truncating any that receive no rows.

        Raises ``ValueError`` before writing if any row belongs to another partition.
        """
        df = settle(df.select(*self.columns))
        input_partitions = self.partitions_of(df)
        unexpected_partitions = sorted(
            map(str, input_partitions.difference(partitions))
        )
        if unexpected_partitions:
            raise ValueError(
                f"rows of {', '.join(unexpected_partitions)} lie outside the partitions to replace"
            )
        if input_partitions:
            self.write(df)
        for partition in set(partitions) - input_partitions:
            self.clear(partition)

    def replace_all(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``, which must not depend on the table."""
        files.require_safe_overwrite(self.spark, self.path, f"{self.partition_by[0]}=")
        df = df.select(*self.columns).hint("rebalance", *self.partition_by)
        if files.exists(self.spark, self.path):
            df = settle(
                df
            )  # Materialize first so a failed computation cannot lose existing data.
        writer = self._writer(df, "overwrite")
        writer.option("partitionOverwriteMode", "static").parquet(self.path)

    def rebuild(self, df: DataFrame, partitions: Collection | None = None) -> None:
        """Overwrite the given partitions (all by default) with the matching rows of ``df``."""
        if partitions is None:
            self.replace_all(df)
        else:
            self.replace(self.within(df, partitions), partitions)

    def upsert(
        self, df: DataFrame, keys: Sequence[str], remove: DataFrame | None = None
    ) -> None:
        """Insert the rows of ``df``, replacing existing rows with the same keys.

        ``remove`` holds additional keys to delete, each with its partition value. A key must
        determine its partition, so that only the affected partitions need to be read.
        """
        join_keys = list(dict.fromkeys([*keys, self.partition_by[0]]))
        df = settle(df.select(*self.columns))
        affected_keys = df.select(*join_keys)
        if remove is not None:
            affected_keys = affected_keys.unionByName(settle(remove.select(*join_keys)))
        partitions = self.partitions_of(affected_keys)
        if not partitions:
            return
        if files.exists(self.spark, self.path):
            df = df.unionByName(
                anti_join(self.read(partitions), affected_keys, join_keys)
            )
        if remove is None:
            self.write(df)
        else:
            self.replace(df, partitions)


def read_evolved(spark: SparkSession, path: str) -> DataFrame:
    """Read an ``append_by_name`` table with schema merging. Newer columns are null in older rows."""
    return spark.read.option("mergeSchema", "true").parquet(path)


def append_by_name(df: DataFrame, path: str) -> None:
    """Append to an unpartitioned table, creating it if needed and matching columns by name.

    New columns are added after the existing ones. Raises ``ValueError`` if a column changes type.
    """
    spark = df.sparkSession
    if files.list_visible_names(spark, path):
        existing_df = read_evolved(spark, path)
        existing_types = dict(existing_df.dtypes)
        for name, dtype in df.dtypes:
            if existing_types.get(name, dtype) != dtype:
                raise ValueError(
                    f"column {name} is stored as {existing_types[name]}, not {dtype}"
                )
        df = existing_df.limit(0).unionByName(df, allowMissingColumns=True)
    df.write.mode("append").parquet(path)
