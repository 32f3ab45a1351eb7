"""Shared helpers for starting streaming queries and managing table-backed state.

After a failure, Spark retries the last batch with the same id and rows. To keep retries idempotent,
every write here is an overwrite keyed by batch id, and every state read excludes the current id.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit
from pyspark.sql.streaming import StreamingQuery

from plugtrace.functions.json_values import allow_duplicate_keys
from plugtrace.operators.matching import semi_join
from plugtrace.runtime import (
    SESSION_SETTINGS,
    broadcast_if_small,
    is_single_machine,
    empty_dataframe,
    settle,
)
from plugtrace.sources import files
from plugtrace.sources.tables import ORIGIN_COLUMN, Table
from plugtrace.sources.warehouse import Warehouse

# Ledger paths are derived from this value, so it must not change once a job has started.
BATCHES_PER_COMPACTION = 500


@contextmanager
def _limit_state_partitions(spark: SparkSession) -> Iterator[None]:
    """On a single machine, cap shuffle partitions at one per core, as each has a state store."""
    conf_key = "spark.sql.shuffle.partitions"
    original_value = int(spark.conf.get(conf_key))
    if is_single_machine(spark):
        spark.conf.set(
            conf_key, min(original_value, spark.sparkContext.defaultParallelism)
        )
    try:
        yield
    finally:
        spark.conf.set(conf_key, original_value)


@contextmanager
def _use_disk_state_store(spark: SparkSession) -> Iterator[None]:
    """Use a disk-backed state store unless a provider is configured; Spark's default is on-heap."""
    conf_key = "spark.sql.streaming.stateStore.providerClass"
    if spark.conf.get(conf_key, None) is not None:
        yield
        return
    spark.conf.set(conf_key, SESSION_SETTINGS[conf_key])
    try:
        yield
    finally:
        spark.conf.unset(conf_key)


def batch_name(batch_df: DataFrame, batch_id: int) -> str:
    """Return a batch name that is stable across retries but changes if the checkpoint is lost."""
    query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
        "sql.streaming.queryId"
    )
    return f"{query_id}-{batch_id}"


@dataclass(frozen=True)
class Job:
    """A named streaming job that stores its checkpoint and state in a warehouse."""

    warehouse: Warehouse
    name: str

    @property
    def folder(self) -> str:
        """The directory holding the checkpoint and state needed to resume the job."""
        return self.warehouse.state_folder(self.name)

    def part(self, name: str) -> "Job":
        """Return a sub-job that keeps its own state between batches."""
        return Job(self.warehouse, f"{self.name}/{name}")

    def start(
        self,
        stream: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        every: str | None,
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a query with trigger interval ``every`` (e.g. ``5 seconds``), else ``availableNow``."""
        allow_duplicate_keys(stream.sparkSession)
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            stream.writeStream.outputMode(output_mode)
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        writer = writer.option("checkpointLocation", f"{self.folder}/progress")
        has_state_store = output_mode == "update"
        if not has_state_store:
            return writer.start()
        with _limit_state_partitions(stream.sparkSession), _use_disk_state_store(
            stream.sparkSession
        ):
            return writer.start()

    def start_ticking(
        self, process_batch: Callable[[str], None], every: str | None
    ) -> StreamingQuery:
        """Like ``start``, for a job that polls for input. The callback gets the ``batch_name``."""
        reader = self.warehouse.spark.readStream.format("rate-micro-batch")
        ticks = reader.option("rowsPerBatch", 1).load()
        return self.start(
            ticks,
            lambda batch_df, batch_id: process_batch(batch_name(batch_df, batch_id)),
            every,
        )

    def start_without_repeats(
        self,
        events: DataFrame,
        columns: Sequence[str],
        process_batch: Callable[[DataFrame, int], None],
        every: str | None,
    ) -> StreamingQuery:
        """Like ``start`` on the given columns, but skip rows that were already processed.

        The landing stream redelivers a load after it is partially pruned. The archive stream
        delivers a whole compacted file if it had read only some of the source files.
        """
        if "load_id" in events.columns:
            tracking_cols, filter_unseen = ("folder", "load_id"), self.part(
                "loads"
            )._of_new_loads
        elif ORIGIN_COLUMN in events.columns:
            tracking_cols, filter_unseen = (
                "folder",
                ORIGIN_COLUMN,
                "is_merged",
            ), self.part("files")._of_new_files
        else:
            return self.start(events.select(*columns), process_batch, every)

        def process_new_rows(batch_df: DataFrame, batch_id: int) -> None:
            process_batch(filter_unseen(batch_df, batch_id).select(*columns), batch_id)

        return self.start(
            events.select(*columns, *tracking_cols), process_new_rows, every
        )

    def _of_new_loads(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Drop already seen loads. Track each until its day is fully pruned and it cannot recur."""
        seen_loads = self.carried_into(batch_id, "folder string, load_id string")
        paths = seen_loads.agg(collect_set("folder")).first()[0]
        non_empty_paths = [
            path for path in paths if files.has_data_files(self.warehouse.spark, path)
        ]
        retained_loads = seen_loads.filter(col("folder").isin(non_empty_paths))
        self.carry_over(
            batch_df.select(*seen_loads.columns).union(retained_loads).distinct(),
            batch_id,
        )
        return batch_df.join(
            broadcast_if_small(seen_loads), seen_loads.columns, "left_anti"
        )

    def _of_new_files(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Drop redelivered rows. Track only each day's last file, as files appear in name order."""
        last_seen_files = self.carried_into(batch_id, "folder string, last_file string")
        files_by_day = last_seen_files.union(
            batch_df.select("folder", ORIGIN_COLUMN)
        ).groupBy("folder")
        self.carry_over(
            files_by_day.agg(F.max("last_file").alias("last_file")), batch_id
        )
        is_redelivered = col("is_merged") & (
            col(ORIGIN_COLUMN) <= col("last_file")
        ).eqNullSafe(True)
        return batch_df.join(
            broadcast_if_small(last_seen_files), "folder", "left"
        ).filter(~is_redelivered)

    def received(self, batch_df: DataFrame) -> DataFrame:
        """Materialize a stateful batch exactly once and read it back in the warehouse's session.

        A stateful query's session has adaptive query execution (AQE) disabled, so it would not
        split skewed joins.
        """
        path = f"{self.folder}/received"
        batch_df.write.mode("overwrite").parquet(path)
        return self.warehouse.spark.read.schema(batch_df.schema).parquet(path)

    def carried_into(self, batch_id: int, schema: str) -> DataFrame:
        """Load the state saved by the previous batch."""
        spark = self.warehouse.spark
        if batch_id == 0:
            return empty_dataframe(spark, schema)
        return spark.read.schema(schema).parquet(self._carry_folder(batch_id - 1))

    def carry_over(self, rows: DataFrame, batch_id: int) -> None:
        """Save state for the next batch. A job that uses this state must save it in every batch."""
        rows.hint("rebalance").write.mode("overwrite").parquet(
            self._carry_folder(batch_id)
        )

    def _carry_folder(self, batch_id: int) -> str:
        # Alternate between two directories to preserve a retry's input and keep storage bounded.
        return f"{self.folder}/carried-{batch_id % 2}"

    def ledger(
        self, batch_id: int, schema: str, partition_col: str, *sort_by: str
    ) -> "Ledger":
        """Open the job's ledger, which holds the rows added by every batch, for the given batch.

        Each batch adds directories, which are periodically compacted into one per partition.
        Compacted data is never rewritten, so compaction cost does not grow with the history.
        """
        spark = self.warehouse.spark
        ledger_schema = f"{schema}, batch_id bigint"

        def get_ledger_table(name: object) -> Table:
            path = f"{self.folder}/ledger-{name}"
            return Table(
                spark, path, ledger_schema, (partition_col, "batch_id"), sort_by
            )

        # Alternate between two tables so that a retried compaction still has its input.
        generation, batches_since_compaction = divmod(batch_id, BATCHES_PER_COMPACTION)
        compacted = get_ledger_table("merged")
        recent = get_ledger_table(generation % 2)
        if generation > 0 and batches_since_compaction == 0:
            compacted.write(
                get_ledger_table(1 - generation % 2)
                .read()
                .withColumn("batch_id", lit(batch_id - 1))
            )
            recent.replace_all(empty_dataframe(spark, ledger_schema))
        return Ledger(compacted, recent, batch_id)


@dataclass(frozen=True)
class Ledger:
    """Non-expiring state, partitioned so that a batch reads only the partitions it needs."""

    merged: Table
    recent: Table
    batch_id: int

    def add(self, rows: DataFrame) -> None:
        """Write the current batch's rows to the ledger."""
        self.recent.write(rows.withColumn("batch_id", lit(self.batch_id)))

    def read(self, *partitions: object) -> DataFrame:
        """Read the rows written to the given partitions by all batches so far."""
        return self.merged.read(partitions).union(self.recent.read(partitions))

    def earlier(self, *partitions: object) -> DataFrame:
        """Read the rows written to the given partitions by previous batches."""
        return (
            self.read(*partitions)
            .filter(col("batch_id") < self.batch_id)
            .drop("batch_id")
        )

    def extend_groups(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Write the current batch's rows and return all ledger rows with matching keys."""
        rows = settle(rows)
        self.add(rows)
        return semi_join(self.read(*self.recent.partitions_of(rows)), rows, keys)
