"""Table definitions for one fleet, stored under a single root directory."""

from dataclasses import dataclass, replace

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession

from plugtrace import schemas
from plugtrace.functions.times import utc_day
from plugtrace.runtime import empty_dataframe, scratch_folder
from plugtrace.sources.arrivals import ArrivalIndex
from plugtrace.sources.marks import HighWaterMark
from plugtrace.sources.tables import Table

ARCHIVE_TABLE = "raw_events_archive"
SESSIONS_TABLE = "gold_sessions"


@dataclass(frozen=True)
class Warehouse:
    """A catalog of tables. Each is created on first write and reads as empty until then."""

    spark: SparkSession
    root: str

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the cluster's shared scratch directory."""
        return cls(spark, scratch_folder(spark, "warehouse"))

    def table(self, name: str, schema: str, *partition_by: str) -> Table:
        """Return the table with the given name under the warehouse root."""
        return Table(self.spark, f"{self.root}/{name}", schema, partition_by)

    def state_folder(self, job_name: str) -> str:
        """Return a streaming job's checkpoint and state directory, kept with its output tables."""
        return f"{self.root}/_streams/{job_name}"

    def declared_tables(self) -> list[Table]:
        """Return the tables maintained by the batch jobs."""
        raw_tables = [self.landing, self.receipts, self.archive]
        return [
            *raw_tables,
            self.sessions,
            self.readings,
            self.daily,
            self.daily_history,
            self.sketches,
        ]

    @property
    def landing(self) -> Table:
        """Raw ingested frames, including replays, with their source file or feed."""
        return self.table("raw_events", schemas.LANDING, "ingest_day", "load_id")

    @property
    def arrivals(self) -> ArrivalIndex:
        """Index of the landing table's latest loads, the only data that live views read."""
        return ArrivalIndex(self.landing, f"{self.root}/_arrivals")

    @property
    def receipts(self) -> Table:
        """Ingested and skipped line counts for each load, per file or feed."""
        return self.table("load_receipts", schemas.RECEIPTS, "kind", "writer", "page")

    @property
    def event_ids(self) -> HighWaterMark:
        """High-water mark of allocated event ids. Scans the stored rows only on first use."""

        def get_max_event_id() -> int:
            landing_ids, archive_ids = (
                t.read().select("event_id") for t in (self.landing, self.archive)
            )
            return (
                landing_ids.union(archive_ids).agg({"event_id": "max"}).first()[0] or 0
            )

        return HighWaterMark(
            self.spark, f"{self.root}/_writers/last_event_id", get_max_event_id
        )

    @property
    def archive(self) -> Table:
        """Permanent copy of the ingested frames, partitioned by ingestion day."""
        table = self.table(ARCHIVE_TABLE, schemas.ARCHIVE, "ingest_day")
        # Meter frames make up most of the data. Sorting by action lets other scans skip them.
        return replace(table, sort_by=("action", "event_id"), is_compacted=True)

    @property
    def sessions(self) -> Table:
        """Charging sessions, partitioned by start day."""
        return self.table(SESSIONS_TABLE, schemas.SESSIONS, "day")

    @property
    def readings(self) -> Table:
        """Meter readings, partitioned by session start day."""
        return self.table("gold_session_readings", schemas.READINGS, "day")

    @property
    def daily(self) -> Table:
        """Statistics per connector and day."""
        return self.table("gold_analytics_daily", schemas.DAILY, "day")

    @property
    def daily_history(self) -> Table:
        """Every published version of the statistics per charger and day."""
        return self.table("charger_daily_history", schemas.DAILY_HISTORY, "day")

    @property
    def sketches(self) -> Table:
        """Mergeable sketches of distinct chargers and frames per ingestion day."""
        return self.table("traffic_sketches", schemas.SKETCHES, "ingest_day")


def select_events(
    spark: SparkSession, source: Table | str, condition: Column | str | None = None
) -> DataFrame:
    """Read archived events matching a SQL condition from a table or a Parquet glob pattern.

    For a table, filtering on ``ingest_day`` prunes partitions. A missing archive reads as empty.
    """
    if isinstance(source, Table):
        events = source.read()
    else:
        events = _read_pattern(spark, source).withColumn(
            "ingest_day", utc_day("ingest_ts")
        )
    if condition is not None:
        events = events.filter(condition)
    return events.select(*schemas.EVENT_COLUMNS)


def _read_pattern(spark: SparkSession, pattern: str) -> DataFrame:
    try:
        return spark.read.schema(schemas.RAW_EVENTS).parquet(pattern)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return empty_dataframe(spark, schemas.RAW_EVENTS)
