"""Concurrent appends to the landing table, at a cost independent of the table's history.

A load reserves its ids from the warehouse's high-water mark and persists the reservation, so a
retry gets the same ids. It publishes its own partitions, keyed by load id, so existing rows are
never modified and each file becomes visible atomically. Receipts are written last.
"""

import re
import time
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit

from plugtrace.functions.times import utc_day
from plugtrace.runtime import empty_dataframe
from plugtrace.sources import files
from plugtrace.sources.marks import DurableRecord
from plugtrace.sources.tables import Table
from plugtrace.sources.warehouse import Warehouse

# Writer kinds. Their receipts are stored separately, so file lookups never scan feed receipts.
FILES, FEED = "files", "feed"

# Number of loads per writer whose receipts are compacted into one file (a page).
LOADS_PER_PAGE = 64


def publish_events(
    warehouse: Warehouse, events: DataFrame, load_id: str, writer: str = ""
) -> None:
    """Append events to the landing table, skipping days that this load has already written.

    ``events`` is evaluated twice. Without a ``writer``, the load id is used as the writer name.
    """
    rows = events.withColumns(
        {"ingest_day": utc_day("ingest_ts"), "load_id": lit(load_id)}
    )
    warehouse.arrivals.enter(rows, load_id, writer or load_id)
    empty_landing = empty_dataframe(warehouse.spark, warehouse.landing.schema)
    warehouse.landing.add_partitions(
        rows.unionByName(empty_landing, allowMissingColumns=True)
    )


@dataclass(frozen=True)
class Load:
    """A single append by one writer. Concurrent writers must have distinct names."""

    warehouse: Warehouse
    kind: str
    writer: str
    load_id: str

    def __post_init__(self) -> None:
        if not re.fullmatch(r"\w[\w.-]*", self.writer):
            raise ValueError(f"{self.writer!r} is no plain name, as a writer needs")

    @property
    def _claim(self) -> DurableRecord:
        folder = f"{self.warehouse.root}/_writers/{self.kind}/{self.writer}"
        return DurableRecord(self.warehouse.spark, folder)

    def unfinished_before(self) -> str:
        """Return the id of the writer's last load if it was interrupted, or an empty string."""
        claim = self._claim.read()
        return "" if claim.get("done", True) else claim["load_id"]

    @cached_property
    def began_micros(self) -> int:
        """Start time of the first attempt. Frames stamped with it keep their day on a retry."""
        claim = self._claim.read()
        return (
            claim["began"]
            if claim.get("load_id") == self.load_id
            else time.time_ns() // 1_000
        )

    def run(
        self, ids: int, number: Callable[[int], tuple[DataFrame, DataFrame]]
    ) -> None:
        """Reserve ``ids`` event ids, then write the events and receipts returned by ``number``.

        ``number`` receives the id preceding the reserved range. A retry of the writer's last load
        performs only the remaining work.
        """
        claim = self._claim.read()
        request = {"load_id": self.load_id, "ids": ids}
        if not request.items() <= claim.items():
            claim = request | {
                "id_before": self.warehouse.event_ids.advance(ids),
                "began": self.began_micros,
                "load_no": claim.get("load_no", -1) + 1,
                "done": False,
            }
            self._claim.write(claim)
        if claim["done"]:
            return
        events, receipts = number(claim["id_before"])
        events = events.withColumn("writer", lit(self.writer))
        publish_events(
            self.warehouse, events, self.load_id, f"{self.kind}/{self.writer}"
        )
        self._file(receipts.withColumn("load_id", lit(self.load_id)), claim["load_no"])
        self._claim.write(claim | {"done": True})

    def _file(self, receipts: DataFrame, load_no: int) -> None:
        """Write receipts to a per-load partition, first compacting the previous page if needed."""
        spark = self.warehouse.spark
        table = self.warehouse.receipts.below(self.kind, self.writer)
        page, slot = divmod(load_no, LOADS_PER_PAGE)
        load_partitions = [f"leaf-{n}" for n in range(LOADS_PER_PAGE)]
        previous_page = f"page-{page - 1}"
        if page and not files.exists(spark, table.below(previous_page).path):
            compacted = table.read(load_partitions).withColumn(
                "page", lit(previous_page)
            )
            table.add_partitions(compacted.hint("rebalance"))
            table.clear_all(
                spark.range(1).select(explode(lit(load_partitions)).alias("page"))
            )
        table.write(
            receipts.withColumn("page", lit(load_partitions[slot])), regroup=False
        )


def read_distinct_receipts(table: Table) -> DataFrame:
    """Read and deduplicate receipts, since an interrupted compaction can leave duplicates."""
    return table.read().drop("page").distinct()
