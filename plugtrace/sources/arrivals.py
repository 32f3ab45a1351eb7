"""Find the latest frames without listing the landing table, which has partitions for every load.

Before a load publishes its rows, it indexes its partitions under the period of its latest
``ingest_ts``. All frames since a given time are therefore in loads indexed under that time's
period or a later one.
"""

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice, takewhile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set

from plugtrace.functions.times import period_number, add_seconds
from plugtrace.sources import files
from plugtrace.sources.marks import DurableRecord
from plugtrace.sources.tables import Table

# These define the index's folder layout, so they cannot change once a warehouse has an index.
_PERIOD_SECONDS, _PERIODS_PER_SHELF = 600, 144

# A period can be empty if its loads aborted before publishing or have since been pruned.
_MAX_PERIOD_LOOKUPS = 3


@dataclass(frozen=True)
class ArrivalIndex:
    """An index of loads by last ingestion period. Per-writer manifests avoid write contention."""

    landing: Table
    folder: str

    def enter(self, df: DataFrame, load_id: str, writer: str) -> None:
        """Register a load in the index before its rows are published. Idempotent."""
        latest = F.max(period_number("ingest_ts", _PERIOD_SECONDS))
        period, days = df.agg(
            latest, collect_set(col("ingest_day").cast("string"))
        ).first()
        if days:
            writer_hash = hashlib.sha256(writer.encode()).hexdigest()[:32]
            manifest = DurableRecord(
                self.landing.spark, f"{self._folder_of(period)}/{writer_hash}"
            )
            loads = manifest.read()
            manifest.write(
                loads | {day: sorted({load_id, *loads.get(day, ())}) for day in days}
            )

    def read_recent(self, minutes: float) -> DataFrame:
        """Read all landing rows within ``minutes`` of the latest one. May include older rows.

        Falls back to a full table scan if the latest periods have no rows.
        """
        cutoff_expr = F.max(
            period_number(add_seconds("ingest_ts", -minutes * 60), _PERIOD_SECONDS)
        )
        for period in islice(self._periods(), _MAX_PERIOD_LOOKUPS):
            cutoff = self._rows_of([period]).agg(cutoff_expr).first()[0]
            if cutoff is not None:
                return self._rows_of(takewhile(lambda p: p >= cutoff, self._periods()))
        return self.landing.read()

    def _folder_of(self, period: int) -> str:
        return f"{self.folder}/{period // _PERIODS_PER_SHELF}/{period}"

    def _periods(self) -> Iterator[int]:
        """Yield the indexed periods, newest first, listing each bucket of periods lazily."""

        def list_numbers_desc(folder: str) -> list[int]:
            return sorted(
                map(int, files.list_visible_names(self.landing.spark, folder)),
                reverse=True,
            )

        for bucket in list_numbers_desc(self.folder):
            yield from list_numbers_desc(f"{self.folder}/{bucket}")

    def _rows_of(self, periods: Iterable[int]) -> DataFrame:
        spark, partitions = self.landing.spark, []
        for folder in map(self._folder_of, periods):
            for writer_hash in files.list_visible_names(spark, folder):
                for day, load_ids in (
                    DurableRecord(spark, f"{folder}/{writer_hash}").read().items()
                ):
                    partitions += [(day, load_id) for load_id in load_ids]
        return self.landing.read_nested(partitions)
