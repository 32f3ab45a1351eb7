"""State store holding the latest row per key, for jobs that update a few of many keys per batch."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import desc, lit, row_number, xxhash64

from plugtrace.operators.matching import semi_join, anti_join
from plugtrace.runtime import empty_dataframe, settle
from plugtrace.schemas import column_names
from plugtrace.streaming.batches import Job

# Number of same-level parts that are compacted into one. Cannot change once a job has started.
PARTS_PER_MERGE = 4

# Maximum number of keys to look up by predicate pushdown, which lets Parquet skip all other pages.
PROBED_KEYS = 256

_PAGE_ROWS = 2_000


def _parts(num_batches: int) -> list[str]:
    """Return the folders that hold the changes of the first ``num_batches`` batches, newest first.

    Names derive from the digits of ``num_batches`` in base ``PARTS_PER_MERGE``, so a batch never
    overwrites a folder that it reads and its input is intact on retry. The same few folders are
    reused.
    """
    parts, level = [], 0
    while num_batches:
        num_batches, digit = divmod(num_batches, PARTS_PER_MERGE)
        parts += [f"{level}-{index}" for index in range(digit, 0, -1)]
        level += 1
    return parts


@dataclass(frozen=True)
class KeyedState:
    """A job's keyed state as of one batch. Key comparison is null-safe.

    A batch writes only the rows that it changed. Compaction drops superseded versions, and
    rewrites a row once for each fourfold increase in its age.
    """

    job: Job
    schema: str
    keys: Sequence[str]
    batch_id: int

    @property
    def _hash(self) -> Column:
        return xxhash64(*self.keys).alias("key_hash")

    def _versions(self, parts: Sequence[str]) -> DataFrame:
        spark = self.job.warehouse.spark
        schema = f"{self.schema}, key_hash bigint, batch_id bigint"
        paths = [f"{self.job.folder}/{part}" for part in parts]
        return (
            spark.read.schema(schema).parquet(*paths)
            if paths
            else empty_dataframe(spark, schema)
        )

    def _latest(self, versions: DataFrame) -> DataFrame:
        version_rank = row_number().over(
            Window.partitionBy(*self.keys).orderBy(desc("batch_id"))
        )
        return versions.withColumn("age", version_rank).filter("age = 1").drop("age")

    def _probe(self, lookup_keys: DataFrame, parts: Sequence[str]) -> DataFrame:
        if not parts:
            return self._versions(parts)
        hashes = lookup_keys.select(self._hash).take(PROBED_KEYS + 1)
        if len(hashes) <= PROBED_KEYS:
            predicate = " OR ".join(f"key_hash = {value}L" for (value,) in hashes)
            return self._versions(parts).filter(predicate or "false")
        matched = settle(
            semi_join(self._versions(parts[:PARTS_PER_MERGE]), lookup_keys, self.keys)
        )
        if older_parts := parts[PARTS_PER_MERGE:]:
            missing_keys = settle(anti_join(lookup_keys, matched, self.keys))
            return matched.unionByName(self._probe(missing_keys, older_parts))
        return matched

    def read(self) -> DataFrame:
        """Return the latest row per key as of the start of this batch."""
        latest = self._latest(self._versions(_parts(self.batch_id)))
        return latest.select(*column_names(self.schema))

    def look_up(self, lookup_keys: DataFrame) -> DataFrame:
        """Return the rows of ``read`` that match ``lookup_keys``, which must be distinct.

        Large key sets are joined with the newest parts first. Only the few unmatched keys are
        looked up in the older, larger parts, reading one page per key.
        """
        latest = self._latest(self._probe(lookup_keys, _parts(self.batch_id)))
        return latest.select(*column_names(self.schema))

    def update(self, updates: DataFrame) -> None:
        """Write this batch's updates, at most one row per key. Every batch must call this once."""
        old_parts = _parts(self.batch_id)
        new_parts = _parts(self.batch_id + 1)
        version = lit(self.batch_id).cast("bigint").alias("batch_id")
        df = updates.select(*column_names(self.schema), self._hash, version)
        if parts_to_compact := [part for part in old_parts if part not in new_parts]:
            df = self._latest(df.unionByName(self._versions(parts_to_compact)))
            df = df.repartitionByRange("key_hash")
        writer = df.sortWithinPartitions("key_hash").write.mode("overwrite")
        writer = writer.option("parquet.page.row.count.limit", _PAGE_ROWS)
        writer.parquet(f"{self.job.folder}/{new_parts[0]}")
