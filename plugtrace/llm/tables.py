"""DataFrame utilities shared by several operators."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    floor,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from plugtrace.llm.batches import text_of
from plugtrace.runtime import broadcast_if_small, scratch_folder, settle

FINGERPRINT_TYPE = "struct<high: bigint, low: bigint>"
DOCUMENT_KEY_TYPE = f"struct<doc_id: bigint, content: {FINGERPRINT_TYPE}>"

_BLOCKS_PER_PARTITION = 4


def materialize_parquet(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` as Parquet in shared scratch storage, where it survives executor loss.

    Unlike a checkpoint, the output is compressed and supports column pruning.
    """
    spark = df.sparkSession
    path = scratch_folder(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@dataclass(frozen=True)
class Workspace:
    """Materializes the narrow intermediate tables that an operator derives from a stored table.

    They are no larger than the source table, so they get one file per source split rather than
    one per shuffle partition. Later reads then launch only as many tasks as the data needs.
    """

    tasks: int

    @classmethod
    def sized_like(cls, materialized_df: DataFrame) -> "Workspace":
        """Use the partition count of a DataFrame returned directly by ``materialize_parquet``."""
        return cls(max(1, materialized_df.rdd.getNumPartitions()))

    def keep(self, df: DataFrame) -> DataFrame:
        """Coalesce ``df`` and materialize it in shared scratch storage."""
        return settle(df.coalesce(self.tasks))

    def lookup(self, df: DataFrame) -> DataFrame:
        """Prepare a lookup table with one row per key for a join whose other side may be skewed.

        The table is counted and broadcast if small. Otherwise it enters the join through a plain
        shuffle, which lets Spark split a hot key; an aggregate in its place would prevent that.
        """
        return broadcast_if_small(self.keep(df))


def fingerprint(*columns: Column | str) -> Column:
    """Hash values to 128 bits, enough to make collisions negligible among trillions of values."""
    return struct(
        xxhash64(*columns).alias("high"), xxhash64(lit(1), *columns).alias("low")
    )


def document_key(id_column: str, text_column: str) -> Column:
    """Build a join key from a document's id and text, so joins handle null or duplicate ids."""
    return struct(
        col(id_column).cast("long").alias("doc_id"),
        fingerprint(coalesce(text_column, lit(""))).alias("content"),
    )


def to_keyed_texts(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select each document's ``key`` and a ``text`` that is never null."""
    return documents.select(
        document_key(id_column, text_column).alias("key"),
        text_of(text_column).alias("text"),
    )


def to_keyed_rows(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select each document's ``key`` and nest its columns in ``row`` to avoid name collisions."""
    return documents.select(
        document_key(id_column, text_column).alias("key"), struct("*").alias("row")
    )


def uniform(*columns: Column | str) -> Column:
    """Hash values to a number strictly between 0 and 1."""
    return (shiftrightunsigned(xxhash64(*columns), 12) + 0.5) / float(1 << 52)


def bounded_sample(df: DataFrame, limit: int) -> DataFrame:
    """Sample at most ``limit`` distinct rows deterministically, regardless of partitioning.

    The scan prefilters to about twice that many rows, so the final sort is small.
    """
    sample_key = uniform(*df.columns)
    fraction = 2 * limit / max(1, df.agg(approx_count_distinct(sample_key)).first()[0])
    return df.filter(sample_key < fraction).distinct().orderBy(sample_key).limit(limit)


def with_shuffled_prefix_sum(
    df: DataFrame, group_column: str, order_by: Sequence[Column | str], amount: Column
) -> DataFrame:
    """Order each non-null group by the hash of ``order_by`` and add the prefix sum ``before``.

    ``before`` is the sum of ``amount`` over the group's preceding rows. No task processes a whole
    group: each is split into hash ranges, and only their totals are combined. ``df`` is read twice.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hashed_df = df.withColumns(
        {"draw": uniform(*order_by), "amount": amount.cast("long")}
    )
    blocked_df = hashed_df.withColumn(
        "block", floor(col("draw") * num_partitions * _BLOCKS_PER_PARTITION)
    )

    def sum_preceding(keys: list[str], *sort_keys: Column | str) -> Column:
        window = (
            Window.partitionBy(*keys)
            .orderBy(*sort_keys)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("amount").over(window) - col("amount")

    totals_df = blocked_df.groupBy(group_column, "block").agg(
        F.sum("amount").alias("amount")
    )
    offsets_df = totals_df.select(
        group_column,
        "block",
        sum_preceding([group_column], "block").alias("block_start"),
    )
    prefix_sum = col("block_start") + sum_preceding(
        [group_column, "block"], "draw", *order_by
    )
    return blocked_df.join(offsets_df, [group_column, "block"]).select(
        *df.columns, prefix_sum.alias("before")
    )
