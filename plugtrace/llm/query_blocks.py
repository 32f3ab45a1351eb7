"""Run any number of queries against all rows of a table using a block nested loop join."""

import math
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from plugtrace.llm.batches import configure_workers
from plugtrace.runtime import settle

BLOCK_BYTES = 8 << 20

_STRIPE_BLOCKS = 4

ScanFunction = Callable[
    [pa.RecordBatch, Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]
]


def spark_to_arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def _parts(df: DataFrame, partition_bytes: int) -> int:
    return math.ceil((df.agg(F.sum("size")).first()[0] or 0) / partition_bytes)


def _to_single_batch(table: pa.Table) -> pa.RecordBatch:
    return table.combine_chunks().to_batches()[0]


def _partition_and_replicate(
    df: DataFrame,
    partition_column: str,
    num_partitions: int,
    replica_column: str,
    num_replicas: int,
) -> DataFrame:
    """Hash-partition materialized rows and replicate each once per partition of the other side."""
    partition_id = pmod(
        xxhash64(monotonically_increasing_id()), lit(num_partitions)
    ).cast("int")
    replica_id = explode(sequence(lit(0), lit(num_replicas - 1)))
    return df.withColumn(partition_column, partition_id).withColumn(
        replica_column, replica_id
    )


def scan_with_queries(
    df: DataFrame,
    queries: DataFrame,
    scan: ScanFunction,
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Process each (row, query) pair in exactly one call to ``scan``.

    ``queries`` must already be materialized, and both inputs need a ``size`` column in bytes.
    ``scan`` receives a bounded-size block of queries and an iterator of row batches. Queries that
    fit in one block are broadcast, which avoids shuffling ``df``. Otherwise ``df`` is partitioned
    into stripes, and each task processes one (block, stripe) pair at a time.
    """
    configure_workers()
    spark = df.sparkSession
    arrow_schema = spark_to_arrow_schema(schema)
    num_blocks = _parts(queries, block_bytes)
    if not num_blocks:
        return spark.createDataFrame(arrow_schema.empty_table())
    if num_blocks == 1:
        broadcast_block = spark.sparkContext.broadcast(
            _to_single_batch(queries.toArrow())
        )
        return df.mapInArrow(
            lambda batches: scan(broadcast_block.value, batches), schema
        )

    def scan_stripe(block: pa.Table, stripe: pa.Table) -> pa.Table:
        batches = (batch for batch in stripe.to_batches() if len(batch))
        results = scan(_to_single_batch(block), batches) if len(block) else []
        return pa.Table.from_batches(
            [batch.cast(arrow_schema) for batch in results], arrow_schema
        )

    df = settle(df)
    num_stripes = max(1, _parts(df, _STRIPE_BLOCKS * block_bytes))
    grouped_queries = _partition_and_replicate(
        queries, "block", num_blocks, "stripe", num_stripes
    ).groupBy("block", "stripe")
    grouped_rows = _partition_and_replicate(
        df, "stripe", num_stripes, "block", num_blocks
    ).groupBy("block", "stripe")
    return grouped_queries.cogroup(grouped_rows).applyInArrow(scan_stripe, schema)
