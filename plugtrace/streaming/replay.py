"""Backfill a streaming job from a stored table."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from plugtrace.runtime import scratch_folder, tuned
from plugtrace.sources import files

DELIVERIES = 3

_MIN_FILE_ROWS = 2_000

# Compressed JSON is slow to parse. Larger tasks would leave most cores waiting on stragglers.
_TASK_BYTES = 8 << 20
_ROW_GROUP_BYTES = _TASK_BYTES // 2


def replay(
    df: DataFrame,
    position: Column,
    start_query: Callable[[DataFrame], StreamingQuery],
    deliveries: int = DELIVERIES,
) -> None:
    """Stream ``df`` through a job in ``deliveries`` chunks, ordered by an integer ``position``.

    Each delivery gets an equal share of the distinct positions, so ties cannot leave one empty.
    ``start_query`` must start a query that processes all available data and stops. It is called
    once per delivery, so the job resumes from its checkpoint every time.
    """
    spark = df.sparkSession
    folder = scratch_folder(spark, "replay")
    quantiles = [i / deliveries for i in range(1, deliveries + 1)]
    position_counts = df.groupBy(position.alias("position")).count()
    row_count, bounds = position_counts.agg(
        F.sum("count"), percentile_approx("position", quantiles)
    ).first()
    if not row_count:
        return
    delivery = sum(((position > bound).cast("int") for bound in bounds[:-1]), lit(0))
    # Write enough files per delivery to keep all cores busy.
    rows_per_file = max(
        row_count // (deliveries * spark.sparkContext.defaultParallelism),
        _MIN_FILE_ROWS,
    )
    writer = df.withColumn("delivery", delivery).write.option(
        "maxRecordsPerFile", rows_per_file
    )
    writer = writer.option("parquet.block.size", _ROW_GROUP_BYTES)
    # Dictionary encoding costs more than it saves in row groups this small.
    writer = writer.option("parquet.enable.dictionary", False)
    # Allow a concurrent writer per delivery to avoid a sort before the partitioned write.
    with tuned(spark, "spark.sql.maxConcurrentOutputFileWriters", deliveries + 1):
        writer.partitionBy("delivery").parquet(f"{folder}/pending")

    files.make_folder(spark, f"{folder}/inbox")
    reader = spark.readStream.schema(df.schema).option("recursiveFileLookup", True)
    for delivery_id in range(deliveries):
        pending_path = f"{folder}/pending/delivery={delivery_id}"
        if files.exists(spark, pending_path):
            files.publish(spark, pending_path, f"{folder}/inbox/{delivery_id}")
            with tuned(spark, "spark.sql.files.maxPartitionBytes", _TASK_BYTES):
                start_query(reader.parquet(f"{folder}/inbox")).awaitTermination()
