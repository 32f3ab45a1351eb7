"""Spark session setup and checkpointing of intermediate results."""

import posixpath
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from urllib.parse import urlparse

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, lit

from plugtrace.schemas import column_types

# Tuning only: every job gives the same result in a session without these settings.
SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Unlike the default type, this has statistics that let time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Typed frames are narrow, so partitions well below the default 1 MB still justify a task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The state holds a hash of every frame ever seen, which does not fit on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Every micro-batch runs the same few hundred generated classes, so keep them cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
}

BROADCAST_ROWS = 100_000

# Submits a function with the given arguments without blocking.
BackgroundSubmitter = Callable[..., Future]

_MIN_SCAN_TASK_BYTES = 4 << 20
_MIN_PARSE_TASK_BYTES = 128 << 10

_SETTING_LOCKS = {}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a session tuned for these jobs; ``settings`` override the defaults."""
    builder = SparkSession.builder.appName("plugtrace")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


@contextmanager
def tuned(spark: SparkSession, setting: str, value: int | bool) -> Iterator[None]:
    """Temporarily override a setting under a per-setting lock. It must not affect results."""
    with _SETTING_LOCKS.setdefault(setting, threading.RLock()):
        original_value = spark.conf.get(setting)
        spark.conf.set(setting, value)
        try:
            yield
        finally:
            spark.conf.set(setting, original_value)


def shared_folder(spark: SparkSession) -> str:
    """Return this application's folder under ``spark.checkpoint.dir``.

    Only a single-machine session may leave that setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if configured is not None:
        if (
            current is None
            or posixpath.normpath(urlparse(configured).path) not in current
        ):
            sc.setCheckpointDir(configured)
    elif current is None:
        if not is_single_machine(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="plugtrace-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint folder."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def settle(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder so the result survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def overlapping(spark: SparkSession) -> Iterator[BackgroundSubmitter]:
    """Yield a function that submits background jobs, since one small job leaves most cores idle.

    On exit, wait for all jobs to finish before raising the first failure, so a retry never races
    with this attempt's writes. Cancelling the caller's jobs also cancels the background jobs.
    """
    shared_folder(spark)
    futures = []

    def submit(func: Callable, *args: object) -> Future:
        futures.append(pool.submit(inheritable_thread_target(spark)(func), *args))
        return futures[-1]

    with ThreadPoolExecutor() as pool:
        yield submit
    for future in futures:
        future.result()


@contextmanager
def settling(rows: DataFrame) -> Iterator[Future[DataFrame]]:
    """Checkpoint ``rows`` in the background while the block runs independent jobs."""
    shared_folder(rows.sparkSession)
    with ThreadPoolExecutor(1) as pool:
        yield pool.submit(inheritable_thread_target(rows.sparkSession)(settle), rows)


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer knows to be empty."""
    nulls = [
        f"CAST(NULL AS {dtype}) AS {name}"
        for name, dtype in column_types(schema).items()
    ]
    return spark.range(0).selectExpr(*nulls).filter(lit(False))


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if the row count is small. Expects narrow, checkpointed ``rows``."""
    return broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def repartition_for_parsing(rows: DataFrame) -> DataFrame:
    """Repartition a small input across cores. Inputs that already use all cores are unchanged.

    JSON compresses so well that a few megabytes, which Spark scans in one task, take seconds
    to parse.
    """
    if rows.isStreaming:
        return rows
    cores = rows.sparkSession.sparkContext.defaultParallelism
    size_bytes = int(
        str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    num_partitions = min(cores, size_bytes // _MIN_PARSE_TASK_BYTES)
    needs_repartition = num_partitions > 1 and size_bytes < cores * _MIN_SCAN_TASK_BYTES
    return rows.repartition(num_partitions) if needs_repartition else rows
