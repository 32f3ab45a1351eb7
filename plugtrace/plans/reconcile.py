"""Reconcile the derived tables with the archive, rewriting only the days that drifted.

A refresh processes each archived row once, so it cannot detect a partition lost in a crash, a file
restored twice or a changed site map. This job covers those cases. It sessionizes the archive once
for all three tables, skips days whose checksums match, and compares the rest row by row.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, isnull, lit

from plugtrace.operators.drift import (
    DIFF_TYPES,
    compute_daily_checksums,
    count_daily_differences,
)
from plugtrace.operators.faults import distinct_faults
from plugtrace.operators.fleet import compute_daily_stats
from plugtrace.operators.sessions import (
    data_clock,
    extract_session_readings,
    summarize_sessions,
)
from plugtrace.operators.tracing import distinct_session_frames, sessionize_frames
from plugtrace.runtime import overlapping, settle
from plugtrace.schemas import CONNECTOR
from plugtrace.sources.tables import Table
from plugtrace.sources.warehouse import Warehouse


def _reconcile(
    table: Table, rebuilt: DataFrame, keys: Sequence[Column | str], dry_run: bool
) -> DataFrame:
    stored_checksums = compute_daily_checksums(table.read()).toDF(
        "day", "stored_rows", "stored_sum"
    )
    rebuilt_checksums = compute_daily_checksums(rebuilt).toDF(
        "day", "rebuilt_rows", "rebuilt_sum"
    )
    checksums = settle(stored_checksums.join(rebuilt_checksums, "day", "full"))
    mismatched_days = table.partitions_of(
        checksums.filter("NOT stored_sum <=> rebuilt_sum")
    )

    diff_counts = count_daily_differences(
        table.read(mismatched_days), table.within(rebuilt, mismatched_days), keys
    )
    report = (
        checksums.select("day", "stored_rows", "rebuilt_rows")
        .join(diff_counts, "day", "left")
        .fillna(0)
    )
    report = settle(report.withColumn("drifted", greatest(*DIFF_TYPES) > 0))
    if not dry_run and (drifted_days := table.partitions_of(report.filter("drifted"))):
        table.rebuild(rebuilt, drifted_days)
        expected = (
            table.within(checksums, drifted_days)
            .select(*rebuilt_checksums.columns)
            .dropna()
        )
        if set(compute_daily_checksums(table.read(drifted_days)).collect()) != set(
            expected.collect()
        ):
            raise RuntimeError(
                f"the rewritten days of {table.path} differ from their rebuild"
            )
    return report


def reconcile_derived(
    warehouse: Warehouse, sites: DataFrame | None = None, dry_run: bool = False
) -> DataFrame:
    """Reconcile sessions, readings and daily statistics against a full rebuild from the archive.

    Reports ``stored_rows`` and ``rebuilt_rows`` per table and day, the ``missing``, ``extra`` and
    ``stale`` row counts, and whether the day ``drifted``. Drifted days are rewritten or cleared,
    then read back for verification; a ``dry_run`` only reports. An interrupted run is safe to retry.

    Like any writer of these tables, this must not run during a refresh. A refresh that lags the
    archive can resume afterwards. Raises ``ValueError`` instead of clearing every table when the
    archive is empty.
    """
    tables = warehouse.sessions, warehouse.readings, warehouse.daily
    events = warehouse.archive.read()
    if (
        not dry_run
        and events.isEmpty()
        and any(table.stored_partitions() for table in tables)
    ):
        raise ValueError(
            f"refusing to reconcile with {warehouse.archive.path}, which is empty"
        )

    frames = distinct_session_frames(events)
    sessionized = settle(sessionize_frames(frames))
    # With a null connector, a charger's sessions and faults are two daily rows needing distinct keys.
    has_null_connector_sessions = (
        isnull("connector_id") & (col("session_count") > 0)
    ).alias("apart")

    def reconcile_table(
        name: str, table: Table, rebuilt: DataFrame, *keys: Column | str
    ) -> DataFrame:
        report = _reconcile(table, rebuilt, keys, dry_run)
        return report.select(lit(name).alias("table_name"), "*")

    with overlapping(warehouse.spark) as submit:
        readings = extract_session_readings(sessionized)
        readings_future = submit(
            reconcile_table, "readings", warehouse.readings, readings, "event_id"
        )
        sessions = settle(
            summarize_sessions(sessionized, data_clock(events, frames), sites)
        )
        sessions_future = submit(
            reconcile_table, "sessions", warehouse.sessions, sessions, "start_event_id"
        )
        daily = settle(compute_daily_stats(sessions, distinct_faults(events), sites))
        daily_report = reconcile_table(
            "daily", warehouse.daily, daily, *CONNECTOR, has_null_connector_sessions
        )
    return reduce(
        DataFrame.unionByName,
        [sessions_future.result(), readings_future.result(), daily_report],
    )
