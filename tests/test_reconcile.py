"""Tests for detecting and repairing drift in derived tables, and compacting the readings table."""

import shutil

import pytest
from pyspark.sql.functions import lit

from plugtrace.operators.drift import DIFF_TYPES, count_daily_differences
from plugtrace.plans import gold
from plugtrace.plans.archive import archive_new
from plugtrace.plans.compaction import compact_readings
from plugtrace.plans.reconcile import reconcile_derived
from plugtrace.schemas import CHARGER_SITES, READINGS
from plugtrace.sources.tables import Table
from plugtrace.streaming.sessions import refresh_gold
from tests.compare import assert_rows, data_files, collect_sorted_tuples, values
from tests.crashes import crash_in
from tests.test_streaming import assert_equal_to_full_build
from tests.traffic import Log, at, make_dataframe

MINUTES_PER_DAY = 1440
DAYS = [at(day * MINUTES_PER_DAY).date() for day in range(4)]


def add_charging_session(log, day):
    log.start(day * MINUTES_PER_DAY, transaction=day)
    log.meter(day * MINUTES_PER_DAY + 1, power_kw=7)
    log.stop(day * MINUTES_PER_DAY + 60, day)


def collect_drifted_rows(report):
    return collect_sorted_tuples(
        report.filter("drifted"), "table_name", "day", *DIFF_TYPES
    )


@pytest.fixture
def scattered(spark, warehouse):
    """Write readings as four files for a closed day and two for the latest day; return the rows."""
    rows = [
        {"event_id": n, "session_id": "s", "day": DAYS[n // 200]} for n in range(300)
    ]
    for offset in range(0, 300, 50):
        chunk_df = make_dataframe(spark, rows[offset : offset + 50], READINGS)
        chunk_df.coalesce(1).write.parquet(warehouse.readings.path, "append", "day")
    return rows


def test_diff_by_key_handles_nulls_duplicates_and_float_tolerance(spark):
    def make_df(*pairs):
        rows = [(DAYS[0], *pair) for pair in pairs]
        return make_dataframe(spark, rows, "day date, id bigint, x double")

    stored = make_df(
        (None, 1.0), (1, None), (2, 2.0), (2, 2.0), (3, 3.0), (4, None), (5, 5.0)
    )
    rebuilt = make_df(
        (None, 1.0 + 1e-9), (1, None), (2, 2.0), (3, 3.1), (4, 4.0), (6, 6.0)
    )
    assert collect_sorted_tuples(
        count_daily_differences(stored, rebuilt, ["id"]), *DIFF_TYPES
    ) == [(1, 2, 2)]


def test_only_drifted_partitions_are_rewritten_even_after_a_crash(spark, warehouse):
    log = Log()
    for day in range(3):
        add_charging_session(log, day)
    log.start(0, connector=None, charger="c2")
    log.status(0, "Faulted", "GroundFailure", connector=None, charger="c2")
    archive_new(make_dataframe(spark, log.rows), warehouse.archive)
    gold.build_all(warehouse)
    tables = sessions, readings, daily = (
        warehouse.sessions,
        warehouse.readings,
        warehouse.daily,
    )
    unaffected_files = [data_files(table, DAYS[2]) for table in tables]

    shutil.rmtree(sessions.below(DAYS[1]).path)
    (file,) = data_files(readings, DAYS[0])
    shutil.copy(file, file.with_name("restored.parquet"))
    daily.write(daily.read([DAYS[0]]).withColumn("fault_count", lit(0).cast("bigint")))
    daily.write(daily.read([DAYS[1]]).withColumn("day", lit(DAYS[3])))

    with crash_in(Table, "rebuild"):
        reconcile_derived(warehouse)
    assert collect_drifted_rows(reconcile_derived(warehouse)) == [
        ("daily", DAYS[0], 0, 0, 1),
        ("daily", DAYS[3], 0, 1, 0),
        ("readings", DAYS[0], 0, 1, 0),
        ("sessions", DAYS[1], 1, 0, 0),
    ]
    assert_equal_to_full_build(warehouse, log.rows)
    assert [data_files(table, DAYS[2]) for table in tables] == unaffected_files

    reconciled_files = list(map(data_files, tables))
    sites = make_dataframe(spark, [("c2", "x")], CHARGER_SITES)
    site_drift = collect_drifted_rows(reconcile_derived(warehouse, sites, dry_run=True))
    assert site_drift == [("daily", DAYS[0], 0, 0, 2), ("sessions", DAYS[0], 0, 0, 1)]
    assert list(map(data_files, tables)) == reconciled_files


def test_lagging_refresh_resumes_after_reconcile_without_duplicates(spark, warehouse):
    log = Log()
    add_charging_session(log, 0)
    archive_new(make_dataframe(spark, log.rows[:-1]), warehouse.archive)
    refresh_gold(warehouse.archive.stream(), warehouse).awaitTermination()
    add_charging_session(log, 1)
    archive_new(make_dataframe(spark, log.rows[:-1]), warehouse.archive)
    reconcile_derived(warehouse)
    archive_new(make_dataframe(spark, log.rows), warehouse.archive)
    refresh_gold(warehouse.archive.stream(), warehouse).awaitTermination()
    assert_equal_to_full_build(warehouse, log.rows)


def test_empty_archive_raises_without_deleting_data(warehouse, scattered):
    with pytest.raises(ValueError, match="empty"):
        reconcile_derived(warehouse)
    assert_rows(warehouse.readings.read(), scattered)


def test_readings_compact_to_target_size_and_recompact_only_after_late_rows(
    spark, warehouse, scattered
):
    table = warehouse.readings
    latest_day_files = data_files(table, DAYS[1])
    partition_bytes = sum(file.stat().st_size for file in data_files(table, DAYS[0]))
    report = compact_readings(table, partition_bytes // 2 + 1)
    assert collect_sorted_tuples(report, *report.columns)[0] == (
        DAYS[0],
        True,
        4,
        partition_bytes,
        2,
    )
    assert data_files(table, DAYS[1]) == latest_day_files
    compacted_files = data_files(table)
    compact_readings(table, partition_bytes // 2 + 1)
    assert data_files(table) == compacted_files

    scattered.append(scattered[0] | {"event_id": 300})
    table.add_missing(make_dataframe(spark, scattered, READINGS), "event_id")
    assert values(compact_readings(table), "files_after") == [1, 2]
    assert_rows(table.read(), scattered)


def test_interrupted_compaction_loses_no_readings(warehouse, scattered):
    with crash_in(Table, "overwrite"):
        compact_readings(warehouse.readings)
    assert_rows(warehouse.readings.read(), scattered)
    assert values(compact_readings(warehouse.readings), "files_after") == [1, 2]


def test_compaction_is_noop_when_readings_table_is_missing(warehouse):
    assert compact_readings(warehouse.readings).count() == 0
