"""Tests for the landing, archive and gold batch jobs. The corrupted log lines are synthetic."""

from datetime import timedelta

import pytest

from plugtrace.operators.sessions import reconstruct_sessions, extract_session_readings
from plugtrace.operators.tracing import distinct_session_frames, sessionize_events
from plugtrace.plans import gold
from plugtrace.plans.archive import (
    archive_days,
    backfill_archive,
    prune_landing,
    find_affected_days,
)
from plugtrace.plans.landing import land_events, land_feed_lines, load_log_files
from plugtrace.queries import sessions as session_reports
from plugtrace.schemas import DROP_FILES, FEED_LINES
from tests.compare import (
    assert_rows,
    data_files,
    collect_rows,
    collect_sorted_tuples,
    values,
)
from tests.traffic import NOON, EDGE_CASE_FILE_NAMES, Log, at, make_dataframe

DAYS = [NOON.date() + timedelta(days=n) for n in range(6)]
MINUTES_PER_DAY = 1440


def write_log(path, count):
    path.write_text(
        "".join(
            f'c : [3,"{n}",{{}}]\n' + "broken\n\n" * (n % 3 == 0) for n in range(count)
        )
    )
    return str(path)


def make_daily_sessions(num_days):
    log = Log()
    for day in range(num_days):
        log.start(day * MINUTES_PER_DAY, transaction=day)
        log.meter(day * MINUTES_PER_DAY + 1, power_kw=7)
        log.stop(day * MINUTES_PER_DAY + 60, day)
    return log


def test_line_order_is_preserved_across_input_splits(warehouse, tmp_path, setting):
    setting("spark.sql.files.maxPartitionBytes", 900)
    setting("spark.sql.files.openCostInBytes", 1)
    paths = [write_log(tmp_path / "b.txt", 600), write_log(tmp_path / "a.txt", 3)]
    receipts = load_log_files(warehouse, paths)
    setting("spark.sql.files.maxPartitionBytes", "128m")
    assert collect_sorted_tuples(receipts, "source", "ingested", "skipped") == [
        ("a.txt", 3, 1),
        ("b.txt", 600, 200),
    ]
    landing_df = warehouse.landing.read()
    expected = [(n + 1, str(n)) for count in (3, 600) for n in range(count)]
    assert collect_sorted_tuples(landing_df, "event_id", "source_seq", "unique_id") == [
        (event_id, *row) for event_id, row in enumerate(expected, start=1)
    ]
    assert len(set(values(landing_df, "ingest_ts"))) == 1


def test_event_ids_stay_monotonic_after_max_id_is_pruned(spark, warehouse, tmp_path):
    land_events(warehouse, make_dataframe(spark, make_daily_sessions(1).rows), "first")
    backdated_files = make_dataframe(
        spark, [("old.txt", at(-9 * MINUTES_PER_DAY))], DROP_FILES
    )
    load_log_files(warehouse, [write_log(tmp_path / "old.txt", 2)], backdated_files)
    archive_days(warehouse.landing.read(), warehouse.archive)
    assert prune_landing(warehouse.landing, warehouse.archive) == 2
    load_log_files(warehouse, [write_log(tmp_path / "new.txt", 1)])
    assert values(warehouse.landing.read(), "event_id") == [1, 2, 3, 4, 7]


def test_rejects_duplicate_file_names(warehouse):
    with pytest.raises(ValueError, match="distinct"):
        load_log_files(warehouse, ["x/a.txt", "y/a.txt"])


def test_loads_files_with_edge_case_names(warehouse, tmp_path):
    load_log_files(
        warehouse, [write_log(tmp_path / name, 2) for name in EDGE_CASE_FILE_NAMES]
    )
    assert values(warehouse.landing.read(), "source") == sorted(
        EDGE_CASE_FILE_NAMES * 2
    )


def test_load_assigns_next_id_without_scanning_landing_table(spark, warehouse):
    land_events(warehouse, make_dataframe(spark, make_daily_sessions(1).rows), "first")
    for file in data_files(warehouse.landing):
        file.write_text("made unreadable for this test")
    feed_df = make_dataframe(
        spark, [(7, at(MINUTES_PER_DAY), 'c : [3,"u",{}]')], FEED_LINES
    )
    land_feed_lines(warehouse, feed_df, "feed", "second")
    assert values(warehouse.landing.read([DAYS[1]]), "event_id") == [5]


def test_rearchiving_after_pruning_preserves_all_rows(spark, warehouse):
    log = Log()
    landing = warehouse.landing
    archive = warehouse.archive
    land_events(
        warehouse,
        make_dataframe(spark, [log.tick(n) for n in (0, 9, 5 + MINUTES_PER_DAY)]),
        "all",
    )
    archive_days(landing.read(), archive)
    assert prune_landing(landing, archive) == 1
    archive_days(landing.read(), archive)
    assert values(archive.read(), "event_id") == [1, 2, 3]


def test_pruning_runs_fewer_spark_jobs_than_loads(spark, warehouse):
    log = Log()
    landing = warehouse.landing
    sc = spark.sparkContext
    rows = [log.tick(minutes) for minutes in (*range(61), 60 + MINUTES_PER_DAY)]
    for row in rows:
        row.update(ingest_day=row["ingest_ts"].date(), load_id=row["unique_id"])
    landing.write(make_dataframe(spark, rows, landing.schema))
    archive_days(landing.read(), warehouse.archive)
    sc.setLocalProperty("spark.jobGroup.id", "pruning")
    pruned_count = prune_landing(landing, warehouse.archive)
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert len(sc.statusTracker().getJobIdsForGroup("pruning")) < pruned_count == 60
    assert values(landing.read(), "event_id") == [61, 62]


def test_single_day_build_matches_full_build_using_subset_of_meter_frames(
    spark, warehouse
):
    log = Log()
    log.meter(-2 * MINUTES_PER_DAY, power_kw=11)
    orphan_reading = log.meter(-MINUTES_PER_DAY, power_kw=99)
    log.start(0, transaction=1)
    log.again(orphan_reading, 1)
    log.meter(2, power_kw=7)
    superseded_reading = log.meter(3, power_kw=50)
    log.start(4, charger="never stopped")
    log.stop(MINUTES_PER_DAY, 1)
    for charger in ("c1", "other day"):
        log.start(2 * MINUTES_PER_DAY, charger=charger)
        log.meter(2 * MINUTES_PER_DAY + 1, charger=charger, power_kw=3)
    log.meter(3 * MINUTES_PER_DAY, charger="never stopped", power_kw=5)
    log.again(superseded_reading, 4 * MINUTES_PER_DAY, event_id=0)

    events = make_dataframe(spark, log.rows)
    parsed = distinct_session_frames(events, days=DAYS[:1]).dropna(subset="power_kw")
    assert values(parsed, "power_kw") == [5, 7, 50, 99]
    gold.build_sessions(warehouse, events, days=DAYS[:1])
    expected = [
        row
        for row in collect_rows(reconstruct_sessions(events))
        if row["day"] == DAYS[0]
    ]
    assert_rows(warehouse.sessions.read(), expected)


def test_day_filter_limits_meter_frames_parsed_for_high_volume_charger(spark):
    log = Log()
    for day in range(3):
        log.start(day * MINUTES_PER_DAY, transaction=day)
        for _ in range(5000):
            log.meter(day * MINUTES_PER_DAY + 1, power_kw=7)
        log.stop(day * MINUTES_PER_DAY + 60, day)
    parsed = distinct_session_frames(make_dataframe(spark, log.rows), days=DAYS[2:3])
    assert 5000 <= parsed.filter("action = 'MeterValues'").count() < 5100


def test_archiving_writes_only_requested_non_empty_partitions(spark, warehouse):
    events = make_dataframe(spark, make_daily_sessions(3).rows)
    archive = warehouse.archive
    archive_days(events, archive, DAYS[:2])
    assert archive.stored_partitions() == DAYS[:2]
    files_before = data_files(archive)
    archive_days(events.filter("event_id > 8"), archive, DAYS[:2])
    assert data_files(archive) == files_before


def test_pruning_and_backfill_preserve_all_events(spark, warehouse):
    log = Log()
    landing = warehouse.landing
    archive = warehouse.archive
    for minutes in (0, 1, 2, 3, 2 + MINUTES_PER_DAY):
        log.tick(minutes)
    land_events(warehouse, make_dataframe(spark, log.rows[:1]), "a")
    land_events(warehouse, make_dataframe(spark, log.rows[1:]), "b")
    archive_days(landing.read(), archive)
    land_events(warehouse, make_dataframe(spark, [log.tick(-5)]), "unarchived")

    assert [prune_landing(landing, archive) for _ in range(2)] == [2, 0]
    assert values(landing.read(), "event_id") == [3, 4, 5, 6]
    complete_day_files = data_files(archive, DAYS[1])
    report = backfill_archive(landing.read(), archive)
    assert collect_sorted_tuples(report, *report.columns) == [
        (DAYS[0], 3, 1, 6, True, 5),
        (DAYS[1], 1, 0, None, False, 1),
    ]
    assert values(archive.read(), "event_id") == [1, 2, 3, 4, 5, 6]
    assert data_files(archive, DAYS[1]) == complete_day_files


def test_affected_days_are_limited_to_date_range(spark):
    days = find_affected_days(
        make_dataframe(spark, make_daily_sessions(4).rows), DAYS[1], DAYS[2]
    )
    assert values(days, "content_day") == DAYS[1:3]


def test_partial_build_overwrites_or_clears_only_requested_partitions(spark, warehouse):
    log = make_daily_sessions(3)
    tables = (warehouse.sessions, warehouse.readings, warehouse.daily)
    archive_days(make_dataframe(spark, log.rows), warehouse.archive)
    gold.build_all(warehouse)
    untouched_files = [data_files(table, DAYS[2]) for table in tables]

    warehouse.archive.clear(DAYS[0])
    gold.build_all(warehouse, days=DAYS[:2])
    assert [values(table.read(), "day") for table in tables] == [DAYS[1:3]] * 3
    assert [data_files(table, DAYS[2]) for table in tables] == untouched_files
    assert (
        collect_sorted_tuples(
            warehouse.daily.read(), "total_energy_kwh", "utilization_pct"
        )
        == [(7, 4.17)] * 2
    )


def test_fault_only_day_is_written_without_sessions_table(spark, warehouse):
    gold.build_daily_stats(
        warehouse, make_dataframe(spark, [Log().status(0, "Faulted", "OtherError")])
    )
    assert collect_sorted_tuples(
        warehouse.daily.read(), "day", "session_count", "fault_count"
    ) == [(DAYS[0], 0, 1)]


def test_readings_are_replaced_by_session(spark, warehouse):
    log, table = Log(), warehouse.readings
    for connector in (1, 2, 3):
        log.start(0, connector)
        log.meter(1, connector, power_kw=1)
    events = make_dataframe(spark, log.rows)
    table.write(extract_session_readings(sessionize_events(events)))
    changed_sessions = reconstruct_sessions(events).filter("connector_id < 3")
    new_readings = [
        row | {"power_kw": 2}
        for row in collect_rows(table.read())
        if row["connector_id"] != 2
    ]

    files_before = data_files(table)
    gold.replace_readings(
        table,
        changed_sessions.limit(0),
        make_dataframe(spark, new_readings, table.schema),
    )
    assert data_files(table) == files_before
    for _ in range(2):
        gold.replace_readings(
            table, changed_sessions, make_dataframe(spark, new_readings, table.schema)
        )
    assert collect_sorted_tuples(table.read(), "connector_id", "power_kw") == [
        (1, 2),
        (3, 1),
    ]


def test_lookback_updates_recent_sessions_and_ignores_replayed_start(spark, warehouse):
    log = Log()
    old_start = log.start(0, 1, transaction=1)
    gold.build_sessions(warehouse, make_dataframe(spark, log.rows))
    log.again(old_start, 5 * MINUTES_PER_DAY)
    log.start(5 * MINUTES_PER_DAY, 2)
    archive_days(make_dataframe(spark, log.rows), warehouse.archive)
    gold.refresh_with_lookback(warehouse, lookback_days=2)
    assert collect_sorted_tuples(
        warehouse.sessions.read(), "start_event_id", "status"
    ) == [
        (1, "incomplete"),
        (4, "active"),
    ]


def test_lookback_approximates_full_rebuild_on_typical_traffic(spark, fleet_snapshot):
    columns = ("start_event_id", "site_id", "status", "end_time", "event_count")
    actual = set(
        collect_sorted_tuples(
            session_reports.refresh_with_lookback(spark, fleet_snapshot.folder),
            *columns,
        )
    )
    expected = {
        tuple(session[name] for name in columns) for session in fleet_snapshot.sessions
    }
    assert len(actual ^ expected) <= 0.02 * len(expected)
