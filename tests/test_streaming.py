"""Micro-batch and crash recovery tests for the streaming jobs. Malformed lines are synthetic."""

import os
from contextlib import contextmanager
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from plugtrace.plans.archive import archive_days, prune_landing
from plugtrace.plans.landing import ingest_report, land_events
from plugtrace.schemas import FEED_LINES, RAW_EVENTS
from plugtrace.sources.warehouse import Warehouse
from plugtrace.streaming import alerts, batches, dedup, live, sites
from plugtrace.streaming.batches import Job
from plugtrace.streaming.ingest import archive_landed, consume_feed, watch_drop_folder
from plugtrace.streaming.replay import replay
from plugtrace.streaming.sessions import refresh_gold, track_sessions
from tests.brute_force import basics, fleet
from tests.compare import assert_rows, data_files, collect_sorted_tuples, values
from tests.traffic import (
    EDGE_CASE_FILE_NAMES,
    Log,
    make_arrow_table,
    at,
    make_dataframe,
)

MINUTES_PER_DAY = 1440


@pytest.fixture
def deliver(spark, warehouse, tmp_path):
    """Return a helper that appends rows to a stream and runs a job on all available input."""
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def run(job, *rows, schema=RAW_EVENTS):
        if rows:
            pq.write_table(
                make_arrow_table(rows, schema),
                input_dir / f"{len(os.listdir(input_dir))}.parquet",
            )
        job(
            spark.readStream.schema(schema).parquet(str(input_dir)), warehouse
        ).awaitTermination()

    return run


@contextmanager
def crash_before_commit():
    """Fail a micro-batch between its writes and its commit, so the next run must retry it."""
    original_start = Job.start

    def start_with_failure(job, stream, process_batch, *args, **options):
        def process_then_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise RuntimeError("planned crash")

        return original_start(job, stream, process_then_fail, *args, **options)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Job, "start", start_with_failure)
        with pytest.raises(StreamingQueryException, match="planned crash"):
            yield


def test_feed_is_ingested_exactly_once_after_crash(warehouse, deliver):
    lines = [
        (10 * n, at(n), 'c : [3,"u",{}]' if n != 2 else "broken") for n in range(5)
    ]
    deliver(consume_feed, *lines[:2], schema=FEED_LINES)
    with crash_before_commit():
        deliver(consume_feed, *reversed(lines[2:]), schema=FEED_LINES)
    deliver(consume_feed, schema=FEED_LINES)
    ids, positions = zip(
        *collect_sorted_tuples(warehouse.landing.read(), "event_id", "source_seq")
    )
    assert positions == (0, 10, 30, 40)
    assert len(set(ids)) == 4
    assert collect_sorted_tuples(
        ingest_report(warehouse), "ingested", "skipped", "total"
    ) == [(4, 1, 5)]


def test_drop_folder_ingests_each_file_name_once(warehouse, tmp_path):
    def scan_drop_folder():
        watch_drop_folder(str(tmp_path / "drop"), warehouse).awaitTermination()

    (tmp_path / "drop").mkdir()
    first_file, second_file = (tmp_path / "drop" / f"ocpp-data-{n}.txt" for n in (1, 2))
    first_file.write_text('c : [3,"u",{}]\n')
    with crash_before_commit():
        scan_drop_folder()
    second_file.write_text(first_file.read_text())
    os.utime(second_file, (86_400, 86_400))
    scan_drop_folder()
    assert collect_sorted_tuples(warehouse.landing.read(), "event_id", "source") == [
        (1, first_file.name),
        (2, second_file.name),
    ]

    files_before = data_files(warehouse.landing) | data_files(warehouse.receipts)
    first_file.write_text('c : [3,"changed",{}]\n')
    scan_drop_folder()
    assert (
        data_files(warehouse.landing) | data_files(warehouse.receipts) == files_before
    )


def test_files_with_edge_case_names_are_ingested_in_bounded_loads(warehouse, tmp_path):
    folder = tmp_path / "drop"
    (folder / "subfolder").mkdir(parents=True)
    (folder / "empty").touch()
    for name in EDGE_CASE_FILE_NAMES:
        (folder / name).write_text('c : [3,"u",{}]\n')
    watch_drop_folder(
        str(folder), warehouse, pattern="*", files_per_load=6
    ).awaitTermination()
    landed_rows = collect_sorted_tuples(warehouse.landing.read(), "event_id", "source")
    assert landed_rows == list(enumerate(sorted(EDGE_CASE_FILE_NAMES), start=1))
    assert values(warehouse.receipts.read().groupBy("load_id").count(), "count") == [
        3,
        6,
    ]


def test_replay_produces_three_batches_despite_ties(spark):
    df = spark.range(100).selectExpr("least(id, 30) AS position")
    batch_sizes = []

    def start_query(stream):
        writer = stream.writeStream.foreachBatch(
            lambda batch_df, _: batch_sizes.append(batch_df.count())
        )
        return writer.trigger(availableNow=True).start()

    replay(df, df["position"], start_query)
    assert len(set(batch_sizes)) == 3 and batch_sizes[-1] == 100


@pytest.mark.parametrize(
    "job, table, columns, expected",
    [
        (
            dedup.drop_recent_replays,
            dedup.fresh_events_table,
            ["event_id"],
            [*zip(range(1, 8))],
        ),
        (
            alerts.alert_unanswered_calls,
            alerts.unanswered_calls_table,
            ["event_id"],
            [(2,)],
        ),
        (
            sites.track_site_load,
            sites.site_load_table,
            ["samples", "load_kw"],
            [(1, 7)],
        ),
        (alerts.alert_silences, alerts.silences_table, ["charger_id"], []),
    ],
)
def test_stream_does_not_reprocess_rows_after_pruning(
    spark, warehouse, job, table, columns, expected
):
    log = Log()
    log.tick(0)
    log.meter(200, power_kw=7)
    for minutes in (600, 1000, 1400, 1500):
        log.tick(minutes)
    land_events(warehouse, make_dataframe(spark, log.rows), "first")
    job(warehouse.landing.stream(), warehouse).awaitTermination()
    archive_days(warehouse.landing.read(), warehouse.archive)
    assert prune_landing(warehouse.landing, warehouse.archive) == 1
    land_events(warehouse, make_dataframe(spark, [log.tick(1501)]), "second")
    job(warehouse.landing.stream(), warehouse).awaitTermination()
    assert collect_sorted_tuples(table(warehouse).read(), *columns) == expected

    if job is dedup.drop_recent_replays:
        new_warehouse = Warehouse(spark, f"{warehouse.root}-latecomer")
        job(warehouse.landing.stream(), new_warehouse).awaitTermination()
        assert (
            collect_sorted_tuples(table(new_warehouse).read(), *columns) == expected[1:]
        )


def assert_equal_to_full_build(warehouse, rows):
    events = [basics.typed(row) for row in rows]
    sessions = basics.sessions(events)
    assert_rows(warehouse.sessions.read(), basics.select_session_columns(sessions))
    assert_rows(warehouse.readings.read(), basics.readings(sessions))
    assert_rows(warehouse.daily.read(), fleet.daily(events, {}))


def test_incremental_gold_refresh_matches_full_build(spark, warehouse):
    def archive_and_refresh():
        archive_days(make_dataframe(spark, log.rows), warehouse.archive)
        refresh_gold(warehouse.archive.stream(), warehouse).awaitTermination()

    log = Log()
    tables = (warehouse.sessions, warehouse.readings, warehouse.daily)
    log.start(-MINUTES_PER_DAY, 1, 1, "done")
    log.meter(1 - MINUTES_PER_DAY, 1, "done", power_kw=3)
    log.stop(2 - MINUTES_PER_DAY, 1, "done")
    log.start(0, 1, 1, "late stop")
    reading = log.meter(1, 1, "late stop", power_kw=5.1, energy_register_kwh=10)
    log.start(2, 1, 1, "falls silent")
    start_without_timestamp = log.add(
        3, "StartTransaction", {"connectorId": 1}, "outranked"
    )
    log.meter(4, 1, "outranked", power_kw=9)
    fault = log.status(5, "Faulted", "OtherError")
    archive_and_refresh()
    assert_equal_to_full_build(warehouse, log.rows)
    completed_day_files = [
        data_files(table, at(-MINUTES_PER_DAY).date()) for table in tables
    ]

    later = 3 * MINUTES_PER_DAY
    log.meter(later, 1, "late stop", power_kw=6.2, energy_register_kwh=12.5)
    log.again(reading, later + 1)
    log.again(fault, later + 1)
    log.stop(later + 2, 1, "late stop", time=at(50))
    log.again(start_without_timestamp, later + 3, event_id=0)
    log.status(later + 4, "Faulted", "OtherError", time=at(-9 * MINUTES_PER_DAY))
    with crash_before_commit():
        archive_and_refresh()
    refresh_gold(warehouse.archive.stream(), warehouse).awaitTermination()
    assert_equal_to_full_build(warehouse, log.rows)
    assert [
        data_files(table, at(-MINUTES_PER_DAY).date()) for table in tables
    ] == completed_day_files


def test_typical_batch_does_not_read_old_rows_or_ledger(spark, warehouse):
    def land_archive_refresh(rows):
        land_events(
            warehouse, make_dataframe(spark, rows), f"from-{rows[0]['event_id']}"
        )
        for start_query in (
            archive_landed,
            partial(refresh_gold, warehouse.archive.stream()),
        ):
            query = start_query(warehouse)
            query.awaitTermination()
        return query.lastProgress.numInputRows

    log = Log()
    log.start(-9 * MINUTES_PER_DAY, 1, 7)
    log.stop(5 - 9 * MINUTES_PER_DAY, 7)
    log.start(0, 1, 1)
    log.meter(1, power_kw=5)
    log.meter(3, charger="ahead of the others")
    initial_row_count = len(log.rows)
    assert land_archive_refresh(log.rows) == initial_row_count
    files_before = data_files(warehouse.archive) | data_files(warehouse.readings)

    ledger_dir = Path(warehouse.state_folder("refresh_gold"), "ledger-0")
    for role in ("opening", "charging"):
        (file,) = ledger_dir.glob(f"role={role}/*/*.parquet")
        file.write_text("made unreadable for this test")
    log.meter(1, power_kw=6)
    log.stop(2, 1)
    assert land_archive_refresh(log.rows[initial_row_count:]) == 2
    assert_equal_to_full_build(warehouse, log.rows)
    assert files_before < data_files(warehouse.archive) | data_files(warehouse.readings)


def test_stop_matches_start_in_ledger_weeks_later(warehouse, deliver):
    log = Log()
    log.start(0, 1, transaction=1)
    unanswered_start = log.start(1, 2)
    log.tick(20 * MINUTES_PER_DAY)
    deliver(track_sessions, *log.rows)
    later = 21 * MINUTES_PER_DAY
    reply = log.add(
        later, None, {"transactionId": 2}, unique_id=unanswered_start["unique_id"]
    )
    deliver(track_sessions, reply, log.stop(later, 2), log.stop(later, 1))
    assert values(warehouse.sessions.read(), "status") == ["completed"] * 2


def test_sessions_handle_out_of_order_frames(warehouse, deliver):
    log = Log()
    log.start(0, 1, 1)
    log.meter(0, energy_register_kwh=1)
    log.meter(0, energy_register_kwh=4)
    log.stop(0, 1)
    deliver(track_sessions, *log.rows[:1], *log.rows[2:])
    assert collect_sorted_tuples(
        warehouse.sessions.read(), "status", "total_energy_kwh"
    ) == [("active", 3)]
    deliver(track_sessions, log.rows[1])
    assert collect_sorted_tuples(
        warehouse.sessions.read(), "status", "total_energy_kwh"
    ) == [("completed", 3)]


def test_dropped_duplicate_extends_dedup_window(warehouse, deliver):
    log = Log()
    frame = log.tick(0)
    deliver(dedup.drop_recent_replays, frame, log.again(frame, 59))
    with crash_before_commit():
        deliver(
            dedup.drop_recent_replays,
            *[log.again(frame, minutes) for minutes in (119, 179.01)],
        )
    deliver(dedup.drop_recent_replays, log.again(frame, 179.01))
    assert values(dedup.fresh_events_table(warehouse).read(), "event_id") == [1, 4]


def test_site_totals_are_not_double_counted_after_crash(warehouse, deliver):
    log = Log()
    jobs = (sites.count_daily_faults, sites.track_site_load)
    fault = log.status(0, "Faulted", "OtherError")
    deliver(jobs[0], fault, log.meter(1, power_kw=10))
    deliver(jobs[1])
    new_rows = [
        log.status(2, "Faulted", "OtherError"),
        log.meter(3, power_kw=20),
        log.again(fault, 9, event_id=0),
    ]
    for job, rows in zip(jobs, (new_rows, ())):
        with crash_before_commit():
            deliver(job, *rows)
        deliver(job)
    assert collect_sorted_tuples(
        sites.daily_faults_table(warehouse).read(), "faults", "last_fault_time"
    ) == [(2, at(2))]
    assert collect_sorted_tuples(
        sites.site_load_table(warehouse).read(), "samples", "load_kw"
    ) == [(2, 15)]


def test_ledger_compaction_merges_each_row_once(warehouse, deliver, monkeypatch):
    monkeypatch.setattr(batches, "BATCHES_PER_COMPACTION", 1)
    log, job = Log(), sites.count_daily_faults
    state_dir = Path(warehouse.state_folder(job.__name__))
    faults = [log.status(minutes, "Faulted", "OtherError") for minutes in range(3)]
    deliver(job, faults[0])
    deliver(job, faults[1])
    (first_compacted_file,) = state_dir.glob("ledger-merged/*/*/*.parquet")
    with crash_before_commit():
        deliver(job, faults[2])
    deliver(job)
    assert values(sites.daily_faults_table(warehouse).read(), "faults") == [3]
    assert [folder.name for folder in state_dir.glob("ledger-0/*/*")] == ["batch_id=2"]
    compacted_files = list(state_dir.glob("ledger-merged/*/*/*.parquet"))
    assert first_compacted_file in compacted_files
    assert [pq.read_metadata(file).num_rows for file in compacted_files] == [1, 1]


def test_late_data_does_not_overwrite_latest_readings(warehouse, deliver):
    log = Log()
    deliver(live.track_latest_readings, log.meter(9, power_kw=20))
    deliver(live.track_latest_readings, log.meter(1, power_kw=10, soc_pct=55))
    latest_df = live.read_latest_readings(warehouse)
    assert collect_sorted_tuples(latest_df, "power_kw", "soc_pct", "last_seen") == [
        (20, 55, at(9))
    ]


def test_batch_writes_only_changed_readings(warehouse, deliver, monkeypatch):
    monkeypatch.setattr(live, "READING_SLOTS", 2)
    log = Log()
    job = live.track_latest_readings
    table = live.reading_versions_table(warehouse)
    deliver(job, *[log.meter(0, charger=f"c{n}", power_kw=n) for n in range(20)])
    files_before = data_files(table)
    deliver(job, log.meter(1, charger="c0", power_kw=20))
    assert files_before < data_files(table) and table.read().count() == 21
    with crash_before_commit():
        deliver(job, log.meter(2, charger="c1", power_kw=21))
    deliver(job)
    deliver(job, log.meter(3, charger="c2", power_kw=22))
    assert values(live.read_latest_readings(warehouse), "power_kw") == list(
        range(3, 23)
    )
    assert table.read().count() == 21


def test_pending_call_matches_reply_across_batches(warehouse, deliver):
    log = Log()
    table = alerts.unanswered_calls_table(warehouse)
    calls = [
        log.add(0, "Heartbeat", {}, unique_id=key) for key in ("in time", "too late")
    ]
    deliver(alerts.alert_unanswered_calls, *calls, log.tick(1))
    assert table.read().count() == 0
    replies = [
        log.add(1, None, {}, unique_id="in time"),
        log.add(1.01, None, {}, unique_id="too late"),
    ]
    with crash_before_commit():
        deliver(alerts.alert_unanswered_calls, *replies)
    deliver(alerts.alert_unanswered_calls)
    assert values(table.read(), "unique_id") == ["too late"]


def test_silence_alert_opens_on_inactivity_and_closes_on_next_event(warehouse, deliver):
    log = Log()
    table = alerts.silences_table(warehouse)
    deliver(
        alerts.alert_silences,
        log.tick(0, "quiet"),
        log.tick(1, "busy"),
        log.tick(721, "busy"),
    )
    assert collect_sorted_tuples(
        table.read(), "charger_id", "last_seen", "back_at"
    ) == [("quiet", at(0), None)]
    deliver(alerts.alert_silences, log.tick(800, "quiet"))
    assert collect_sorted_tuples(
        table.read(), "charger_id", "last_seen", "back_at"
    ) == [("quiet", at(0), at(800))]


def test_inactive_chargers_expire_from_published_overview(warehouse, deliver):
    table = live.overview_table(warehouse)
    start_line = (1, at(0), 'c1 : [2,"u","StartTransaction",{"connectorId":1}]')
    deliver(live.publish_overview, start_line, (2, at(61), "broken"), schema=FEED_LINES)
    assert collect_sorted_tuples(table.read(), "charger_id", "in_session") == [
        ("c1", True)
    ]
    deliver(live.publish_overview, (3, at(61), 'c2 : [3,"u",{}]'), schema=FEED_LINES)
    assert collect_sorted_tuples(table.read(), "charger_id", "in_session") == [
        ("c2", False)
    ]
    assert values(live.overview_line_counts_table(warehouse).read(), "skipped") == [
        0,
        1,
    ]
