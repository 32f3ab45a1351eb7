"""Tests for streaming state persisted across micro-batches, and the state I/O of each batch."""

import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.functions import unix_micros

from plugtrace.plans.archive import archive_new, prune_landing
from plugtrace.plans.landing import land_events
from plugtrace.sources.tables import Table
from plugtrace.streaming import state
from plugtrace.streaming.batches import Job, Ledger
from plugtrace.streaming.replay import replay
from plugtrace.streaming.sessions import refresh_gold, track_sessions
from plugtrace.streaming.state import KeyedState
from tests.compare import collect_sorted_tuples, values
from tests.crashes import crash_in
from tests.test_streaming import assert_equal_to_full_build
from tests.traffic import Log, RandomTrafficGenerator, make_dataframe

MINUTES_PER_DAY = 1440


def run_session_tracking(warehouse, rows):
    land_events(
        warehouse, make_dataframe(warehouse.spark, rows), f"from-{rows[0]['event_id']}"
    )
    track_sessions(warehouse.landing.stream(), warehouse).awaitTermination()


def test_state_matches_dict_across_compactions_and_retries(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(state, "PARTS_PER_MERGE", 2)
    monkeypatch.setattr(state, "PROBED_KEYS", 8)
    rng, keys, expected = random.Random(0), [None, *range(14)], {}
    job = Job(warehouse, "job")
    schema = "key bigint, value bigint"
    for batch_id in range(8):
        keyed_state = KeyedState(job, schema, ["key"], batch_id)
        updates = {key: batch_id for key in rng.sample(keys, 4)}
        for _ in range(1 + batch_id % 2):
            keyed_state.update(make_dataframe(spark, updates.items(), schema))
        assert dict(keyed_state.read().collect()) == expected
        for lookup_keys in (keys[:5], keys[3:]):
            actual = keyed_state.look_up(
                make_dataframe(spark, zip(lookup_keys), "key bigint")
            ).collect()
            assert sorted(map(tuple, actual), key=str) == sorted(
                ((key, expected[key]) for key in lookup_keys if key in expected),
                key=str,
            )
        expected |= updates


def test_late_stops_skip_history_and_batch_writes_only_affected_keys(warehouse):
    log = Log()
    state_dir = Path(warehouse.state_folder("track_sessions"))
    for i in range(50):
        log.start(0, 1, transaction=1, charger=f"c{i}")
    log.tick(30 * MINUTES_PER_DAY)
    run_session_tracking(warehouse, log.rows)
    for file in state_dir.glob("ledger-*/*/*/*.parquet"):
        file.write_text("made unreadable for this test")

    files_before = set(state_dir.rglob("*.parquet"))
    run_session_tracking(
        warehouse,
        [log.stop(31 * MINUTES_PER_DAY, transaction) for transaction in (99, 1)],
    )
    assert values(
        warehouse.sessions.read().filter("status = 'completed'"), "charger_id"
    ) == ["c1"]
    for state_name, expected_count in {"links": 0, "standing": 2}.items():
        new_files = set(state_dir.glob(f"{state_name}/*/*.parquet")) - files_before
        assert (
            sum(pq.read_metadata(file).num_rows for file in new_files) == expected_count
        )


def test_link_invalidated_by_late_frame_is_removed(warehouse):
    log = Log()
    start = log.start(0, 1)
    log.add(2, None, {"transactionId": 5}, unique_id=start["unique_id"])
    run_session_tracking(warehouse, log.rows)
    run_session_tracking(
        warehouse, [log.add(1, "StartTransaction", {}, unique_id=start["unique_id"])]
    )
    run_session_tracking(warehouse, [log.stop(3, 5)])
    sessions = collect_sorted_tuples(
        warehouse.sessions.read(), "connector_id", "status"
    )
    assert sessions == [(None, "completed"), (1, "active")]


def test_incremental_batches_of_random_traffic_match_full_build(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(state, "PARTS_PER_MERGE", 2)
    monkeypatch.setattr(state, "PROBED_KEYS", 3)
    events = make_dataframe(spark, RandomTrafficGenerator(seed=5).events(500))
    replay(
        events,
        unix_micros("ingest_ts"),
        lambda stream: refresh_gold(stream, warehouse),
        5,
    )
    assert_equal_to_full_build(warehouse, events.toArrow().to_pylist())


def test_batch_is_retried_when_only_an_auxiliary_write_fails(spark, warehouse):
    def refresh():
        archive_new(make_dataframe(spark, log.rows), warehouse.archive)
        refresh_gold(warehouse.archive.stream(), warehouse).awaitTermination()

    log = Log()
    log.start(0, transaction=1)
    log.meter(1, power_kw=7)
    for crash_point in [
        (Table, "add_missing", 1),
        (Ledger, "add"),
        (KeyedState, "update"),
    ]:
        with crash_in(*crash_point):
            refresh()
        assert warehouse.sessions.read().count() == 1
    refresh()
    log.stop(60, 1)
    refresh()
    assert_equal_to_full_build(warehouse, log.rows)


def test_load_ids_are_evicted_after_their_partition_is_deleted(spark, warehouse):
    log = Log()
    job = Job(warehouse, "follower")
    processed_ids = []
    load_counts = []
    for day in range(6):
        events = make_dataframe(
            spark, [log.tick(day * MINUTES_PER_DAY + minutes) for minutes in (0, 1)]
        )
        land_events(warehouse, events, f"day-{day}")
        archive_new(events, warehouse.archive)
        prune_landing(warehouse.landing, warehouse.archive)
        job.start_without_repeats(
            warehouse.landing.stream(),
            ["event_id"],
            lambda batch, _: processed_ids.extend(values(batch, "event_id")),
            every=None,
        ).awaitTermination()
        load_counts.append(
            job.part("loads").carried_into(day + 1, "load_id string").count()
        )
    assert processed_ids == list(range(1, 13)) and load_counts == [1, 2, 2, 2, 2, 2]
