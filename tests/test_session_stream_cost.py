"""Tests that session streams keep only relevant frames in state, off-heap. Traffic is synthetic."""

from pyspark.sql.functions import spark_partition_id

from plugtrace.plans.landing import land_events
from plugtrace.streaming.replay import replay
from plugtrace.streaming.sessions import refresh_gold, track_sessions
from tests.compare import values
from tests.traffic import Log, at, make_dataframe

STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
CLOCK_ROWS = 2


def run_and_get_state(start_query, warehouse, rows):
    land_events(
        warehouse, make_dataframe(warehouse.spark, rows), f"from-{rows[0]['event_id']}"
    )
    query = start_query(warehouse.landing.stream(), warehouse)
    query.awaitTermination()
    (state_metrics,) = query.lastProgress["stateOperators"]
    return state_metrics


def test_state_holds_only_frames_relevant_to_the_job(warehouse):
    log = Log()
    log.start(0, transaction=1)
    log.again(log.meter(1, power_kw=7), 2)
    log.status(3, "Faulted", "GroundFailure")
    log.status(4, "Available")
    log.tick(90)
    assert (
        run_and_get_state(track_sessions, warehouse, log.rows)["numRowsTotal"]
        == 3 + CLOCK_ROWS
    )
    assert values(warehouse.sessions.read(), "status") == ["incomplete"]
    assert (
        run_and_get_state(refresh_gold, warehouse, log.rows)["numRowsTotal"]
        == 4 + CLOCK_ROWS
    )


def test_duplicate_frame_advances_clock_when_payload_timestamps_are_missing(warehouse):
    log = Log()
    start = log.add(0, "StartTransaction", {"connectorId": 1})
    for row, expected_status in [
        (start, "active"),
        (log.again(start, 90), "incomplete"),
        (
            log.add(91, None, {"transactionId": "x", "currentTime": at(5).isoformat()}),
            "active",
        ),
    ]:
        run_and_get_state(track_sessions, warehouse, [row])
        assert values(warehouse.sessions.read(), "status") == [expected_status]


def test_state_store_defaults_to_rocksdb_when_provider_is_unset(
    spark, warehouse, setting
):
    setting(STATE_STORE_PROVIDER_KEY, spark.conf.get(STATE_STORE_PROVIDER_KEY))
    spark.conf.unset(STATE_STORE_PROVIDER_KEY)
    state_metrics = run_and_get_state(track_sessions, warehouse, [Log().start(0)])
    assert "rocksdbPutCount" in state_metrics["customMetrics"]
    assert spark.conf.get(STATE_STORE_PROVIDER_KEY, None) is None


def test_large_batch_is_split_into_more_tasks_than_cores(spark, monkeypatch):
    monkeypatch.setattr("plugtrace.streaming.replay._TASK_BYTES", 64 << 10)
    monkeypatch.setattr("plugtrace.streaming.replay._ROW_GROUP_BYTES", 16 << 10)
    num_cores = spark.sparkContext.defaultParallelism
    rows_per_task = []
    df = spark.range(num_cores * 4_000).selectExpr(
        "id", "sha2(string(id), 256) AS payload"
    )

    def record_partition_sizes(batch, _):
        rows_per_task.extend(
            values(batch.groupBy(spark_partition_id()).count(), "count")
        )

    def start_query(stream):
        return (
            stream.writeStream.foreachBatch(record_partition_sizes)
            .trigger(availableNow=True)
            .start()
        )

    replay(df, df["id"], start_query, deliveries=1)
    assert sum(rows_per_task) == num_cores * 4_000 and max(rows_per_task) < 2_000
