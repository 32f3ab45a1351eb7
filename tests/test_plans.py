"""Tests for the physical plan properties that job performance depends on."""

import re

import pytest
from pyspark.sql.functions import col, raise_error, when

from plugtrace import runtime
from plugtrace.operators.lines import decode_frames
from plugtrace.operators.live import (
    get_latest_events,
    filter_latest_partition,
    filter_live_window,
)
from plugtrace.operators.payloads import measurands
from plugtrace.operators.replays import dedup_frames
from plugtrace.operators.tracing import (
    extract_boundary_frames,
    link_replies_to_connectors,
    resolve_stops,
)
from plugtrace.plans.landing import land_events
from plugtrace.sources.snapshot import feed_lines, raw_events


@pytest.fixture
def plan(capsys, setting):
    setting("spark.sql.maxMetadataStringLength", 1000)

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def events(spark, unruly_snapshot):
    return raw_events(spark, unruly_snapshot.folder)


def test_typed_views_parse_once_without_a_shuffle(plan, events):
    plan_text = plan(measurands(events).filter("power_kw > 1").filter("soc_pct < 80"))
    assert plan_text.count("from_json(StructField(items") == 1
    assert "EqualTo(action,MeterValues)" in plan_text
    assert "Exchange" not in plan_text and "Python" not in plan_text


def test_decoding_parses_once_without_a_shuffle(plan, spark, unruly_snapshot):
    plan_text = plan(decode_frames(feed_lines(spark, unruly_snapshot.folder)))
    assert (
        len(
            re.findall(
                r"array\(_body#\d+\), lambdafunction\(coalesce\(.*?parseJson", plan_text
            )
        )
        == 1
    )
    assert "Exchange" not in plan_text and "Python" not in plan_text


def test_partial_dedup_and_payload_pruning_run_before_the_shuffle(plan, events):
    plan_text = plan(dedup_frames(events, "power_kw").select("event_id", "power_kw"))
    _, pre_shuffle_plan = plan_text.split("Exchange")
    assert re.search(r"WindowGroupLimit .* Partial", pre_shuffle_plan)
    shuffled_columns = re.search(r"Project \[(.*)", pre_shuffle_plan).group(1)
    assert not re.search(r"\bpayload#", shuffled_columns)


def test_latest_events_apply_group_limit_before_the_shuffle(plan, events):
    assert re.search(
        r"Exchange .*\n.*WindowGroupLimit .* Partial", plan(get_latest_events(events))
    )


def test_live_window_uses_partition_pruning_and_predicate_pushdown(
    plan, events, warehouse
):
    land_events(warehouse, events, "all")
    plan_text = plan(filter_live_window(warehouse.landing.read()))
    assert re.search(r"PartitionFilters: \[.*ingest_day#\d+ >= 2026", plan_text)
    assert "GreaterThanOrEqual(ingest_ts" in plan_text


def test_latest_partition_filter_scans_a_single_partition(plan, events, warehouse):
    land_events(warehouse, events, "all")
    plan_text = plan(filter_latest_partition(warehouse.landing.read()))
    assert re.search(r"PartitionFilters: \[.*ingest_day#\d+ = 2026", plan_text)


def test_links_and_stops_are_resolved_without_reading_meter_payloads(events):
    fail_on_meter_read = when(
        col("action") == "MeterValues", raise_error("a meter frame was read")
    )
    frames = extract_boundary_frames(
        events.withColumn("payload", fail_on_meter_read.otherwise(col("payload")))
    )
    assert (
        link_replies_to_connectors(frames).count() > 0
        and resolve_stops(frames).count() > 0
    )


def test_broadcast_if_small_respects_row_threshold(plan, spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    for extra_rows, is_broadcast in ((0, True), (1, False)):
        right_df = runtime.broadcast_if_small(
            spark.range(runtime.BROADCAST_ROWS + extra_rows)
        )
        assert (
            "Broadcast" in plan(spark.range(9).join(right_df, "id"))
        ) == is_broadcast
