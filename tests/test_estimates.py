"""Tests for approximation error bounds and model performance on held-out data."""

from bisect import bisect_left, bisect_right
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from plugtrace.models.clusters import cluster_sessions
from plugtrace.models.fault_risk import score_fault_risk
from plugtrace.models.power_curve import score_recent_readings
from plugtrace.protocol import MEASURANDS
from plugtrace.queries import models, profiling
from plugtrace.schemas import READINGS, SESSIONS
from tests.brute_force import basics
from tests.brute_force.fleet import expand_by_grain
from tests.compare import assert_rows, collect_rows, collect_sorted_tuples, values
from tests.traffic import NOON, make_dataframe


def test_quantile_rank_error_is_within_half_a_percent(spark, fleet_snapshot):
    rows = collect_rows(
        profiling.measurand_quantiles_approx(spark, fleet_snapshot.folder)
    )
    assert len(rows) == 6 * len(MEASURANDS)
    frames = fleet_snapshot.measurands()
    for row in rows:
        sorted_values = sorted(
            map(float, basics.non_null_values(frames, row["measure"]))
        )
        quantile = row["percent"] / 100
        assert row["value_count"] == len(sorted_values)
        assert (
            bisect_left(sorted_values, row["estimate"])
            <= (quantile + 0.005) * len(sorted_values) + 1
        )
        assert (
            bisect_right(sorted_values, row["estimate"])
            >= (quantile - 0.005) * len(sorted_values) - 1
        )


@pytest.mark.parametrize("traffic", ["fleet_snapshot", "unruly_snapshot"])
def test_distinct_counts_are_within_five_percent(spark, request, traffic):
    snapshot = request.getfixturevalue(traffic)
    period_groups = basics.group_rows(
        expand_by_grain(snapshot.events, "ingest_day"), "period"
    )
    events_by_period = {"all": snapshot.events} | {
        group[0]["period"]: group for group in period_groups
    }
    rows = collect_rows(profiling.distinct_counts_approx(spark, snapshot.folder))
    assert sorted(row["period"] for row in rows) == sorted(events_by_period)
    for row in rows:
        events = events_by_period[row["period"]]
        assert row["landed"] == len(events)
        for column, key in (("chargers", "charger_id"), ("distinct_frames", "frame")):
            assert row[column] == pytest.approx(
                len(basics.group_rows(events, key)), rel=0.05
            )


def test_clustering_converges_and_beats_energy_quartile_baseline(spark, fleet_snapshot):
    assignments = {
        row["start_event_id"]: row
        for row in collect_rows(models.session_clusters(spark, fleet_snapshot.folder))
    }
    sessions = [
        s
        for s in fleet_snapshot.sessions
        if (s["duration"] or 0) > 0 and s["total_energy_kwh"] > 0
    ]
    sessions = basics.sort_rows(sessions, "total_energy_kwh", "start_event_id")
    assert len(assignments) == len(sessions)
    features = np.array(
        [[s["duration"], s["total_energy_kwh"], s["peak_power"]] for s in sessions],
        float,
    )
    features[:, :2] = np.log(features[:, :2])
    features = (features - features.mean(0)) / features.std(0)

    labels = np.array(
        [assignments[session["start_event_id"]]["cluster"] for session in sessions]
    )
    centroids = np.array([features[labels == cluster].mean(0) for cluster in range(4)])
    distances = np.linalg.norm(features[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(sessions)), labels]
    assert [
        assignments[session["start_event_id"]]["distance"] for session in sessions
    ] == pytest.approx(assigned_distances)
    assert np.mean(assigned_distances == distances.min(1)) >= 0.99
    assert np.sum(assigned_distances**2) <= sum(
        np.sum((quartile - quartile.mean(0)) ** 2)
        for quartile in np.array_split(features, 4)
    )


@pytest.mark.parametrize(
    "peaks, clusters", [([], 0), ([1] * 9 + [2, 3], 3), ([1] * 30 + [2, 30, 60, 90], 4)]
)
def test_clustering_handles_few_distinct_sessions(spark, peaks, clusters):
    base_session = {"charger_id": "c", "duration": 60.1, "total_energy_kwh": 0.1}
    sessions = [
        base_session | {"start_event_id": n, "peak_power": peak}
        for n, peak in enumerate(peaks)
    ]
    assignments = collect_sorted_tuples(
        cluster_sessions(make_dataframe(spark, sessions, SESSIONS)),
        "start_event_id",
        "cluster",
    )
    assert len({cluster for _, cluster in assignments}) == clusters
    assert len({(peaks[n], cluster) for n, cluster in assignments}) == len(set(peaks))


def test_power_model_beats_mean_baseline_on_held_out_days(spark, fleet_snapshot):
    readings = [
        r
        for r in fleet_snapshot.build_session_readings()
        if None not in (r["power_kw"], r["soc_pct"])
    ]
    cutoff = fleet_snapshot.newest.date() - timedelta(days=3)
    train_mean = float(
        basics.mean([r["power_kw"] for r in readings if r["day"] <= cutoff])
    )
    scored = models.charging_curve_model(spark, fleet_snapshot.folder)
    ids, actual, predicted = np.array(
        collect_sorted_tuples(scored, "event_id", "power_kw", "expected_kw")
    ).T
    assert list(ids) == sorted(r["event_id"] for r in readings if r["day"] > cutoff)
    assert np.linalg.norm(actual - predicted) <= 0.9 * np.linalg.norm(
        actual - train_mean
    )


@pytest.mark.parametrize("trained, expected", [(True, 40), (False, 0)])
def test_power_model_has_no_target_leakage(spark, trained, expected):
    today = NOON.date()
    train_row = {
        "charger_id": "old",
        "soc_pct": 50,
        "power_kw": 40,
        "day": today - timedelta(days=3),
    }
    holdout_row = {
        "charger_id": "new",
        "soc_pct": 50,
        "power_kw": 999,
        "day": today - timedelta(days=2),
    }
    readings = make_dataframe(
        spark,
        [train_row] * trained + [holdout_row],
        f"{READINGS}, power_offered_w double",
    )
    assert values(score_recent_readings(readings, lit(today)), "expected_kw") == [
        expected
    ]


def test_fault_risk_model_meets_minimum_auc(spark, fleet_snapshot):
    scored = models.fault_risk_model(spark, fleet_snapshot.folder)
    fault_keys = {
        (fault["charger_id"], fault["day"]) for fault in fleet_snapshot.fault_events()
    }
    days = [fleet_snapshot.newest.date() - timedelta(days=n) for n in (1, 2, 3)]
    expected_keys = {
        (e["charger_id"], day)
        for day in days
        for e in fleet_snapshot.events
        if e["ingest_day"] < day
    }
    assert_rows(
        scored,
        [
            {"charger_id": c, "day": d, "faulted": (c, d) in fault_keys}
            for c, d in expected_keys
        ],
    )

    faulted, risk = np.array(collect_sorted_tuples(scored, "faulted", "risk")).T
    assert 0 < risk.min() and risk.max() < 1
    margins = risk[faulted == 1, None] - risk[faulted == 0]
    assert np.mean(np.sign(margins) + 1) / 2 >= 0.65


def test_fault_risk_has_no_lookahead_bias(spark, fleet_snapshot):
    day = fleet_snapshot.newest.date() - timedelta(days=3)
    masked_events = [
        e if e["ingest_day"] < day else e | {"payload": "{}"}
        for e in fleet_snapshot.events
    ]
    risks = [
        collect_sorted_tuples(
            score_fault_risk(
                make_dataframe(spark, basics.select_event_columns(events))
            ).filter(col("day") == day),
            "charger_id",
            "risk",
        )
        for events in (fleet_snapshot.events, masked_events)
    ]
    assert risks[0] == risks[1] != []
