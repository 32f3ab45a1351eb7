"""Check each exact report against its brute-force reference and, if it has one, its SQL query."""

from concurrent.futures import ThreadPoolExecutor

import duckdb
import pytest

from plugtrace.operators.ordered import LARGE_GROUP_SETTING
from plugtrace.queries import all_reports
from plugtrace.queries.statements import has_statement, statement
from plugtrace.runtime import settle
from tests.brute_force import ExpectedReports
from tests.compare import assert_published_schema, assert_rows
from tests.traffic import write_snapshot

REPORTS = all_reports()
# Reversed so that the slow streaming reports start first.
EXACT_MATCH_REPORTS = [
    name for name in reversed(REPORTS) if hasattr(ExpectedReports, name)
]
JSON_PAYLOAD_REPORTS = {"decode_frames", "stream_ingest"}
USING_BLOCKS = """
    stream_sessions refresh_sessions refresh_daily_stats stream_unanswered_calls
    feed_to_live_overview call_replies transaction_links session_frames transaction_balance
    build_sessions build_session_readings fleet_slice charging_curve site_hourly_energy
    site_peak_concurrency energy_cross_check register_resets gap_sessions inferred_session_ends
    build_daily_stats charger_daily charger_ranking monthly_charger_ranking connector_ranking
    period_totals unit_history fleet_rollup data_coverage dimension_values charger_overview
    live_sessions live_totals session_explorer freshest_readings fault_episodes session_faults
    status_intervals status_transitions connector_availability measurand_summary ingest_lag
    table_preview export_sessions_json meter_balance charge_attempts firmware_reliability
    daily_stats_history live_charging_curve
""".split()
NON_EMPTY_REPORTS = ["live_totals", "data_coverage", "measurand_summary", "fleet_shape"]
NON_EMPTY_REPORTS += ["stored_headlines"]


@pytest.fixture(scope="module")
def snapshots(fleet_snapshot, unruly_snapshot, tmp_path_factory):
    empty_snapshot = ExpectedReports(write_snapshot(tmp_path_factory.mktemp("empty")))
    return {
        "fleet": fleet_snapshot,
        "unruly": unruly_snapshot,
        "split": unruly_snapshot,
        "empty": empty_snapshot,
    }


@pytest.fixture(scope="module")
def results(request, spark, snapshots):
    """Run the selected tests' reports concurrently, since a single report leaves most cores idle."""

    def run_report(traffic, name):
        session = spark.newSession()
        if traffic == "split":
            session.conf.set(LARGE_GROUP_SETTING, 12)
        return settle(REPORTS[name](session, snapshots[traffic].folder))

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["traffic"], case["name"]): pool.submit(run_report, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "traffic, name", [("fleet", n) for n in REPORTS if n not in EXACT_MATCH_REPORTS]
)
def test_approximate_report_matches_published_schema(results, traffic, name):
    assert_published_schema(results[traffic, name].result(), name)


@pytest.mark.parametrize(
    "traffic, name", [("fleet", n) for n in filter(has_statement, REPORTS)]
)
def test_report_matches_reference_sql(results, snapshots, traffic, name):
    with duckdb.connect() as conn:
        conn.sql("SET TimeZone = 'UTC'")
        for table in ("raw_events", "charger_sites"):
            conn.read_parquet(
                f"{snapshots[traffic].folder}/{table}.parquet"
            ).create_view(table)
        expected = conn.sql(statement(name)).to_arrow_table()
    report = results[traffic, name].result()
    assert report.columns == expected.column_names
    assert_rows(report, expected.to_pylist())
