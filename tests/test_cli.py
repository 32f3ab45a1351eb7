"""End-to-end CLI tests, from log ingestion to reports."""

import pyarrow.parquet as pq
import pytest

from plugtrace.cli import main
from plugtrace.schemas import RAW_EVENTS
from tests.traffic import NOON, Log, make_arrow_table


def format_log_lines(rows):
    actions = [f'"{row["action"]}",' if row["action"] else "" for row in rows]
    return "\n".join(
        f'c1 : [{row["msg_type"]},"{row["unique_id"]}",{action}{row["payload"]}]'
        for row, action in zip(rows, actions)
    )


@pytest.fixture
def shown(tmp_path):
    """Provide a helper that runs a command on the test warehouse and returns selected columns."""

    def run_command(command, *columns):
        main(
            [command, str(tmp_path / "warehouse"), "--output", str(tmp_path / command)]
        )
        return [
            *zip(
                *pq.read_table(tmp_path / command, columns=[*columns])
                .to_pydict()
                .values()
            )
        ]

    return run_command


def test_log_file_to_ranking_end_to_end(spark, tmp_path, capsys, shown):
    log = Log()
    log.start(0, transaction=1)
    log.meter(1, power_kw=7.25)
    log.stop(60, 1)
    (tmp_path / "log.txt").write_text(format_log_lines(log.rows))

    warehouse_path = str(tmp_path / "warehouse")
    main(["load", warehouse_path, str(tmp_path / "log.txt")])
    main(["archive", warehouse_path])
    main(["build", warehouse_path, "--days", "2026-03-30"])
    main(
        [
            "ranking",
            warehouse_path,
            "--period",
            "2026-03",
            "--output",
            str(tmp_path / "ranking"),
        ]
    )
    (row,) = pq.read_table(tmp_path / "ranking").to_pylist()
    assert (row["charger_id"], row["energy_kwh"], row["energy_rank"]) == ("c1", 7.25, 1)
    assert shown("totals", "period", "energy_kwh") == [
        ("2026-03-30", 7.25),
        ("2026-03", 7.25),
    ]
    assert shown("coverage", "last_day", "chargers") == [(NOON.date(), 1)]
    assert shown("repair", "landing_rows", "missing_before") == [(4, 0)]

    capsys.readouterr()
    main(["sql", warehouse_path, "SELECT session_id FROM gold_sessions"])
    assert "c1|1|2026-03-30T12:00:00+00:00" in capsys.readouterr().out


def test_text_feed_is_ingested_exactly_once_and_reports_active_session(
    spark, tmp_path, shown
):
    log, feed_dir = Log(), tmp_path / "feed"
    log.start(0, transaction=1)
    log.meter(1, energy_register_kwh=10)
    log.meter(2, energy_register_kwh=10.5)
    feed_dir.mkdir()
    for file_index, rows in enumerate([log.rows[:3], log.rows[3:]]):
        (feed_dir / f"{file_index}.txt").write_text(
            format_log_lines(rows) + "\na broken line, made up"
        )
        main(
            ["consume", str(tmp_path / "warehouse"), str(feed_dir), "--format", "text"]
        )
    assert shown("newest", "event_id", "unique_id") == [
        (4, "m4"),
        (3, "m3"),
        (2, "m1"),
        (1, "m1"),
    ]
    assert shown("curve", "point_no", "cumulative_energy_kwh") == [(1, 0), (2, 0.5)]
    assert shown("live-totals", "frames", "chargers_in_session") == [(4, 1)]


def test_report_runs_on_snapshot(spark, unruly_snapshot, capsys):
    main(["report", "stop_reasons", unruly_snapshot.folder])
    assert "Local" in capsys.readouterr().out


def test_cycle_populates_audit_history_and_headline_reports(spark, tmp_path, shown):
    log = Log()
    log.start(0, transaction=1)
    log.meter(1, power_kw=7.25)
    log.stop(60, 1)
    pq.write_table(make_arrow_table(log.rows, RAW_EVENTS), tmp_path / "events.parquet")
    main(
        [
            "cycle",
            str(tmp_path / "warehouse"),
            "--events",
            str(tmp_path / "events.parquet"),
        ]
    )
    main(["publish", str(tmp_path / "warehouse")])
    assert shown("as-of", "day", "total_energy_kwh") == [(NOON.date(), 7.25)]
    assert shown("audit", "finding") == shown("receipts", "source") == []
    assert shown("compact", "closed", "files_after") == [(False, 1)]
    main(["compact", str(tmp_path / "warehouse"), "--readings"])
    assert shown("reconcile", "rebuilt_rows", "drifted") == [(1, False)] * 3
    assert ("month", 7.25) in shown("headlines", "section", "energy_kwh")
