"""Tests for the jobs that read text log files, using dirty input data."""

import shutil

import pytest

from plugtrace.operators.profiling import log_profile
from plugtrace.plans.history import run_history
from plugtrace.plans.landing import ingest_report, land_events
from plugtrace.sources import files, snapshot
from plugtrace.sources.logs import file_names, read_logs
from plugtrace.streaming import ingest
from tests.compare import assert_rows, values
from tests.crashes import crash_in


@pytest.fixture(scope="module")
def drop_folder(unruly_snapshot, tmp_path_factory):
    folder = tmp_path_factory.mktemp("drop")
    for file, lines in unruly_snapshot.log_files():
        text = "".join(line["line_text"] + "\n" for line in lines)
        (folder / file["file_name"]).write_text(text, encoding="utf-8")
    return folder


def test_log_profile_summarizes_each_file(spark, unruly_snapshot, drop_folder):
    paths = {path.name: str(path) for path in drop_folder.glob("ocpp-*")}
    profile = log_profile(
        read_logs(spark, [*paths.values()]), file_names(spark, [*paths.values()])
    )
    assert_rows(
        profile,
        [row for row in unruly_snapshot.log_profile() if row["file_name"] in paths],
    )


def test_history_ingests_files_and_feed_idempotently(
    spark, unruly_snapshot, drop_folder, warehouse, tmp_path
):
    folder = unruly_snapshot.folder
    (tmp_path / "feed_lines.parquet").mkdir()
    shutil.copy(
        f"{folder}/feed_lines.parquet",
        tmp_path / "feed_lines.parquet" / "part-0.parquet",
    )
    feed = snapshot.read_feed_stream(spark, str(tmp_path))
    arrivals = snapshot.drop_files(spark, folder)
    land_events(warehouse, snapshot.raw_events(spark, folder), "earlier")
    for _ in range(2):
        ranking = run_history(warehouse, str(drop_folder), feed, arrivals=arrivals)
        assert_rows(ranking, unruly_snapshot.logs_to_fleet_ranking())

    report = ingest_report(warehouse).withColumnRenamed("source", "file_name")
    expected_files = unruly_snapshot.ingest_new_files()
    assert_rows(report.filter("file_name != 'feed'"), expected_files)
    expected_names = {file["file_name"] for file in expected_files}
    landed_events = warehouse.landing.read().filter("source != 'feed'")
    assert_rows(
        landed_events.withColumnsRenamed(
            {"source": "file_name", "source_seq": "frame_no"}
        ),
        [
            row
            for row in unruly_snapshot.load_log_files()
            if row["file_name"] in expected_names
        ],
        json_columns=["payload"],
    )


def test_folder_scan_makes_no_per_file_jvm_calls(warehouse, tmp_path, monkeypatch):
    folder = tmp_path / "drop"
    requested_paths = []
    original_locate = files.locate
    folder.mkdir()
    for i in range(3):
        (folder / f"ocpp-data-{i}.txt").write_text(
            'c : [3,"u",{}]\n'
        )  # Synthetic frame.

    def spy_locate(spark, path):
        requested_paths.append(path)
        return original_locate(spark, path)

    monkeypatch.setattr(files, "locate", spy_locate)
    with crash_in(ingest, "land_files"):
        ingest.watch_drop_folder(str(folder), warehouse).awaitTermination()
    (folder / "ocpp-data-1.txt").unlink()
    ingest.watch_drop_folder(str(folder), warehouse).awaitTermination()
    assert values(warehouse.landing.read(), "source") == [
        "ocpp-data-0.txt",
        "ocpp-data-2.txt",
    ]
    assert not [path for path in requested_paths if path.endswith(".txt")]
