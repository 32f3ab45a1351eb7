"""Tests for ID allocation, receipts and concurrent writers. Corrupt lines and files are synthetic."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from plugtrace.plans import loads
from plugtrace.plans.archive import archive_days
from plugtrace.plans.landing import ingest_report, land_feed_lines, load_log_files
from plugtrace.plans.loads import Load
from plugtrace.schemas import FEED_LINES
from plugtrace.sources.marks import HighWaterMark, DurableRecord
from plugtrace.sources.snapshot import read_feed_stream
from plugtrace.sources.tables import Table
from plugtrace.streaming.ingest import run_writer, watch_drop_folder
from plugtrace.streaming.text_feed import TextFeed
from tests.compare import data_files, collect_sorted_tuples, values
from tests.crashes import crash_in
from tests.traffic import Log, at, make_dataframe, write_snapshot

LINE = 'c : [3,"u",{}]'


def land_batch(warehouse, load_id, source="feed"):
    lines = [(1, at(0), LINE), (2, at(0), "broken"), (3, at(0), LINE)]
    land_feed_lines(
        warehouse, make_dataframe(warehouse.spark, lines, FEED_LINES), source, load_id
    )


def test_durable_record_survives_torn_write(spark, tmp_path):
    record = DurableRecord(spark, str(tmp_path / "note"))
    assert record.read() == {}
    for number in range(4):
        record.write({"number": number})
    (tmp_path / "note" / "1").write_text('[5, {"numb')
    assert record.read() == {"number": 3}
    record.write({"number": "ü"})
    assert record.read() == {"number": "ü"} and len(list(tmp_path.glob("note/*"))) == 2


def test_concurrent_id_allocations_do_not_overlap(spark, tmp_path):
    high_water_mark = HighWaterMark(spark, str(tmp_path / "mark"), lambda: 100)
    with ThreadPoolExecutor(8) as pool:
        id_offsets = sorted(pool.map(high_water_mark.advance, [3] * 200))
    assert id_offsets == list(range(100, 700, 3))
    high_water_mark.cover(5)
    assert [path.name for path in tmp_path.glob("mark/[!_]*")] == ["700"]


def test_ids_start_above_rows_written_without_load(spark, warehouse):
    archive_days(
        make_dataframe(spark, [Log().tick(0) | {"event_id": 70}]), warehouse.archive
    )
    land_batch(warehouse, "first")
    assert values(warehouse.landing.read(), "event_id") == [71, 73]


def test_batch_does_not_read_earlier_loads_and_writer_state_stays_bounded(
    warehouse, tmp_path
):
    state_entry_counts = set()
    for load_index in range(4):
        land_batch(warehouse, f"load-{load_index}")
        event_ids = values(
            warehouse.landing.below(at(0).date()).read([f"load-{load_index}"]),
            "event_id",
        )
        assert event_ids == [3 * load_index + 1, 3 * load_index + 3]
        for file in data_files(warehouse.landing) | data_files(warehouse.receipts):
            file.write_text("made unreadable for this test")
        state_entry_counts.add(len(list(Path(warehouse.root, "_writers").rglob("*"))))
    assert len(state_entry_counts) == 1

    (tmp_path / "ocpp-data-1.txt").write_text(LINE)
    watch_drop_folder(str(tmp_path), warehouse).awaitTermination()
    assert values(warehouse.receipts.read([loads.FILES]), "last_event_id") == [13]


@pytest.mark.parametrize("owner, step", [(loads, "publish_events"), (Load, "_file")])
def test_retried_batch_keeps_ids_despite_interleaved_writer(warehouse, owner, step):
    with crash_in(owner, step):
        land_batch(warehouse, "stopped", "a")
    land_batch(warehouse, "between", "b")
    files_before = data_files(warehouse.landing)
    for _ in range(2):
        land_batch(warehouse, "stopped", "a")
    assert files_before <= data_files(warehouse.landing)
    rows = collect_sorted_tuples(warehouse.landing.read(), "event_id", "writer")
    assert rows == [(1, "a"), (3, "a"), (4, "b"), (6, "b")]
    assert (
        collect_sorted_tuples(ingest_report(warehouse, "writer"), "ingested", "skipped")
        == [(2, 1)] * 2
    )


def test_loader_resumes_after_crash_but_reloads_after_success(warehouse, tmp_path):
    (tmp_path / "log").write_text(LINE)
    with crash_in(Load, "_file"):
        load_log_files(warehouse, [str(tmp_path / "log")])
    for expected in ([1], [1, 2]):
        assert values(
            load_log_files(warehouse, [str(tmp_path / "log")]), "ingested"
        ) == [1]
        assert values(warehouse.landing.read(), "event_id") == expected


def test_receipts_are_compacted_and_counted_once_after_crash(warehouse, monkeypatch):
    monkeypatch.setattr(loads, "LOADS_PER_PAGE", 3)
    for load_index in range(7):
        if load_index == 3:
            with crash_in(Table, "clear_all"):
                land_batch(warehouse, "load-3")
            assert values(ingest_report(warehouse), "total") == [9]
        land_batch(warehouse, f"load-{load_index}")
    assert values(ingest_report(warehouse), "total") == [21]
    assert (
        len(data_files(warehouse.receipts)) == 3
        and warehouse.receipts.read().count() == 7
    )


def test_all_writer_types_run_concurrently_with_reader_and_failing_writer(
    spark, warehouse, tmp_path
):
    write_snapshot(tmp_path, feed_lines=[(7 * n, at(n * 100), LINE) for n in range(30)])
    log_file = tmp_path / "log"
    log_file.write_text(f"{LINE}\nbroken\n" * 30)
    sources = {
        "first": read_feed_stream(spark, str(tmp_path)),
        "second": read_feed_stream(spark, str(tmp_path)),
        "text": TextFeed(str(log_file), max_bytes=300),
        "files": [str(log_file)],
        "failing": [str(tmp_path / "missing")],
    }
    with ThreadPoolExecutor(len(sources)) as pool:
        futures = {
            name: pool.submit(run_writer, name, source, warehouse)
            for name, source in sources.items()
        }
        row_counts = []
        while not all(future.done() for future in futures.values()):
            row_counts.append(warehouse.landing.read().count())
    assert row_counts == sorted(row_counts) and futures.pop("failing").exception()
    assert [values(future.result(), "ingested") for future in futures.values()] == [
        [30]
    ] * 4

    rows = collect_sorted_tuples(
        warehouse.landing.read(), "writer", "source_seq", "event_id"
    )
    assert len({event_id for *_, event_id in rows}) == len(rows) == 120
    assert rows == sorted(rows, key=lambda row: row[::2])


def test_rejects_invalid_writer_name(warehouse):
    with pytest.raises(ValueError, match="plain name"):
        load_log_files(warehouse, [], writer="../other")
