"""Tests for archive compaction, including crash recovery and consumers at different offsets."""

import shutil

import pytest

from plugtrace.plans import compaction
from plugtrace.plans.archive import archive_days, archive_new
from plugtrace.plans.compaction import compact_archive
from plugtrace.sources import files
from plugtrace.sources.marks import DurableRecord
from plugtrace.sources.tables import Table
from plugtrace.streaming.batches import Job
from tests.compare import assert_rows, data_files, collect_sorted_tuples, values
from tests.crashes import crash_in
from tests.traffic import Log, at, make_dataframe

MINUTES_PER_DAY = 1440
FIRST = at(0).date()
SECOND = at(MINUTES_PER_DAY).date()


class ArchiveRuns(Log):
    """Event log builder that appends each frame to the archive in a separate run."""

    def __init__(self, archive):
        super().__init__()
        self.archive = archive

    def run(self, *minutes):
        for minute in minutes:
            archive_new(
                make_dataframe(self.archive.spark, [self.tick(minute)]), self.archive
            )


class ArchiveConsumer:
    """Streaming consumer that collects the event IDs it reads from the archive."""

    def __init__(self, warehouse, name):
        self.job, self.ids = Job(warehouse, name), []

    def take(self, batch_df, _):
        self.ids += values(batch_df, "event_id")

    def read_plainly(self):
        self.job.start(
            self.job.warehouse.archive.stream(), self.take, None
        ).awaitTermination()
        return self.ids

    def read(self):
        stream = self.job.warehouse.archive.stream()
        self.job.start_without_repeats(
            stream, ["event_id"], self.take, None
        ).awaitTermination()
        return self.ids


@pytest.fixture
def runs(warehouse):
    runs = ArchiveRuns(warehouse.archive)
    runs.run(0, 1, 2)
    return runs


def test_compacts_closed_days_to_target_size_once_and_preserves_rows(spark, runs):
    archive = runs.archive
    runs.run(3, 4, 5, MINUTES_PER_DAY, MINUTES_PER_DAY + 1)
    open_day_files = data_files(archive, SECOND)
    partition_bytes = sum(file.stat().st_size for file in data_files(archive, FIRST))
    assert values(compact_archive(archive, days=[SECOND]), "files_after") == [2]

    report = compact_archive(archive, partition_bytes // 2 + 1)
    assert collect_sorted_tuples(report, *report.columns)[0] == (
        FIRST,
        True,
        6,
        partition_bytes,
        2,
    )
    assert (
        data_files(archive, SECOND) == open_day_files
        and len(files_after := data_files(archive)) == 4
    )
    mtimes = {file: file.stat().st_mtime_ns for file in files_after}
    compact_archive(archive, partition_bytes // 2 + 1)
    assert {file: file.stat().st_mtime_ns for file in data_files(archive)} == mtimes
    for archive_fn in (archive_new, archive_days):
        archive_fn(make_dataframe(spark, runs.rows), archive)
        assert_rows(archive.read(), runs.rows)


def test_consumers_read_each_row_exactly_once_from_any_offset(warehouse, runs):
    lagging, caught_up, new_consumer = (
        ArchiveConsumer(warehouse, name) for name in "abc"
    )
    lagging.read()
    runs.run(3, 4, MINUTES_PER_DAY)
    caught_up.read_plainly()
    compact_archive(runs.archive)
    expected_ids = [1, 2, 3, 4, 5, 6]
    assert (
        lagging.read()
        == caught_up.read_plainly()
        == new_consumer.read_plainly()
        == expected_ids
    )

    runs.run(5)
    caught_up.read_plainly()
    assert values(compact_archive(runs.archive), "files_after") == [1, 1]
    assert lagging.read() == caught_up.read_plainly() == [*expected_ids, 7]


@pytest.mark.parametrize(
    "owner, step, after_calls",
    [
        (DurableRecord, "write", 0),
        (Table, "overwrite", 0),
        (files, "publish", 0),
        (DurableRecord, "write", 1),
    ],
)
def test_compaction_recovers_from_crash_at_any_step(
    warehouse, runs, owner, step, after_calls
):
    consumer = ArchiveConsumer(warehouse, "follower")
    runs.run(MINUTES_PER_DAY)
    with crash_in(owner, step, after_calls):
        compact_archive(runs.archive)
    consumer.read_plainly()
    compact_archive(runs.archive)
    assert_rows(runs.archive.read(), runs.rows)
    assert (
        sorted(consumer.read_plainly()) == [1, 2, 3, 4]
        and len(data_files(runs.archive)) == 2
    )


def test_partition_lost_during_overwrite_is_restored_before_append(runs):
    runs.run(MINUTES_PER_DAY)
    with crash_in(Table, "overwrite"):
        compact_archive(runs.archive)
    # Simulate a crash between the delete and rename steps of Spark's partition overwrite.
    shutil.rmtree(runs.archive.below(FIRST).path)
    runs.run(3)
    assert_rows(runs.archive.read(), runs.rows)


def test_original_files_are_kept_when_row_validation_fails(runs, monkeypatch):
    runs.run(MINUTES_PER_DAY)
    files_before = data_files(runs.archive)
    original_in_bins = compaction._in_bins
    monkeypatch.setattr(
        compaction,
        "_in_bins",
        lambda *args: original_in_bins(*args).replace("m2", "m9"),
    )
    with pytest.raises(RuntimeError, match="differ"):
        compact_archive(runs.archive)
    assert data_files(runs.archive) == files_before


def test_single_day_read_lists_only_that_partition(runs):
    runs.run(MINUTES_PER_DAY)
    assert len(runs.archive.read([SECOND]).inputFiles()) == 1


def test_compacting_missing_archive_is_noop(warehouse):
    assert compact_archive(warehouse.archive).count() == 0


def test_no_task_sorts_entire_compacted_file(spark, runs, monkeypatch):
    runs.run(3, 4, 5, MINUTES_PER_DAY)
    original_writer, writer_calls = Table._writer, []

    def spy_writer(table, df, *args):
        max_writers = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
        writer_calls.append((table.sort_by, max_writers, len(df.inputFiles())))
        return original_writer(table, df, *args)

    monkeypatch.setattr(Table, "_writer", spy_writer)
    partition_bytes = sum(
        file.stat().st_size for file in data_files(runs.archive, FIRST)
    )
    monkeypatch.setattr(compaction, "RUN_BYTES", partition_bytes // 3 + 1)
    assert values(compact_archive(runs.archive), "files_after") == [1, 1]
    assert writer_calls == [((), "2", 3)]
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
    assert_rows(runs.archive.read(), runs.rows)
