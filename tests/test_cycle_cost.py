"""Tests that an incremental cycle avoids unnecessary comparisons and shuffles."""

from pyspark.sql.functions import broadcast

from plugtrace.plans import landing
from plugtrace.plans.archive import archive_new
from plugtrace.sources.tables import Table
from tests.compare import data_files, values
from tests.traffic import Log, make_dataframe

MINUTES_PER_DAY = 1440


def test_row_level_comparison_runs_only_on_days_with_new_ids(
    spark, warehouse, monkeypatch
):
    log = Log()
    compared_days = []
    original_within = Table.within
    first, missing, second, third = (
        log.tick(day * MINUTES_PER_DAY) for day in (0, 1, 1, 2)
    )
    # The second day has the same row count in the archive and the source, but different IDs.
    archive_new(
        make_dataframe(spark, [first, second, second | {"event_id": 9}]),
        warehouse.archive,
    )

    def spy_within(table, df, days):
        compared_days.extend(days)
        return original_within(table, df, days)

    monkeypatch.setattr(Table, "within", spy_within)
    for _ in range(2):
        landing.land_new_events(warehouse, make_dataframe(spark, log.rows))
        assert values(warehouse.landing.read(), "event_id") == [2, 4]
    assert set(compared_days) == {row["ingest_ts"].date() for row in (missing, third)}


def test_appended_rows_are_shuffled_only_to_avoid_small_files(spark, warehouse):
    def append_events(start_id, end_id):
        ids_df = spark.range(start_id, end_id, numPartitions=2).toDF("event_id")
        template_df = make_dataframe(spark, [Log().tick(0)]).drop("event_id")
        archive_new(ids_df.crossJoin(broadcast(template_df)), warehouse.archive)
        return len(data_files(warehouse.archive)), warehouse.archive.read().count()

    assert append_events(0, 20_000) == (2, 20_000)
    assert append_events(20_000, 20_010) == (3, 20_010)
    assert append_events(0, 20_020) == (4, 20_020)
