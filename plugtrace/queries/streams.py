"""Reports that replay the snapshot through a streaming job and return the job's final table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_micros
from pyspark.sql.streaming import StreamingQuery

from plugtrace.schemas import EVENT_COLUMNS
from plugtrace.sources.snapshot import charger_sites, feed_lines, raw_events
from plugtrace.sources.warehouse import Warehouse
from plugtrace.streaming import alerts, dedup, live, sessions, sites
from plugtrace.streaming.ingest import consume_feed
from plugtrace.streaming.replay import replay


def _backfill(
    spark: SparkSession,
    folder: str,
    job: Callable[..., StreamingQuery],
    **options: object
) -> Warehouse:
    warehouse = Warehouse.temporary(spark)
    replay(
        raw_events(spark, folder),
        unix_micros("ingest_ts"),
        lambda events: job(events, warehouse, **options),
    )
    return warehouse


def stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the feed over several streaming runs and return the landing table."""
    warehouse = Warehouse.temporary(spark)
    replay(
        feed_lines(spark, folder),
        col("feed_seq"),
        lambda feed: consume_feed(feed, warehouse),
    )
    return warehouse.landing.read().select(
        col("source_seq").alias("feed_seq"), *EVENT_COLUMNS
    )


def refresh_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the session table, refreshed incrementally with the readings as rows are archived."""
    site_map = charger_sites(spark, folder)
    warehouse = _backfill(
        spark, folder, sessions.refresh_gold, sites=site_map, daily=False
    )
    return warehouse.sessions.read()


def refresh_daily_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily statistics, refreshed as sessions change and late faults arrive."""
    site_map = charger_sites(spark, folder)
    warehouse = _backfill(
        spark, folder, sessions.refresh_gold, sites=site_map, readings=False
    )
    return warehouse.daily.read()


def stream_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Return all open and closed sessions, updated as frames are ingested."""
    site_map = charger_sites(spark, folder)
    return _backfill(
        spark, folder, sessions.track_sessions, sites=site_map
    ).sessions.read()


def stream_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate frames, dropping any that arrive at most an hour after an identical frame."""
    warehouse = _backfill(spark, folder, dedup.drop_recent_replays)
    return dedup.fresh_events_table(warehouse).read().drop("batch_id")


def stream_latest_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each charger's latest power, state of charge and last-seen time."""
    return live.read_latest_readings(
        _backfill(spark, folder, live.track_latest_readings)
    )


def stream_daily_faults(spark: SparkSession, folder: str) -> DataFrame:
    """Count distinct faults per site, day and error code, handling late and duplicate events."""
    site_map = charger_sites(spark, folder)
    warehouse = _backfill(spark, folder, sites.count_daily_faults, sites=site_map)
    return sites.daily_faults_table(warehouse).read()


def stream_site_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return each site's charging power per 15-minute window."""
    warehouse = _backfill(
        spark, folder, sites.track_site_load, sites=charger_sites(spark, folder)
    )
    return sites.site_load_table(warehouse).read().drop("day")


def stream_unanswered_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Return an alert for every Call that received no response within a minute."""
    warehouse = _backfill(spark, folder, alerts.alert_unanswered_calls)
    return alerts.unanswered_calls_table(warehouse).read().drop("batch_id")


def stream_silence_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return every charger inactivity gap longer than twelve hours, and when it ended."""
    warehouse = _backfill(spark, folder, alerts.alert_silences)
    return alerts.silences_table(warehouse).read().drop("day")


def feed_to_live_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Return the charger overview, published from the raw feed as lines arrive."""
    warehouse = Warehouse.temporary(spark)
    replay(
        feed_lines(spark, folder),
        unix_micros("received_ts"),
        lambda feed: live.publish_overview(feed, warehouse),
    )
    return live.overview_table(warehouse).read().drop("edition")
