"""End-to-end historical pipeline, from log lines to the monthly charger ranking."""

from pyspark.sql import DataFrame

from plugtrace.operators.fleet import monthly_charger_ranking
from plugtrace.plans.archive import backfill_archive
from plugtrace.plans.gold import build_all
from plugtrace.sources.warehouse import Warehouse
from plugtrace.streaming.ingest import consume_feed, watch_drop_folder


def run_history(
    warehouse: Warehouse,
    drop_folder: str,
    feed: DataFrame,
    sites: DataFrame | None = None,
    arrivals: DataFrame | None = None,
) -> DataFrame:
    """Ingest new files and then the feed, archive, rebuild the derived tables, and rank chargers.

    Each stage reads the previous stage's stored output, so an interrupted run is safe to retry.
    Skipped lines are counted in the warehouse's receipts.
    """
    watch_drop_folder(drop_folder, warehouse, arrivals).awaitTermination()
    consume_feed(feed, warehouse).awaitTermination()
    backfill_archive(warehouse.landing.read(), warehouse.archive)
    build_all(warehouse, sites)
    return monthly_charger_ranking(warehouse.daily.read())
