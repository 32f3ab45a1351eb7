"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

import argparse
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from plugtrace import schemas
from plugtrace.operators import explorer, fleet, live
from plugtrace.operators.revisions import get_stats_as_of
from plugtrace.plans import archive, catalog, compaction, dashboard, gold, landing
from plugtrace.plans.cycle import run_cycle
from plugtrace.plans.publishing import publish_daily_stats
from plugtrace.plans.reconcile import reconcile_derived
from plugtrace.queries import all_reports
from plugtrace.runtime import build_session
from plugtrace.sources.export import export_sessions
from plugtrace.sources.logs import LOG_PATTERN
from plugtrace.sources.warehouse import Warehouse
from plugtrace.streaming.ingest import archive_landed, consume_feed, watch_drop_folder
from plugtrace.streaming.sessions import refresh_gold
from plugtrace.streaming.text_feed import TextFeed, consume_text_feed

Arguments = argparse.Namespace
Outcome = DataFrame | StreamingQuery | str | None

_ARGUMENTS = {
    "paths": {"nargs": "+", "help": "log files"},
    "folder": {},
    "statement": {},
    "--days": {"nargs": "+", "type": date.fromisoformat, "help": "by default all"},
    "--sites": {"help": "a Parquet table of charger_id and site_id"},
    "--every": {"help": "keep running at this interval, such as '30 seconds'"},
    "--format": {"choices": ("text", "parquet"), "default": "parquet"},
    "--finished": {
        "action": "store_true",
        "help": "the text feed has ended, even in mid-line",
    },
    "--writer": {
        "help": "a name of its own for each writer that runs at the same time"
    },
    "--by": {"choices": ("source", "writer"), "default": "source"},
    "--events": {
        "help": "a Parquet table of raw events, of which the new ones are landed first"
    },
    "--target-bytes": {"type": int, "default": compaction.TARGET_BYTES},
    "--readings": {
        "action": "store_true",
        "help": "merge the readings instead of the archive",
    },
    "--dry-run": {"action": "store_true", "help": "report, but change nothing"},
    "--date": {
        "type": date.fromisoformat,
        "default": date.max,
        "help": "by default the newest",
    },
    "--sections": {
        "nargs": "+",
        "choices": dashboard.SECTIONS,
        "default": dashboard.SECTIONS,
    },
    "--pattern": {"default": LOG_PATTERN},
    "--hours": {"type": float, "default": archive.RETENTION_HOURS},
    "--minutes": {"type": float, "default": live.LIVE_WINDOW_MINUTES},
    "--chargers": {"nargs": "+"},
    "--session": {"help": "a session id"},
    "--period": {"help": "a day as yyyy-MM-dd or a month as yyyy-MM; by default all"},
    "--connectors": {
        "action": "store_true",
        "help": "rank connectors instead of chargers",
    },
}


def _read_sites(warehouse: Warehouse, args: Arguments) -> DataFrame | None:
    if args.sites is None:
        return None
    return warehouse.spark.read.schema(schemas.CHARGER_SITES).parquet(args.sites)


def _read_recent_frames(warehouse: Warehouse, args: Arguments) -> DataFrame:
    return warehouse.arrivals.read_recent(args.minutes)


def _cmd_load(warehouse: Warehouse, args: Arguments) -> Outcome:
    """Load log files into the landing table."""
    return landing.load_log_files(warehouse, args.paths, writer=args.writer or "loader")


def _cmd_watch(warehouse: Warehouse, args: Arguments) -> Outcome:
    """Ingest new log files from a folder into the landing table."""
    options = {
        "pattern": args.pattern,
        "every": args.every,
        "writer": args.writer or "drop_folder",
    }
    return watch_drop_folder(args.folder, warehouse, **options)


def _cmd_consume(warehouse: Warehouse, args: Arguments) -> Outcome:
    """Ingest feed lines from a folder of text or Parquet files, or from a single text file."""
    source = args.writer or "feed"
    if args.format == "text":
        text_feed = TextFeed(args.folder, args.finished)
        return consume_text_feed(text_feed, warehouse, source, args.every)
    feed = warehouse.spark.readStream.schema(schemas.FEED_LINES).parquet(args.folder)
    return consume_feed(feed, warehouse, source, args.every)


def _cmd_receipts(warehouse: Warehouse, args: Arguments) -> Outcome:
    """Show ingested, skipped and total line counts per source (file or feed) or per writer."""
    return landing.ingest_report(warehouse, args.by).orderBy(args.by)


def _cmd_cycle(warehouse: Warehouse, args: Arguments) -> Outcome:
    """Archive landed frames, update the derived tables, and prune the landing table."""
    events = args.events and warehouse.spark.read.schema(schemas.RAW_EVENTS).parquet(
        args.events
    )
    pruned_count = run_cycle(
        warehouse, events, _read_sites(warehouse, args), retention_hours=args.hours
    )
    return f"pruned {pruned_count} rows"


def _cmd_compact(warehouse: Warehouse, args: Arguments) -> Outcome:
    """Compact small files in the closed daily partitions of the archive or the readings table."""
    if args.readings:
        report = compaction.compact_readings(
            warehouse.readings, args.target_bytes, args.days
        )
        return report.orderBy("day")
    report = compaction.compact_archive(warehouse.archive, args.target_bytes, args.days)
    return report.orderBy("ingest_day")


def _cmd_audit(warehouse: Warehouse, args: Arguments) -> Outcome:
    """List the stored sessions that differ from a full rebuild from the archive."""
    return gold.audit_sessions(
        warehouse.archive, warehouse.sessions, _read_sites(warehouse, args)
    )


def _cmd_reconcile(warehouse: Warehouse, args: Arguments) -> Outcome:
    """Rewrite the days on which a derived table differs from a full rebuild from the archive."""
    report = reconcile_derived(warehouse, _read_sites(warehouse, args), args.dry_run)
    return report.orderBy("drifted", "table_name", "day", ascending=[False, True, True])


def _publish(warehouse: Warehouse, args: Arguments) -> Outcome:
    """Publish daily charger statistics to the history table, up to a given ingestion day."""
    return publish_daily_stats(warehouse.archive, warehouse.daily_history, args.date)


def _cmd_as_of(warehouse: Warehouse, args: Arguments) -> Outcome:
    """Show the published daily charger statistics as of a given date."""
    return get_stats_as_of(warehouse.daily_history.read(args.days), args.date)


def _cmd_headlines(warehouse: Warehouse, args: Arguments) -> Outcome:
    """Show totals, coverage, live metrics and the latest frames in one table."""
    return dashboard.headlines(warehouse, args.sections)


def _cmd_archive(warehouse: Warehouse, args: Arguments) -> Outcome:
    """Append the frames that have landed since the last run to the archive."""
    return archive_landed(warehouse, args.every)


def _cmd_repair(warehouse: Warehouse, args: Arguments) -> Outcome:
    """Compare the archive with the landing table, and backfill the days with missing frames."""
    return archive.backfill_archive(
        warehouse.landing.read(args.days), warehouse.archive
    )


def _cmd_prune(warehouse: Warehouse, args: Arguments) -> Outcome:
    """Delete archived frames older than the retention period from the landing table."""
    return f"pruned {archive.prune_landing(warehouse.landing, warehouse.archive, args.hours)} rows"


def _cmd_build(warehouse: Warehouse, args: Arguments) -> Outcome:
    """Rebuild sessions, readings and daily statistics from the archive."""
    return gold.build_all(warehouse, _read_sites(warehouse, args), args.days)


def _cmd_refresh(warehouse: Warehouse, args: Arguments) -> Outcome:
    """Incrementally update sessions, readings and daily statistics from the archive."""
    archive_stream = warehouse.archive.stream()
    return refresh_gold(
        archive_stream, warehouse, _read_sites(warehouse, args), every=args.every
    )


def _cmd_export(warehouse: Warehouse, args: Arguments) -> Outcome:
    """Export the stored sessions to a folder as JSON documents."""
    return export_sessions(warehouse.sessions.read(), args.folder)


def _cmd_overview(warehouse: Warehouse, args: Arguments) -> Outcome:
    """Show recently seen chargers and their current status."""
    overview = live.charger_overview(
        _read_recent_frames(warehouse, args), args.minutes, args.chargers
    )
    return overview.orderBy("charger_id", "start_event_id")


def _cmd_sessions(warehouse: Warehouse, args: Arguments) -> Outcome:
    """List current and past sessions."""
    current = live.live_sessions(
        _read_recent_frames(warehouse, args), window_minutes=args.minutes
    )
    session_dfs = [
        explorer.fleet_slice(df, args.chargers)
        for df in (current, warehouse.sessions.read())
    ]
    return explorer.session_explorer(*session_dfs).orderBy(
        "charger_id", "list_position"
    )


def _cmd_curve(warehouse: Warehouse, args: Arguments) -> Outcome:
    """Show charging curves, using the live window for sessions that have readings in it."""
    curves = dashboard.live_charging_curve(
        warehouse, args.chargers, args.session, args.days, args.minutes
    )
    return curves.orderBy("session_id", "point_no")


def _cmd_live_totals(warehouse: Warehouse, args: Arguments) -> Outcome:
    """Show the latest data timestamp and the counts of chargers recently seen and in session."""
    return live.live_totals(_read_recent_frames(warehouse, args), args.minutes)


def _newest(warehouse: Warehouse, args: Arguments) -> Outcome:
    """Show the latest landed frames and the size of the landing table."""
    events = warehouse.landing.read().select(*schemas.EVENT_COLUMNS)
    return explorer.preview_table(events, "event_id", args.rows, newest=True)


def _cmd_totals(warehouse: Warehouse, args: Arguments) -> Outcome:
    """Show the fleet's energy, sessions and faults by day and month."""
    return fleet.period_totals(warehouse.daily.read(), args.period).orderBy(
        "grain", "period"
    )


def _cmd_coverage(warehouse: Warehouse, _: Arguments) -> Outcome:
    """Show the first and last day with statistics, and the number of chargers."""
    return fleet.data_coverage(warehouse.daily.read())


def _cmd_ranking(warehouse: Warehouse, args: Arguments) -> Outcome:
    """Rank chargers or connectors by energy sold."""
    rank_fn = fleet.connector_ranking if args.connectors else fleet.charger_ranking
    return rank_fn(warehouse.daily.read(), args.period).orderBy("period", "energy_rank")


def _cmd_history(warehouse: Warehouse, args: Arguments) -> Outcome:
    """Show the daily history of chargers and their connectors."""
    daily = explorer.fleet_slice(warehouse.daily.read(), args.chargers)
    return fleet.unit_history(daily).orderBy("charger_id", "connector_id", "day")


def _cmd_tables(warehouse: Warehouse, _: Arguments) -> Outcome:
    """List the stored tables with their columns and sizes."""
    return catalog.profile_tables(warehouse).orderBy("table_name", "ordinal_position")


def _cmd_sql(warehouse: Warehouse, args: Arguments) -> Outcome:
    """Run a Spark SQL statement over the stored tables."""
    catalog.register_views(warehouse)
    return warehouse.spark.sql(args.statement)


_COMMANDS: dict[
    str, tuple[Callable[[Warehouse, Arguments], Outcome], tuple[str, ...]]
] = {
    "load": (_cmd_load, ("paths", "--writer")),
    "watch": (_cmd_watch, ("folder", "--pattern", "--every", "--writer")),
    "consume": (
        _cmd_consume,
        ("folder", "--format", "--finished", "--every", "--writer"),
    ),
    "receipts": (_cmd_receipts, ("--by",)),
    "cycle": (_cmd_cycle, ("--events", "--sites", "--hours")),
    "compact": (_cmd_compact, ("--days", "--target-bytes", "--readings")),
    "audit": (_cmd_audit, ("--sites",)),
    "reconcile": (_cmd_reconcile, ("--sites", "--dry-run")),
    "publish": (_publish, ("--date",)),
    "as-of": (_cmd_as_of, ("--date", "--days")),
    "headlines": (_cmd_headlines, ("--sections",)),
    "archive": (_cmd_archive, ("--every",)),
    "repair": (_cmd_repair, ("--days",)),
    "prune": (_cmd_prune, ("--hours",)),
    "build": (_cmd_build, ("--days", "--sites")),
    "refresh": (_cmd_refresh, ("--sites", "--every")),
    "export": (_cmd_export, ("folder",)),
    "overview": (_cmd_overview, ("--minutes", "--chargers")),
    "sessions": (_cmd_sessions, ("--minutes", "--chargers")),
    "curve": (_cmd_curve, ("--days", "--chargers", "--session", "--minutes")),
    "live-totals": (_cmd_live_totals, ("--minutes",)),
    "newest": (_newest, ()),
    "totals": (_cmd_totals, ("--period",)),
    "coverage": (_cmd_coverage, ()),
    "ranking": (_cmd_ranking, ("--period", "--connectors")),
    "history": (_cmd_history, ("--chargers",)),
    "tables": (_cmd_tables, ()),
    "sql": (_cmd_sql, ("statement",)),
}


def _build_parser() -> argparse.ArgumentParser:
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--rows", type=int, default=50, help="how many result rows to print"
    )
    output_parser.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )

    parser = argparse.ArgumentParser(prog="plugtrace", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (handler, arg_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, parents=[output_parser], help=handler.__doc__
        )
        subparser.add_argument("warehouse", help="the root folder of the stored tables")
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
    report_parser = subparsers.add_parser(
        "report", parents=[output_parser], help="Run a report on a snapshot."
    )
    report_parser.add_argument("name", choices=sorted(all_reports()))
    report_parser.add_argument(
        "folder", help="the folder of the snapshot's Parquet tables"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    if args.command == "report":
        result = all_reports()[args.name](spark, args.folder)
    else:
        handler, _ = _COMMANDS[args.command]
        result = handler(Warehouse(spark, args.warehouse), args)

    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame) and args.output:
        result.write.parquet(args.output)
    elif isinstance(result, DataFrame):
        result.show(args.rows, truncate=False)
    elif result:
        print(result)
