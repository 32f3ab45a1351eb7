"""Dashboard queries served from the stored tables and the last hour of events, with no rebuild."""

from collections.abc import Collection
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from plugtrace.operators import explorer, fleet, live
from plugtrace.operators.sessions import (
    ACTIVE,
    data_clock,
    extract_session_readings,
    summarize_sessions,
)
from plugtrace.operators.tracing import distinct_session_frames, sessionize_frames
from plugtrace.plans.gold import Days
from plugtrace.runtime import empty_dataframe, settle
from plugtrace.schemas import EVENT_COLUMNS, RAW_EVENTS
from plugtrace.sources.warehouse import Warehouse

SECTIONS = ("day", "month", "coverage", "live", "newest")

_KPI_SCHEMA = (
    "section string, item string, energy_kwh double, sessions bigint, faults bigint, "
    "first_day date, last_day date, chargers bigint, chargers_seen bigint, "
    f"chargers_in_session bigint, {RAW_EVENTS}, total_rows bigint"
)


def _build_section(warehouse: Warehouse, name: str) -> DataFrame:
    overall_item = lit("all").alias("item")
    if name == "coverage":
        return fleet.data_coverage(warehouse.daily.read()).select("*", overall_item)
    if name == "live":
        totals = live.live_totals(
            warehouse.arrivals.read_recent(live.LIVE_WINDOW_MINUTES)
        )
        return totals.select("chargers_seen", "chargers_in_session", overall_item)
    if name == "newest":
        events = warehouse.landing.read().select(*EVENT_COLUMNS)
        item = col("list_position").cast("string").alias("item")
        latest_events = explorer.preview_table(events, "event_id", newest=True)
        return latest_events.select(*EVENT_COLUMNS, "total_rows", item)
    periods = fleet.period_totals(warehouse.daily.read()).filter(col("grain") == name)
    return periods.drop("grain").withColumnRenamed("period", "item")


def headlines(warehouse: Warehouse, sections: Collection[str] = SECTIONS) -> DataFrame:
    """Return daily and monthly totals, coverage, live totals and the latest frames in one table.

    Columns that don't apply to a section are null. Only tables needed by ``sections`` are read.
    """
    if unknown := set(sections).difference(SECTIONS):
        raise ValueError(f"unknown sections: {', '.join(sorted(unknown))}")
    requested = [name for name in SECTIONS if name in sections]
    dfs = [
        _build_section(warehouse, name).withColumn("section", lit(name))
        for name in requested
    ]
    union = partial(DataFrame.unionByName, allowMissingColumns=True)
    return reduce(union, dfs, empty_dataframe(warehouse.spark, _KPI_SCHEMA))


def live_charging_curve(
    warehouse: Warehouse,
    chargers: Collection[str] | None = None,
    session_id: str | None = None,
    days: Days = None,
    window_minutes: float = live.LIVE_WINDOW_MINUTES,
) -> DataFrame:
    """Return the latest charging curve of each stored or active session, optionally filtered.

    A curve's ``origin`` is the live window if it has readings there, otherwise the stored table.
    ``is_current`` flags sessions that are active according to the fleet-wide data clock.
    """

    def apply_filters(df: DataFrame) -> DataFrame:
        filtered_by_day = warehouse.sessions.within(df, days)
        return explorer.fleet_slice(filtered_by_day, chargers, session_id=session_id)

    live_events = live.filter_live_window(
        warehouse.arrivals.read_recent(window_minutes), window_minutes
    )
    frames = distinct_session_frames(live_events)
    sessionized = settle(sessionize_frames(explorer.fleet_slice(frames, chargers)))
    active = summarize_sessions(sessionized, data_clock(live_events, frames)).filter(
        col("status") == ACTIVE
    )
    readings = apply_filters(extract_session_readings(sessionized)), apply_filters(
        warehouse.readings.read(days)
    )
    sessions = apply_filters(active), apply_filters(warehouse.sessions.read(days))
    return explorer.get_session_curves(explorer.freshest_readings(*readings), *sessions)
