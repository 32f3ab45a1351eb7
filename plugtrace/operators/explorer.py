"""Explorer views: filters, combined live and stored listings, charging curves and table previews."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    posexplode,
    sort_array,
    struct,
)

from plugtrace.functions.numbers import exact_difference
from plugtrace.functions.times import format_month
from plugtrace.operators.matching import anti_join
from plugtrace.operators.ordered import (
    farthest_non_null,
    scan_preceding,
    with_row_number,
    split_skewed_groups,
    total,
)
from plugtrace.operators.payloads import CURVE_MEASURES
from plugtrace.operators.sessions import ACTIVE
from plugtrace.runtime import settle

PREVIEW_ROWS = 50
PREVIEW_SIZES = range(5, 501)

_SESSION_LIST_COLUMNS = (
    "session_id",
    "status",
    "start_time",
    "end_time",
    "duration",
    "total_energy_kwh",
)


def fleet_slice(
    rows: DataFrame,
    chargers: Sequence[str] | DataFrame | None = None,
    connector: int | None = None,
    status: str | None = None,
    session_id: str | None = None,
    day: date | None = None,
    month: str | Column | None = None,
) -> DataFrame:
    """Return the sessions, readings or daily rows that match all given filters.

    ``chargers`` is a list of ids or, for large sets, a DataFrame with ``charger_id``. ``month`` is
    formatted as ``yyyy-MM``.
    """
    filters = [
        (col("connector_id"), connector),
        (col("status"), status),
        (col("session_id"), session_id),
        (col("day"), day),
        (format_month("day"), month),
    ]
    for column, value in filters:
        if value is not None:
            rows = rows.filter(column == value)
    if isinstance(chargers, DataFrame):
        return rows.join(chargers, "charger_id", "left_semi").select(*rows.columns)
    return (
        rows
        if chargers is None
        else rows.filter(col("charger_id").isin(list(chargers)))
    )


def _union_live_and_stored(live: DataFrame, stored: DataFrame) -> DataFrame:
    return live.select(lit("live").alias("origin"), "*").unionByName(
        stored.select(lit("stored").alias("origin"), "*")
    )


def session_explorer(live: DataFrame, stored: DataFrame) -> DataFrame:
    """List each charger's active live sessions and then its stored ones, newest first."""
    sessions = _union_live_and_stored(
        live.filter(col("status") == ACTIVE), stored
    ).select(
        "origin",
        "start_event_id",
        "charger_id",
        *_SESSION_LIST_COLUMNS,
        expr("origin = 'live' AS is_live"),
    )
    order_by = ["is_live", "start_time", "start_event_id"]
    ranked = with_row_number(
        sessions, ["charger_id"], order_by, "list_position", descending=True
    )
    return ranked.select(
        "origin",
        "start_event_id",
        "charger_id",
        "list_position",
        *_SESSION_LIST_COLUMNS,
    )


def freshest_readings(live: DataFrame, stored: DataFrame) -> DataFrame:
    """Return each session's live readings, falling back to stored readings if it has none."""
    live = settle(live)
    return _union_live_and_stored(live, anti_join(stored, live, ["session_id"]))


def list_known_chargers(sessions: DataFrame, live_events: DataFrame) -> DataFrame:
    """List chargers that have a session or a frame in the live window, with a flag for each source."""
    return (
        _union_live_and_stored(
            live_events.select("charger_id"), sessions.select("charger_id")
        )
        .groupBy("charger_id")
        .agg(
            bool_or(col("origin") == "stored").alias("has_sessions"),
            bool_or(col("origin") == "live").alias("seen_live"),
        )
    )


def charging_curve(readings: DataFrame, *extra_columns: str) -> DataFrame:
    """Number each session's readings by sample time and add the cumulative energy delivered."""
    keys = ["session_id"]
    order_by = ["timestamp", "event_id"]
    register = col("energy_register_kwh")
    readings = settle(
        readings.select(*keys, *order_by, *CURVE_MEASURES, *extra_columns)
    )
    blocks = split_skewed_groups(readings, keys, order_by)
    curves = scan_preceding(
        blocks,
        keys,
        order_by,
        earlier=total(lit(1)),
        baseline=farthest_non_null(register),
    )
    return curves.select(
        "event_id",
        "session_id",
        (coalesce("earlier", lit(0)) + 1).alias("point_no"),
        "timestamp",
        *CURVE_MEASURES,
        exact_difference(register, coalesce("baseline", register)).alias(
            "cumulative_energy_kwh"
        ),
        *extra_columns,
    )


def get_session_curves(
    readings: DataFrame, current: DataFrame, stored: DataFrame
) -> DataFrame:
    """Build charging curves for the ``current`` and ``stored`` sessions from ``freshest_readings``."""
    sessions = _union_live_and_stored(
        current.select("session_id"), stored.select("session_id")
    ).groupBy("session_id")
    sessions = settle(
        sessions.agg(bool_or(col("origin") == "live").alias("is_current"))
    )
    curves = charging_curve(readings, "origin", "charger_id").join(
        sessions, "session_id"
    )
    leading_columns = (
        "session_id",
        "point_no",
        "origin",
        "is_current",
        "event_id",
        "charger_id",
    )
    return curves.select(
        *leading_columns, "timestamp", *CURVE_MEASURES, "cumulative_energy_kwh"
    )


def preview_table(
    table: DataFrame, sort_key: str, rows: int = PREVIEW_ROWS, newest: bool = False
) -> DataFrame:
    """Return the first rows by ``sort_key`` (descending if ``newest``) with the total row count."""
    if rows not in PREVIEW_SIZES:
        raise ValueError(
            f"a preview has {PREVIEW_SIZES[0]} to {PREVIEW_SIZES[-1]} rows"
        )
    preview = table.orderBy(sort_key, ascending=not newest).limit(rows)
    sorted_rows = sort_array(
        collect_list(struct(sort_key, struct("*").alias("row"))), not newest
    )
    return preview.select(posexplode(sorted_rows)).select(
        (col("pos") + 1).cast("bigint").alias("list_position"),
        "col.row.*",
        table.agg(count("*")).scalar().alias("total_rows"),
    )
