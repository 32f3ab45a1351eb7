"""Detect drift between stored sessions and rebuilt sessions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, struct, when

from plugtrace.schemas import SESSIONS, column_types

TOLERANCE = 1e-6


def diff_sessions(
    stored: DataFrame, rebuilt: DataFrame, tolerance: float = TOLERANCE
) -> DataFrame:
    """Return one row per session that is ``missing``, ``extra`` or ``stale`` in ``stored``.

    Stale rows list their ``changed_columns``. Doubles less than ``tolerance`` apart count as equal.
    """
    old = col("stored")
    new = col("rebuilt")
    types = column_types(SESSIONS)

    def pack_as_struct(sessions: DataFrame, alias: str) -> DataFrame:
        return sessions.select("start_event_id", struct(*types).alias(alias))

    def get_name_if_changed(name: str) -> Column:
        is_equal = old[name].eqNullSafe(new[name])
        if types[name] == "double":
            is_equal |= (F.abs(old[name] - new[name]) < tolerance).eqNullSafe(True)
        return when(~is_equal, name)

    changed_columns = when(
        old.isNotNull() & new.isNotNull(),
        concat_ws(",", *map(get_name_if_changed, types)),
    )
    diff_type = (
        when(old.isNull(), "missing").when(new.isNull(), "extra").otherwise("stale")
    )
    pairs = pack_as_struct(stored, "stored").join(
        pack_as_struct(rebuilt, "rebuilt"), "start_event_id", "full"
    )
    return pairs.select(
        "start_event_id",
        *[
            coalesce(new, old)[name].alias(name)
            for name in ("charger_id", "session_id", "day")
        ],
        diff_type.alias("finding"),
        changed_columns.alias("changed_columns"),
        old["total_energy_kwh"].alias("stored_kwh"),
        new["total_energy_kwh"].alias("rebuilt_kwh"),
    ).filter(~col("changed_columns").eqNullSafe(""))
