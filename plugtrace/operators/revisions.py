"""Snapshots of daily charger statistics as of the end of each ingestion day, computed in one pass.

Rebuilding each snapshot separately would rescan the whole archive. A frame's session depends only
on frames that arrived before it, so one sessionization covers all days. The exception is a
late-arriving duplicate with a lower event id, which supersedes the copy from an earlier day. This
starts a new era (a period with no such replacements) for its charger, and each era is sessionized
separately. Each charger-day is then aggregated only for the few dates when relevant data arrived.

The sessionization and aggregation operators are unaware of snapshot dates. Prefixing the charger
id with a date makes them treat each era or snapshot date as a separate charger.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    sort_array,
    struct,
    substr,
    substring,
)

from plugtrace.functions.numbers import round_half_even
from plugtrace.functions.times import format_day, utc_day
from plugtrace.operators.faults import get_faults_with_digest
from plugtrace.operators.fleet import charger_daily, compute_daily_stats
from plugtrace.operators.replays import with_frame_digest
from plugtrace.operators.sessions import (
    to_partial_aggregates,
    finalize_sessions,
    merge_partial_aggregates,
)
from plugtrace.operators.tracing import (
    SESSION_FIELDS,
    is_session_frame,
    may_be_session_frame,
    sessionize_distinct_frames,
)
from plugtrace.runtime import settle

METRIC_COLUMNS = ("session_count", "total_energy_kwh", "utilization_pct", "fault_count")

_ROW_KEYS = ["charger_id", "day"]
_DATE_LENGTH = len("yyyy-MM-dd")


def _add_date_prefix(df: DataFrame, date_col: Column | str) -> DataFrame:
    return df.withColumn("charger_id", concat(format_day(date_col), "charger_id"))


def _split_date_prefix(df: DataFrame, output_col: str) -> DataFrame:
    prefix = substring("charger_id", 1, _DATE_LENGTH).cast("date")
    return df.withColumns(
        {output_col: prefix, "charger_id": substr("charger_id", lit(_DATE_LENGTH + 1))}
    )


def _is_before(day: Column, end_col: str) -> Column:
    return col(end_col).isNull() | (day < col(end_col))


def _get_first_copy_intervals(events: DataFrame, ingest_date: Column) -> DataFrame:
    """Return each copy with its frame's lowest event id from ``landed_on`` until ``displaced_on``."""
    parsed = with_frame_digest(events.filter(may_be_session_frame()), *SESSION_FIELDS)
    copies = (
        parsed.filter(is_session_frame())
        .withColumn("landed_on", ingest_date)
        .drop("payload")
    )
    # Spark also applies this limit before the shuffle, leaving one row per frame and date.
    row_number = F.row_number().over(
        Window.partitionBy("digest", "landed_on").orderBy("event_id")
    )
    daily_copies = copies.withColumn("place", row_number).filter("place = 1")
    date_window = Window.partitionBy("digest").orderBy("landed_on")
    first_copies = daily_copies.withColumn(
        "lowest", F.min("event_id").over(date_window)
    ).filter("event_id = lowest")
    first_copies = first_copies.withColumn(
        "displaced_on", lead("landed_on").over(date_window)
    )
    return settle(first_copies.drop("place", "lowest", "digest"))


def _explode_eras(first_copies: DataFrame, start_date: date) -> DataFrame:
    """Explode each frame into one row per charger era that overlaps its validity interval."""
    boundaries = first_copies.dropna(subset="displaced_on").groupBy("charger_id")
    boundaries = settle(
        boundaries.agg(sort_array(collect_set("displaced_on")).alias("breaks"))
    )
    era_ends = coalesce("breaks", array())
    eras = arrays_zip(
        array_prepend(era_ends, start_date).alias("era_from"), era_ends.alias("era_to")
    )
    frames = first_copies.join(boundaries, "charger_id", "left").select(
        *first_copies.columns, inline(eras)
    )
    return frames.filter(
        _is_before(col("landed_on"), "era_to")
        & _is_before(col("era_from"), "displaced_on")
    )


def _compute_daily_contributions(
    events: DataFrame, start_date: date
) -> tuple[DataFrame, DataFrame]:
    """Return partial session aggregates per era and ``known_on`` date, and deduplicated faults."""
    ingest_date = greatest(utc_day("ingest_ts"), lit(start_date))
    frames = _explode_eras(_get_first_copy_intervals(events, ingest_date), start_date)
    sessionized = _split_date_prefix(
        sessionize_distinct_frames(_add_date_prefix(frames, "era_from")), "era_from"
    )
    prefixed = _add_date_prefix(
        to_partial_aggregates(sessionized), greatest("landed_on", "era_from")
    )
    min_aggs = [F.min(name).alias(name) for name in ("ingest_ts", "event_id", "era_to")]
    partials = merge_partial_aggregates(prefixed, *min_aggs).withColumn(
        "day", utc_day("start_time")
    )
    faults = get_faults_with_digest(events).groupBy(
        *_ROW_KEYS, "connector_id", "digest"
    )
    null_era_end = lit(None).cast("date").alias("era_to")
    faults = faults.agg(F.min(ingest_date).alias("known_on"), null_era_end)
    return settle(_split_date_prefix(partials, "known_on")), settle(
        faults.drop("digest")
    )


def build_daily_snapshots(events: DataFrame, start_date: date) -> DataFrame:
    """Compute metrics per charger and day from the events ingested as of ``published_on``.

    Snapshots begin at ``start_date`` and cover only dates on which the metrics may have changed.
    The metrics are in the ``figures`` struct, which is null if the row no longer exists.
    """
    partials, faults = _compute_daily_contributions(events, start_date)
    dates = explode(array("known_on", "era_to")).alias("on")
    changes = (
        partials.select(*_ROW_KEYS, dates)
        .union(faults.select(*_ROW_KEYS, dates))
        .groupBy(*_ROW_KEYS)
    )
    changes = settle(changes.agg(collect_set("on").alias("dates")))

    def explode_by_date(facts: DataFrame) -> DataFrame:
        valid_dates = F.filter(
            "dates", lambda day: (day >= col("known_on")) & _is_before(day, "era_to")
        )
        return _add_date_prefix(
            facts.join(changes, _ROW_KEYS).withColumn("on", explode(valid_dates)), "on"
        )

    null_timestamp = lit(None).cast("timestamp")
    sessions = finalize_sessions(
        merge_partial_aggregates(explode_by_date(partials)), null_timestamp
    )
    stats = _split_date_prefix(
        charger_daily(compute_daily_stats(sessions, explode_by_date(faults))),
        "published_on",
    )
    stats = stats.withColumn(
        "total_energy_kwh", round_half_even(col("total_energy_kwh"), 3)
    )
    metrics = stats.select(
        *_ROW_KEYS, "published_on", struct(*METRIC_COLUMNS).alias("figures")
    )
    candidates = changes.select(*_ROW_KEYS, explode("dates").alias("published_on"))
    return candidates.join(metrics, [*_ROW_KEYS, "published_on"], "left")


def extend_versions(
    versions: DataFrame, events: DataFrame, start_date: date
) -> DataFrame:
    """Keep the SCD Type 2 history before ``start_date`` and extend it with snapshots of ``events``.

    Consecutive snapshots with equal metrics form one version, valid from ``valid_from`` until
    ``valid_to`` (exclusive), which is null for the current version.
    """
    prior_versions = versions.filter(col("valid_from") < start_date)
    version_starts = prior_versions.select(
        *_ROW_KEYS, "valid_from", struct(*METRIC_COLUMNS)
    )
    version_ends = prior_versions.select(
        *_ROW_KEYS, least("valid_to", lit(start_date)), lit(None)
    )
    snapshots = (
        build_daily_snapshots(events, start_date)
        .union(version_starts)
        .union(version_ends)
    )
    snapshots = snapshots.groupBy(*_ROW_KEYS, "published_on").agg(
        F.max("figures").alias("figures")
    )

    # Window partitions stay small: each charger-day has at most one row per calendar date.
    date_window = Window.partitionBy(*_ROW_KEYS).orderBy("published_on")
    metrics = col("figures")
    flagged = snapshots.withColumn(
        "is_new", ~metrics.eqNullSafe(lag(metrics).over(date_window))
    )
    numbered = flagged.filter("is_new").select(
        *_ROW_KEYS,
        count(metrics).over(date_window).alias("version_no"),
        col("published_on").alias("valid_from"),
        lead("published_on").over(date_window).alias("valid_to"),
        "figures.*",
    )
    return numbered.dropna(subset="session_count")


def get_stats_as_of(versions: DataFrame, as_of_date: date) -> DataFrame:
    """Return the statistics from the latest snapshot on or before ``as_of_date``."""
    is_valid = (col("valid_from") <= as_of_date) & _is_before(
        lit(as_of_date), "valid_to"
    )
    return versions.filter(is_valid).select(*_ROW_KEYS, *METRIC_COLUMNS)
