"""Incrementally update sessions, readings and daily statistics, accepting arbitrarily late frames.

Only relevant frames are hashed, and the deduplicated ones are appended to a ledger. Keyed state
holds a running aggregate of each connector's latest session, each charger's last arrival, the links
that resolve Stops, and the faults. A batch needs only this state and writes only the changed keys.

The ledger is read only for chargers with late frames: those that arrived out of order for their
charger, or take precedence over an already processed duplicate. These chargers are sessionized
again from their full history.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_set,
    greatest,
    inline,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from plugtrace.functions.payload import FIELDS, may_have_member
from plugtrace.functions.times import add_seconds, utc_day
from plugtrace.operators.faults import is_fault, may_be_fault
from plugtrace.operators.fleet import compute_daily_stats
from plugtrace.operators.payloads import (
    event_time,
    filter_by_action,
    with_payload_fields,
)
from plugtrace.operators.replays import with_frame_digest
from plugtrace.operators.sessions import (
    ACTIVE_TIMEOUT_SECONDS,
    to_partial_aggregates,
    finalize_sessions,
    merge_partial_aggregates,
    get_status_updates,
    extract_session_readings,
)
from plugtrace.operators.tracing import (
    SESSION_ACTIONS,
    SESSION_FIELDS,
    is_session_frame,
    may_be_session_frame,
    sessionize_frames,
)
from plugtrace.protocol import METER_VALUES, START, STOP
from plugtrace.runtime import (
    BackgroundSubmitter,
    broadcast_if_small,
    overlapping,
    settle,
)
from plugtrace.schemas import ARRIVAL, CONNECTOR, column_types
from plugtrace.sources.marks import DurableRecord
from plugtrace.sources.tables import Table
from plugtrace.sources.warehouse import Warehouse
from plugtrace.streaming.batches import Job
from plugtrace.streaming.dedup import dedup_by_precedence
from plugtrace.streaming.links import resolve_new_stops
from plugtrace.streaming.state import KeyedState

# Frame roles: opening (Starts and their replies), charging (Stops and meter frames), fault (fault
# reports) and clock (frames that advance the data clock). The first two partition the ledger.
_OPENING = "opening"
_CHARGING = "charging"
_FAULT = "fault"
_CLOCK = "clock"

# Number of charger hash buckets. Ledger files are sorted by bucket (the ``shelf`` column).
_CHARGER_BUCKETS = 4_096

# Fields that appear only in the readings table.
_READING_FIELDS = ("meter_time", "soc_pct")

_FRAMES_SCHEMA = (
    "digest binary, displaces boolean, event_id bigint, ingest_ts timestamp, charger_id string, "
    "unique_id string, action string, connector_id bigint, transaction_id bigint, reason string, "
    "payload_time timestamp, meter_time timestamp, power_kw double, soc_pct double, "
    "energy_register_kwh double, role string, shelf int"
)
# Each connector's latest session, stored as a Start row with running aggregates over its frames.
# A row with a null action is a charger's high-water mark: the arrival of its last session frame.
_SESSION_STATE_SCHEMA = (
    "event_id bigint, ingest_ts timestamp, charger_id string, action string, connector_id bigint, "
    "payload_time timestamp, event_count bigint, power_count bigint, power_sum double, "
    "peak_power double, first_register double, last_register double, end_time timestamp"
)
_FAULTS_SCHEMA = "day date, digest binary, charger_id string, connector_id bigint"


def refresh_gold(
    archived: DataFrame,
    warehouse: Warehouse,
    sites: DataFrame | None = None,
    readings: bool = True,
    daily: bool = True,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally update the derived tables to match a full build over all archived rows.

    Only the day partitions that a batch affects are rewritten. The stream must start from the
    archive's first row; row order affects only performance.
    """
    updater = _DerivedTableUpdater(
        Job(warehouse, "refresh_gold"), sites, ("event_id",), readings, daily
    )
    return updater.start(archived, every)


def track_sessions(
    events: DataFrame,
    warehouse: Warehouse,
    sites: DataFrame | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert sessions, including open ones, from frames deduplicated by earliest arrival."""
    updater = _DerivedTableUpdater(
        Job(warehouse, "track_sessions"), sites, ARRIVAL, readings=False, daily=False
    )
    return updater.start(events, every, unused=_READING_FIELDS)


@dataclass(frozen=True)
class _DerivedTableUpdater:
    """Applies micro-batches from ``dedup_by_precedence`` to the derived tables."""

    job: Job
    sites: DataFrame | None
    precedence: Sequence[str]
    readings: bool
    daily: bool

    def start(
        self, events: DataFrame, every: str | None, unused: Collection[str] = ()
    ) -> StreamingQuery:
        candidates = _build_dedup_candidates(events, self.daily, unused)
        frames = dedup_by_precedence(candidates, ["lateness", *self.precedence])
        return self.job.start(
            frames.drop("lateness"), self.process, every, output_mode="update"
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Write the tables concurrently. Safe to retry even if some were already written."""
        with overlapping(self.job.warehouse.spark) as submit:
            self._apply(batch, batch_id, submit)

    def _apply(
        self, batch: DataFrame, batch_id: int, submit: BackgroundSubmitter
    ) -> None:
        warehouse = self.job.warehouse
        ledger = self.job.ledger(batch_id, _FRAMES_SCHEMA, "role", "shelf")
        state = KeyedState(
            self.job.part("standing"),
            _SESSION_STATE_SCHEMA,
            (*CONNECTOR, "action"),
            batch_id,
        )
        bucket = pmod(xxhash64("charger_id"), lit(_CHARGER_BUCKETS)).cast("int")
        batch = self.job.received(batch.withColumn("shelf", bucket))
        new_frames = batch.filter(col("role").isin(_OPENING, _CHARGING))
        ledger_future = submit(ledger.add, new_frames)
        session_state = settle(state.read())
        late_frames = _find_late_frames(new_frames, session_state)
        previous_clock, clock, late_buckets = self._take_stock(
            batch, late_frames, batch_id
        )

        open_sessions = filter_by_action(session_state, START).filter(
            col("end_time").isNull()
        )
        late_chargers, recompute_days = None, set()
        if late_buckets:
            ledger_future.result()  # The ledger cannot be listed during a partition swap.
            late_chargers = broadcast_if_small(
                settle(late_frames.select("charger_id").distinct())
            )
            history = _filter_by_buckets(
                ledger.earlier(_OPENING, _CHARGING), late_buckets
            )
            history = history.join(late_chargers, "charger_id", "left_semi")
            recompute_days = self._days_of(
                filter_by_action(history, START), event_time()
            )
            new_frames = settle(self._leaders(new_frames.unionByName(history)))
            open_sessions = open_sessions.join(late_chargers, "charger_id", "left_anti")

        stops = resolve_new_stops(
            self.job.part("links"), batch_id, new_frames, late_chargers, submit
        )
        sessionized = _sessionize_new_frames(
            filter_by_action(new_frames, START, METER_VALUES).unionByName(stops),
            open_sessions,
        )
        if self.readings or self.daily:
            sessionized = settle(sessionized)
        extra_aggs = F.min("ingest_ts").alias("ingest_ts"), bool_or("is_new").alias(
            "is_new"
        )
        aggregates = settle(merge_partial_aggregates(sessionized, *extra_aggs))
        submit(state.update, _get_state_updates(new_frames, aggregates))
        if self.readings:
            submit(
                self._store_readings,
                extract_session_readings(sessionized),
                late_chargers,
                recompute_days,
            )
        if self.daily:
            faults_future = submit(
                self._record_faults, batch, batch_id, sessionized, recompute_days
            )

        sessions = finalize_sessions(aggregates.filter("is_new"), clock, self.sites)
        # Prune earlier partitions: none of their sessions can be active before or after this batch.
        first_day = utc_day(
            add_seconds(least(previous_clock, clock), -ACTIVE_TIMEOUT_SECONDS)
        )
        status_updates = get_status_updates(
            warehouse.sessions.read().filter(col("day") >= first_day), clock
        )
        status_updates = status_updates.join(sessions, "start_event_id", "left_anti")
        if late_chargers is None:
            warehouse.sessions.upsert(
                sessions.unionByName(status_updates), ["start_event_id"]
            )
        else:
            updates = sessions.unionByName(
                status_updates.join(late_chargers, "charger_id", "left_anti")
            )
            _upsert_and_delete_stale(
                warehouse.sessions,
                updates,
                "start_event_id",
                late_chargers,
                recompute_days,
            )
        if self.daily:
            days, faults = faults_future.result()
            daily_stats = compute_daily_stats(
                warehouse.sessions.read(days), faults, self.sites
            )
            warehouse.daily.rebuild(daily_stats, days)

    def _take_stock(
        self, batch: DataFrame, late_frames: DataFrame, batch_id: int
    ) -> tuple[Column, Column, list[int]]:
        """Advance the data clock. Return its old and new values, and the late frames' buckets."""
        clock_record = DurableRecord(
            self.job.warehouse.spark, f"{self.job.folder}/clock"
        )
        previous = clock_record.read().get(
            str(batch_id), dict.fromkeys(("payload_time", "ingest_ts"))
        )
        max_times = [
            greatest(unix_micros(F.max(name)), lit(value))
            for name, value in previous.items()
        ]
        combined = batch.drop("shelf").unionByName(
            late_frames.select("shelf"), allowMissingColumns=True
        )
        *micros, buckets = combined.agg(*max_times, collect_set("shelf")).first()
        clock_record.write(
            {batch_id: previous, batch_id + 1: dict(zip(previous, micros))}
        )
        return (
            _data_clock_from_micros(*previous.values()),
            _data_clock_from_micros(*micros),
            buckets,
        )

    def _days_of(self, df: DataFrame, timestamp: Column) -> set[date]:
        return self.job.warehouse.daily.partitions_of(
            df.select(utc_day(timestamp).alias("day"))
        )

    def _store_readings(
        self,
        readings: DataFrame,
        late_chargers: DataFrame | None,
        recompute_days: set[date],
    ) -> None:
        table = self.job.warehouse.readings
        if late_chargers is None:
            table.add_missing(readings, "event_id")
        else:
            _upsert_and_delete_stale(
                table, readings, "event_id", late_chargers, recompute_days
            )

    def _leaders(self, frames: DataFrame) -> DataFrame:
        """Deduplicate frames by digest, keeping the first in precedence order."""
        first_row = min_by(struct("*"), struct(*self.precedence)).alias("leader")
        return frames.groupBy("digest").agg(first_row).select("leader.*")

    def _record_faults(
        self,
        batch: DataFrame,
        batch_id: int,
        sessionized: DataFrame,
        recompute_days: set[date],
    ) -> tuple[set[date], DataFrame]:
        """Store the batch's faults, and return the affected days and all faults on those days.

        A retried batch returns the same days.
        """
        warehouse = self.job.warehouse
        state = KeyedState(
            self.job.part("faults"), _FAULTS_SCHEMA, ("day", "digest"), batch_id
        )
        new_faults = batch.filter(col("role") == _FAULT)
        state.update(new_faults.withColumn("day", utc_day("payload_time")))
        times = sessionized.filter("is_new").select("start_time").dropna()
        times = times.union(new_faults.select("payload_time"))
        days = recompute_days | self._days_of(times, col("start_time"))
        return days, warehouse.daily.within(
            replace(state, batch_id=batch_id + 1).read(), days
        )


def _build_dedup_candidates(
    events: DataFrame, include_faults: bool, unused: Collection[str]
) -> DataFrame:
    """Parse the events and emit one row per event and dedup key for ``dedup_by_precedence``.

    Session frames are keyed by digest, as are faults if ``include_faults`` is set. Every event also
    gets one of two clock keys: one selects the latest payload time, the other the latest arrival
    among events without one. Together they define the data clock. ``unused`` fields are left null.
    """
    is_charging = col("action").isin(STOP, METER_VALUES)
    role = when(is_charging, _CHARGING).when(is_session_frame(), _OPENING)
    should_parse = may_be_session_frame()
    fields = [f for f in SESSION_FIELDS if f not in unused]
    if include_faults:
        role, should_parse = (
            role.when(is_fault(), _FAULT),
            should_parse | may_be_fault(),
        )
        fields += ["error_code", "stated_time"]
    frames = _parse_selected_events(events, should_parse, fields).withColumns(
        {
            **{
                name: lit(None).cast(column_types(_FRAMES_SCHEMA)[name])
                for name in unused
            },
            "digest": when(role.isNotNull(), col("digest")),
            # After hashing, the message id is only needed to match a reply to its Start.
            "unique_id": when(role == _OPENING, col("unique_id")),
        }
    )

    def build_candidate(digest: Column, lateness: Column, role: Column) -> Column:
        return struct(
            digest.alias("digest"), lateness.alias("lateness"), role.alias("role")
        )

    clock_key = when(col("payload_time").isNull(), "ingest_ts").otherwise(
        "payload_time"
    )
    candidates = array(
        build_candidate(col("digest"), lit(0).cast("bigint"), role),
        build_candidate(
            clock_key.cast("binary"), -unix_micros(event_time()), lit(_CLOCK)
        ),
    )
    columns = (
        "event_id",
        "ingest_ts",
        "charger_id",
        "unique_id",
        "action",
        *SESSION_FIELDS,
    )
    return frames.select(*columns, inline(candidates)).dropna(
        subset=["role", "lateness"]
    )


def _parse_selected_events(
    events: DataFrame, should_parse: Column, fields: Sequence[str]
) -> DataFrame:
    """Apply ``with_frame_digest`` where ``should_parse`` is true; otherwise parse only the time."""
    payload = col("payload")
    may_have_time = may_have_member(*FIELDS["payload_time"].members)
    time_only_payload = when(should_parse, None).when(may_have_time, payload)
    split_payloads = events.withColumns(
        {"wanted_payload": when(should_parse, payload), "payload": time_only_payload}
    )
    timestamped = with_payload_fields(split_payloads, "payload_time").withColumnRenamed(
        "payload_time", "other_time"
    )
    timestamped = timestamped.drop("payload").withColumnRenamed(
        "wanted_payload", "payload"
    )
    frames = with_frame_digest(timestamped, *fields)
    return frames.withColumn("payload_time", coalesce("payload_time", "other_time"))


def _data_clock_from_micros(
    payload_micros: int | None, arrival_micros: int | None
) -> Column:
    micros = arrival_micros if payload_micros is None else payload_micros
    return timestamp_micros(lit(micros).cast("bigint"))


def _filter_by_buckets(frames: DataFrame, buckets: Collection[int]) -> DataFrame:
    return frames.filter(f"shelf IN ({', '.join(map(str, buckets)) or 'NULL'})")


def _find_late_frames(new_frames: DataFrame, session_state: DataFrame) -> DataFrame:
    """Return frames that supersede a duplicate or precede their charger's high-water mark."""
    arrival = struct(*ARRIVAL)
    high_water_marks = session_state.filter(col("action").isNull()).select(
        "charger_id", arrival.alias("last")
    )
    is_late = col("displaces") | (arrival < col("last"))
    return new_frames.join(high_water_marks, "charger_id").filter(is_late)


def _sessionize_new_frames(
    resolved_frames: DataFrame, open_sessions: DataFrame
) -> DataFrame:
    """Sessionize new frames as partial aggregates, continuing from ``open_sessions``.

    The frames' connectors must already be resolved.
    """
    new_partials = to_partial_aggregates(
        resolved_frames.drop("digest", "unique_id")
    ).withColumn("is_new", lit(True))
    previous_partials = open_sessions.withColumn("is_new", lit(False))
    return sessionize_frames(
        settle(new_partials.unionByName(previous_partials, allowMissingColumns=True))
    )


def _get_state_updates(new_frames: DataFrame, aggregates: DataFrame) -> DataFrame:
    """Return the ``_SESSION_STATE_SCHEMA`` rows changed by the new frames and their aggregates."""
    arrival = struct(*ARRIVAL)
    starts = aggregates.filter("is_new").withColumns(
        {
            "event_id": col("start_event_id"),
            "payload_time": col("start_time"),
            "action": lit(START),
        }
    )
    latest_sessions = starts.groupBy(*CONNECTOR).agg(
        max_by(struct("*"), arrival).alias("session")
    )
    high_water_marks = new_frames.groupBy("charger_id").agg(
        F.max(arrival).alias("last")
    )
    return latest_sessions.select("session.*").unionByName(
        high_water_marks.select("charger_id", "last.*"), allowMissingColumns=True
    )


def _upsert_and_delete_stale(
    table: Table,
    updates: DataFrame,
    key: str,
    late_chargers: DataFrame,
    days: set[date],
) -> None:
    """Upsert ``updates`` and delete any other rows of ``late_chargers`` on ``days``.

    ``updates`` must contain the complete set of rows for those chargers.
    """
    updates = settle(updates.select(*table.columns))
    existing = (
        table.read(days)
        .join(late_chargers, "charger_id", "left_semi")
        .select(*table.columns)
    )
    table.upsert(updates.exceptAll(existing), [key], remove=existing.exceptAll(updates))
