"""Typed views of raw events. Each parses a payload once and needs no shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, inline

from plugtrace.functions.json_values import allow_duplicate_keys
from plugtrace.functions.payload import FIELDS, may_have_member, read_fields
from plugtrace.protocol import MEASURANDS, METER_VALUES
from plugtrace.runtime import repartition_for_parsing

CURVE_MEASURES = ("power_kw", "soc_pct", "energy_register_kwh")

_ID_FIELDS = ("connector_id", "transaction_id")
_TEXT_FIELDS = ("status", "error_code", "reason")


def with_payload_fields(events: DataFrame, *field_names: str) -> DataFrame:
    """Add the named ``FIELDS`` as columns. All are null if the payload is not a JSON object."""
    allow_duplicate_keys(events.sparkSession)
    if any(FIELDS[name].sample_members for name in field_names):
        events = repartition_for_parsing(events)
    # As in ``evaluate_once``, the generator prevents downstream filters from reparsing the payload.
    return events.select("*", inline(array(read_fields(*dict.fromkeys(field_names)))))


def filter_by_action(events: DataFrame, *actions: str) -> DataFrame:
    """Keep the frames whose action exactly matches one of ``actions``."""
    return events.filter(col("action").isin(*actions))


def event_time() -> Column:
    """Return the payload timestamp, falling back to ingestion time."""
    return coalesce("payload_time", "ingest_ts")


def sample_time() -> Column:
    """Return the meter sample timestamp, falling back to event time."""
    return coalesce("meter_time", "payload_time", "ingest_ts")


def call_time() -> Column:
    """Return a Call's payload or meter timestamp, with no fallback to ingestion time."""
    return coalesce("payload_time", "meter_time")


def extract_payload_times(events: DataFrame) -> DataFrame:
    """Extract ``payload_time`` from the frames that may contain it."""
    candidates = events.filter(may_have_member(*FIELDS["payload_time"].members))
    return with_payload_fields(candidates, "payload_time").select("payload_time")


def parse_payloads(events: DataFrame) -> DataFrame:
    """Parse the id, text and timestamp fields of every frame."""
    return with_payload_fields(
        events, *_ID_FIELDS, *_TEXT_FIELDS, "payload_time", "meter_time"
    ).select(
        "event_id",
        "charger_id",
        "action",
        *_ID_FIELDS,
        *_TEXT_FIELDS,
        "payload_time",
        event_time().alias("event_time"),
        sample_time().alias("sample_time"),
    )


def measurands(events: DataFrame) -> DataFrame:
    """Return one row per MeterValues frame, with a column for each measurand."""
    frames = filter_by_action(events, METER_VALUES)
    return with_payload_fields(
        frames, "connector_id", "payload_time", "meter_time", *MEASURANDS
    ).select(
        "event_id",
        "charger_id",
        "connector_id",
        sample_time().alias("sample_time"),
        *MEASURANDS,
    )


def flatten_calls(events: DataFrame) -> DataFrame:
    """Flatten all Calls into one typed table for ad hoc analysis."""
    meter_fields = ("power_kw", "energy_register_kwh", "soc_pct", "meter_context")
    calls = events.filter(col("action").isNotNull())
    return with_payload_fields(
        calls, *_ID_FIELDS, *_TEXT_FIELDS, "payload_time", "meter_time", *meter_fields
    ).select(
        "event_id",
        "charger_id",
        "action",
        *_ID_FIELDS,
        call_time().alias("timestamp"),
        *_TEXT_FIELDS,
        *meter_fields,
    )
