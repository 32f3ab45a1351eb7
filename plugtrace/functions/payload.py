"""Definitions of the typed fields extracted from a payload, shared by all jobs."""

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    array_position,
    col,
    flatten,
    get,
    lit,
    octet_length,
    struct,
    transform,
    try_variant_get,
    when,
)

from plugtrace.functions.canonical import to_canonical_json
from plugtrace.functions.evaluation import bind, reusable
from plugtrace.functions.json_values import (
    Members,
    as_integer,
    as_string,
    bind_analyzed,
    parse_members,
    struct_type,
)
from plugtrace.functions.numbers import parse_number
from plugtrace.functions.times import parse_time
from plugtrace.protocol import MEASURANDS, SAMPLE_MEMBERS


def _string_members(*names: str) -> Members:
    return dict.fromkeys(names, "string")


def _meter_value_members(sample_members: Members) -> Members:
    entry_members = {
        "timestamp": "string",
        "sampledValue": f"array<{struct_type(sample_members)}>",
    }
    return {"meterValue": f"array<{struct_type(entry_members)}>"}


# JSON members of the most common messages and their responses, in the order chargers usually send
# them. Members that need a JSON type check are parsed as variants.
COMMON_MEMBERS = {
    "connectorId": "variant",
    "transactionId": "variant",
    "idTag": "string",
    "idTagInfo": struct_type(_string_members("expiryDate", "parentIdTag", "status")),
    "meterStart": "variant",
    "meterStop": "variant",
    "errorCode": "variant",
    "info": "string",
    "reason": "variant",
    "status": "variant",
    "currentTime": "string",
    "timestamp": "string",
    "vendorId": "string",
    "vendorErrorCode": "string",
    **_meter_value_members(_string_members(*SAMPLE_MEMBERS)),
}


@dataclass(frozen=True)
class Field:
    """A typed column's extraction function and the payload or sample members it requires.

    ``read`` takes the parsed payload, an array of all its samples, and the raw JSON text.
    ``special_members`` override the default parsing, so fields that use them cannot be read
    together with ``canonical_payload``.
    """

    read: Callable[[Column, Column, Column], Column]
    members: tuple[str, ...] = ()
    sample_members: Members = field(default_factory=dict)
    special_members: Members = field(default_factory=dict)


def _member_field(name: str, convert: Callable[[Column], Column]) -> Field:
    return Field(lambda body, *_: convert(body[name]), (name,))


def _special_text_field(name: str, path: str = "$") -> Field:
    def read(body: Column, *_: Column) -> Column:
        return as_string(try_variant_get(body[name], path, "variant"))

    return Field(read, special_members={name: "variant"})


def _extract_payload_time(body: Column, *_: Column) -> Column:
    timestamp = body["timestamp"]
    return parse_time(when(timestamp != "", timestamp).otherwise(body["currentTime"]))


def _extract_meter_time(body: Column, *_: Column) -> Column:
    return get(array_compact(transform(body["meterValue"]["timestamp"], parse_time)), 0)


def _extract_first_context(_body: Column, samples: Column, _text: Column) -> Column:
    return as_string(get(array_compact(samples), 0)["context"])


def _canonicalize_payload(body: Column, _: Column, text: Column) -> Column:
    return to_canonical_json(text, body, COMMON_MEMBERS)


def _measurand_field(measurand: str) -> Field:
    """Build a field that reads the measurand's first sample, even if its value is unparseable."""

    def read(_body: Column, samples: Column, _text: Column) -> Column:
        index = array_position(samples["measurand"], measurand).cast("int") - 1
        return bind(get(samples, index)["value"], parse_number)

    return Field(read, sample_members=_string_members("value", "measurand"))


FIELDS = {
    "connector_id": _member_field("connectorId", as_integer),
    "transaction_id": _member_field("transactionId", as_integer),
    "status": _member_field("status", as_string),
    "error_code": _member_field("errorCode", as_string),
    "reason": _member_field("reason", as_string),
    "id_tag": _special_text_field("idTag"),
    "decision": _special_text_field("idTagInfo", "$.status"),
    "vendor": _special_text_field("chargePointVendor"),
    "model": _special_text_field("chargePointModel"),
    "firmware": _special_text_field("firmwareVersion"),
    # The timestamp member, with no fallback.
    "stated_time": _member_field("timestamp", parse_time),
    # The timestamp member, falling back to currentTime only if it is missing or empty.
    "payload_time": Field(_extract_payload_time, ("timestamp", "currentTime")),
    # The first valid timestamp in the meterValue array.
    "meter_time": Field(_extract_meter_time, sample_members=_string_members("value")),
    "meter_context": Field(
        _extract_first_context, sample_members={"context": "variant"}
    ),
    # The full payload as canonical JSON. Cannot be read together with meter_context.
    "canonical_payload": Field(
        _canonicalize_payload, (*COMMON_MEMBERS,), _string_members(*SAMPLE_MEMBERS)
    ),
    **{column: _measurand_field(measurand) for column, measurand in MEASURANDS.items()},
}


def may_have_member(*names: str) -> Column:
    """Build a cheap pre-filter matching a member name or a Unicode escape that could encode one."""
    payload = col("payload")
    return reduce(or_, [payload.contains(text) for text in (*names, "\\u")])


@reusable
def read_fields(*names: str) -> Column:
    """Extract the named ``FIELDS`` from the ``payload`` column into a struct in a single pass.

    The parser skips all members that these fields do not need.
    """
    required = {member for name in names for member in FIELDS[name].members}
    members = {
        name: data_type
        for name, data_type in COMMON_MEMBERS.items()
        if name in required
    }
    members |= dict(
        item for name in names for item in FIELDS[name].special_members.items()
    )
    sample_members = dict(
        item for name in names for item in FIELDS[name].sample_members.items()
    )
    if sample_members:
        members |= _meter_value_members(
            {
                name: sample_members[name]
                for name in SAMPLE_MEMBERS
                if name in sample_members
            }
        )

    def read(text: Column, body: Column) -> Column:
        def build_struct(samples: Column) -> Column:
            return struct(
                *[FIELDS[name].read(body, samples, text).alias(name) for name in names]
            )

        if not sample_members:
            return build_struct(lit(None))
        return bind(
            flatten(array_compact(body["meterValue"]["sampledValue"])), build_struct
        )

    payload = col("payload")
    parsed = bind_analyzed(
        payload, lambda text: parse_members(text, members, partial(read, text))
    )
    # Skip parsing for empty payloads, which make up half of the input.
    return when(octet_length(payload) >= len('{"":0}'), parsed)
