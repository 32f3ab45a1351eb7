"""Decode log lines of the form ``charger : [type, id, ...]`` into protocol frames.

All ingestion paths share these rules, so files and the feed agree on whether a line is blank,
accepted or skipped. All functions take a DataFrame with a ``line_text`` column, batch or streaming.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    count,
    count_if,
    get,
    lit,
    ltrim,
    regexp_extract,
    size,
    substr,
    substring_index,
    when,
)

from plugtrace.functions.evaluation import bind, evaluate_once, reusable
from plugtrace.functions.json_values import (
    EMPTY_OBJECT,
    STRING_PATTERN,
    allow_duplicate_keys,
    as_integer,
    bind_analyzed,
    is_object,
    parse_strict,
    split_items,
    without_repeated_members,
)
from plugtrace.protocol import CALL, CALL_ERROR, CALL_RESULT
from plugtrace.schemas import FRAME_COLUMNS

SEPARATOR = " : "
NULL_ID = "None"

# The characters with the Unicode White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Required number of items per message type. The last required item is the payload.
FRAME_LENGTHS = {CALL: 4, CALL_RESULT: 3, CALL_ERROR: 5}

# The JSON parser rounds numbers with more than 38 digits.
_LONG_NUMBER_PATTERN = r"^[-+.\deE]{39}"
_SCALAR_ITEM_PATTERN = rf"\s*(?:{STRING_PATTERN}|[-+.\w]{{1,38}}+)\s*,"
_HEADER_PATTERN = "|".join(
    rf"{msg_type}\s*,(?:{_SCALAR_ITEM_PATTERN}){{{length - 2}}}"
    for msg_type, length in FRAME_LENGTHS.items()
)
_PAYLOAD_PREFIX_PATTERN = rf"^\[\s*(?:{_HEADER_PATTERN})\s*"


def _trim(text: Column | str) -> Column:
    return btrim(text, lit(WHITESPACE))


def _trim_start(text: Column) -> Column:
    return ltrim(text, lit(WHITESPACE))


@reusable
def _parse_json_column(name: str) -> Column:
    return evaluate_once(bind_analyzed(col(name), parse_strict))


def is_blank() -> Column:
    """Check whether a line is only whitespace. Blank lines count as neither accepted nor skipped."""
    return ~col("line_text").rlike(f"[^{WHITESPACE}]")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Parse each non-blank line into frame columns, or set its ``rejection`` reason if invalid."""
    allow_duplicate_keys(lines.sparkSession)
    sender = substring_index("_line", SEPARATOR, 1)
    body = _trim_start(substr("_line", F.length(sender) + len(SEPARATOR) + 1))
    # Right-trimming scans the whole string, so skip it in the common case where it is not needed.
    text = col("line_text")
    line = when(text.endswith("]"), _trim_start(text)).otherwise(_trim(text))
    parsed = (
        lines.filter(~is_blank())
        .select("*", line.alias("_line"))
        .select(
            *lines.columns,
            _trim(sender).alias("_sender"),
            when(col("_line").contains(SEPARATOR), body).alias("_body"),
        )
        .select("*", _parse_json_column("_body").alias("_json"))
        .select("*", col("_json").try_cast("array<variant>").alias("_items"))
        .select("*", evaluate_once(as_integer(get("_items", 0))).alias("_type"))
    )

    items = col("_items")
    expected_length = _expected_frame_length(col("_type"))
    rejection = (
        when(col("_body").isNull(), "no_separator")
        .when(col("_json").isNull(), "bad_json")
        .when(items.isNull() | (size(items) < 3), "not_a_frame")
        .when(expected_length.isNull(), "bad_type")
        .when(size(items) < expected_length, "too_short")
    )
    is_accepted = col("rejection").isNull()
    classified = parsed.withColumn("rejection", rejection)
    return classified.withColumn(
        "_sent", when(is_accepted, _extract_raw_fields())
    ).select(
        *lines.columns,
        "rejection",
        *[when(is_accepted, _frame_column(name)).alias(name) for name in FRAME_COLUMNS],
    )


def _expected_frame_length(msg_type: Column) -> Column:
    return coalesce(
        *[
            when(msg_type == type_id, length)
            for type_id, length in FRAME_LENGTHS.items()
        ]
    )


@reusable
def _extract_raw_fields() -> Column:
    """Extract the raw payload text and, for irregular frames, the raw id and action too.

    Parsed values may be rounded, so they are never re-serialized. The fast path handles a scalar
    header followed only by the payload; all other frames are split by bracket depth.
    """
    body = col("_body")
    items = col("_items")
    expected_length = _expected_frame_length(col("_type"))

    def extract_fields(prefix_length: Column) -> Column:
        fast_path = array(
            substr(body, prefix_length + 1, F.length(body) - prefix_length - 1)
        )
        raw_items = bind_analyzed(body, split_items)
        fallback = bind(
            raw_items, lambda raw: array(raw[expected_length - 1], raw[1], raw[2])
        )
        return when(
            (prefix_length > 0) & (size(items) == expected_length), fast_path
        ).otherwise(fallback)

    return bind(
        F.length(regexp_extract(body, _PAYLOAD_PREFIX_PATTERN, 0)), extract_fields
    )


@reusable
def _frame_column(name: str) -> Column:
    items = col("_items")
    msg_type = col("_type")
    raw_fields = col("_sent")

    def get_item_text(index: int) -> Column:
        raw = get(raw_fields, index)
        parsed = get(items, index).try_cast("string")
        return when(raw.rlike(_LONG_NUMBER_PATTERN), raw).otherwise(parsed)

    if name == "payload":
        text = bind_analyzed(get(raw_fields, 0), without_repeated_members)
        return when(
            is_object(get(items, _expected_frame_length(msg_type) - 1)), text
        ).otherwise(EMPTY_OBJECT)
    return {
        "charger_id": col("_sender"),
        "msg_type": msg_type.try_cast("smallint"),
        "unique_id": coalesce(get_item_text(1), lit(NULL_ID)),
        "action": when(msg_type == CALL, get_item_text(2)),
    }[name]


def filter_accepted_frames(classified: DataFrame) -> DataFrame:
    """Filter classified lines to the accepted frames."""
    return classified.filter(col("rejection").isNull()).drop("rejection", "line_text")


def decode_frames(lines: DataFrame) -> DataFrame:
    """Replace ``line_text`` with the frame columns, keeping only the accepted lines."""
    return filter_accepted_frames(classify_lines(lines))


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the rejected lines, each with the first ``reason`` that applies to it."""
    rejected = classify_lines(lines).filter(col("rejection").isNotNull())
    return rejected.drop(*FRAME_COLUMNS).withColumnRenamed("rejection", "reason")


def line_count_aggregates() -> list[Column]:
    """Return aggregates over classified lines for the ingested, skipped and total counts."""
    return [
        count_if(col("rejection").isNull()).alias("ingested"),
        count("rejection").alias("skipped"),
        count("*").alias("total"),
    ]
