"""Canonicalize JSON objects by normalizing key order, whitespace, escapes and number formats."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    concat,
    concat_ws,
    from_json,
    get,
    length,
    lit,
    lower,
    lpad,
    ltrim,
    overlay,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    rpad,
    rtrim,
    schema_of_variant,
    size,
    sort_array,
    split,
    struct,
    substr,
    to_json,
    transform,
    translate,
    try_parse_json,
    when,
)

from plugtrace.functions.evaluation import bind
from plugtrace.functions.json_values import (
    EMPTY_OBJECT,
    HIGH_SURROGATE,
    LOW_SURROGATE,
    STRING_PATTERN,
    Members,
    document_type,
    may_be_oversized,
    parse_within_limits,
)

_TOKEN = rf'(?s){STRING_PATTERN}|[-\d][-+.\deE]*+(?:\s*+:)?|[^-\d"]++|.'
_NUMBER = r"^(-?)(0|[1-9]\d*+)(?:\.(\d++))?(?:[eE]([-+]?\d++))?\z"

# A variant stores a number exactly if it has at most 38 digits and no exponent.
_EXACT_DIGITS = 38
_HAS_INEXACT_NUMBER = (
    rf'^(?:{STRING_PATTERN}|[^"\d]++|[\d.]{{1,{_EXACT_DIGITS}}}+(?![\d.eE]))*+\d'
)

# A Unicode noncharacter that tags values escaped to pass through the parser unchanged.
_SENTINEL = "\uffff"
_HIGH, _LOW = HIGH_SURROGATE, LOW_SURROGATE
_BEFORE_UNSAFE_ESCAPE = rf"(?={_HIGH}(?!{_LOW})|\\u[fF]{{4}})|(?<!{_HIGH})(?={_LOW})"
_ESCAPE_OR_PLAIN_RUN = rf"[^\\]++|{_HIGH}{_LOW}|\\u....|\\."
_VALUE_OR_BRACKET = rf'{STRING_PATTERN}|[\[\]{{}}]|[^\[\]{{}},:"\s]++'


def to_sorted_json(text: Column) -> Column:
    """Reserialize a JSON object with sorted keys; return ``{}`` for any other input.

    The parser would round some numbers and lose lone surrogates, so those are escaped with a
    sentinel first. Input that exceeds its depth or size limits is sorted token by token instead.
    """

    def reserialize(escaped: Column) -> Column:
        # Dropping a duplicate key can bring a value back within the parser's limits.
        fallback = bind(
            _sort_tokens(escaped), lambda x: coalesce(_round_trip_json(x), x)
        )
        serialized = to_json(parse_within_limits(escaped))
        return coalesce(serialized, when(may_be_oversized(escaped), fallback))

    def unescape(serialized: Column) -> Column:
        with_numbers = regexp_replace(serialized, f'"?{_SENTINEL}#"?', "")
        unescaped = replace(with_numbers, lit(_SENTINEL), lit("\\u"))
        return when(serialized.startswith("{"), unescaped).otherwise(EMPTY_OBJECT)

    return bind(
        bind(bind(_escape_surrogates(text), _escape_numbers), reserialize), unescape
    )


def _round_trip_json(text: Column) -> Column:
    return to_json(try_parse_json(text))


def _normalize_scalar(token: Column) -> Column:
    """Normalize a scalar via the parser. Strings may be huge, so only their escapes are parsed."""

    def normalize_segment(segment: Column) -> Column:
        quoted = _round_trip_json(concat(lit('"'), segment, lit('"')))
        unquoted = regexp_replace(quoted, r'^"|"\z', "")
        return when(segment.startswith("\\"), unquoted).otherwise(segment)

    segments = transform(
        regexp_extract_all(token, lit(_ESCAPE_OR_PLAIN_RUN), 0), normalize_segment
    )
    return when(token.startswith('"'), array_join(segments, "")).otherwise(
        _round_trip_json(token)
    )


def _sort_members(parts: Column) -> Column:
    """Pair alternating keys and values into sorted members, keeping the last value of each key."""

    def make_pair(key: Column, index: Column) -> Column:
        member = concat_ws(":", key, parts[2 * index + 1])
        return struct(key.alias("name"), index.alias("number"), member.alias("member"))

    def deduplicate_keys(pairs: Column) -> Column:
        deduplicated = F.filter(
            pairs, lambda pair, i: ~pair["name"].eqNullSafe(get(pairs, i + 1)["name"])
        )
        return deduplicated["member"]

    keys = F.filter(parts, lambda _, i: i % 2 == 0)
    return bind(sort_array(transform(keys, make_pair)), deduplicate_keys)


def _sort_tokens(text: Column) -> Column:
    """Canonicalize one well-formed JSON value of any depth, using a stack of serialized parts."""

    def make_state(parts: Column, offsets: Column) -> Column:
        return struct(parts.alias("parts"), offsets.alias("opened"))

    def consume_token(acc: Column, token: Column) -> Column:
        parts, offsets = acc["parts"], acc["opened"]
        outer = F.slice(parts, 1, offsets[0])
        inner = F.slice(parts, offsets[0] + 1, size(parts))
        items = when(token == "}", bind(inner, _sort_members)).otherwise(inner)
        container = concat(translate(token, "]}", "[{"), array_join(items, ","), token)
        reduced = concat(outer, array(container))
        return (
            when(
                token.isin("[", "{"),
                make_state(parts, concat(array(size(parts)), offsets)),
            )
            .when(
                token.isin("]", "}"),
                make_state(reduced, F.slice(offsets, 2, size(offsets))),
            )
            .otherwise(
                make_state(concat(parts, array(_normalize_scalar(token))), offsets)
            )
        )

    def extract_root(acc: Column) -> Column:
        return when(size(acc["parts"]) == 1, acc["parts"][0])

    initial = make_state(array(), array()).cast(
        "struct<parts: array<string>, opened: array<int>>"
    )
    tokens = regexp_extract_all(text, lit(_VALUE_OR_BRACKET), 0)
    return aggregate(tokens, initial, consume_token, extract_root)


def _escape_surrogates(text: Column) -> Column:
    """Encode each lone surrogate, and the sentinel itself, as the sentinel plus four hex digits."""

    def encode_part(part: Column, index: Column) -> Column:
        encoded = concat(lit(_SENTINEL), lower(part.substr(3, 4)), substr(part, lit(7)))
        return when(index > 0, encoded).otherwise(part)

    # After this replacement, every backslash starts an escape sequence.
    escaped = replace(text, lit("\\\\"), lit("\\u005c"))
    parts = split(
        replace(escaped, lit(_SENTINEL), lit("\\uffff")), _BEFORE_UNSAFE_ESCAPE
    )
    needs_escaping = text.contains("\\u") | text.contains(_SENTINEL)
    return when(
        needs_escaping, array_join(transform(parts, encode_part), "")
    ).otherwise(text)


def _escape_numbers(text: Column) -> Column:
    """If a variant would round any number, encode all numbers as exact, sentinel-tagged strings."""

    def encode_token(token: Column) -> Column:
        encoded = concat(
            lit(f'"{_SENTINEL}#'), _normalize_number(token), lit(f'{_SENTINEL}#"')
        )
        return when(token.rlike(_NUMBER), encoded).otherwise(token)

    tokens = transform(regexp_extract_all(text, lit(_TOKEN), 0), encode_token)
    return when(text.rlike(_HAS_INEXACT_NUMBER), array_join(tokens, "")).otherwise(text)


def _normalize_number(token: Column) -> Column:
    """Format a number as a variant would, without rounding; extreme magnitudes use an exponent."""
    sign, integer, fraction, exponent = (
        regexp_extract(token, _NUMBER, n) for n in range(1, 5)
    )
    digits = ltrim(concat(integer, fraction), lit("0"))
    shift = when(exponent == "", "0").otherwise(exponent).try_cast("decimal(37, 0)")
    point = length(digits) - length(fraction) + shift

    def format_number(number: Column) -> Column:
        digits, point = number["digits"], number["point"]
        num_digits = length(digits)
        point_pos = point.try_cast("int")
        magnitude = (
            when(
                F.abs(point) > _EXACT_DIGITS, concat(lit("0."), digits, lit("e"), point)
            )
            .when(
                point_pos <= 0,
                concat(lit("0."), lpad(digits, num_digits - point_pos, "0")),
            )
            .when(point_pos >= num_digits, rpad(digits, point_pos, "0"))
            .otherwise(overlay(digits, lit("."), point_pos + 1, 0))
        )
        return when(num_digits == 0, "0").otherwise(
            coalesce(concat(sign, magnitude), token)
        )

    return bind(
        struct(rtrim(digits, lit("0")).alias("digits"), point.alias("point")),
        format_number,
    )


def to_canonical_json(text: Column, parsed: Column, members: Members) -> Column:
    """Canonicalize ``text`` so that equal JSON values produce identical strings.

    An object that matches ``members`` is serialized in schema order by reusing ``parsed``, the
    result of ``parse_members``. Only other objects need ``to_sorted_json``, which costs five times
    as much as a parse.
    """

    def retry_with_schema(sorted_json: Column) -> Column:
        reparsed = from_json(sorted_json, document_type(members))
        return coalesce(
            bind(reparsed, lambda x: _serialize_if_lossless(sorted_json, x, members)),
            sorted_json,
        )

    return coalesce(
        _serialize_if_lossless(text, parsed, members),
        bind(to_sorted_json(text), retry_with_schema),
    )


def _serialize_if_lossless(text: Column, parsed: Column, members: Members) -> Column:
    """Serialize ``parsed`` if it is guaranteed to preserve the value of ``text``, else return null.

    Most inputs round-trip exactly. For the rest, parsing may have dropped a member, which removes
    a colon, or coerced a value to a string, which adds quotes. Escapes, nulls and non-integer
    numbers could hide a change from those counts.
    """
    variants = [
        parsed[name] for name, data_type in members.items() if data_type == "variant"
    ]
    variant_types = concat_ws("", *map(schema_of_variant, variants))
    has_simple_variants = variant_types.rlike("^(BIGINT|STRING)*$")

    def count_splits(char: str, json_text: Column) -> Column:
        return size(split(json_text, char))

    def keep_if_lossless(serialized: Column) -> Column:
        is_verifiable = (
            has_simple_variants & ~text.contains("\\") & ~serialized.contains("null")
        )
        colons_match, quotes_match = (
            count_splits(char, serialized) == count_splits(char, text) for char in ':"'
        )
        return when(
            is_verifiable & ((serialized == text) | (colons_match & quotes_match)),
            serialized,
        )

    return bind(to_json(parsed, {"ignoreNullFields": "true"}), keep_if_lossless)
