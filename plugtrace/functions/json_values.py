"""Strict JSON parsing, built on Spark's more lenient parsers."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_join,
    btrim,
    call_function,
    coalesce,
    concat,
    from_json,
    get,
    json_object_keys,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    right,
    schema_of_variant,
    sha2,
    size,
    struct,
    substr,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from plugtrace.functions.evaluation import bind

EMPTY_OBJECT = "{}"
STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
HIGH_SURROGATE = r"\\u[dD][89abAB]\p{XDigit}{2}"
LOW_SURROGATE = r"\\u[dD][c-fC-F]\p{XDigit}{2}"

# Maps the names of the JSON object members to parse to their Spark types.
Members = Mapping[str, str]

_CORRUPT_RECORD_COLUMN = "mismatch"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}

# Sizes that are safely within the variant parser's limits, which are not configurable.
_MAX_NUMBER = 990
_MAX_KEY = 50_000
_MAX_STRING = 20_000_000
_KEPT_DEPTH = 100
_UNLIMITED_JSON_OPTIONS = dict.fromkeys(
    ("maxNestingDepth", "maxNumLen"), str(2**31 - 1)
)
_VALID_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_BARE_TOKEN = rf'{STRING_PATTERN}(?:\s*+:)?|[\[\]{{}},]|[^\[\]{{}},"\s]++'
_UP_TO_DELIMITER = rf'(?:{STRING_PATTERN}|[^\[\]{{}},"]++)*+[\[\]{{}},]'
_SURROGATE = r"\\u[dD][89a-fA-F]"
_PLAIN_STRING = rf'"(?:[^"\\]++|{HIGH_SURROGATE}{LOW_SURROGATE}|(?!{_SURROGATE})\\.)*+"'
_SURROGATE_NAME = (
    rf'\G((?:[^"]++|{_PLAIN_STRING}|{STRING_PATTERN}(?!\s*+:))*+){_VALID_STRING}'
)


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Keep the last value of a duplicate key; by default Spark rejects the whole document."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def bind_analyzed(text: Column, body: Callable[[Column], Column]) -> Column:
    """Like ``bind``, but eagerly analyze ``body``, which must reference only its argument.

    The analyzer traverses the whole expression several times per level of nested lambdas, and
    would repeat that for every query and batch. In a ``reusable`` expression, it happens only once.
    """
    spark = SparkSession.active()
    allow_duplicate_keys(spark)  # The parsers capture this setting at analysis time.
    dummy_df = spark.range(0).select(transform(array(lit(None).cast("string")), body))
    resolved_fn = (
        dummy_df._jdf.queryExecution()
        .analyzed()
        .expressions()
        .head()
        .child()
        .function()
    )
    expr_utils = getattr(spark._jvm, "org.apache.spark.sql.classic.ExpressionUtils")
    return call_function(
        "transform", array(text), Column(expr_utils.column(resolved_fn))
    )[0]


def _end_marker(text: Column) -> Column:
    """Return the text's own hash, as an end marker that the text cannot contain.

    Spark's parsers stop after the first value and ignore the rest. Parsing ``[text, marker]``
    detects trailing content, because the marker is then not the second element.
    """
    return xxhash64(text).cast("string")


def parse_within_limits(text: Column) -> Column:
    """Parse exactly one JSON value within the parser's limits; return null for anything else."""
    # Blank keys with lone surrogates: Spark fails if two differ only in those. No job reads them.
    blanked = regexp_replace(text, _SURROGATE_NAME, '$1""')
    marker = _end_marker(text)
    sanitized = when(text.contains("\\u"), blanked).otherwise(text)
    return bind(
        try_parse_json(concat(lit("["), sanitized, lit(","), marker, lit("]"))),
        lambda items: when(
            try_variant_get(items, "$[1]", "string") == marker,
            try_variant_get(items, "$[0]", "variant"),
        ),
    )


def _is_well_formed(text: Column) -> Column:
    """Check whether the text is one or more comma-separated strict JSON values of any size."""
    blanked = regexp_replace(text, rf'\G([^"]*+){_VALID_STRING}', '$1""')
    wrapped = concat(
        lit('{"skipped":['), blanked, lit('],"seal":"'), _end_marker(text), lit('"}')
    )
    return from_json(
        wrapped, "seal string", _STRICT_JSON_OPTIONS | _UNLIMITED_JSON_OPTIONS
    ) == struct(_end_marker(text))


def _replace_oversized_values(text: Column) -> Column:
    """Replace the oversized parts of valid JSON with short placeholders of the same JSON type."""

    def shorten_token(token: Column) -> Column:
        is_key = token.endswith(":")
        is_string = token.startswith('"')
        length = F.length(token)
        digest = concat(lit('"'), sha2(token, 256), when(is_key, '":').otherwise('"'))
        rounded = token.try_cast("double").cast("string")
        return (
            when(
                is_string & (length > when(is_key, _MAX_KEY).otherwise(_MAX_STRING)),
                digest,
            )
            .when(
                ~is_string & (length > _MAX_NUMBER),
                regexp_replace(rounded, "Infinity", "1e999"),
            )
            .otherwise(token)
        )

    tokens = transform(regexp_extract_all(text, lit(_BARE_TOKEN), 0), shorten_token)
    return bind(tokens, _truncate_nesting)


def _truncate_nesting(tokens: Column) -> Column:
    """Join tokens, replacing arrays and objects nested deeper than ``_KEPT_DEPTH`` with digests."""

    def make_state(depth: Column, pos: Column, boundaries: Column) -> Column:
        return struct(
            depth.alias("depth"), pos.alias("place"), boundaries.alias("edges")
        )

    def consume_token(acc: Column, token: Column) -> Column:
        depth = acc["depth"]
        pos = acc["place"]
        boundaries = acc["edges"]
        is_open = token.isin("[", "{")
        is_close = token.isin("]", "}")
        boundaries = (
            when(is_open & (depth == _KEPT_DEPTH), concat(boundaries, array(pos)))
            .when(
                is_close & (depth == _KEPT_DEPTH + 1),
                concat(boundaries, array(pos + 1)),
            )
            .otherwise(boundaries)
        )
        return make_state(
            depth + is_open.cast("int") - is_close.cast("int"), pos + 1, boundaries
        )

    def join_segments(acc: Column) -> Column:
        def render_segment(start: Column, index: Column) -> Column:
            end = coalesce(get(acc["edges"], index + 1), acc["place"])
            text = array_join(F.slice(tokens, start, end - start), "")
            digest = concat(lit('["'), sha2(text, 256), lit('"]'))
            return when(index % 2 == 0, text).otherwise(digest)

        return array_join(transform(acc["edges"], render_segment), "")

    state_type = "struct<depth: int, place: int, edges: array<int>>"
    return aggregate(
        tokens,
        make_state(lit(0), lit(1), lit([1])).cast(state_type),
        consume_token,
        join_segments,
    )


def may_be_oversized(text: Column) -> Column:
    """Check whether text the parser rejected is well formed and long enough to exceed a limit."""
    return (octet_length(text) > _MAX_NUMBER) & _is_well_formed(text)


def parse_strict(text: Column) -> Column:
    """Parse exactly one JSON value into a variant; return null for anything else.

    Parts that are too large for the parser are replaced with placeholders, leaving the rest intact.
    Use the result only to read structure and fields; never serialize it in place of the text.
    """
    fallback = when(
        may_be_oversized(text),
        bind(_replace_oversized_values(text), parse_within_limits),
    )
    return coalesce(parse_within_limits(text), fallback)


def split_items(text: Column) -> Column:
    """Split a valid JSON array or object into the raw text of its items, using bracket depth."""

    def make_state(depth: Column, pos: Column, boundaries: Column) -> Column:
        return struct(
            depth.alias("depth"), pos.alias("place"), boundaries.alias("cuts")
        )

    def consume_token(acc: Column, token: Column) -> Column:
        depth = acc["depth"]
        pos = acc["place"] + F.length(token)
        boundaries = acc["cuts"]
        delimiter = right(token, lit(1))
        is_open = delimiter.isin("[", "{").cast("int")
        is_close = delimiter.isin("]", "}").cast("int")
        boundaries = when(
            depth + is_open == 1, concat(boundaries, array(pos))
        ).otherwise(boundaries)
        return make_state(depth + is_open - is_close, pos, boundaries)

    def extract_items(acc: Column) -> Column:
        def extract_item(end: Column, index: Column) -> Column:
            start = acc["cuts"][index] + 1
            return btrim(substr(text, start, end - start), lit(" \t\n\r"))

        return transform(F.slice(acc["cuts"], 2, size(acc["cuts"])), extract_item)

    state_type = "struct<depth: int, place: int, cuts: array<int>>"
    tokens = regexp_extract_all(text, lit(_UP_TO_DELIMITER), 0)
    return aggregate(
        tokens,
        make_state(lit(0), lit(0), array()).cast(state_type),
        consume_token,
        extract_items,
    )


def without_repeated_members(text: Column) -> Column:
    """Deduplicate the keys of a valid JSON object, keeping the last occurrence of each.

    The remaining members keep their original text. If the object contains surrogate escapes, the
    parser may misread its keys, so it is returned unchanged, which represents the same value.
    """

    def deduplicate_keys(keys: Column) -> Column:
        def is_last(_: Column, index: Column) -> Column:
            return ~array_contains(F.slice(keys, index + 2, size(keys)), keys[index])

        members = array_join(F.filter(split_items(text), is_last), ",")
        should_deduplicate = (keys != array_distinct(keys)) & ~text.rlike(_SURROGATE)
        return when(should_deduplicate, concat(lit("{"), members, lit("}"))).otherwise(
            text
        )

    return bind(json_object_keys(text), deduplicate_keys)


def struct_type(members: Members) -> str:
    """Return the Spark DDL type of a nested object with these members."""
    return f"struct<{', '.join(f'{name} {data_type}' for name, data_type in members.items())}>"


def document_type(members: Members) -> str:
    """Return the schema that ``parse_members`` uses to parse a whole document."""
    return struct_type({**members, "seal": "string"})


def parse_members(
    text: Column, members: Members, extract: Callable[[Column], Column]
) -> Column:
    """Parse the declared ``members`` of exactly one JSON object and pass the struct to ``extract``.

    A value of the wrong type becomes null without affecting other fields. The fast schema-based
    parser cannot guarantee that, so the few documents it rejects are parsed as variants instead.
    """
    marker = _end_marker(text)
    schema = document_type(members)
    wrapped = concat(lit('{"items":['), text, lit(',{"seal":"'), marker, lit('"}]}'))

    def extract_with_fallback(parsed: Column) -> Column:
        is_valid = parsed[_CORRUPT_RECORD_COLUMN].isNull() & (
            get(parsed["items"], 1)["seal"] == marker
        )
        fallback = try_variant_get(parse_strict(text), "$", schema)
        return bind(
            when(is_valid, get(parsed["items"], 0)).otherwise(fallback), extract
        )

    return bind(
        from_json(
            wrapped,
            f"items array<{schema}>, {_CORRUPT_RECORD_COLUMN} string",
            _STRICT_JSON_OPTIONS,
        ),
        extract_with_fallback,
    )


def is_object(value: Column) -> Column:
    """Check whether a variant holds a JSON object."""
    return try_variant_get(value, "$", "struct<>").isNotNull()


def as_integer(value: Column) -> Column:
    """Return the variant's value if it is a 64-bit JSON integer; ``"1"`` and ``1.0`` yield null."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def as_string(value: Column) -> Column:
    """Return the variant's value if it is a JSON string, otherwise null."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))
