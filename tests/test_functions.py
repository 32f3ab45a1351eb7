"""Tests for column expressions. The malformed values are synthetic."""

import json
import random
from datetime import UTC, date, datetime
from fractions import Fraction

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import SparkSession
from pyspark.sql.functions import col, lit

from plugtrace.functions.numbers import (
    exact_difference,
    exact_sum,
    exact_weighted_sum,
    parse_number,
    round_half_even,
)
from plugtrace.functions.payload import COMMON_MEMBERS
from plugtrace.functions.times import format_time, parse_time, utc_day
from plugtrace.operators.lines import decode_frames
from plugtrace.operators.payloads import with_payload_fields
from plugtrace.protocol import SAMPLE_MEMBERS
from tests.compare import collect_rows
from tests.traffic import NOON, make_dataframe


def apply_column_function(spark, function, inputs, data_type="string"):
    df = make_dataframe(spark, [(value,) for value in inputs], f"value {data_type}")
    return [
        row["out"]
        for row in collect_rows(df.select(function(col("value")).alias("out")))
    ]


def test_parses_valid_timestamps(spark):
    cases = {
        "2026-03-30T12:00:00": NOON,
        "2026-03-30T12:00:00Z": NOON,
        "2026-03-30T14:30:00+02:30": NOON,
        "2026-03-30T07:00:00-0500": NOON,
        "2026-03-30T13:00:00+01": NOON,
        "2026-03-30T12:00:00.5Z": NOON.replace(microsecond=500_000),
        "2026-03-30T12:00:00.123456999Z": NOON.replace(microsecond=123_456),
    }
    assert apply_column_function(spark, parse_time, cases) == list(cases.values())


def test_invalid_timestamps_parse_to_null(spark):
    texts = [
        "",
        "2026",
        "2026-03-30",
        "2026-03-30 12:00:00",
        "2026-03-30T12:00",
        "20260330T120000",
    ]
    texts += [
        " 2026-03-30T12:00:00",
        "2026-03-30T12:00:00Z\n",
        "2026-02-30T12:00:00Z",
        None,
    ]
    texts += [
        "2026-03-30T24:00:00Z",
        "2026-03-30T12:00:00 Europe/Paris",
        "0000-01-01T00:00:00Z",
    ]
    assert set(apply_column_function(spark, parse_time, texts)) == {None}


def test_timestamp_formatting_and_date_extraction_use_utc(spark):
    # The last two fall in the ambiguous hour when DST ends in the Spark session time zone.
    times = [
        NOON,
        NOON.replace(microsecond=120),
        datetime(1969, 12, 31, 23, 59, 59, 5, UTC),
    ]
    times += [datetime(2026, 4, 4, hour, tzinfo=UTC) for hour in (16, 17)]
    assert apply_column_function(spark, format_time, times, "timestamp") == [
        time.isoformat() for time in times
    ]
    assert apply_column_function(spark, utc_day, times[2:4], "timestamp") == [
        date(1969, 12, 31),
        date(2026, 4, 4),
    ]


def test_parses_only_finite_decimal_numbers(spark):
    assert apply_column_function(
        spark, parse_number, ["7", "-0.5", "+.5", "5.", "1e2"]
    ) == [7, -0.5, 0.5, 5, 100]
    invalid_inputs = ["", "NaN", "Infinity", "1e999", "1,5", "7d", "0x10", "1 2", None]
    assert set(apply_column_function(spark, parse_number, invalid_inputs)) == {None}


def test_round_half_even_detects_ties_on_decimal_values(spark):
    exact = [
        Fraction(n, 1000) + base for n in range(-1500, 1500) for base in (0, 987_654)
    ]
    exact += [Fraction(2675, 1000) + Fraction(sign, 10**9) for sign in (-1, 1)]
    rounded = apply_column_function(
        spark, lambda value: round_half_even(value, 2), map(float, exact), "double"
    )
    assert rounded == [float(round(value, 2)) for value in exact]


def test_sums_use_decimal_precision_and_are_order_independent(spark):
    rng = random.Random(0)
    decimals = [Fraction(rng.randrange(-(10**8), 10**8), 1000) for _ in range(3000)]
    df = make_dataframe(
        spark, [(float(d), float(d / 7)) for d in decimals], "short double, long double"
    )
    sums = {
        tuple(
            df.repartition(num_partitions)
            .agg(exact_sum("short"), exact_sum("long"))
            .first()
        )
        for num_partitions in (1, 3, 11)
    }
    ((short_sum, long_sum),) = sums
    assert short_sum == float(sum(decimals))
    assert abs(long_sum - sum(decimals) / 7) < 1e-8


def test_large_sums_are_deterministic_and_do_not_overflow(spark):
    df = spark.range(3000).select((col("id") * 0.125 + 987_654_321.001).alias("value"))
    sums = {
        df.repartition(num_partitions).agg(exact_sum("value")).first()[0]
        for num_partitions in (1, 3, 11)
    }
    assert len(sums) == 1
    assert apply_column_function(spark, exact_sum, [1e303, 2.5, None], "double") == [
        1e303
    ]


def test_weighted_sum_is_exact_with_large_weights(spark):
    df = make_dataframe(
        spark, [(0.1, 10**15 + 1), (-0.1, 10**15)], "value double, weight bigint"
    )
    assert df.agg(exact_weighted_sum(col("value"), col("weight"))).first()[0] == 0.1


def test_meter_reading_difference_has_no_floating_point_error(spark):
    readings = [30863.218, 30850.873, 30850.8730004]
    deltas = apply_column_function(
        spark,
        lambda reading: exact_difference(reading, lit(30850.873)),
        readings,
        "double",
    )
    assert deltas[:2] == [12.345, 0.0]
    assert 3.9e-7 < deltas[2] < 4.1e-7


def canonicalize_payloads(spark, texts):
    payloads = make_dataframe(spark, [(text,) for text in texts], "payload string")
    return [
        r["canonical_payload"] or "{}"
        for r in collect_rows(with_payload_fields(payloads, "canonical_payload"))
    ]


def test_equivalent_payloads_share_one_canonical_form(spark):
    equivalent_groups = [
        [
            '{"transactionId":1,"idTag":"é"}',
            '{"idTag": "\\u00e9", "transactionId": 1e0}',
        ],
        ['{"idTag":"5"}', '{"idTag":7,"idTag":"5"}'],
        ['{"idTag":5}', '{"idTag":  5}'],
        ['{"idTag":5,"x":0}'],
        [
            '{"a":1,"b":[2]}',
            '{ "b" : [2.0], "\\u0061" : 1e0 }',
            '{"a":7,"b":[20E-1],"a":1.00}',
        ],
        ['{"n":10000000}', '{"n":1e7}'],
        ['{"n":0.00001}', '{"n":1e-05}'],
        ['{"n":0}', '{"n":-0.0}', '{"n":-0e0}'],
        ['{"n":"1.0E7","m":1e0}'],
        ['{"n":"10000000","m":1e0}'],
        ['{"n":9007199254740993}'],
        ['{"n":9007199254740992}'],
        ['{"n":1e23}', '{"n":100000000000000000000000}', '{"n":0.0010E+26}'],
        ['{"n":99999999999999991611392}'],
        ['{"n":-12.5}', '{"n":-125e-1}', '{"n":-12.5' + "0" * 60 + "}"],
        ['{"n":1e400}', '{"n":1' + "0" * 400 + "}"],
        ['{"n":2e400}'],
        ['{"s":"\\ud800"}', '{"s": "\\uD800"}'],
        ['{"s":"\\udc00"}'],
        ['{"s":"?"}'],
        ['{"s":"\\\\ud800"}', '{"s":"\\u005cud800"}'],
        ['{"s":"\\uffffd800"}', '{"s":"\uffffd800"}'],
        ['{"s":"\\ud83d\\udd0c"}', '{"s":"\U0001f50c"}'],
        ['{"a":[1,2]}'],
        ['{"a":[2,1]}'],
        ['{"a":null}'],
        [
            "{}",
            "{ }",
            "[]",
            "null",
            '"done"',
            '[{"a":1}]',
            '{"a":1} x',
            '{"a":1},2',
            "{'a':1}",
            "",
        ],
    ]
    texts = iter(
        canonicalize_payloads(
            spark, [text for group in equivalent_groups for text in group]
        )
    )
    canonical_groups = [{next(texts) for _ in group} for group in equivalent_groups]
    assert all(len(group) == 1 for group in canonical_groups)
    assert len(set.union(*canonical_groups)) == len(equivalent_groups)


OVERSIZED_JSON = [
    "9" * 1200,
    "[" * 1100 + "1" + "]" * 1100,
    '{"' + "k" * 60_000 + '1":0}',
]


def test_oversized_field_does_not_break_extraction_or_canonicalization(spark):
    texts = [
        f'{{"x":{fragment},"connectorId":{n}}}'
        for fragment in OVERSIZED_JSON
        for n in (1, 2)
    ]
    payloads = make_dataframe(spark, [(text,) for text in texts], "payload string")
    actual = collect_rows(with_payload_fields(payloads, "connector_id"))
    assert [row["connector_id"] for row in actual] == [1, 2] * 3

    modified = [text.replace("1", "3", 1).replace("9", "8", 1) for text in texts[1::2]]
    reformatted = [
        f'{{ "connectorId" : 1, "x" : {fragment} }}' for fragment in OVERSIZED_JSON
    ]
    malformed = [texts[2].replace("[1]", "[1,]"), texts[0] + ",1", '{1e2:3,"n":1e2}']
    canonical = canonicalize_payloads(spark, texts + modified + reformatted + malformed)
    assert len({*canonical[:9], "{}"}) == 10
    assert canonical[9:] == [*canonical[0:6:2], "{}", "{}", "{}"]


def test_duplicate_key_parsing_is_independent_of_active_spark_session(spark):
    payloads = make_dataframe(
        spark, [('{"idTag":{"x":1,"x":2},"idTag":"b"}',)], "payload string"
    )
    SparkSession(spark.sparkContext, spark._jsparkSession.newSession())
    try:
        assert with_payload_fields(payloads, "model", "id_tag").first().id_tag == "b"
    finally:
        SparkSession(spark.sparkContext, spark._jsparkSession)


def test_decoding_preserves_payload_with_oversized_field(spark):
    payloads = [f'{{"connectorId":1,"x":{fragment}}}' for fragment in OVERSIZED_JSON]
    lines = make_dataframe(
        spark, [(f'c : [3,"u",{text}]',) for text in payloads], "line_text string"
    )
    assert [row["payload"] for row in collect_rows(decode_frames(lines))] == payloads


EDGE_CASE_JSON = [
    *OVERSIZED_JSON,
    "1234567890" * 4,
    "1e400",
    '"\\ud800"',
    '"],\\"{"',
    "1.10",
]


def test_decoding_preserves_payload_across_frame_formats(spark):
    lines, expected = [], []
    for fragment in EDGE_CASE_JSON:
        payload = f'{{"x": {fragment},"y":[{{}}]}}'
        raw_frames = [
            f'[3,"u", {payload} ,{fragment}]',
            f'[4,"u",{fragment},[{fragment}],{payload}]',
        ]
        lines += [
            (f"c : {raw_frame}",)
            for raw_frame in [*raw_frames, f'[3,"u",{{"y":0, {payload[1:]}]']
        ]
        expected += [payload] * 3
    frames = collect_rows(
        decode_frames(make_dataframe(spark, lines, "line_text string"))
    )
    assert [frame["payload"].replace('"y":0, ', "") for frame in frames] == expected


def test_decoding_preserves_long_numeric_ids_and_lone_surrogate_keys(spark):
    long_id = "1234567890" * 120
    payload = '{"\\ud800":1,"?":2}'
    lines = make_dataframe(
        spark, [(f"c : [2,{long_id},-{long_id[:40]},{payload}]",)], "line_text string"
    )
    (frame,) = decode_frames(lines).collect()
    assert frame[2:] == (long_id, f"-{long_id[:40]}", payload)


def test_canonicalization_ignores_key_order_and_formatting_at_any_depth(spark):
    equivalent_groups = [
        [
            '{"a":1,"b":["é/\\n",2.50,{}]}',
            '{ "b":["\\u00e9\\/\\u000a",25e-1,{}],"a":0,"\\u0061":1}',
        ],
        ['{"a":1,"b":[2.5,"é/\\n",{}]}'],
        [
            '{"s":"\\ud800\\"","t":[null,true]}',
            '{"t":[null, true],"s":"\\uD800\\u0022"}',
        ],
        ['{"s":"\\ud83d\\udd0c","":""}', '{"":"","s":"\U0001f50c"}'],
    ]
    for template in (
        '{"z":0,"x":[' * 600 + "%s" + "]}" * 600,
        '{"' + "k" * 60_000 + '":%s}',
    ):
        texts = iter(
            canonicalize_payloads(
                spark,
                [template % text for group in equivalent_groups for text in group],
            )
        )
        canonical_groups = [{next(texts) for _ in group} for group in equivalent_groups]
        assert [len(group) for group in canonical_groups] == [1] * 4 and len(
            set.union(*canonical_groups)
        ) == 4
    duplicate_key_payload = (
        f'{{"\uff5a":{OVERSIZED_JSON[1]},"\U0001f50c":1,"\uff5a":2}}'
    )
    assert (
        len(
            set(
                canonicalize_payloads(
                    spark, [duplicate_key_payload, '{"\uff5a":2,"\U0001f50c":1}']
                )
            )
        )
        == 1
    )


def _json_objects(keys, typical_values):
    edge_case_values = st.sampled_from(
        [None, True, 5, 1.0, 1e22, [], {}, [None], {"x": 1}, 'a:"b', "é", "null"]
    )
    return st.dictionaries(
        st.sampled_from([*keys, "other", "seal"]),
        typical_values | typical_values | edge_case_values,
        max_size=3,
    )


_TEXTS = st.sampled_from(["", "5", "a b"])
_METER_ENTRIES = _json_objects(
    ["sampledValue"],
    st.lists(_json_objects(SAMPLE_MEMBERS, _TEXTS) | st.just(3), max_size=2),
)
_PAYLOADS = st.builds(
    lambda common_fields, meter_fields: common_fields | meter_fields,
    _json_objects(COMMON_MEMBERS, _TEXTS | st.integers(0, 3)),
    _json_objects(["meterValue"], st.lists(_METER_ENTRIES, max_size=2)),
)


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(_PAYLOADS, min_size=60, max_size=60))
def test_canonicalization_preserves_values_and_ignores_formatting(spark, payloads):
    dump_options = [
        {"separators": (",", ":"), "ensure_ascii": False},
        {"sort_keys": True, "indent": 1},
    ]
    compact, pretty = (
        canonicalize_payloads(spark, [json.dumps(p, **opts) for p in payloads])
        for opts in dump_options
    )
    assert compact == pretty
    assert [json.loads(text) for text in compact] == payloads
