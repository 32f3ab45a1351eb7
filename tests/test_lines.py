"""Tests for log line decoding. The malformed lines are synthetic."""

import json

from plugtrace.operators.lines import (
    classify_lines,
    decode_frames,
    line_count_aggregates,
    get_rejected_lines,
)
from tests.compare import collect_rows, collect_sorted_tuples
from tests.traffic import make_dataframe

ACCEPTED_LINES = {
    'c1 : [2, "u1", "BootNotification", {"model": "X"}]': (
        "c1",
        2,
        "u1",
        "BootNotification",
        {"model": "X"},
    ),
    'c2 : [3, "u2", {"status": "Accepted"}]': (
        "c2",
        3,
        "u2",
        None,
        {"status": "Accepted"},
    ),
    'c3 : [4, "u3", "Busy", "try : \\"{later}\\",", {"in": 1}]': (
        "c3",
        4,
        "u3",
        None,
        {"in": 1},
    ),
    '\u00a0\tYard süd  :  [3,"u",{"a":" : "}]\u3000': (
        "Yard süd",
        3,
        "u",
        None,
        {"a": " : "},
    ),
    'c : [2,17,null,{"a":1},"spare",{}]': ("c", 2, "17", None, {"a": 1}),
    'c : [4,null,{"a":1},[],{"b":2}]': ("c", 4, "None", None, {"b": 2}),
    'c : [3,"u",{"a":1,"a":2}]': ("c", 3, "u", None, {"a": 2}),
    'c : [3,"u",[{"a":1}]]': ("c", 3, "u", None, {}),
    'c : [3,"u","{\\"a\\":1}"]': ("c", 3, "u", None, {}),
    'c : [3,"u",null]': ("c", 3, "u", None, {}),
}
SKIPPED_LINES = {
    'c:[3,"u",{}]': "no_separator",
    "c : ": "no_separator",
    ' : [3,"u",{}]': "no_separator",
    "c : not-json": "bad_json",
    'c : [3,"u",{}': "bad_json",
    'c : [3,"u",{}]]': "bad_json",
    'c : [3,"u",{}],1': "bad_json",
    'c : [3,"u",{}] # resent': "bad_json",
    "c : [3,'u',{}]": "bad_json",
    'c : [3,"u",{"a":NaN}]': "bad_json",
    "c : null": "not_a_frame",
    'c : {"ping":1}': "not_a_frame",
    'c : [2,"u"]': "not_a_frame",
    'c : ["3","u",{}]': "bad_type",
    'c : [3.0,"u",{}]': "bad_type",
    'c : [65539,"u",{}]': "bad_type",
    'c : [2,"u","Heartbeat"]': "too_short",
    'c : [4,"u","Busy",{}]': "too_short",
}
BLANK_LINES = ["", " ", "\t\u2003"]


def all_lines(spark):
    return make_dataframe(
        spark,
        [(line,) for line in (*ACCEPTED_LINES, *SKIPPED_LINES, *BLANK_LINES)],
        "line_text string",
    )


def test_accepted_lines_decode_to_expected_frames(spark):
    frames = [
        tuple(row.values()) for row in collect_rows(decode_frames(all_lines(spark)))
    ]
    assert [(*frame[:4], json.loads(frame[4])) for frame in frames] == list(
        ACCEPTED_LINES.values()
    )


def test_skipped_lines_report_first_matching_reason(spark):
    assert (
        dict(
            collect_sorted_tuples(
                get_rejected_lines(all_lines(spark)), "line_text", "reason"
            )
        )
        == SKIPPED_LINES
    )


def test_blank_lines_are_excluded_from_counts(spark):
    counts = classify_lines(all_lines(spark)).agg(*line_count_aggregates()).first()
    assert tuple(counts) == (
        len(ACCEPTED_LINES),
        len(SKIPPED_LINES),
        len(ACCEPTED_LINES) + len(SKIPPED_LINES),
    )


def test_payload_is_preserved_verbatim_unless_it_has_duplicate_keys(spark):
    large_payload = '{"z": 1.10, "data": "' + 'x\\"' * 200_000 + '"}'
    lines = [(f'c : [3,"u",{large_payload}]',), ('c : [3,"u",{"a":1,"a":2}]',)]
    frames = collect_rows(
        decode_frames(make_dataframe(spark, lines, "line_text string"))
    )
    assert [frame["payload"] for frame in frames] == [large_payload, '{"a":2}']
