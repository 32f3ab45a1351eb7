"""Compare a DataFrame with plain Python rows, ignoring row order."""

import json
import math
from fractions import Fraction
from pathlib import Path


def collect_rows(df):
    """Collect rows as dicts, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def _is_float_or_fraction(value):
    return isinstance(value, (float, Fraction))


def _values_match(left, right):
    if (
        left is None
        or right is None
        or not (_is_float_or_fraction(left) or _is_float_or_fraction(right))
    ):
        return left == right
    return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-11)


def assert_rows(df, expected, json_columns=()):
    """Assert that rows match on the columns in ``expected``, comparing ``json_columns`` as parsed JSON."""
    actual = collect_rows(df)
    assert len(actual) == len(expected)
    if not expected:
        return
    double_columns = {name for name, dtype in df.dtypes if dtype == "double"}
    columns = sorted(expected[0], key=lambda name: name in double_columns)

    def sort_key(row):
        fields = [(name, row[name]) for name in columns if name not in json_columns]
        return [
            (
                (0, 0)
                if value is None
                else (1, round(float(value), 6) if name in double_columns else value)
            )
            for name, value in fields
        ]

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        for name in columns:
            left, right = actual_row[name], expected_row[name]
            if name in json_columns:
                left, right = json.loads(left), json.loads(right)
            assert _values_match(
                left, right
            ), f"{name}: {left!r} is not {right!r} in {actual_row}"


def assert_published_schema(df, report_name):
    """Check a report's column names, order and types, which downstream consumers rely on."""
    lines = Path(__file__).with_name("report_schemas.txt").read_text().splitlines()
    published_schemas = dict(line.split(": ") for line in lines)
    assert ", ".join(map(" ".join, df.dtypes)) == published_schemas[report_name]


def collect_sorted_tuples(df, *columns):
    """Collect the given columns as tuples, sorted by those columns."""
    return [
        tuple(row.values())
        for row in collect_rows(df.select(*columns).orderBy(*columns))
    ]


def values(df, column):
    """Collect one column as a sorted list."""
    return [value for (value,) in collect_sorted_tuples(df, column)]


def data_files(table, partition="*"):
    """Return the Parquet files of a table or partition. Spark generates new names on every write."""
    return set(
        Path(table.path).glob(f"{table.partition_by[0]}={partition}/**/*.parquet")
    )
