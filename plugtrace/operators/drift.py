"""Compare two versions of a table partitioned by day: cheaply by checksum, then row by row."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, struct, xxhash64

from plugtrace.operators.audit import TOLERANCE

DIFF_TYPES = ("missing", "extra", "stale")


def compute_daily_checksums(df: DataFrame, day_column: str = "day") -> DataFrame:
    """Return each day's number of ``rows`` and an order-independent ``checksum`` of those rows.

    Only the partial aggregates are shuffled.
    """
    hash_inputs = [expr for name in df.columns for expr in (isnull(name), col(name))]
    checksum = F.sum(xxhash64(*hash_inputs).cast("decimal(38, 0)"))
    return df.groupBy(day_column).agg(
        count("*").alias("rows"), checksum.alias("checksum")
    )


def count_daily_differences(
    stored: DataFrame,
    rebuilt: DataFrame,
    keys: Sequence[Column | str],
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Count the rows per day that are ``missing``, ``extra`` or ``stale`` in ``stored``.

    ``keys`` uniquely identify the rebuilt rows within a day, and may be null. A stored row is extra
    if its key is unmatched or a duplicate. Doubles less than ``tolerance`` apart count as equal.
    """
    key = struct(*keys).alias("key")
    old = col("stored")
    new = col("rebuilt")
    stored_count = col("copies")

    def pack_as_struct(df: DataFrame, alias: str) -> DataFrame:
        return df.select("day", key, struct(*rebuilt.columns).alias(alias))

    def is_equal(name: str, dtype: str) -> Column:
        is_close = (
            F.abs(old[name] - new[name]) < tolerance
            if dtype == "double"
            else lit(False)
        )
        return old[name].eqNullSafe(new[name]) | is_close.eqNullSafe(True)

    combined = pack_as_struct(stored, "stored").unionByName(
        pack_as_struct(rebuilt, "rebuilt"), allowMissingColumns=True
    )
    pairs = combined.groupBy("day", "key").agg(
        count(old).alias("copies"),
        F.min(old).alias("stored"),
        F.min(new).alias("rebuilt"),
    )
    is_matched = old.isNotNull() & new.isNotNull()
    is_unchanged = reduce(and_, (is_equal(*column) for column in rebuilt.dtypes))
    return pairs.groupBy("day").agg(
        count_if(old.isNull()).alias("missing"),
        F.sum(stored_count - is_matched.cast("bigint")).alias("extra"),
        count_if(is_matched & ~is_unchanged).alias("stale"),
    )
