"""Range expansion and range joins. Faulty clocks produce intervals from zero length to years."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    sequence,
    unix_micros,
)

_CHUNK_SIZE = 1_024

# Bins are 2**level microseconds wide, from a millisecond up to thousands of years.
_RESOLUTION_LEVELS = range(10, 61, 2)


def explode_range(
    df: DataFrame, start: Column, end: Column, output_col: str
) -> DataFrame:
    """Explode each row into one row per integer from ``start`` to ``end``, inclusive.

    Ranges are chunked and repartitioned first, so no single array or task holds a long range.
    """
    chunks = df.filter(start <= end).withColumn(
        "_chunk", explode(sequence(start, end, lit(_CHUNK_SIZE)))
    )
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunk_values = sequence("_chunk", least(col("_chunk") + (_CHUNK_SIZE - 1), end))
    return (
        chunks.repartition(num_partitions)
        .withColumn(output_col, explode(chunk_values))
        .drop("_chunk")
    )


def range_join(
    intervals: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    time_col: str,
) -> DataFrame:
    """Join each interval to the points with matching ``keys`` within its inclusive bounds.

    Time is binned at several resolutions. Each interval is assigned to the few bins that cover it
    at the resolution nearest its length, and each point to one bin per resolution. The equi-join
    on bins therefore matches only points in or near an interval, even for hot keys.
    """
    start_micros = unix_micros(start_col)
    end_micros = unix_micros(end_col)
    level = (
        floor(log2(end_micros - start_micros + 1) / _RESOLUTION_LEVELS.step)
        * _RESOLUTION_LEVELS.step
    )

    def bin_index(micros: Column) -> Column:
        return call_function("shiftright", micros, col("_level"))

    binned_intervals = (
        intervals.filter(start_micros <= end_micros)
        .withColumn(
            "_level", greatest(level.cast("int"), lit(_RESOLUTION_LEVELS.start))
        )
        .withColumn(
            "_cell", explode(sequence(bin_index(start_micros), bin_index(end_micros)))
        )
    )
    binned_points = points.withColumn(
        "_level", explode(lit(list(_RESOLUTION_LEVELS)))
    ).withColumn("_cell", bin_index(unix_micros(time_col)))
    # Force a sort-merge join: size estimates ignore the explodes, so auto-broadcast is unsafe.
    candidates = binned_intervals.join(
        binned_points.hint("merge"), [*keys, "_level", "_cell"]
    )
    return candidates.filter(col(time_col).between(col(start_col), col(end_col))).drop(
        "_level", "_cell"
    )
