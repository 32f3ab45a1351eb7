"""Skew-resistant running aggregates over ordered groups.

A plain window sends all rows of a key to one task, and one charger can account for a third of the
fleet's traffic. ``split_skewed_groups`` splits such groups into consecutive blocks.
``scan_preceding`` and ``scan_following`` then run a window per block, seeding each block with a
carry-in row that aggregates the preceding or following blocks. The results match those of a plain
window regardless of the block boundaries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    coalesce,
    col,
    desc,
    expr,
    first,
    last,
    lit,
    struct,
    when,
    xxhash64,
)

from plugtrace.functions.aggregates import first_filled, last_filled
from plugtrace.runtime import broadcast_if_small, settle

BLOCK_COLUMN = "_block"

# Session config: groups of roughly this many rows or more are split into blocks a quarter that size.
LARGE_GROUP_SETTING = "spark.plugtrace.largeGroupRows"
LARGE_GROUP_ROWS = 131_072

_BLOCKS_PER_LARGE_GROUP = 4
_SAMPLES_PER_LARGE_GROUP = 64
_CARRY_IN_COLUMN = "_lead_in"


@dataclass(frozen=True)
class WindowScan:
    """An input expression and the functions that compute its running aggregate.

    ``window`` aggregates over the window frame. ``behind`` and ``ahead`` take the column name and
    sort columns, and aggregate a whole block for use by later and earlier blocks respectively.
    """

    value: Column
    window: Callable[[str], Column]
    behind: Callable[[str, Sequence[str]], Column]
    ahead: Callable[[str, Sequence[str]], Column]


def nearest_non_null(value: Column) -> WindowScan:
    """Build a scan for the non-null value closest to the current row."""
    return WindowScan(
        value, lambda name: last(name, ignorenulls=True), last_filled, first_filled
    )


def farthest_non_null(value: Column) -> WindowScan:
    """Build a scan for the non-null value farthest from the current row."""
    return WindowScan(
        value, lambda name: first(name, ignorenulls=True), first_filled, last_filled
    )


def total(value: Column) -> WindowScan:
    """Build a scan for the running sum, which is null if there are no values."""
    return WindowScan(
        value, F.sum, lambda name, _: F.sum(name), lambda name, _: F.sum(name)
    )


def split_skewed_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Split each group that is too large for one task into consecutive blocks, adding a block id.

    The id is null for smaller groups, and the column is omitted if no group is split. Blocks are
    also valid for any finer grouping with the same ordering. ``df`` is read several times, so it
    should be materialized or cheap to compute.
    """
    threshold = int(
        df.sparkSession.conf.get(LARGE_GROUP_SETTING, str(LARGE_GROUP_ROWS))
    )
    if df.count() <= threshold:
        return df
    # Sampling only determines which groups are split, so it does not affect the results.
    group_hash = xxhash64(lit(0), *keys)
    min_samples = min(_SAMPLES_PER_LARGE_GROUP, threshold)
    sampled = df.select(group_hash.alias("_group")).sample(
        min_samples / threshold, seed=0
    )
    skewed_groups = settle(
        sampled.groupBy("_group")
        .count()
        .filter(col("count") >= min_samples)
        .drop("count")
    )
    if skewed_groups.isEmpty():
        return df

    skewed_groups, join_condition = broadcast_if_small(
        skewed_groups
    ), group_hash == col("_group")
    # Range partitioning spreads a group across tasks, and these ids increase in sort order.
    block_id = expr(
        f"monotonically_increasing_id() DIV {max(1, threshold // _BLOCKS_PER_LARGE_GROUP)}"
    )
    skewed, non_skewed = (
        df.join(skewed_groups, join_condition, how)
        for how in ("left_semi", "left_anti")
    )
    # Select the block id first so that a projection stays between the checkpoint and the union.
    # Without one, Spark's constraint propagation can fail when the union is read twice.
    blocks = settle(
        skewed.orderBy(group_hash, *order_by).select(block_id.alias(BLOCK_COLUMN), "*")
    )
    return non_skewed.unionByName(blocks, allowMissingColumns=True)


def scan_preceding(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **scans: WindowScan
) -> DataFrame:
    """Add one column per scan over the group's preceding rows. ``order_by`` must have no ties."""
    return _apply_scans(df, keys, order_by, scans, back=True)


def scan_following(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **scans: WindowScan
) -> DataFrame:
    """Add one column per scan over the group's following rows. ``order_by`` must have no ties."""
    return _apply_scans(df, keys, order_by, scans, back=False)


def _apply_scans(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    scans: dict[str, WindowScan],
    back: bool,
) -> DataFrame:
    sort_direction = asc if back else desc

    def accumulate(
        source: DataFrame, partition_cols: Sequence[str], sort_cols: list[Column]
    ) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(*sort_cols)
        window_frame = window.rowsBetween(Window.unboundedPreceding, -1)
        return source.withColumns(
            {name: s.window(name).over(window_frame) for name, s in scans.items()}
        )

    df = df.withColumns({name: scan.value for name, scan in scans.items()})
    row_order = [sort_direction(name) for name in order_by]
    if BLOCK_COLUMN not in df.columns:
        return accumulate(df, keys, row_order)

    block_aggs = [
        (s.behind if back else s.ahead)(n, order_by).alias(n) for n, s in scans.items()
    ]
    blocks = (
        df.filter(col(BLOCK_COLUMN).isNotNull())
        .groupBy(*keys, BLOCK_COLUMN)
        .agg(*block_aggs)
    )
    carry_ins = accumulate(blocks, keys, [sort_direction(BLOCK_COLUMN)]).withColumn(
        _CARRY_IN_COLUMN, lit(True)
    )
    combined = df.unionByName(carry_ins, allowMissingColumns=True)
    scanned = accumulate(
        combined, [*keys, BLOCK_COLUMN], [asc_nulls_last(_CARRY_IN_COLUMN), *row_order]
    )
    return scanned.filter(col(_CARRY_IN_COLUMN).isNull()).drop(_CARRY_IN_COLUMN)


def _with_row_position(
    blocks: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
    descending: bool,
) -> DataFrame:
    counted = _apply_scans(
        blocks, keys, order_by, {output_col: total(lit(1))}, back=not descending
    )
    return counted.withColumn(output_col, coalesce(output_col, lit(0)) + 1)


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
    descending: bool = False,
) -> DataFrame:
    """Add a 1-based row number within each group."""
    blocks = split_skewed_groups(settle(df), keys, order_by)
    return _with_row_position(blocks, keys, order_by, output_col, descending).drop(
        BLOCK_COLUMN
    )


def rank_descending(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    identity: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Rank each row as 1 plus the number of rows in its group with a higher ``value_col``.

    ``identity`` uniquely identifies rows within a group, so even a large tie can be split.
    """
    order_by = [value_col, *identity]
    blocks = split_skewed_groups(settle(df), keys, order_by)
    counted = scan_following(
        blocks,
        keys,
        order_by,
        _above=total(lit(1)),
        _next=nearest_non_null(col(value_col)),
    )
    is_first_in_tie = ~col(value_col).eqNullSafe(col("_next"))
    first_row_rank = when(is_first_in_tie, coalesce("_above", lit(0)) + 1)
    ranked = scan_following(
        counted, keys, order_by, _tie_rank=nearest_non_null(first_row_rank)
    )
    return ranked.select(
        *df.columns, coalesce(first_row_rank, "_tie_rank").alias(output_col)
    )


def collapse_runs(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value_col: str
) -> DataFrame:
    """Keep the first row of each run of consecutive equal, non-null values.

    Adds ``run_length`` and ``next_run``, a struct of the next run's value and sort columns.
    """
    blocks = split_skewed_groups(settle(df), keys, order_by)
    with_previous = scan_preceding(
        blocks, keys, order_by, _previous=nearest_non_null(col(value_col))
    )
    numbered = _with_row_position(
        with_previous, keys, order_by, "_left", descending=True
    )
    run_starts = numbered.filter(~col(value_col).eqNullSafe(col("_previous")))
    with_next_run = scan_following(
        run_starts,
        keys,
        order_by,
        next_run=nearest_non_null(struct(value_col, *order_by)),
        _left_after=nearest_non_null(col("_left")),
    )
    run_length = col("_left") - coalesce("_left_after", lit(0))
    return with_next_run.select(*df.columns, run_length.alias("run_length"), "next_run")


def build_value_distribution(
    counts: DataFrame, keys: Sequence[str], identity: Sequence[str] = ()
) -> DataFrame:
    """Add the cumulative weights that ``exact_percentile`` requires.

    ``counts`` should be materialized and must have ``value`` and ``weight`` columns.
    ``identity`` breaks any ties between rows of a group that have the same value.
    """
    order_by = ["value", *identity]
    weight_scan = total(when(col("value").isNotNull(), col("weight")))
    cumulative = scan_preceding(
        split_skewed_groups(counts, keys, order_by), keys, order_by, _below=weight_scan
    )
    return scan_following(cumulative, keys, order_by, _above=weight_scan).drop(
        BLOCK_COLUMN
    )


def exact_percentile(percent: int) -> Column:
    """Aggregate the output of ``build_value_distribution`` to a nearest-rank percentile."""
    cumulative_weight = coalesce("_below", lit(0)) + col("weight")
    total_weight = cumulative_weight + coalesce("_above", lit(0))
    return F.min(when(cumulative_weight * 100 >= total_weight * percent, col("value")))
