"""Stable sharding by weighted rendezvous hashing.

Each key is assigned to the shard with the highest score, which depends only on the key, the shard
index and the shard's weight. Adding a shard or increasing its weight therefore only moves rows to
that shard, and retiring one by setting its weight to 0 only moves its own rows.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_max, col, lit, log, struct, transform, xxhash64

from plugtrace.llm.tables import with_shuffled_prefix_sum, uniform


def assign_shard(key: str, weights: Sequence[float]) -> Column:
    """Return a key's shard. Shard ``i`` gets keys in proportion to ``weights[i]``.

    Keys are hashed as strings, so widening their type does not change the assignment. Null is
    treated as a regular key.
    """
    if not any(weights) or not all(0 <= weight < math.inf for weight in weights):
        raise ValueError(
            "weights must be finite and not negative, and one must be positive"
        )
    key_hash = xxhash64(col(key).cast("string"))

    def score_shard(weight: Column, shard: Column) -> Column:
        return struct(-weight / log(uniform(key_hash, shard)), shard.alias("shard"))

    return array_max(
        transform(lit([float(weight) for weight in weights]), score_shard)
    )["shard"]


def with_shards(
    df: DataFrame,
    weights: Sequence[float],
    key: str = "doc_id",
    ties: Sequence[str] = (),
) -> DataFrame:
    """Add ``shard`` and ``slot``, a contiguous 0-based index within the shard in shuffled order.

    Rows with the same key, including null, share a shard and get distinct slots. The tie-breaker
    columns in ``ties`` order them and spread a hot key across tasks; rows that still tie get
    consecutive slots. Text content and length have no effect. Empty input produces empty output.
    Existing ``shard`` and ``slot`` columns are overwritten, and all others are preserved.
    """
    sharded_df = df.select(
        struct("*").alias("row"),
        assign_shard(key, weights).alias("shard"),
        struct(key, *ties).alias("identity"),
    )
    numbered_df = with_shuffled_prefix_sum(sharded_df, "shard", ["identity"], lit(1))
    row = col("row").withField("shard", col("shard")).withField("slot", col("before"))
    return numbered_df.select(row.alias("row")).select("row.*")


def find_moved_rows(
    df: DataFrame,
    old_weights: Sequence[float],
    new_weights: Sequence[float],
    key: str = "doc_id",
) -> DataFrame:
    """Return the rows reassigned by a change of weights, with ``old_shard`` and ``new_shard``."""
    assigned_df = df.withColumns(
        {
            "old_shard": assign_shard(key, old_weights),
            "new_shard": assign_shard(key, new_weights),
        }
    )
    return assigned_df.filter(col("old_shard") != col("new_shard"))


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the result of ``with_shards`` as a new Parquet table partitioned by shard.

    A large shard is written by many tasks; reading its files in name order gives slot order.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
