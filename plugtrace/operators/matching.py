"""Null-safe semi and anti joins that filter a DataFrame by the keys of another.

The lookup keys are materialized and counted first. A small key set is broadcast to avoid a
shuffle. Otherwise both sides use a plain shuffle, which lets Spark split skewed join keys.
"""

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    explode,
    getbit,
    lit,
    pmod,
    shiftright,
    when,
    xxhash64,
)

from plugtrace.runtime import broadcast_if_small, settle

# The Bloom filter is a table of fixed-size pages of 64-bit words. Each key sets bits in one page.
_PAGE_WORDS, _BITS_PER_KEY = 32, 4
# This many keys per page gives a false positive rate of about 0.3%.
_KEYS_PER_PAGE = 128
# Caps the broadcast at 128 MB. Beyond 67 million keys the false positive rate increases.
_MAX_PAGES = 1 << 19


def _filter_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    lookup_keys = settle(lookup_df.select(*keys).distinct()).toDF(
        *[f"_wanted_{key}" for key in keys]
    )
    join_conditions = [col(key).eqNullSafe(col(f"_wanted_{key}")) for key in keys]
    return df.join(broadcast_if_small(lookup_keys), join_conditions, how)


def semi_join(df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose keys occur in ``lookup_df``."""
    return _filter_join(df, lookup_df, keys, "left_semi")


def anti_join(df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose keys do not occur in ``lookup_df``."""
    return _filter_join(df, lookup_df, keys, "left_anti")


def bloom_semi_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Approximate a semi join without shuffling ``df``. The result may include false positives.

    The Bloom filter is sized by key count, regardless of skew. ``lookup_df`` should be materialized.
    """
    num_pages = min(_MAX_PAGES, max(1, math.ceil(lookup_df.count() / _KEYS_PER_PAGE)))
    page_index = pmod(xxhash64(*keys), lit(num_pages))
    bit_positions = [
        pmod(xxhash64(*keys, lit(n)), lit(64 * _PAGE_WORDS)).cast("int")
        for n in range(_BITS_PER_KEY)
    ]

    def word_index(position: Column) -> Column:
        return shiftright(position, 6)

    position = col("place")
    bit_mask = call_function("shiftleft", lit(1).cast("bigint"), position % 64)
    words = [
        bit_or(when(word_index(position) == n, bit_mask).otherwise(0))
        for n in range(_PAGE_WORDS)
    ]
    key_bits = lookup_df.select(
        page_index.alias("_page"), explode(array(*bit_positions)).alias("place")
    )
    bloom_filter = broadcast(
        key_bits.groupBy("_page").agg(array(*words).alias("_words"))
    )
    bit_checks = [
        getbit(col("_words")[word_index(position)], position % 64) == 1
        for position in bit_positions
    ]
    return df.join(
        bloom_filter, reduce(and_, bit_checks, page_index == col("_page")), "left_semi"
    )
