"""Order-aware aggregates that, unlike window functions, partially aggregate before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, max_by, min_by, struct, when


def first_filled(name: str, order: Sequence[str]) -> Column:
    """Return the column's first non-null value in the given order."""
    return min_by(name, when(col(name).isNotNull(), struct(*order)))


def last_filled(name: str, order: Sequence[str]) -> Column:
    """Return the column's last non-null value in the given order."""
    return max_by(name, when(col(name).isNotNull(), struct(*order)))
