"""Helpers that avoid building or evaluating an expensive expression more than once."""

from collections.abc import Callable
from functools import lru_cache, wraps

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql.functions import array, explode, transform


def reusable(build: Callable[..., Column]) -> Callable[..., Column]:
    """Memoize an expression builder per Spark application, unless an argument is a Column.

    Building an expression takes one JVM call per node, and every micro-batch needs it again.
    """
    cached_build = lru_cache(maxsize=256)(lambda _, *args: build(*args))

    @wraps(build)
    def wrapper(*args: object) -> Column:
        if any(isinstance(arg, Column) for arg in args):
            return build(*args)
        return cached_build(SparkContext.getOrCreate(), *args)

    return wrapper


def evaluate_once(value: Column) -> Column:
    """Wrap a selected column so that downstream filters read it instead of recomputing it.

    Predicate pushdown through a projection inlines every expression the filter references. The
    filter cannot be pushed through a generator.
    """
    return explode(array(value))


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, however often ``body`` references it, even inside a conditional."""
    return transform(array(value), body)[0]
