"""Caching for large column expressions, which take hundreds of JVM calls each to build."""

from collections.abc import Callable, Hashable
from functools import lru_cache, wraps

from pyspark import SparkContext
from pyspark.sql import Column


def cached_expression(build: Callable[..., Column]) -> Callable[..., Column]:
    """Memoize an expression by arguments and SparkContext, since it is bound to that context's JVM."""

    @lru_cache
    def build_for_context(_: SparkContext, *args: Hashable) -> Column:
        return build(*args)

    @wraps(build)
    def wrapper(*args: Hashable) -> Column:
        return build_for_context(SparkContext.getOrCreate(), *args)

    return wrapper
