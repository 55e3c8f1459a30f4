"""Cache large column expressions for reuse across query plans.

Building each expression node takes several JVM calls, and the threads of concurrent jobs contend to make them.
"""

import threading
from collections.abc import Callable, Hashable
from functools import lru_cache, wraps

from pyspark import SparkContext
from pyspark.sql import Column

_EXPRESSION_CACHE_SIZE = 1024


def built_once(build: Callable[..., Column]) -> Callable[..., Column]:
    """Memoize an expression builder by its arguments. The expression must reference columns by name only."""
    lock = threading.Lock()

    @lru_cache(_EXPRESSION_CACHE_SIZE)
    def cached_build(context: SparkContext, *args: Hashable) -> Column:
        return build(*args)

    @wraps(build)
    def wrapper(*args: Hashable) -> Column:
        with lock:
            return cached_build(SparkContext._active_spark_context, *args)

    return wrapper
