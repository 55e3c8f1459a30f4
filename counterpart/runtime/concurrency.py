"""Submit independent Spark jobs concurrently, so that small jobs do not leave the cluster idle."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_PARALLELISM = 8

Item = TypeVar("Item")
Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    parallelism: int = DEFAULT_PARALLELISM,
) -> Iterator[Result]:
    """Yield ``job(item)`` for each item, in input order. The jobs inherit the caller's job group and tags."""
    pool = ThreadPoolExecutor(parallelism)
    try:
        # Each job is wrapped separately: a shared wrapper would share one set of Spark's local properties.
        for future in [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]:
            yield future.result()
    finally:
        pool.shutdown(cancel_futures=True)
