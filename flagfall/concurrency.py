"""Run independent Spark actions concurrently so that small jobs do not underutilize the cluster."""

from collections import deque
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

CONCURRENT_JOBS = 8


class JobPool(ThreadPoolExecutor):
    """Thread pool whose Spark actions inherit the caller's job group, tags and scheduler pool."""

    def __init__(self, spark: SparkSession, size: int = CONCURRENT_JOBS) -> None:
        super().__init__(size)
        self.spark, self.size = spark, size

    def submit[Result](
        self, action: Callable[..., Result], /, *args: Any
    ) -> Future[Result]:
        """Submit an action and return its future."""
        return super().submit(inheritable_thread_target(self.spark)(action), *args)

    def map_ahead[Item, Result](
        self, action: Callable[[Item], Result], items: Iterable[Item]
    ) -> Iterator[Result]:
        """Like `map`, but prefetch at most `size` results ahead of the caller."""
        pending = deque()
        for item in items:
            pending.append(self.submit(action, item))
            if len(pending) == self.size:
                yield pending.popleft().result()
        yield from (future.result() for future in pending)


def run_concurrently[Item, Result](
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run a Spark action concurrently on independent items and return the results in order."""
    with JobPool(spark) as pool:
        return list(pool.map(action, items))
