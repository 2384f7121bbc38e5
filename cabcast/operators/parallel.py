"""Concurrent job submission and repartitioning helpers for better cluster utilization."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

PARALLEL_JOBS = 4


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job`` for every item in a thread pool and return the results in order.

    While one job plans or finishes its last tasks, the others keep the executors busy. The
    threads inherit the caller's job group, so cancelling it cancels them all.
    """
    with ThreadPoolExecutor(PARALLEL_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run different jobs concurrently and return their results in order."""
    return map_concurrently(spark, lambda job: job(), jobs)


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks needed to use the whole cluster."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def spread(
    df: DataFrame,
    min_rows: int,
    max_rows: int,
    row_count: int | None = None,
    min_factor: int = 1,
) -> DataFrame:
    """Repartition a materialized table if its files yield too few partitions for expensive per-row work.

    Targets at most ``max_rows`` per partition, and a partition for every core if each can have ``min_rows``.
    Pass ``row_count``, if known, to skip a count. The shuffle happens only if it increases the
    number of partitions by a factor of more than ``min_factor``.
    """
    row_count = row_count or df.count()
    cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(row_count // max_rows + 1, min(row_count // min_rows, cores))
    return (
        df.repartition(num_partitions)
        if num_partitions > 1
        and num_partitions > min_factor * df.rdd.getNumPartitions()
        else df
    )
