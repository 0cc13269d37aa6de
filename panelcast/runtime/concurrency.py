"""Helpers that improve cluster utilisation when individual inputs or actions are small."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

MAX_CONCURRENT_ACTIONS = 8

T = TypeVar("T")


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run the actions concurrently under the caller's job group and tags, and return their results in order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def repartition_if_small(df: DataFrame, unique_key: str) -> DataFrame:
    """Repartition a stored table across all cores if its splits would use fewer than half of them.

    This is worthwhile before parsing text, which costs several times as much as shuffling it.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(n_cores, unique_key)
        if df.select().rdd.getNumPartitions() * 2 < n_cores
        else df
    )
