"""Concurrent submission of independent jobs, so that small tables use the cores that a large one leaves idle."""

from collections.abc import Callable, Collection
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def for_each_table(
    spark: SparkSession, table_names: Collection[str], job: Callable[[str], object]
) -> None:
    """Run ``job`` concurrently for each table name, wait for all jobs to finish, and raise the first failure."""
    with ThreadPoolExecutor(max(len(table_names), 1)) as pool:
        for future in [
            pool.submit(inheritable_thread_target(spark)(job), name)
            for name in table_names
        ]:
            future.result()
