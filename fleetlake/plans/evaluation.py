"""Helpers for controlling expression evaluation, caching, session config and concurrency."""

import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct

from fleetlake.functions.columns import alias_columns

Result = TypeVar("Result")


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, evaluating each exactly once per row.

    The optimizer inlines a regular column's expression into every filter that references it, so
    a JSON document would be parsed again for each predicate. Wrapping the expressions in a
    generator prevents this.
    """
    return rows.select("*", inline(array(struct(*alias_columns(columns)))))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame for the duration of the block; lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def with_settings(rows: DataFrame, settings: Mapping[str, str]) -> Iterator[DataFrame]:
    """Yield the DataFrame in a cloned session, so ``settings`` do not affect other jobs."""
    spark = rows.sparkSession
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        # The builder may have set static configs, which cannot be modified at runtime.
        with suppress(AnalysisException):
            session.conf.set(key, value)
    for key, value in settings.items():
        session.conf.set(key, value)
    view = f"rows_{uuid.uuid4().hex}"
    # Dropping a view uncaches equivalent plans; the extra column protects the caller's cache.
    rows.withColumn(view, lit(view)).createGlobalTempView(view)
    try:
        yield session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}"
        ).drop(view)
    finally:
        spark.catalog.dropGlobalTempView(view)


def run_concurrently(
    spark: SparkSession, actions: Mapping[str, Callable[[], Result]]
) -> dict[str, Result]:
    """Run independent actions concurrently, so straggler tasks do not leave the cluster idle."""
    wrap_target = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = {
            name: pool.submit(wrap_target(action)) for name, action in actions.items()
        }
        return {name: future.result() for name, future in futures.items()}
