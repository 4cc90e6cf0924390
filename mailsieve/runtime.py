"""Spark runtime helpers: scoped caching, broadcasts and config, small DataFrames and concurrent steps."""

from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from threading import RLock

import pyarrow as pa
from pyspark import Broadcast, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_SETTING_LOCK = RLock()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within the context. Lineage is preserved, so partitions lost with an executor are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def shared_value(spark: SparkSession, value: object) -> Iterator[Broadcast]:
    """Broadcast a value of bounded size and destroy the broadcast variable on exit."""
    broadcast_var = spark.sparkContext.broadcast(value)
    try:
        yield broadcast_var
    finally:
        broadcast_var.destroy()


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config. Use only for performance tuning, as other threads see the override."""
    with _SETTING_LOCK:
        previous_value = spark.conf.get(name)
        spark.conf.set(name, value)
        try:
            yield
        finally:
            spark.conf.set(name, previous_value)


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few rows, sending them to the JVM via Arrow to avoid starting a Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


@contextmanager
def background_steps(
    spark: SparkSession, n_threads: int
) -> Iterator[Callable[..., Future]]:
    """Yield a function that submits a step to a thread pool. On exit, wait for all steps and propagate any failure."""
    futures: list[Future] = []
    with ThreadPoolExecutor(n_threads) as pool:

        def submit(step: Callable, *args) -> Future:
            futures.append(pool.submit(inheritable_thread_target(spark)(step), *args))
            return futures[-1]

        yield submit
    for future in futures:
        future.result()


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently so that their small stages overlap, and return the results in order."""
    with background_steps(spark, max(len(steps), 1)) as submit:
        futures = [submit(step) for step in steps]
    return [future.result() for future in futures]
