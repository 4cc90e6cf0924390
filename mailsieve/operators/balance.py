"""Repartitioning and deduplication helpers that use all cores on small inputs and avoid skew from duplicate rows."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def repartition_if_needed(df: DataFrame, *key_cols: str) -> DataFrame:
    """Repartition a scan across all cores if it would leave many of them idle. A large scan is returned unchanged.

    Partitioning by ``key_cols``, which must be unique, avoids a later shuffle on those columns.
    """
    return (
        df.repartition(_get_num_cores(df), *key_cols)
        if _is_underpartitioned(df)
        else df
    )


def repartition_file_scan(df: DataFrame) -> DataFrame:
    """Like ``repartition_if_needed``, for tables of whole files where large row groups may leave most splits empty."""
    return (
        df.repartition(_get_num_cores(df), "file_path")
        if df.rdd.getNumPartitions() <= _get_num_cores(df)
        else df
    )


def repartition_evenly(df: DataFrame) -> DataFrame:
    """Balance partitions by row count. Spark sizes them by bytes, which underestimates small but expensive rows."""
    return df.repartition(get_shuffle_parallelism(df))


def get_shuffle_parallelism(df: DataFrame) -> int:
    """Return the session's shuffle partition count, or the number of cores if that is greater."""
    return max(
        _get_num_cores(df),
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )


def deduplicate_rows(df: DataFrame, key_col: str) -> DataFrame:
    """Drop duplicate rows and repartition as in ``repartition_if_needed``. Rows with the same key must be identical.

    Duplicates within a partition are dropped before any shuffle, so a heavily duplicated row does not cause skew.
    """
    deduped_df = df.distinct()
    return (
        deduped_df.repartition(_get_num_cores(df), key_col)
        if _is_underpartitioned(df)
        else deduped_df
    )


def deduplicate_stream(stream_df: DataFrame, key_col: str) -> DataFrame:
    """Keep the first row for each integer key in a stream, no matter how late its duplicates arrive.

    Streaming ``dropDuplicates`` shuffles every row to the task that holds its key's state, so duplicates within each
    Arrow batch are dropped first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch[key_col].to_numpy(), return_index=True)[1])

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [key_col]
    )


def _get_num_cores(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism


def _is_underpartitioned(df: DataFrame) -> bool:
    return df.rdd.getNumPartitions() <= 0.75 * _get_num_cores(df)
