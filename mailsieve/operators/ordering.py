"""Global row numbers and running sums, without moving the whole table to a single partition.

Spark's range partitioner produces partitions of similar size regardless of the key distribution. Each partition is
processed independently, and only one total per partition is needed to combine the results.
"""

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
)

from mailsieve.operators.lookup import Lookup
from mailsieve.storage import materialize

# monotonically_increasing_id stores the row number within its partition in this many low bits.
_ROW_BITS = 33


class NumberedRows(NamedTuple):
    """A DataFrame with a row number column, and its row count."""

    rows: DataFrame
    n_rows: int


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str = "pos",
    start: int = 0,
) -> NumberedRows:
    """Add consecutive row numbers from ``start`` as ``output_col``. ``order_by`` must have no ties."""
    # Range boundaries are sampled, so checkpoint the sorted rows to fix their partitions before counting them.
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn("_slot", monotonically_increasing_id())
    )
    partition_id = shiftright("_slot", _ROW_BITS).cast("int")
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=start
    )
    partition_offset = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
        partition_id
    ]
    row_number = partition_offset + F.col("_slot").bitwiseAND(2**_ROW_BITS - 1)
    return NumberedRows(
        sorted_df.withColumn(output_col, row_number).drop("_slot"), sum(sizes.values())
    )


def add_record_sort_key(records_df: DataFrame) -> DataFrame:
    """Add ``place``, a sort key for ``file_path`` and ``record_no`` that may have gaps. Only the paths are sorted."""
    spans_df = records_df.groupBy("file_path").agg(
        (F.max("record_no").cast("long") + 1).alias("span")
    )
    offsets_df = add_running_sums(spans_df, [], ["file_path"], ["span"]).selectExpr(
        "file_path", "span_so_far - span AS place"
    )
    joined_df = Lookup(materialize(offsets_df), "file_path").join(records_df)
    return joined_df.withColumn("place", F.col("place") + F.col("record_no"))


def partition_by_range(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition by ``order_by`` and add the partition ID ``_range``, which is non-decreasing in that order.

    Each evaluation resamples the partition boundaries, so read the result only once.
    """
    return df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())


def add_running_sums(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    value_cols: Sequence[str],
) -> DataFrame:
    """For each ``x`` in ``value_cols``, add the group's inclusive running sum ``x_so_far`` and total ``x_in_all``.

    A large group spans several range partitions, so no task processes more than one partition of it. ``order_by``
    must have no ties within a group.
    """
    # A struct key makes the join null-safe and avoids a special case when there are no grouping columns.
    keyed_df = df.withColumn("_group", struct(lit(0).alias("_all"), *by))
    partitioned_df = materialize(partition_by_range(keyed_df, [*by, *order_by]))
    partition_cols = ["_group", "_range"]

    group_window = Window.partitionBy("_group").orderBy("_range")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = (
        partitioned_df.groupBy(*partition_cols)
        .agg(*[F.sum(col).alias(col) for col in value_cols])
        .select(
            *partition_cols,
            *[
                coalesce(F.sum(col).over(preceding_window), lit(0)).alias(
                    f"{col}_so_far"
                )
                for col in value_cols
            ],
            *[
                F.sum(col).over(full_window).alias(f"{col}_in_all")
                for col in value_cols
            ],
        )
    )
    running_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    sums = {
        f"{col}_so_far": F.col(f"{col}_so_far") + F.sum(col).over(running_window)
        for col in value_cols
    }
    return (
        partitioned_df.join(offsets_df, partition_cols)
        .withColumns(sums)
        .drop(*partition_cols)
    )
