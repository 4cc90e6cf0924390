"""Skew-aware joins against a lookup table of any size with one row per key, such as a vocabulary or a model."""

import logging
from collections.abc import Callable, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_size,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from mailsieve.storage import materialize

BROADCAST_LIMIT_SETTING = "spark.mailsieve.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 2**20

_FIELD_BYTES = 16
_MAX_HOT_KEYS = 1_000_000
_HOT_KEY_SAMPLE = 0.01

# Expands each row into many rows, such as one per token of an email.
Expansion = Callable[[DataFrame], DataFrame]
# Maps each key list in a batch to one value, given lookup rows that are sorted by key and cover at least those keys.
ListKernel = Callable[[pa.ListArray, pa.RecordBatch], pa.Array]

_log = logging.getLogger(__name__)


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size in bytes of a single broadcast made by this library."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the in-memory size of a row of numeric, string and binary values, or arrays and structs of them."""
    return _estimate_fields_bytes(col, df.schema)


def _estimate_fields_bytes(
    get_field: Callable[[str], Column], schema: StructType
) -> Column:
    sizes = (
        _estimate_content_bytes(get_field(field.name), field.dataType)
        for field in schema
        if _is_variable_width(field.dataType)
    )
    return sum(
        (coalesce(size, lit(0)) for size in sizes),
        lit(_FIELD_BYTES * len(schema)).cast("long"),
    )


def _estimate_content_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        return _estimate_fields_bytes(value.getField, data_type)
    if not isinstance(data_type, ArrayType):
        return octet_length(value)
    fixed_bytes = 8 * array_size(value).cast("long")
    element_type = data_type.elementType
    if not _is_variable_width(element_type):
        return fixed_bytes
    return aggregate(
        array_compact(value),
        fixed_bytes,
        lambda acc, x: acc + _estimate_content_bytes(x, element_type),
    )


def _is_variable_width(data_type: DataType) -> bool:
    return isinstance(data_type, StringType | BinaryType | ArrayType | StructType)


def fits_broadcast(df: DataFrame) -> bool:
    """Scan the DataFrame and return whether its estimated size is within the broadcast limit."""
    return (
        df.agg(F.sum(estimate_row_bytes(df))).collect()[0][0] or 0
    ) <= get_broadcast_limit(df.sparkSession)


def find_hot_keys(
    df: DataFrame, key: str, expand: Expansion = lambda df: df
) -> DataFrame:
    """Return hashes of the keys that make up at least a millionth of a row sample, so at most a million of them.

    Hot keys only determine the join strategy for a row, never the result. Only the sample is expanded.
    """
    hashes_df = expand(df.sample(_HOT_KEY_SAMPLE, seed=0)).select(
        xxhash64(key).alias("_hot")
    )
    counts_df = materialize(hashes_df.groupBy("_hot").count())
    is_hot = col("count") >= counts_df.select(F.sum("count") / _MAX_HOT_KEYS).scalar()
    return materialize(counts_df.filter(is_hot).select("_hot"))


class Lookup:
    """A lookup table with one row per key, whose size is estimated once and reused across joins.

    A table within the broadcast limit is broadcast. For a larger table, hot keys would skew a shuffle join, so their
    rows are joined to a broadcast of just those keys and only the remaining rows are shuffled.
    """

    def __init__(self, table: DataFrame, key: str):
        self.table = table
        self.key = key
        self.is_small = fits_broadcast(table)
        if not self.is_small:
            _log.info(
                "a table of %s exceeds %s and is joined instead",
                table.columns,
                BROADCAST_LIMIT_SETTING,
            )

    def join_expanded(
        self, df: DataFrame, expand: Expansion, how: str = "inner"
    ) -> DataFrame:
        """Join ``expand(df)`` to the table, without expanding every row a second time to find the hot keys."""
        return self.join(
            expand(df),
            how,
            None if self.is_small else find_hot_keys(df, self.key, expand),
        )

    def join(
        self, df: DataFrame, how: str = "inner", hot_keys: DataFrame | None = None
    ) -> DataFrame:
        """Run an 'inner' or 'left' join on the key. Pass the result of ``find_hot_keys`` to join ``df`` repeatedly."""
        if self.is_small:
            return df.join(F.broadcast(self.table), self.key, how)
        hot_keys = find_hot_keys(df, self.key) if hot_keys is None else hot_keys
        rare_joined_df, hot_df, hot_lookup = self._join_rare_keys(df, how, hot_keys)
        hot_joined_df = (
            hot_lookup.join(hot_df, how)
            if hot_lookup.is_small
            else salted_join(hot_df, hot_lookup.table, self.key, how)
        )
        return rare_joined_df.unionByName(hot_joined_df)

    def map_lists(
        self,
        df: DataFrame,
        id_cols: Sequence[str],
        keys: Column,
        kernel: ListKernel,
        output_col: str,
        data_type: str,
    ) -> DataFrame:
        """Apply the kernel to each row's ``keys`` and return ``id_cols``, which must be unique, and ``output_col``.

        Spark has no built-in hash lookup inside an array, and rebuilding an array after a join takes a sort and a
        shuffle. The arrays are therefore kept intact and looked up in a broadcast. For a large table only the hot
        keys are broadcast, and the lookup rows for each row's few rare keys are attached to that row.
        """
        key = self.key
        broadcast, input_df = (
            (self._shared, df)
            if self.is_small
            else self._supply_rare_keys(df, id_cols, keys)
        )

        @arrow_udf(data_type)
        def lookup_udf(*columns: pa.Array) -> pa.Array:
            key_lists, *rare = columns
            return kernel(
                key_lists,
                (
                    _append_rows(broadcast.value, rare[0].flatten()).sort_by(key)
                    if rare
                    else broadcast.value
                ),
            )

        return input_df.select(
            *id_cols,
            (lookup_udf(keys) if self.is_small else lookup_udf("_keys", "_rare")).alias(
                output_col
            ),
        )

    @cached_property
    def _shared(self) -> Broadcast:
        """A small table broadcast as a single Arrow batch sorted by key, for executor-side lookups."""
        arrow_table = self.table.toArrow().sort_by(self.key)
        batch = pa.record_batch(
            [column.combine_chunks() for column in arrow_table.columns],
            arrow_table.column_names,
        )
        return self.table.sparkSession.sparkContext.broadcast(batch)

    def _join_rare_keys(
        self, df: DataFrame, how: str, hot_keys: DataFrame
    ) -> tuple[DataFrame, DataFrame, "Lookup"]:
        """Return the shuffle-joined rare-key rows, the unjoined hot-key rows, and a lookup of just the hot keys."""
        hot_keys_df = F.broadcast(hot_keys)
        is_hot = xxhash64(col(self.key).cast(df.schema[self.key].dataType)) == col(
            "_hot"
        )
        return (
            df.join(hot_keys_df, is_hot, "left_anti").join(
                self.table.hint("merge"), self.key, how
            ),
            df.join(hot_keys_df, is_hot, "left_semi"),
            Lookup(
                materialize(self.table.join(hot_keys_df, is_hot, "left_semi")), self.key
            ),
        )

    def _supply_rare_keys(
        self, df: DataFrame, id_cols: Sequence[str], keys: Column
    ) -> tuple[Broadcast, DataFrame]:
        """Return a broadcast of the hot keys, and the rows with ``_keys`` and their other lookup rows in ``_rare``."""

        def explode_keys(input_df: DataFrame) -> DataFrame:
            return input_df.select("_row", explode("_keys").alias(self.key))

        # Materialize because the rows are read three times, and each chained lookup would triple that again.
        indexed_df = materialize(
            df.select(
                *id_cols,
                keys.alias("_keys"),
                monotonically_increasing_id().alias("_row"),
            )
        )
        matched_df, hot_df, hot_lookup = self._join_rare_keys(
            explode_keys(indexed_df),
            "inner",
            find_hot_keys(indexed_df, self.key, explode_keys),
        )
        if not hot_lookup.is_small:
            matched_df = matched_df.unionByName(
                salted_join(hot_df, hot_lookup.table, self.key, "inner")
            )
            hot_lookup = Lookup(self.table.limit(0), self.key)
        rare_df = matched_df.groupBy("_row").agg(
            collect_set(struct(*self.table.columns)).alias("_rare")
        )
        # Use empty arrays because Spark takes quadratic time to write consecutive null arrays to an Arrow batch.
        return hot_lookup._shared, indexed_df.join(rare_df, "_row", "left").withColumn(
            "_rare", coalesce("_rare", array())
        )


def find_row_indices(keys: pa.Array, table_keys: pa.Array) -> np.ndarray:
    """Return the row index of each key in a broadcast table, or -1 if it is missing. Runs on executors."""
    # A batch has far fewer distinct keys than a large table, so the batch is hashed and the table is scanned.
    encoded = pc.dictionary_encode(keys, null_encoding="encode")
    codes = pc.index_in(table_keys.cast(keys.type), encoded.dictionary)
    code_to_row = np.full(len(encoded.dictionary), -1)
    code_to_row[codes.drop_null().to_numpy()] = pc.indices_nonzero(
        codes.is_valid()
    ).to_numpy()
    return code_to_row[encoded.indices.to_numpy()]


def find_row_indices_in_lists(
    key_lists: pa.ListArray, table_keys: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of the keys found in a broadcast table, and each list's offsets. Runs on executors."""
    indices = find_row_indices(key_lists.flatten(), table_keys)
    offsets = key_lists.offsets.to_numpy()
    return (
        indices[indices >= 0],
        np.append(0, np.cumsum(indices >= 0)).astype(np.int32)[offsets - offsets[0]],
    )


def salted_join(df: DataFrame, lookup_df: DataFrame, key: str, how: str) -> DataFrame:
    """Join on a salted key, using one salt per shuffle partition and replicating each lookup row for every salt."""
    n_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_df = df.withColumn("_salt", pmod(F.hash(*df.columns), lit(n_salts)))
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), lit(n_salts - 1)))
    )
    return salted_df.join(replicated_df.hint("merge"), [key, "_salt"], how).drop(
        "_salt"
    )


def _append_rows(batch: pa.RecordBatch, new_rows: pa.StructArray) -> pa.RecordBatch:
    columns = [
        pa.concat_arrays([old, new.cast(old.type)])
        for old, new in zip(batch.columns, new_rows.flatten())
    ]
    return pa.record_batch(columns, batch.schema.names)
