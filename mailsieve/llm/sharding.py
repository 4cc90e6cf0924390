"""Uniformly shuffle rows into equal-sized shards using only built-in Spark expressions.

Follows Gustedt, "Randomized permutations in a coarse grained parallel environment" (2003). The number of rows each
partition sends to each shard is sampled from the exact distribution of those counts under a uniform permutation.
Rows are permuted within each partition, assigned to shards by those counts, and permuted again within each shard.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    shiftright,
    struct,
    when,
    xxhash64,
)

from mailsieve.errors import InputError
from mailsieve.llm.joins import unwrap_rows
from mailsieve.operators.balance import get_shuffle_parallelism
from mailsieve.storage import materialize, write_table

MAX_MATRIX_CELLS = 2**21

# monotonically_increasing_id stores the row index within its partition in this many low bits.
_ROW_BITS = 33
_BUCKETS_PER_TASK = 8


def shuffle_into_shards(df: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's contiguous 0-based index in its shard. Shard sizes differ by at most one.

    Assignment ignores row values, so nulls, long texts and duplicate rows are treated like any other row and cause
    no skew. With fewer rows than shards, the last shards are empty. Existing ``shard`` and ``slot`` columns are
    replaced and all others are preserved. The result is deterministic for a given seed, input partitioning and number
    of shuffle partitions. Partitions are coalesced if the communication matrix would exceed ``MAX_MATRIX_CELLS``.
    """
    if not 1 <= n_shards <= MAX_MATRIX_CELLS:
        raise InputError(f"n_shards must be from 1 to {MAX_MATRIX_CELLS}")
    coalesced_df = df.select(struct("*").alias("row")).coalesce(
        MAX_MATRIX_CELLS // n_shards
    )
    keyed_df = coalesced_df.withColumn(
        "draw", xxhash64(lit(seed), lit("send"), monotonically_increasing_id())
    )
    # Checkpoint to pin the partitioning and row order, so a retried task assigns the same rows to the same shards.
    row_id = monotonically_increasing_id().alias("ticket")
    permuted_df = materialize(
        keyed_df.sortWithinPartitions("draw").select("row", row_id)
    )
    indexed_df = permuted_df.withColumns(
        {
            "sender": shiftright("ticket", _ROW_BITS),
            "place": col("ticket").bitwiseAND(2**_ROW_BITS - 1),
        }
    )
    row_counts = dict(indexed_df.groupBy("sender").count().collect())
    partition_sizes = [
        row_counts.get(partition_id, 0)
        for partition_id in range(max(row_counts, default=0) + 1)
    ]
    matrix = sample_communication_matrix(
        partition_sizes, n_shards, np.random.default_rng(seed % 2**64)
    )
    sharded_df = _lookup_shard_ids(
        indexed_df.join(
            broadcast(_build_shard_offsets(df.sparkSession, matrix)), "sender"
        ),
        n_shards,
    )
    return unwrap_rows(
        _shuffle_within_shards(sharded_df, n_shards, seed),
        {"shard": col("shard"), "slot": col("slot")},
    )


def write_shards(sharded_df: DataFrame, path: str) -> DataFrame:
    """Write Parquet partitioned by ``shard``, with each file sorted by ``slot``, and return the table read back."""
    return write_table(
        sharded_df.sortWithinPartitions("shard", "slot"), path, partition_by=["shard"]
    )


def sample_communication_matrix(
    partition_sizes: Sequence[int], n_shards: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample the number of rows each partition sends to each shard, drawing from the shards' remaining capacity."""
    base_size, remainder = divmod(sum(partition_sizes), n_shards)
    capacity = base_size + (np.arange(n_shards) < remainder)
    matrix = np.empty((len(partition_sizes), n_shards), np.int64)
    for partition_id, size in enumerate(partition_sizes):
        matrix[partition_id] = _draw_hypergeometric(capacity, size, rng)
        capacity -= matrix[partition_id]
    return matrix


def _draw_hypergeometric(
    population: np.ndarray, sample_size: int, rng: np.random.Generator
) -> np.ndarray:
    """Draw multivariate hypergeometric counts per category. NumPy's own sampler is limited to 10^9 items.

    Binomial draws add or remove items until the total equals ``sample_size``. Each draw uses the same probability
    for every item, so all subsets of that size are equally likely.
    """
    sample = np.zeros_like(population)
    while deficit := sample_size - int(sample.sum()):
        pool = population - sample if deficit > 0 else sample
        sample = sample + np.sign(deficit) * rng.binomial(
            pool, abs(deficit) / pool.sum()
        )
    return sample


def _build_shard_offsets(spark: SparkSession, matrix: np.ndarray) -> DataFrame:
    """Return the row offset at which each shard starts within each source partition."""
    offsets = from_json(
        lit(str((matrix.cumsum(axis=1) - matrix).tolist())), "array<array<long>>"
    )
    return spark.range(1, numPartitions=1).select(
        posexplode(offsets).alias("sender", "firsts")
    )


def _lookup_shard_ids(df: DataFrame, n_shards: int) -> DataFrame:
    """Binary-search the offsets in ``firsts`` for the last shard that starts at or before the row's ``place``."""
    df = df.withColumn("shard", lit(0))
    for bit in reversed(range((n_shards - 1).bit_length())):
        candidate = col("shard") + 2**bit
        offset_reached = get("firsts", candidate) <= col("place")
        df = df.withColumn(
            "shard", when(offset_reached, candidate).otherwise(col("shard"))
        )
    return df.select("row", "ticket", "shard")


def _shuffle_within_shards(
    sharded_df: DataFrame, n_shards: int, seed: int
) -> DataFrame:
    """Order each shard by a new random key. Rows are bucketed randomly so that no task receives a whole shard."""
    n_buckets = -(-_BUCKETS_PER_TASK * get_shuffle_parallelism(sharded_df) // n_shards)
    sort_key = xxhash64(lit(seed), lit("receive"), "ticket")
    bucketed_df = sharded_df.withColumns(
        {"draw": sort_key, "section": pmod(sort_key, lit(n_buckets))}
    )
    offset = F.sum("count").over(Window.partitionBy("shard").orderBy("section")) - col(
        "count"
    )
    offsets_df = (
        bucketed_df.groupBy("shard", "section")
        .count()
        .select("shard", "section", offset.alias("first_slot"))
    )
    rank = row_number().over(
        Window.partitionBy("shard", "section").orderBy("draw", "ticket")
    )
    return bucketed_df.join(broadcast(offsets_df), ["shard", "section"]).withColumn(
        "slot", col("first_slot") + rank - 1
    )
