"""Merge-on-read storage for an embedding too large to broadcast: a base table plus the rows updated by training."""

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit, max_by, shiftright

from mailsieve.operators.lookup import fits_broadcast
from mailsieve.storage import resolve_output_folder, write_table

# The base table is partitioned into blocks of 2^16 rows, so 2^31 ids produce at most 32,768 partitions.
_BLOCK_BITS = 16
_UPDATE_SCHEMA = "row_no bigint, weights array<double>, version int"


@dataclass(frozen=True)
class StoredEmbedding:
    """An embedding table of ``row_no`` and ``weights``. Stored data is immutable, so earlier versions stay readable."""

    base: DataFrame
    n_rows: int
    # Paths of the update tables, oldest first, and their total row count.
    updates: tuple[str, ...] = ()
    n_updated: int = 0

    @classmethod
    def over(cls, df: DataFrame) -> "StoredEmbedding":
        """Create an embedding backed by an existing table, without rewriting it."""
        return cls(df.select("row_no", "weights", _block_number()), df.count())

    @classmethod
    def store(cls, df: DataFrame) -> "StoredEmbedding":
        """Write the rows to the shared folder, partitioned by ``block_no``."""
        partitioned_df = df.select("row_no", "weights", _block_number()).repartition(
            "block_no"
        )
        base_df = write_table(
            partitioned_df, resolve_output_folder(df.sparkSession, None), ["block_no"]
        )
        return cls(base_df, base_df.count())

    @cached_property
    def rows(self) -> DataFrame:
        """The latest version of every row."""
        return (
            _get_latest_weights(self._versions(self.base))
            if self.updates
            else self.base.drop("block_no")
        )

    def fetch(self, row_nos_df: DataFrame) -> DataFrame:
        """Look up rows by a materialized table of distinct ``row_no``, pruning other blocks and rows pre-shuffle."""
        keys_df = row_nos_df.filter(col("row_no").between(0, self.n_rows - 1))
        block_nos = [
            row.block_no for row in keys_df.select(_block_number()).distinct().collect()
        ]
        versions_df = self._versions(self.base.filter(col("block_no").isin(block_nos)))
        return _get_latest_weights(
            versions_df.join(
                broadcast(keys_df) if fits_broadcast(keys_df) else keys_df,
                "row_no",
                "left_semi",
            )
        )

    def updated(self, updates_df: DataFrame) -> "StoredEmbedding":
        """Return a new embedding with the given rows replaced, writing only those rows.

        Once the updated rows outnumber the base rows, they are compacted into a new base table. Compaction at most
        doubles the amount of data written.
        """
        path = resolve_output_folder(updates_df.sparkSession, None)
        version = lit(len(self.updates) + 1).alias("version")
        n_written = write_table(
            updates_df.select("row_no", "weights", version), path
        ).count()
        embedding = replace(
            self, updates=(*self.updates, path), n_updated=self.n_updated + n_written
        )
        return (
            embedding
            if embedding.n_updated <= self.n_rows
            else self.store(embedding.rows)
        )

    def _versions(self, base_df: DataFrame) -> DataFrame:
        versioned_df = base_df.select("row_no", "weights", lit(0).alias("version"))
        if not self.updates:
            return versioned_df
        return versioned_df.union(
            base_df.sparkSession.read.schema(_UPDATE_SCHEMA).parquet(*self.updates)
        )


def _block_number() -> Column:
    return shiftright("row_no", _BLOCK_BITS).cast("int").alias("block_no")


def _get_latest_weights(versions_df: DataFrame) -> DataFrame:
    return versions_df.groupBy("row_no").agg(
        max_by("weights", "version").alias("weights")
    )
