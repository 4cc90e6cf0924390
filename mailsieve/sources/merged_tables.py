"""Plain Parquet tables with idempotent merges, safe for replayed or interrupted loads. One writer at a time."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from mailsieve.errors import InputError
from mailsieve.runtime import create_small_dataframe
from mailsieve.storage import (
    list_child_names,
    is_complete,
    read_if_present,
    write_table,
)


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per key and insert-only merges: existing rows are never updated.

    Rows with the same key must have the same ``partition`` value, because a merge only reads keys from the affected
    partitions. If a merge is interrupted, a retry inserts only the missing rows.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    partition: str

    def read(self) -> DataFrame:
        """Return all stored rows."""
        return read_if_present(self.spark, self.path, self.schema)

    def merge(self, source_df: DataFrame, partitions: Sequence) -> None:
        """Insert rows with new keys. ``source_df`` must have unique keys and fall within the given partitions."""
        existing_df = self.read().filter(col(self.partition).isin(list(partitions)))
        new_df = source_df.join(existing_df, list(self.keys), "left_anti").select(
            *existing_df.columns
        )
        new_df.write.mode("append").partitionBy(self.partition).parquet(self.path)


@dataclass(frozen=True)
class CountTable:
    """Running counts per key, merged from numbered batches that each have unique keys.

    Each batch writes its deltas to its own partition of ``changes``, so a replay cannot double count and any tool can
    compute the totals by summing that table. Every ``fold_every`` batches, a snapshot of the running totals is written
    to ``totals``, which bounds the number of deltas that ``read`` has to aggregate.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    fold_every: int = 32

    def read(self) -> DataFrame:
        """Return the current totals."""
        return self._add_up(self._batch_nos("totals"))

    def merge(self, counts_df: DataFrame, batch_no: int) -> None:
        """Add the counts for the next batch, or overwrite those of the latest batch on replay."""
        if max(self._batch_nos("changes"), default=0) > batch_no:
            raise InputError(
                f"{self.path} is ahead of batch {batch_no}; it belongs to another checkpoint"
            )
        write_table(counts_df, self._folder("changes", batch_no))
        if (batch_no + 1) % self.fold_every == 0:
            earlier_snapshot_nos = [
                n for n in self._batch_nos("totals") if n < batch_no
            ]
            write_table(
                self._add_up(earlier_snapshot_nos), self._folder("totals", batch_no)
            )

    def _add_up(self, snapshot_nos: list[int]) -> DataFrame:
        """Sum the latest committed snapshot in ``snapshot_nos`` and all committed deltas after it."""
        committed_nos = (
            n
            for n in reversed(snapshot_nos)
            if is_complete(self.spark, self._folder("totals", n))
        )
        latest_snapshot_no = next(committed_nos, -1)
        paths = [self._folder("totals", latest_snapshot_no)]
        paths += [
            self._folder("changes", n)
            for n in self._batch_nos("changes")
            if n > latest_snapshot_no
        ]
        paths = [path for path in paths if is_complete(self.spark, path)]
        if not paths:
            return create_small_dataframe(self.spark, [], self.schema)
        df = self.spark.read.schema(self.schema).parquet(*paths)
        if len(paths) == 1:
            return df
        return df.groupBy(*self.keys).agg(
            *[F.sum(name).alias(name) for name in df.drop(*self.keys).columns]
        )

    def _batch_nos(self, subdir: str) -> list[int]:
        names = list_child_names(self.spark, f"{self.path}/{subdir}")
        return sorted(
            int(name.removeprefix("batch="))
            for name in names
            if name.startswith("batch=")
        )

    def _folder(self, subdir: str, batch_no: int) -> str:
        return f"{self.path}/{subdir}/batch={batch_no}"
