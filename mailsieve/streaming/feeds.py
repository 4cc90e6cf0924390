"""Read tables and folders as streams, and process them in micro-batches."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from mailsieve.sources.files import escape_glob
from mailsieve.sources.tables import SCHEMAS

# Deduplication state never expires, so store it on disk in RocksDB rather than on the executor heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress reports would cost an extra lookup for every new id.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class TriggerConfig:
    """Maximum micro-batch size and polling interval. Without ``poll_seconds``, a job stops once it has caught up."""

    max_batch_bytes: int = 64 * 2**30
    poll_seconds: int | None = None

    def reader(self, spark: SparkSession) -> DataStreamReader:
        """Return a stream reader that, unlike Spark's default, accepts files of any age."""
        return spark.readStream.options(
            maxBytesPerTrigger=self.max_batch_bytes, maxFileAge="36500d"
        )


def read_table_stream(
    spark: SparkSession, path: str, table_name: str, pace: TriggerConfig
) -> DataFrame:
    """Read the Parquet file or folder at ``path`` as a stream, using the declared schema of ``table_name``."""
    parent, separator, basename = escape_glob(path.rstrip("/")).rpartition("/")
    # Spark only accepts a single file as a streaming source if its path is a glob pattern.
    return (
        pace.reader(spark)
        .schema(SCHEMAS[table_name])
        .parquet(f"{parent}{separator}{{{basename}}}")
    )


def run_stream(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output: str,
    pace: TriggerConfig,
    on_poll: Callable[[], None] = lambda: None,
) -> None:
    """Call ``process_batch`` with each micro-batch and its id. It must be idempotent, as the last batch may replay.

    ``on_poll`` runs once per polling interval, whether or not a batch arrived, and once more after the stream ends.
    """
    trigger = (
        {"processingTime": f"{pace.poll_seconds} seconds"}
        if pace.poll_seconds
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.foreachBatch(process_batch).trigger(**trigger)
    conf = stream_df.sparkSession.conf
    unset_keys = [key for key in STATE_SETTINGS if conf.get(key, None) is None]
    # A query copies the session config when it starts, so the original config can be restored right afterwards.
    try:
        for key in unset_keys:
            conf.set(key, STATE_SETTINGS[key])
        query = writer.start(checkpointLocation=f"{output}/checkpoint")
    finally:
        for key in unset_keys:
            conf.unset(key)
    try:
        while query.awaitTermination(pace.poll_seconds or None) is False:
            on_poll()
        on_poll()
    finally:
        query.stop()
