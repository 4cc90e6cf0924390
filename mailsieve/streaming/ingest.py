"""Incrementally ingest files from the ham and spam folders into the labelled table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from mailsieve.runtime import cached, run_concurrently
from mailsieve.sources.files import coalesce_small_files, scan_files
from mailsieve.sources.mail_folders import decode_strictly, load_skipped_files
from mailsieve.sources.merged_tables import KeyedTable
from mailsieve.sources.tables import is_table_path
from mailsieve.storage import read_if_present, write_table
from mailsieve.streaming.feeds import TriggerConfig, run_stream, read_table_stream

MAIL_SCHEMA = "file_path string, email string, target int"
_SKIPPED_FILES_BATCH = -1


def ingest_folders(
    spark: SparkSession,
    folders: str,
    output: str,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Append new files from a folder tree or file table to ``mails``, and undecodable ones to ``quarantine``.

    Each batch is written to its own partition, which is overwritten on replay. Files must be complete when they appear.
    """

    def write_batch(files_df: DataFrame, batch_id: int) -> None:
        mails_df, rejected_df = decode_strictly(files_df)
        run_concurrently(
            spark,
            lambda: write_table(mails_df, f"{output}/mails/batch={batch_id}"),
            lambda: write_table(rejected_df, f"{output}/quarantine/batch={batch_id}"),
        )

    def merge_skipped_files() -> None:
        """Merge the files that Spark's file source skips, keyed by path, so their rows persist if the files move."""
        for table_name, df in zip(
            ("mails", "quarantine"), decode_strictly(load_skipped_files(spark, folders))
        ):
            schema = f"{df.schema.toDDL()}, batch int"
            table = KeyedTable(
                spark, f"{output}/{table_name}", schema, ["file_path"], "batch"
            )
            table.merge(
                df.withColumn("batch", lit(_SKIPPED_FILES_BATCH)),
                [_SKIPPED_FILES_BATCH],
            )

    def write_folder_batch(files_df: DataFrame, batch_id: int) -> None:
        # Cache the batch so that each file is read only once across the two writes.
        with cached(coalesce_small_files(files_df)) as coalesced_df:
            write_batch(coalesced_df, batch_id)

    if is_table_path(folders):
        run_stream(
            read_table_stream(spark, folders, "mail_files", pace),
            write_batch,
            output,
            pace,
        )
    else:
        run_stream(
            scan_files(spark, folders, pace.reader(spark)),
            write_folder_batch,
            output,
            pace,
            merge_skipped_files,
        )
    return read_if_present(spark, f"{output}/mails", MAIL_SCHEMA)
