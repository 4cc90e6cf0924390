"""Ingest labelled mail from folders, delimited files and the mail collection into tables."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit

from mailsieve.errors import InputError
from mailsieve.functions.labels import is_spam
from mailsieve.runtime import run_concurrently
from mailsieve.sources.delimited import LAYOUTS, read_delimited
from mailsieve.sources.mail_folders import (
    decode_strictly,
    load_mail_files,
    number_by_path,
)
from mailsieve.sources.merged_tables import KeyedTable
from mailsieve.sources.tables import read_table
from mailsieve.storage import write_table

CORPUS_SCHEMA = "source_name string, source_key string, email string, target int"


def ingest_folders(spark: SparkSession, folders: str, output: str) -> DataFrame:
    """Write mail from the ham and spam folders to ``mails``, and undecodable files to ``quarantine``."""
    mails_df, rejected_df = decode_strictly(load_mail_files(spark, folders))
    written_df, _ = run_concurrently(
        spark,
        lambda: write_table(number_by_path(mails_df), f"{output}/mails"),
        lambda: write_table(rejected_df, f"{output}/quarantine"),
    )
    return written_df


def run(
    spark: SparkSession,
    output: str,
    folders: str | None = None,
    csv_header: str | None = None,
    csv_plain: str | None = None,
    tsv: str | None = None,
    collection: str | None = None,
) -> DataFrame:
    """Merge any of the five source types into the ``corpus`` table and return the full table.

    Rows are keyed by ``source_name`` and ``source_key``, so sources can be loaded in any order, reloaded, or retried
    after an interruption without creating duplicates. Each source's rejected records go to ``quarantine/<name>``.
    """
    source_dfs: dict[str, DataFrame] = {}
    rejected_dfs: dict[str, DataFrame] = {}

    def add_source(name: str, df: DataFrame, key: Column) -> None:
        source_dfs[name] = df.select(
            lit(name).alias("source_name"), key.alias("source_key"), "email", "target"
        )

    if folders:
        mails_df, rejected_dfs["folder"] = decode_strictly(
            load_mail_files(spark, folders)
        )
        add_source("folder", mails_df, col("file_path"))
    for layout, path in zip(LAYOUTS, (csv_header, csv_plain, tsv)):
        if path:
            mails_df, rejected_dfs[layout.name] = read_delimited(spark, path, layout)
            add_source(layout.name, mails_df, concat_ws("#", "file_path", "record_no"))
    if collection:
        mails_df = read_table(spark, collection, "mails").withColumn(
            "target", is_spam(col("label"))
        )
        add_source("collection", mails_df, col("mail_id").cast("string"))
    if not source_dfs:
        raise InputError("name at least one input to merge")

    corpus = KeyedTable(
        spark,
        f"{output}/corpus",
        CORPUS_SCHEMA,
        ["source_name", "source_key"],
        "source_name",
    )
    run_concurrently(
        spark,
        lambda: corpus.merge(
            reduce(DataFrame.unionByName, source_dfs.values()), list(source_dfs)
        ),
        *[
            partial(write_table, df, f"{output}/quarantine/{name}")
            for name, df in rejected_dfs.items()
        ],
    )
    return corpus.read()
