"""Queries that ingest mail from folders and delimited files, and export it."""

from pyspark.sql import DataFrame, SparkSession

from mailsieve.functions.labels import to_signed_label
from mailsieve.operators.splits import random_split
from mailsieve.plans import collect_corpus
from mailsieve.queries import sql_parts as sql
from mailsieve.queries.inputs import load_labelled_mails
from mailsieve.sources import csv_export, delimited, mail_folders, sequence_store
from mailsieve.sources.tables import table_path
from mailsieve.storage import resolve_output_folder, write_table


def read_mail_folders(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read the ham and spam folders' ``.txt`` files, with IDs in path order. Writes ``mails`` and ``quarantine``."""
    return collect_corpus.ingest_folders(
        spark, table_path(data_dir, "mail_files"), resolve_output_folder(spark, output)
    )


_FOLDER_FILES = """(
    SELECT *, (split_part(file_path, '/', 2) = 'spam')::INT AS target FROM mail_files
    WHERE regexp_full_match(file_path, '[^/]*/(ham|spam)/[^/]*[.]txt')
)"""
_LATIN_1 = """coalesce(array_to_string(
    list_transform(regexp_extract_all(hex(file_bytes), '..'), lambda b: chr(('0x' || b)::INT)), ''), '')"""
READ_MAIL_FOLDERS_SQL = rf"""
    SELECT file_path, row_number() OVER (ORDER BY file_path) - 1 AS doc_id,
           regexp_replace(decoded, '\r\n?', chr(10), 'g') AS email, target
    FROM (SELECT *, if(target = 1, {_LATIN_1}, try(decode(file_bytes))) AS decoded FROM {_FOLDER_FILES})
    WHERE decoded IS NOT NULL
"""


def read_mail_folders_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every file in the ham and spam folders, regardless of extension or encoding, and label it -1 or +1."""
    mails_df = mail_folders.decode_leniently(
        mail_folders.load_mail_files(spark, table_path(data_dir, "mail_files"))
    )
    return mails_df.select(
        "file_path", "email", to_signed_label(mails_df.target).alias("signed_target")
    )


def read_csv_with_header(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read the CSV files with a header, treating any label other than ham as spam. Writes ``quarantine``."""
    return _read_exports(spark, data_dir, delimited.CSV_WITH_HEADER, output)


def read_csv_positional(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read the headerless CSV files, coercing every message to a string. Writes ``quarantine``."""
    return _read_exports(spark, data_dir, delimited.CSV_POSITIONAL, output)


def read_tsv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read the TSV files, coercing every message to a string. Writes ``quarantine``."""
    return _read_exports(spark, data_dir, delimited.TSV, output)


def export_split_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the train and test sets as Latin-1 CSV under ``csv`` and read them back. Writes ``quarantine``."""
    output_dir = resolve_output_folder(spark, output)
    split = random_split(load_labelled_mails(spark, data_dir), "mail_id")
    csv_export.export_splits(
        split.rows, "mail_id", f"{output_dir}/csv", f"{output_dir}/quarantine"
    )
    return csv_export.read_export(spark, f"{output_dir}/csv")


EXPORT_SPLIT_CSV_SQL = rf"""
    SELECT split_name, coalesce(email, '') AS emails, target FROM {sql.SPLIT_MAILS}
    WHERE NOT regexp_matches(emails, '[^\x00-\x{{ff}}]')
"""


def load_sequence_store(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return size statistics for the stored token ID matrix. Writes rows that fail validation to ``defects``."""
    sequences_df = sequence_store.load_sequences(
        spark, table_path(data_dir, "mail_sequences")
    )
    write_table(
        sequence_store.find_defects(sequences_df),
        f"{resolve_output_folder(spark, output)}/defects",
    )
    return sequence_store.measure_sequences(sequences_df)


LOAD_SEQUENCE_STORE_SQL = """
    SELECT count(*) AS n_rows, count(*) FILTER (label = 1) AS n_spam, max(len(token_ids))::INT AS seq_length,
           count(*) FILTER (len(ids) = 0) AS n_blank, coalesce(sum(len(ids)), 0)::BIGINT AS n_tokens,
           coalesce(len(list_distinct(flatten(list(ids)))), 0) AS n_distinct_ids,
           max(list_max(token_ids)) + 1 AS vocab_size
    FROM (SELECT *, list_filter(token_ids, lambda id: id <> 0) AS ids FROM mail_sequences)
"""


def union_corpora(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the mail folders, delimited files and ``mails`` table into the stored ``corpus`` table."""
    exports_path = table_path(data_dir, "mail_exports")
    return collect_corpus.run(
        spark,
        resolve_output_folder(spark, output),
        folders=table_path(data_dir, "mail_files"),
        csv_header=exports_path,
        csv_plain=exports_path,
        tsv=exports_path,
        collection=table_path(data_dir, "mails"),
    )


def _read_exports(
    spark: SparkSession, data_dir: str, layout: delimited.Layout, output: str | None
) -> DataFrame:
    records = delimited.read_delimited(
        spark, table_path(data_dir, "mail_exports"), layout
    )
    return records.quarantine(f"{resolve_output_folder(spark, output)}/quarantine")
