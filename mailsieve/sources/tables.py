"""Explicit schemas and readers for the library's Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from mailsieve.errors import InputError
from mailsieve.functions.labels import is_probability

SCHEMAS = {
    "mails": "mail_id bigint, client_id bigint, label string, email string",
    "mail_files": "file_path string, modified_at timestamp_ntz, file_bytes binary",
    "mail_exports": "file_path string, layout string, file_text string",
    "inbox_mails": "message_id bigint, client_id bigint, sent_at timestamp_ntz, arrived_at timestamp_ntz, email string",
    "mail_sequences": "seq_id bigint, client_id bigint, token_ids array<bigint>, label bigint",
    "score_log": (
        "log_id bigint, model_name string, epoch_no int, split_name string, client_id bigint, batch_no int, "
        "label int, score double"
    ),
    "sealed_values": "value_id bigint, client_id bigint, key_id bigint, factor int, ciphertext binary",
    "stop_words": "word string, list_name string",
    "key_pairs": "key_id bigint, modulus binary, prime_p binary, prime_q binary",
    "linear_weights": "term string, weight double",
    "sealed_weights": "term string, key_id bigint, ciphertext binary",
    "net_weights": "model_name string, tensor string, row_no bigint, word string, weights array<double>",
    "documents": "doc_id bigint, text string",
    "labels": "doc_id bigint, toxic int",
}

# Stop word list names: one for cleaning text, one for building vocabularies.
CLEANING = "cleaning"
COUNTING = "counting"
MAX_STOP_WORDS = 100_000


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def is_table_path(path: str) -> bool:
    """Return whether a path refers to a Parquet table rather than a directory of raw files."""
    return path.rstrip("/").endswith(".parquet")


def read_table(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read the Parquet table at ``path`` with the schema declared for ``table_name``."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(path)


def load_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Load a table from the data directory by name."""
    return read_table(spark, table_path(data_dir, table_name), table_name)


def stop_list(stop_words_df: DataFrame, list_name: str) -> frozenset[str]:
    """Collect the named stop word list to the driver for use in text expressions."""
    rows = (
        stop_words_df.filter(col("list_name") == list_name)
        .select("word")
        .take(MAX_STOP_WORDS + 1)
    )
    if len(rows) > MAX_STOP_WORDS:
        raise InputError(
            f"the stop list {list_name!r} has more than {MAX_STOP_WORDS} words"
        )
    return frozenset(row.word for row in rows)


def filter_valid_scores(score_log_df: DataFrame, *split_names: str) -> DataFrame:
    """Keep rows in the given splits whose label is 0 or 1 and whose score is a probability. Does not deduplicate."""
    is_valid = col("label").isin(0, 1) & is_probability(col("score"))
    return score_log_df.filter(col("split_name").isin(*split_names) & is_valid)
