"""Streaming jobs over the tables in a data directory. Rerunning with the same ``output`` resumes a job."""

from pyspark.sql import DataFrame, SparkSession

from mailsieve.operators.encryption import to_hex
from mailsieve.queries import sql_parts as sql
from mailsieve.queries.classifiers import linear_scores_sql
from mailsieve.queries.evaluation import EPOCH_QUALITY
from mailsieve.queries.inputs import table_paths
from mailsieve.queries.loading import READ_MAIL_FOLDERS_SQL
from mailsieve.storage import resolve_output_folder
from mailsieve.streaming import ingest, tallies, verdicts

_SCORED_MESSAGES = linear_scores_sql(sql.MESSAGES, "message_id")


def stream_ingest_mail_folders(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally ingest labelled mail files from the ham and spam folders."""
    return ingest.ingest_folders(
        spark,
        *table_paths(data_dir, "mail_files"),
        resolve_output_folder(spark, output),
    )


STREAM_INGEST_MAIL_FOLDERS_SQL = (
    f"SELECT file_path, email, target FROM ({READ_MAIL_FOLDERS_SQL})"
)


def stream_score_inbox(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score incoming messages with the stored linear model, returning one prediction per message."""
    input_paths = table_paths(data_dir, "inbox_mails", "linear_weights")
    return verdicts.score_with_linear_model(
        spark, *input_paths, resolve_output_folder(spark, output)
    )


STREAM_SCORE_INBOX_SQL = (
    f"SELECT message_id, client_id, margin, verdict FROM {_SCORED_MESSAGES}"
)


def stream_score_gru(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score incoming messages with the stored GRU, returning one prediction per message."""
    input_paths = table_paths(data_dir, "inbox_mails", "net_weights")
    return verdicts.score_with_network(
        spark, *input_paths, resolve_output_folder(spark, output)
    )


def stream_score_encrypted(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the outbox table with one encrypted score per incoming message."""
    input_paths = table_paths(data_dir, "inbox_mails", "sealed_weights", "key_pairs")
    outbox_df = verdicts.score_with_sealed_model(
        spark, *input_paths, resolve_output_folder(spark, output)
    )
    return outbox_df.select(
        "message_id", "key_id", to_hex("ciphertext").alias("encrypted_score")
    )


def stream_daily_spam_share(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track the message count, flagged spam count and spam rate by sent date."""
    input_paths = table_paths(data_dir, "inbox_mails", "linear_weights")
    return tallies.track_daily_spam(
        spark, *input_paths, resolve_output_folder(spark, output)
    )


STREAM_DAILY_SPAM_SHARE_SQL = f"""
    SELECT coalesce(sent_at, arrived_at)::DATE AS sent_day, count(*) AS n_messages,
           count(*) FILTER (margin > 0) AS n_flagged, n_flagged / n_messages AS spam_share
    FROM {_SCORED_MESSAGES} GROUP BY sent_day
"""


def stream_term_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track the total count and document frequency of each term per class."""
    return tallies.track_term_totals(
        spark, *table_paths(data_dir, "mails"), resolve_output_folder(spark, output)
    )


STREAM_TERM_TOTALS_SQL = f"""
    SELECT target, term, count(*) AS n_total, count(DISTINCT mail_id) AS n_mails
    FROM (SELECT mail_id, target, unnest({sql.terms()}) AS term FROM {sql.LABELLED_MAILS}) GROUP BY ALL
"""


def stream_model_metrics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track the test confusion matrix, accuracy and F1 per model and epoch as scores are logged."""
    return tallies.track_model_quality(
        spark, *table_paths(data_dir, "score_log"), resolve_output_folder(spark, output)
    )


STREAM_MODEL_METRICS_SQL = (
    f"SELECT model_name, epoch_no, tp, fp, fn, tn, accuracy, f1 FROM {EPOCH_QUALITY}"
)
