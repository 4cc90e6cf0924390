"""Shared helpers that load query inputs from a data directory."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from mailsieve.functions.labels import is_spam
from mailsieve.models.features import Corpus
from mailsieve.operators.balance import deduplicate_rows, repartition_if_needed
from mailsieve.operators.splits import TRAIN, Split, random_split
from mailsieve.sources.tables import CLEANING, load_table, stop_list, table_path


def load_labelled_mails(
    spark: SparkSession,
    data_dir: str,
    label_encoder: Callable[[Column], Column] = is_spam,
) -> DataFrame:
    """Load the ``mails`` table and add a binary ``target`` column."""
    return load_table(spark, data_dir, "mails").withColumn(
        "target", label_encoder(col("label"))
    )


def load_mail_texts(
    spark: SparkSession,
    data_dir: str,
    label_encoder: Callable[[Column], Column] = is_spam,
) -> DataFrame:
    """Load the labelled mails, repartitioning if needed so that text processing uses all cores."""
    return repartition_if_needed(
        load_labelled_mails(spark, data_dir, label_encoder), "mail_id"
    )


def split_mail_texts(spark: SparkSession, data_dir: str) -> Split:
    """Return the seeded 70/30 train/test split of the labelled mails, repartitioned if needed."""
    split = random_split(load_labelled_mails(spark, data_dir), "mail_id")
    return Split(repartition_if_needed(split.rows, "mail_id"), split.sizes)


def load_prepared_corpus(spark: SparkSession, data_dir: str) -> Corpus:
    """Clean the output of ``split_mail_texts`` and fit features on the training set."""
    return Corpus.prepare(
        split_mail_texts(spark, data_dir),
        "mail_id",
        stop_words(spark, data_dir, CLEANING),
    )


def load_training_corpus(spark: SparkSession, data_dir: str) -> Corpus:
    """Prepare a corpus from the training set only, so that fit-only queries avoid cleaning the test set."""
    train_split = split_mail_texts(spark, data_dir).only(TRAIN)
    return Corpus.prepare(train_split, "mail_id", stop_words(spark, data_dir, CLEANING))


def load_inbox_messages(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Load ``message_id``, ``email`` and the given columns from the inbox, deduplicating repeated deliveries."""
    deliveries_df = load_table(spark, data_dir, "inbox_mails").select(
        "message_id", *columns, "email"
    )
    return deduplicate_rows(deliveries_df, "message_id")


def stop_words(spark: SparkSession, data_dir: str, list_name: str) -> frozenset[str]:
    """Load the named stop word list."""
    return stop_list(load_table(spark, data_dir, "stop_words"), list_name)


def table_paths(data_dir: str, *table_names: str) -> list[str]:
    """Return the paths of the given tables, for jobs that read their own input."""
    return [table_path(data_dir, name) for name in table_names]
