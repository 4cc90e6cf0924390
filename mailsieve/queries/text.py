"""Row-level transformations of the mail dataset: labelling, text cleaning and tokenization."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from mailsieve.functions import labels, text
from mailsieve.queries import sql_parts as sql
from mailsieve.queries.inputs import load_mail_texts, stop_words
from mailsieve.sources.tables import CLEANING, load_table


def attach_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join documents to their labels on ``doc_id`` and flag which ones matched."""
    labels_df = load_table(spark, data_dir, "labels").select(
        "doc_id", "toxic", lit(True).alias("_found")
    )
    return (
        load_table(spark, data_dir, "documents")
        .join(labels_df, "doc_id", "left")
        .select(
            "doc_id",
            "text",
            col("toxic").alias("target"),
            col("_found").isNotNull().alias("has_label"),
        )
    )


ATTACH_LABELS_SQL = """
    SELECT d.doc_id, text, toxic AS target, l.doc_id IS NOT NULL AS has_label
    FROM documents d LEFT JOIN labels l ON d.doc_id = l.doc_id
"""


def encode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return three numeric encodings of each mail's label and flag rows where they disagree."""
    is_spam = labels.is_spam(col("label"))
    not_ham = labels.not_ham(col("label"))
    return load_table(spark, data_dir, "mails").select(
        "mail_id",
        is_spam.alias("is_spam"),
        not_ham.alias("not_ham"),
        labels.to_signed_label(is_spam).alias("signed_target"),
        (is_spam != not_ham).alias("disputed"),
    )


ENCODE_LABELS_SQL = f"""
    SELECT mail_id, {sql.IS_SPAM} AS is_spam, {sql.NOT_HAM} AS not_ham,
           CASE WHEN is_spam = 1 THEN 1 ELSE -1 END AS signed_target, is_spam <> not_ham AS disputed
    FROM mails
"""


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each mail to lowercase ASCII words."""
    return load_mail_texts(spark, data_dir).select(
        "mail_id", text.normalize("email").alias("normalized")
    )


NORMALIZE_TEXT_SQL = f"""
    SELECT mail_id, coalesce(array_to_string({sql.NORMALIZED_WORDS}, ' '), '') AS normalized FROM mails
"""


def clean_mail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove punctuation and digits (``stripped``), then stop words and the subject marker (``cleaned``)."""
    stripped_col = text.strip_punctuation_and_digits("email")
    cleaned_col = text.join_content_words(
        "stripped", stop_words(spark, data_dir, CLEANING)
    )
    return (
        load_mail_texts(spark, data_dir)
        .select("mail_id", stripped_col.alias("stripped"))
        .withColumn("cleaned", cleaned_col)
    )


CLEAN_MAIL_SQL = f"SELECT mail_id, stripped, cleaned FROM {sql.cleaned('mails')}"


def tokenize_mail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each mail's length and the output of the three tokenizers."""
    return load_mail_texts(spark, data_dir).select(
        "mail_id",
        text.text_length("email").alias("n_chars"),
        text.pieces("email").alias("pieces"),
        text.terms("email").alias("terms"),
        text.words("email").alias("words"),
    )


TOKENIZE_MAIL_SQL = f"""
    SELECT mail_id, {sql.LENGTH} AS n_chars, {sql.pieces("email")} AS pieces, {sql.terms()} AS terms,
           {sql.WORDS} AS words
    FROM mails
"""
