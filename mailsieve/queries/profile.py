"""Exact and approximate data profiling queries for the mail dataset."""

from pyspark.sql import DataFrame, SparkSession

from mailsieve.operators import profile, sketches
from mailsieve.operators.splits import TRAIN, random_split
from mailsieve.queries import sql_parts as sql
from mailsieve.queries.inputs import (
    load_labelled_mails,
    load_mail_texts,
    split_mail_texts,
    stop_words,
)
from mailsieve.sources.tables import COUNTING, load_table

BY_CLASS = ["target"]


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and proportion of ham and spam in the train and test sets."""
    return profile.class_shares(
        random_split(load_labelled_mails(spark, data_dir), "mail_id").rows,
        ["split_name"],
    )


CLASS_BALANCE_SQL = f"""
    SELECT split_name, target, count(*) AS n_mails, count(*) / sum(count(*)) OVER (PARTITION BY split_name) AS share
    FROM {sql.SPLIT_MAILS} GROUP BY split_name, target
"""


def top_terms_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent terms per class in the raw training text."""
    return profile.top_terms(_compute_train_term_frequencies(spark, data_dir), BY_CLASS)


def top_content_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent terms per class in the training text, excluding stop words."""
    return profile.top_terms(
        _compute_train_term_frequencies(spark, data_dir),
        BY_CLASS,
        stop_words(spark, data_dir, COUNTING),
    )


def _top_terms_sql(condition: str) -> str:
    return f"""
        SELECT target, (row_number() OVER (PARTITION BY target ORDER BY count(*) DESC, term))::INT AS rank_no,
               term, count(*) AS n_total
        FROM (SELECT target, unnest({sql.terms()}) AS term FROM {sql.SPLIT_MAILS} WHERE split_name = 'train')
        WHERE {condition} GROUP BY target, term QUALIFY rank_no <= 20
    """


TOP_TERMS_BY_CLASS_SQL = _top_terms_sql("true")
TOP_CONTENT_TERMS_SQL = _top_terms_sql(f"term NOT IN {sql.COUNTING_STOP_WORDS}")
_LENGTHS = f"(SELECT {sql.IS_SPAM} AS target, {sql.LENGTH} AS n_chars FROM mails)"


def length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a per-class histogram of mail lengths under 10,000 characters, with 100 equal-width bins."""
    return profile.length_bins(_lengths(spark, data_dir), BY_CLASS)


def length_histogram_with_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a per-class histogram of all mail lengths, including the long tail, with 100 equal-width bins."""
    return profile.length_bins(_lengths(spark, data_dir), BY_CLASS, long_mail=None)


def _histogram_sql(condition: str) -> str:
    return f"""
        WITH kept AS (SELECT * FROM {_LENGTHS} WHERE {condition}),
        bounds AS (SELECT target, min(n_chars) AS lo, max(n_chars) AS hi FROM kept GROUP BY target),
        counts AS (
            SELECT target, if(hi = lo, 50, least(100 * (n_chars - lo) // (hi - lo), 99)) AS bin_no, count(*) AS n_mails
            FROM kept JOIN bounds USING (target) GROUP BY ALL
        )
        SELECT target, bin_no, if(hi = lo, lo - 0.5 + bin_no / 100, lo + bin_no * (hi - lo) / 100) AS bin_start,
               coalesce(n_mails, 0) AS n_mails
        FROM (SELECT *, unnest(range(100))::INT AS bin_no FROM bounds) LEFT JOIN counts USING (target, bin_no)
    """


LENGTH_HISTOGRAM_SQL = _histogram_sql("n_chars < 10000")
LENGTH_HISTOGRAM_WITH_TAIL_SQL = _histogram_sql("true")


def length_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-class summary statistics of mail length, plus the mean excluding very long mails."""
    return profile.summarize_lengths(_lengths(spark, data_dir), BY_CLASS).drop(
        "n_short"
    )


LENGTH_SUMMARY_SQL = f"""
    SELECT target, count(*) AS n_mails, avg(n_chars) AS mean_length, stddev_samp(n_chars) AS std_length,
           min(n_chars) AS min_length, quantile_cont(n_chars, 0.25) AS q1, quantile_cont(n_chars, 0.5) AS median,
           quantile_cont(n_chars, 0.75) AS q3, max(n_chars) AS max_length,
           avg(n_chars) FILTER (n_chars < 10000) AS mean_short_length
    FROM {_LENGTHS} GROUP BY target
"""


def length_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-class box plot statistics of mail length."""
    return profile.length_boxes(_lengths(spark, data_dir), BY_CLASS)


LENGTH_BOX_STATS_SQL = f"""
    SELECT target, n_mails, q1, median, q3, min(n_chars) FILTER (inside) AS whisker_low,
           max(n_chars) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS n_outliers
    FROM (SELECT *, n_chars BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
          FROM {_LENGTHS} JOIN ({LENGTH_SUMMARY_SQL}) USING (target))
    GROUP BY ALL
"""


def corpus_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact sizes of the corpus, its document-term matrix and its three vocabularies."""
    return profile.measure_corpus(load_mail_texts(spark, data_dir))


CORPUS_SHAPE_SQL = f"""
    SELECT (SELECT count(*) FROM mails) AS n_mails, (SELECT count(label) FROM mails) AS n_labels,
           count(DISTINCT term) AS n_terms, count(DISTINCT (mail_id, term)) AS n_cells, count(*) AS n_occurrences,
           (SELECT count(DISTINCT w)
            FROM (SELECT unnest({sql.NORMALIZED_WORDS}) AS w FROM mails)) AS n_normalized_words,
           (SELECT count(DISTINCT w) FROM (SELECT unnest({sql.WORDS}) AS w FROM mails)) AS n_ranked_words
    FROM (SELECT mail_id, unnest({sql.terms()}) AS term FROM mails)
"""


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five and last five mails by ``mail_id``."""
    return profile.preview(
        load_table(spark, data_dir, "mails").select("mail_id", "label", "email"),
        "mail_id",
    )


PREVIEW_ROWS_SQL = """
    WITH placed AS (SELECT row_number() OVER (ORDER BY mail_id) - 1 AS pos, mail_id, label, email FROM mails)
    (SELECT 'head' AS end_name, * FROM placed ORDER BY pos LIMIT 5)
    UNION ALL (SELECT 'tail', * FROM placed ORDER BY pos DESC LIMIT 5)
"""


def client_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mail volume, spam rate, mean length and vocabulary size per client."""
    return profile.profile_clients(load_mail_texts(spark, data_dir))


CLIENT_PROFILE_SQL = f"""
    SELECT client_id, count(*) AS n_mails, count(*) / sum(count(*)) OVER () AS row_share,
           avg({sql.IS_SPAM}) AS spam_share, avg({sql.LENGTH}) AS mean_length,
           len(list_distinct(flatten(list({sql.terms()})))) AS n_terms
    FROM mails GROUP BY client_id
"""


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct terms per client and overall."""
    return sketches.estimate_vocabulary_sizes(
        load_mail_texts(spark, data_dir), ["client_id"]
    )


def approx_length_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of mail length per class."""
    return sketches.estimate_length_percentiles(
        load_labelled_mails(spark, data_dir), BY_CLASS
    )


def approx_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return content terms that account for at least 1 in 500 occurrences in a class, with approximate counts."""
    return sketches.estimate_frequent_terms(
        load_mail_texts(spark, data_dir),
        BY_CLASS,
        stop_words(spark, data_dir, COUNTING),
    )


def _compute_train_term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.term_frequencies(
        split_mail_texts(spark, data_dir).part(TRAIN), BY_CLASS
    )


def _lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.length_counts(load_labelled_mails(spark, data_dir), BY_CLASS)
