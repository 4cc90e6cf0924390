"""Feature extraction queries for the mail collection: vocabularies, token id sequences and term vectors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size

from mailsieve.functions import text
from mailsieve.functions.labels import not_ham
from mailsieve.functions.padding import pad_keep_first, pad_keep_last
from mailsieve.models.features import Corpus
from mailsieve.operators import vocabulary
from mailsieve.operators.encoding import N_STEPS, Encoder, WordIndex
from mailsieve.operators.lookup import Lookup
from mailsieve.operators.vectors import build_sparse_vectors
from mailsieve.queries import sql_parts as sql
from mailsieve.queries.inputs import load_mail_texts, load_prepared_corpus, stop_words
from mailsieve.sources.sequence_store import SEQUENCE_LENGTH
from mailsieve.sources.tables import COUNTING
from mailsieve.storage import resolve_output_folder, write_table

_TERM_COUNTS = f"""(
    SELECT mail_id, term, count(*)::INT AS n_times
    FROM (SELECT mail_id, unnest({sql.terms()}) AS term FROM mails) GROUP BY ALL
)"""


def _token_positions_sql(tokens_expr: str) -> str:
    """Build SQL that explodes each mail into one row per token, with its ``word`` and position (``place``)."""
    return f"""(
        SELECT mail_id, unnest(tokens) AS word, generate_subscripts(tokens, 1) AS place
        FROM (SELECT mail_id, {tokens_expr} AS tokens FROM mails)
    )"""


def term_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each term's total count and document frequency across the collection."""
    return vocabulary.count_terms(load_mail_texts(spark, data_dir), text.terms("email"))


TERM_TOTALS_SQL = f"SELECT term, sum(n_times)::BIGINT AS n_total, count(*) AS n_mails FROM {_TERM_COUNTS} GROUP BY term"


def vocab_distinct(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign 1-based ids to the distinct normalized words in alphabetical order. Writes ``vocabulary``."""
    vocab = vocabulary.build_distinct_vocabulary(
        load_mail_texts(spark, data_dir), text.normalized_words("email")
    )
    return write_table(vocab.rows, f"{resolve_output_folder(spark, output)}/vocabulary")


VOCAB_DISTINCT_SQL = f"""
    SELECT word, row_number() OVER (ORDER BY word) AS word_id FROM {_token_positions_sql(sql.NORMALIZED_WORDS)} GROUP BY word
"""


def vocab_min_df(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign 0-based ids to terms found in at least 0.1% of mails, excluding stop words. Writes ``vocabulary``."""
    vocabulary_df = _build_pruned_vocabulary(
        spark, data_dir, load_mail_texts(spark, data_dir)
    )
    return write_table(
        vocabulary_df, f"{resolve_output_folder(spark, output)}/vocabulary"
    )


VOCAB_MIN_DF_SQL = f"""
    SELECT term, row_number() OVER (ORDER BY term) - 1 AS term_id, n_mails FROM ({TERM_TOTALS_SQL})
    WHERE term NOT IN {sql.COUNTING_STOP_WORDS} AND 1000 * n_mails >= (SELECT count(*) FROM mails)
"""


def vocab_ranked(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign 1-based word ids by descending frequency, breaking ties by first occurrence. Writes ``word_index``."""
    vocab = vocabulary.build_ranked_vocabulary(
        load_mail_texts(spark, data_dir), text.words("email"), "mail_id"
    )
    return write_table(vocab.rows, f"{resolve_output_folder(spark, output)}/word_index")


VOCAB_RANKED_SQL = f"""
    SELECT word, row_number() OVER (ORDER BY count(*) DESC, min((mail_id, place))) AS word_id, count(*) AS n_total
    FROM {_token_positions_sql(sql.WORDS)} GROUP BY word
"""


def encode_tokens(
    spark: SparkSession, data_dir: str, vocabulary_path: str | None = None
) -> DataFrame:
    """Encode each mail's normalized words as a sequence of ``vocab_distinct`` ids.

    Pass ``vocabulary_path`` to use a saved vocabulary instead; the job then fails on the first out-of-vocabulary word.
    """
    mails = load_mail_texts(spark, data_dir)
    words = text.normalized_words("email")
    if vocabulary_path:
        vocabulary_df = spark.read.schema("word string, word_id bigint").parquet(
            vocabulary_path
        )
    else:
        vocabulary_df = vocabulary.build_distinct_vocabulary(mails, words).rows
    return Encoder(vocabulary_df).token_ids(mails, ["mail_id"], words)


ENCODE_TOKENS_SQL = f"""
    SELECT mail_id, coalesce(ids, []) AS token_ids
    FROM mails LEFT JOIN (
        SELECT mail_id, list(word_id ORDER BY place) AS ids
        FROM {_token_positions_sql(sql.NORMALIZED_WORDS)} JOIN ({VOCAB_DISTINCT_SQL}) USING (word) GROUP BY mail_id
    ) USING (mail_id)
"""


def encode_pad_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each mail as input for the federated GRU: its first 30 ``encode_tokens`` ids, left-padded."""
    mails = load_mail_texts(spark, data_dir)
    words = text.normalized_words("email")
    encoder = Encoder(vocabulary.build_distinct_vocabulary(mails, words).rows)
    truncated_df = mails.select(
        "mail_id",
        size(words).alias("n_words"),
        F.slice(words, 1, SEQUENCE_LENGTH).alias("words"),
    )
    encoded_df = encoder.token_ids(truncated_df, ["mail_id", "n_words"], col("words"))
    return encoded_df.withColumn(
        "token_ids", pad_keep_first("token_ids", SEQUENCE_LENGTH)
    )


ENCODE_PAD_FIRST_SQL = f"""
    SELECT mail_id, len(token_ids)::INT AS n_words, (list_resize([0], 30, 0) || token_ids[:30])[-30:] AS token_ids
    FROM ({ENCODE_TOKENS_SQL})
"""
_KEPT_IDS = f"""(
    SELECT mails.*, coalesce(ids, []) AS kept
    FROM mails LEFT JOIN (
        SELECT mail_id, list(word_id::INT ORDER BY place) AS ids
        FROM {_token_positions_sql(sql.WORDS)} JOIN ({VOCAB_RANKED_SQL}) USING (word) WHERE word_id < 10000 GROUP BY mail_id
    ) USING (mail_id)
)"""


def encode_pad_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each mail as the ids of its last 500 in-vocabulary words, left-padded."""
    mails = load_mail_texts(spark, data_dir)
    encoded_df = WordIndex.fit(mails, "mail_id").encode(mails, ["mail_id"])
    padded_ids = pad_keep_last("token_ids", N_STEPS)
    return encoded_df.select(
        "mail_id", col("n_known").alias("n_kept"), padded_ids.alias("token_ids")
    )


ENCODE_PAD_LAST_SQL = f"""
    SELECT mail_id, len(kept)::INT AS n_kept, (list_resize([0], 500, 0) || kept)[-500:] AS token_ids FROM {_KEPT_IDS}
"""


def sequence_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per class, the words that ``encode_pad_last`` drops as out-of-vocabulary or by truncation."""
    mails = load_mail_texts(spark, data_dir, not_ham)
    return WordIndex.fit(mails, "mail_id").coverage(mails, "mail_id", ["target"])


SEQUENCE_COVERAGE_SQL = f"""
    SELECT target, count(*) AS n_mails, sum(n_all)::BIGINT AS n_words, sum(n_all - n_kept)::BIGINT AS n_rare,
           sum(greatest(n_kept - 500, 0))::BIGINT AS n_cut, count(*) FILTER (n_kept > 500) AS n_truncated,
           count(*) FILTER (n_kept = 0) AS n_blank, sum(least(n_kept, 500)) / nullif(n_words, 0) AS coverage
    FROM (SELECT {sql.NOT_HAM} AS target, len({sql.WORDS}) AS n_all, len(kept) AS n_kept FROM {_KEPT_IDS})
    GROUP BY target
"""


def tfidf_entries_sql(split_mails: str, key: str) -> str:
    """Build SQL for the ``n_times``, ``term_id`` and ``tfidf`` of each training term in each cleaned mail."""
    return f"""(
        WITH cells AS (
            SELECT {key}, split_name, target, term, count(*)::INT AS n_times
            FROM (SELECT {key}, split_name, target, unnest({sql.terms("cleaned")}) AS term
                  FROM {sql.cleaned(split_mails)})
            GROUP BY ALL
        ), vocabulary AS (
            SELECT term, row_number() OVER (ORDER BY term) - 1 AS term_id,
                   ln((1 + (SELECT count(*) FROM {split_mails} WHERE split_name = 'train')) / (1 + count(*))) + 1 AS idf
            FROM cells WHERE split_name = 'train' GROUP BY term
        )
        SELECT *, n_times * idf / sqrt(sum((n_times * idf) ** 2) OVER (PARTITION BY split_name, {key})) AS tfidf
        FROM cells JOIN vocabulary USING (term)
    )"""


def count_vectors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count the training vocabulary's terms in each cleaned mail. Saves the vocabulary under ``features``."""
    corpus = _prepare_and_save_corpus(spark, data_dir, output)
    return corpus.features.counts(corpus.cleaned.rows, ["mail_id"])


COUNT_VECTORS_SQL = f"SELECT mail_id, term, term_id, n_times FROM {tfidf_entries_sql(sql.SPLIT_MAILS, 'mail_id')}"


def tfidf_vectors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute L2-normalized TF-IDF vectors using the training set's IDF. Saves the IDF weights under ``features``."""
    corpus = _prepare_and_save_corpus(spark, data_dir, output)
    return corpus.features.tfidf(corpus.cleaned.rows, ["mail_id"])


TFIDF_VECTORS_SQL = (
    f"SELECT mail_id, term, tfidf FROM {tfidf_entries_sql(sql.SPLIT_MAILS, 'mail_id')}"
)


def count_vectors_pruned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one sparse count vector per mail over the ``vocab_min_df`` vocabulary."""
    mails = load_mail_texts(spark, data_dir)
    term_lookup = Lookup(
        _build_pruned_vocabulary(spark, data_dir, mails).drop("n_mails"), "term"
    )
    return build_sparse_vectors(mails, ["mail_id"], text.terms("email"), term_lookup)


COUNT_VECTORS_PRUNED_SQL = f"""
    SELECT mail_id, coalesce(ids, []) AS term_ids, coalesce(times, []) AS counts
    FROM mails LEFT JOIN (
        SELECT mail_id, list(term_id ORDER BY term_id) AS ids, list(n_times ORDER BY term_id) AS times
        FROM {_TERM_COUNTS} JOIN ({VOCAB_MIN_DF_SQL}) USING (term) GROUP BY mail_id
    ) USING (mail_id)
"""


def _build_pruned_vocabulary(
    spark: SparkSession, data_dir: str, mails: DataFrame
) -> DataFrame:
    return vocabulary.build_pruned_vocabulary(
        mails, text.terms("email"), stop_words(spark, data_dir, COUNTING)
    ).rows


def _prepare_and_save_corpus(
    spark: SparkSession, data_dir: str, output: str | None
) -> Corpus:
    corpus = load_prepared_corpus(spark, data_dir)
    corpus.features.save(f"{resolve_output_folder(spark, output)}/features")
    return corpus
