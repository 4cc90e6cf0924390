"""Token counts and the vocabularies built from them. No vocabulary is size-capped or collected to the driver.

Every function takes the emails and an expression for their token arrays. Counts are partially aggregated before
the shuffle, so even a token that occurs in every email costs only one row per task.
"""

import math
from collections.abc import Collection, Sequence
from fractions import Fraction
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    size,
)

from mailsieve.functions.text import is_in_word_list
from mailsieve.operators.ordering import NumberedRows, number_rows
from mailsieve.storage import materialize

MIN_DOC_FREQUENCY = Fraction(1, 1000)


def explode_tokens(
    mails_df: DataFrame, tokens: Column, by: Sequence[str] = (), name: str = "term"
) -> DataFrame:
    """Return one row per token occurrence, keeping the ``by`` columns."""
    return mails_df.select(*by, explode(tokens).alias(name))


def count_terms_in_lists(
    mails_df: DataFrame, token_lists: dict[str, Column], by: Sequence[str] = ()
) -> DataFrame:
    """Count occurrences in each named token list per group and ``term``, using one scan and one shuffle."""
    # Concatenate each email's lists; a token's position identifies the list it came from.
    tokens_df = mails_df.select(
        *by, *[tokens.alias(name) for name, tokens in token_lists.items()]
    )
    ends = {
        f"_end_of_{name}": end
        for name, end in zip(token_lists, accumulate(map(size, token_lists)))
    }
    exploded_df = tokens_df.withColumns(ends).select(
        *by, *ends, posexplode_outer(concat(*token_lists)).alias("_place", "term")
    )
    pos = col("_place")
    bounds = pairwise([lit(0), *map(col, ends)])
    counts = [
        count_if((pos >= start) & (pos < end)).alias(name)
        for name, (start, end) in zip(token_lists, bounds)
    ]
    return exploded_df.filter(col("term").isNotNull()).groupBy(*by, "term").agg(*counts)


def count_terms(
    mails_df: DataFrame, tokens: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the occurrence count ``n_total`` and document frequency ``n_mails`` per group and ``term``."""
    token_lists = {"n_total": col("_tokens"), "n_mails": array_distinct("_tokens")}
    return count_terms_in_lists(mails_df.withColumn("_tokens", tokens), token_lists, by)


def build_distinct_vocabulary(mails_df: DataFrame, tokens: Column) -> NumberedRows:
    """Assign each distinct ``word`` a ``word_id`` from 1 in code point order, reserving 0 for padding."""
    return number_rows(
        explode_tokens(mails_df, tokens, name="word").distinct(),
        ["word"],
        "word_id",
        start=1,
    )


def build_pruned_vocabulary(
    mails_df: DataFrame,
    tokens: Column,
    stop_words: Collection[str],
    min_doc_freq: Fraction = MIN_DOC_FREQUENCY,
) -> NumberedRows:
    """Return each ``term`` that is not a stop word and occurs in at least the fraction ``min_doc_freq`` of emails.

    ``term_id`` starts at 0 and follows code point order, and ``n_mails`` is the number of emails containing the term.
    """
    terms_df = explode_tokens(mails_df, array_distinct(tokens)).filter(
        ~is_in_word_list(col("term"), stop_words)
    )
    doc_freq_df = terms_df.groupBy("term").agg(count("*").alias("n_mails"))
    frequent_df = doc_freq_df.filter(
        col("n_mails") >= math.ceil(min_doc_freq * mails_df.count())
    )
    numbered_df, n_terms = number_rows(frequent_df, ["term"], "term_id")
    return NumberedRows(numbered_df.select("term", "term_id", "n_mails"), n_terms)


def build_ranked_vocabulary(
    mails_df: DataFrame, tokens: Column, order_col: str
) -> NumberedRows:
    """Return every ``word`` with its occurrence count ``n_total`` and a ``word_id`` from 1 by descending count.

    Ties are broken by first occurrence, with emails ordered by the unique integer column ``order_col``.
    """
    counts_df = _count_with_first_occurrence(mails_df, tokens, order_col)
    numbered_df, n_words = number_rows(
        counts_df, [desc("n_total"), "_first_seen"], "word_id", start=1
    )
    return NumberedRows(numbered_df.select("word", "word_id", "n_total"), n_words)


def get_most_frequent_words(
    mails_df: DataFrame, tokens: Column, order_col: str, n_words: int
) -> DataFrame:
    """Return ``word`` and ``word_id`` for the top ``n_words`` of ``build_ranked_vocabulary``, without a full sort."""
    sort_cols = [desc("n_total"), "_first_seen"]
    top_df = (
        _count_with_first_occurrence(mails_df, tokens, order_col)
        .orderBy(*sort_cols)
        .limit(n_words)
    )
    sorted_df = top_df.coalesce(1).sortWithinPartitions(*sort_cols)
    return materialize(
        sorted_df.select("word", (monotonically_increasing_id() + 1).alias("word_id"))
    )


def _count_with_first_occurrence(
    mails_df: DataFrame, tokens: Column, order_col: str
) -> DataFrame:
    # Pack email order and token position into one decimal: min() over a struct would make Spark sort every occurrence.
    mail_offset = col(order_col).cast("decimal(19, 0)") * lit(2**31).cast(
        "decimal(10, 0)"
    )
    tokens_df = mails_df.select(mail_offset.alias("_start"), tokens.alias("_tokens"))
    return (
        tokens_df.select("_start", posexplode_outer("_tokens").alias("_place", "word"))
        .filter(col("word").isNotNull())
        .groupBy("word")
        .agg(
            count("*").alias("n_total"),
            F.min(col("_start") + col("_place")).alias("_first_seen"),
        )
    )
