"""Estimates from mergeable sketches of bounded size. Each reads every row once and shuffles only sketches."""

import math
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    explode_outer,
    expr,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    posexplode_outer,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
)

from mailsieve.functions import text
from mailsieve.operators.vocabulary import explode_tokens
from mailsieve.storage import materialize


def estimate_vocabulary_sizes(
    mails_df: DataFrame, by: Sequence[str], log2_entries: int = 14
) -> DataFrame:
    """Count ``n_mails`` per group and estimate the distinct terms per group (``n_terms``) and overall (``n_terms_all``).

    A theta sketch keeps the smallest term hashes, so an estimate depends only on the set of terms. It is exact up to
    ``2 ** log2_entries`` terms, and beyond that the default has a standard error of 0.8%.
    """
    terms_df = mails_df.select(
        *by,
        posexplode_outer(array_distinct(text.terms("email"))).alias("_place", "term"),
    )
    is_first_term = coalesce("_place", lit(0)) == 0
    sketch = theta_sketch_agg("term", log2_entries)
    sketches_df = materialize(
        terms_df.groupBy(*by).agg(
            count_if(is_first_term).alias("n_mails"), sketch.alias("_sketch")
        )
    )
    overall_df = sketches_df.select(
        theta_sketch_estimate(theta_union_agg("_sketch", log2_entries))
    )
    return sketches_df.select(
        *by,
        "n_mails",
        theta_sketch_estimate("_sketch").alias("n_terms"),
        overall_df.scalar().alias("n_terms_all"),
    )


def estimate_length_percentiles(
    mails_df: DataFrame,
    by: Sequence[str],
    percentiles: Sequence[int] = (25, 50, 75),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate the email length ``n_chars`` per group and percentile ``pct``, alongside the count ``n_mails``.

    The relative rank error is at most ``1 / accuracy``.
    """
    lengths = percentile_approx(
        text.text_length("email"), [pct / 100 for pct in percentiles], accuracy
    )
    return (
        mails_df.groupBy(*by)
        .agg(
            count("*").alias("n_mails"),
            map_from_arrays(lit(list(percentiles)), lengths).alias("_lengths"),
        )
        .select(*by, "n_mails", explode_outer("_lengths").alias("pct", "n_chars"))
        .select(*by, "pct", "n_mails", "n_chars")
    )


def estimate_frequent_terms(
    mails_df: DataFrame,
    by: Sequence[str],
    stop_words: Collection[str],
    min_share: float = 1 / 500,
) -> DataFrame:
    """Find each group's heavy hitters: ``term``, its count ``n_estimate`` and the group's exact total ``n_class``.

    Every term with at least ``min_share`` of the occurrences is reported, and none with less than half of that. The
    frequent-items sketch is sized for an error below a fifth of ``min_share``, so a threshold at the midpoint is safe.
    """
    n_candidates = math.ceil(2 / min_share)
    top_k = call_function(
        "approx_top_k", col("term"), lit(n_candidates), lit(10 * n_candidates)
    )
    terms_df = explode_tokens(mails_df, text.terms("email"), by).filter(
        ~text.is_in_word_list(col("term"), stop_words)
    )
    return (
        terms_df.groupBy(*by)
        .agg(count("*").alias("n_class"), top_k.alias("_heavy"))
        .select(*by, "n_class", inline("_heavy").alias("term", "n_estimate"))
        .filter(col("n_estimate") >= 0.75 * min_share * col("n_class"))
        .select(*by, "term", "n_class", "n_estimate")
    )


def estimate_auc(
    scored_df: DataFrame, by: Sequence[str], n_quantiles: int = 500
) -> DataFrame:
    """Estimate ``auc`` per group to within ``1.2 / n_quantiles``, alongside exact ``n_spam`` and ``n_ham`` counts.

    Each class is approximated by evenly spaced quantiles of its scores. Unlike fixed bins, quantiles adapt to
    wherever the scores are concentrated.
    """
    label = col("label")
    # percentile_approx requires constant percentages, so build them as an array literal.
    percentages = expr(
        f"array({', '.join(f'{(i + 0.5) / n_quantiles}D' for i in range(n_quantiles))})"
    )
    class_stats_df = scored_df.groupBy(*by, label).agg(
        count("*").alias("n_rows"),
        percentile_approx("score", percentages, 20 * n_quantiles).alias("_quantiles"),
    )
    quantiles_df = class_stats_df.select(
        *by, label, "n_rows", explode_outer("_quantiles").alias("score")
    )
    score_window = Window.partitionBy(*by).orderBy("score")
    cumulative_ham = count_if(label == 0).over(
        score_window.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    tied_ham = count_if(label == 0).over(
        score_window.rangeBetween(Window.currentRow, Window.currentRow)
    )
    n_spam, n_ham = (
        F.max(when(label == value, col("n_rows")).otherwise(0)) for value in (1, 0)
    )
    return (
        quantiles_df.withColumn(
            "_share_beaten", (cumulative_ham - tied_ham / 2) / n_quantiles
        )
        .groupBy(*by)
        .agg(
            n_spam.alias("n_spam"),
            n_ham.alias("n_ham"),
            when(n_ham > 0, avg(when(label == 1, col("_share_beaten")))).alias("auc"),
        )
    )
