"""Exact classification metrics from rows with a 0/1 ``label`` and a spam probability ``score``.

Rows are first aggregated by distinct score, so any number of ties collapses to one row. Metrics that depend on
score order then use range partitioning, so a large group is distributed across many tasks.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count,
    count_if,
    desc,
    expr,
    floor,
    inline,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from mailsieve.functions import measures
from mailsieve.operators.ordering import partition_by_range, add_running_sums
from mailsieve.operators.splits import TEST, TRAIN


def count_outcomes(
    scored_df: DataFrame, by: Sequence[str], threshold: float = 0.5
) -> DataFrame:
    """Count ``tp``, ``fp``, ``fn`` and ``tn`` per group, predicting spam for scores at or above the threshold."""
    return scored_df.groupBy(*by).agg(
        *measures.confusion_counts(F.col("label"), F.col("score") >= threshold)
    )


def unpivot_confusion_matrix(outcomes_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Unpivot the outcome counts into four rows per group, with ``label``, ``predicted`` and ``n_rows``."""
    stack_expr = (
        "stack(4, 0, 0, tn, 0, 1, fp, 1, 0, fn, 1, 1, tp) AS (label, predicted, n_rows)"
    )
    return outcomes_df.select(*by, expr(stack_expr))


def count_labels_by_score(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count spam (``n_spam``) and ham (``n_ham``) rows per group and distinct ``score``."""
    label = F.col("label")
    counts = count_if(label == 1).alias("n_spam"), count_if(label == 0).alias("n_ham")
    return scored_df.groupBy(*by, "score").agg(*counts)


def compute_metrics(
    counts_df: DataFrame,
    by: Sequence[str],
    *,
    inclusive: bool = True,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute all metrics per group in one pass over the output of ``count_labels_by_score``.

    The columns are ``n_rows``, ``n_spam``, ``n_ham``, ``accuracy``, ``f1``, ``capped_loss``, ``clipped_loss`` and
    ``auc``: the fraction of spam-ham pairs in which the spam scores higher, with ties counting half. Spark prunes
    metrics that are not selected. A score of exactly 0.5 is spam if ``inclusive``. Any input columns listed in
    ``extra_cols`` are summed.
    """
    score = F.col("score")
    n_spam = F.col("n_spam")
    n_ham = F.col("n_ham")
    predicted = (score >= 0.5 if inclusive else score > 0.5).cast("int")

    def total_loss(loss_fn: Callable[[Column, Column], Column]) -> Column:
        return n_spam * loss_fn(lit(1), score) + n_ham * loss_fn(lit(0), score)

    sum_cols = {name: F.col(name) for name in ("n_spam", "n_ham", *extra_cols)} | {
        "tp": n_spam * predicted,
        "fp": n_ham * predicted,
        "capped": total_loss(measures.capped_loss),
        "clipped": total_loss(measures.clipped_loss),
    }
    # A spam row outranks the lower-scored ham in its own range partition, and all ham in the preceding partitions.
    running_window = (
        Window.partitionBy("_range", *by)
        .orderBy(score)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    range_totals_df = (
        partition_by_range(counts_df, [*by, "score"])
        .withColumn("_beaten", F.sum(n_ham).over(running_window) - n_ham / 2)
        .groupBy("_range", *by)
        .agg(
            expr("sum(n_spam * _beaten) AS wins"),
            *[F.sum(col).alias(name) for name, col in sum_cols.items()],
        )
    )
    u_statistic_expr = """aggregate(
        sort_array(collect_list(struct(_range, wins, n_spam, n_ham))),
        struct(0D AS wins, 0D AS n_ham),
        (lower, next) -> struct(lower.wins + next.wins + next.n_spam * lower.n_ham AS wins,
                                lower.n_ham + next.n_ham AS n_ham)
    ).wins AS wins"""
    sums = [expr(f"ifnull(sum({name}), 0) AS {name}") for name in sum_cols]
    totals_df = range_totals_df.groupBy(*by).agg(expr(u_statistic_expr), *sums)
    return totals_df.selectExpr(
        "*", "n_spam - tp AS fn", "n_ham - fp AS tn", "n_spam + n_ham AS n_rows"
    ).select(
        *by,
        "n_rows",
        "n_spam",
        "n_ham",
        measures.accuracy().alias("accuracy"),
        measures.f1().alias("f1"),
        expr("try_divide(wins, double(n_spam) * n_ham) AS auc"),
        expr("try_divide(capped, n_rows) AS capped_loss"),
        expr("try_divide(clipped, n_rows) AS clipped_loss"),
        *extra_cols,
    )


def compute_reliability_bins(
    scored_df: DataFrame, by: Sequence[str], n_bins: int = 10
) -> DataFrame:
    """Compute ``n_rows``, ``mean_score`` and ``spam_share`` per group and non-empty equal-width bin ``bin_no``.

    ``mean_score`` matches ``spam_share`` when the scores are well calibrated. A score of 1 falls in the last bin.
    """
    bin_no = (
        least(floor(F.col("score") * n_bins), lit(n_bins - 1))
        .cast("int")
        .alias("bin_no")
    )
    means = avg("score").alias("mean_score"), avg("label").alias("spam_share")
    return scored_df.groupBy(*by, bin_no).agg(count("*").alias("n_rows"), *means)


def count_outcomes_by_threshold(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute outcome counts and rates at each distinct score, in descending order. Point 0 predicts no spam."""
    point = struct(
        "point_no",
        "threshold",
        F.col("n_spam_so_far").alias("tp"),
        F.col("n_ham_so_far").alias("fp"),
    )
    origin = expr(
        "named_struct('point_no', 0L, 'threshold', double(NULL), 'tp', 0L, 'fp', 0L)"
    )
    points = when(F.col("point_no") == 1, array(origin, point)).otherwise(array(point))
    derived_cols = {
        "fn": F.col("n_spam_in_all") - F.col("tp"),
        "tn": F.col("n_ham_in_all") - F.col("fp"),
        "tpr": try_divide("tp", "n_spam_in_all"),
        "fpr": try_divide("fp", "n_ham_in_all"),
        "spam_precision": try_divide("tp", F.col("tp") + F.col("fp")),
    }
    totals = ["n_spam_in_all", "n_ham_in_all"]
    return (
        _sweep_thresholds(scored_df, by)
        .select(*by, *totals, inline(points))
        .withColumns(derived_cols)
        .drop(*totals)
    )


def compute_roc_curve(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``fpr`` and ``tpr`` at each distinct score, in descending order. Point 0 is the origin."""
    return count_outcomes_by_threshold(scored_df, by).select(
        *by, "point_no", "threshold", "fpr", "tpr"
    )


def compute_precision_recall_curve(
    scored_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Compute the flagged row count, spam precision and spam recall at each distinct score, in descending order."""
    n_flagged = F.col("n_spam_so_far") + F.col("n_ham_so_far")
    return _sweep_thresholds(scored_df, by).select(
        *by,
        "point_no",
        "threshold",
        n_flagged.alias("n_flagged"),
        (F.col("n_spam_so_far") / n_flagged).alias("spam_precision"),
        try_divide("n_spam_so_far", "n_spam_in_all").alias("spam_recall"),
    )


def compute_mean_losses(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``n_rows`` and two bounded mean cross-entropies, ``clipped_loss`` and ``capped_loss``, per group."""
    label, score = F.col("label"), F.col("score")
    return scored_df.groupBy(*by).agg(
        count("*").alias("n_rows"),
        avg(measures.clipped_loss(label, score)).alias("clipped_loss"),
        avg(measures.capped_loss(label, score)).alias("capped_loss"),
    )


def compute_training_history(
    scored_df: DataFrame, by: Sequence[str], batch_cols: Sequence[str]
) -> DataFrame:
    """Compute test-set ``auc``, ``accuracy`` and ``f1``, plus ``train_loss`` and ``test_loss``, per group.

    ``batch_cols`` identify a mini-batch within a group and ``split_name``. Each loss is the unweighted mean of the
    per-batch mean losses, as a training loop reports it, so partial batches have the same weight as full ones.
    """
    split_name = F.col("split_name")
    losses_df = (
        compute_mean_losses(scored_df, [*by, "split_name", *batch_cols])
        .groupBy(*by)
        .agg(
            *[
                avg(when(split_name == name, F.col("capped_loss"))).alias(
                    f"{name}_loss"
                )
                for name in (TRAIN, TEST)
            ]
        )
    )
    metrics_df = compute_metrics(
        count_labels_by_score(scored_df.filter(split_name == TEST), by), by
    )
    return losses_df.join(metrics_df, list(by), "left").select(
        *by, "auc", "accuracy", "f1", "train_loss", "test_loss"
    )


def _sweep_thresholds(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each distinct score as a ``threshold``, with its ``point_no`` and the class counts at or above it."""
    counts_df = count_labels_by_score(scored_df, by).withColumn("points", lit(1))
    cumulative_df = add_running_sums(
        counts_df, by, [desc("score")], ["points", "n_spam", "n_ham"]
    )
    return cumulative_df.withColumnsRenamed(
        {"points_so_far": "point_no", "score": "threshold"}
    )
