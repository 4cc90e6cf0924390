"""Model evaluation queries over the score log.

Unless stated otherwise, each query reads the test rows with a label of 0 or 1 and a score in [0, 1], deduplicates
repeated ``log_id`` rows, and predicts spam when the score is at least 0.5.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from mailsieve.functions import measures
from mailsieve.functions.labels import predict_by_threshold
from mailsieve.operators import evaluation, sketches
from mailsieve.operators.lookup import Lookup
from mailsieve.operators.splits import TEST, TRAIN
from mailsieve.sources.tables import load_table, filter_valid_scores
from mailsieve.storage import materialize

BY_EPOCH = ["model_name", "epoch_no"]

_SCORES = "(SELECT DISTINCT * FROM score_log WHERE label IN (0, 1) AND score BETWEEN 0 AND 1 AND NOT isnan(score))"
_TEST_SCORES = f"(SELECT * FROM {_SCORES} WHERE split_name = 'test')"
_CHANCES = f"(SELECT *, if(label = 1, score, 1 - score) AS p FROM {_SCORES} WHERE split_name IN ('train', 'test'))"
_CAPPED_LOSS = "least(-ln(greatest(p, 1e-300)), 100)"


def _metrics_sql(relation: str, group_cols: str) -> str:
    """Build SQL for confusion counts and metrics per group, deriving the AUC from the mean rank of spam rows."""
    return f"""(
        SELECT {group_cols}, count(*) AS n_rows, count(*) FILTER (label = 1) AS n_spam, n_rows - n_spam AS n_ham,
               count(*) FILTER (label = 1 AND score >= 0.5) AS tp, count(*) FILTER (label = 0 AND score >= 0.5) AS fp,
               n_spam - tp AS fn, n_ham - fp AS tn, (tp + tn) / n_rows AS accuracy,
               coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
               (avg(mid_rank) FILTER (label = 1) - (n_spam + 1) / 2) / nullif(n_ham, 0) AS auc
        FROM (SELECT *, rank() OVER (PARTITION BY {group_cols} ORDER BY score)
                        + (count(*) OVER (PARTITION BY {group_cols}, score) - 1) / 2 AS mid_rank FROM {relation})
        GROUP BY {group_cols}
    )"""


EPOCH_QUALITY = _metrics_sql(_TEST_SCORES, "model_name, epoch_no")
_SWEEP = f"""(
    SELECT model_name, epoch_no, row_number() OVER downwards AS point_no, score AS threshold,
           sum(sum(label)) OVER downwards AS tp, sum(sum(1 - label)) OVER downwards AS fp,
           nullif(sum(sum(label)) OVER epoch, 0) AS n_spam, nullif(sum(sum(1 - label)) OVER epoch, 0) AS n_ham
    FROM {_TEST_SCORES} GROUP BY model_name, epoch_no, score
    WINDOW epoch AS (PARTITION BY model_name, epoch_no),
           downwards AS (PARTITION BY model_name, epoch_no ORDER BY score DESC)
)"""


def decide_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every logged score, train or test, with both an inclusive (>= 0.5) and a strict (> 0.5) threshold."""
    score = col("score")
    return (
        load_table(spark, data_dir, "score_log")
        .select(
            "log_id",
            predict_by_threshold(score, inclusive=True).alias("inclusive_class"),
            predict_by_threshold(score, inclusive=False).alias("strict_class"),
        )
        .distinct()
    )


DECIDE_THRESHOLD_SQL = """
    SELECT DISTINCT log_id, (p >= 0.5)::INT AS inclusive_class, (p > 0.5)::INT AS strict_class
    FROM (SELECT log_id, if(score BETWEEN 0 AND 1 AND NOT isnan(score), score, NULL) AS p FROM score_log)
"""


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix per model and epoch, with one row per (label, predicted) pair."""
    return evaluation.unpivot_confusion_matrix(
        evaluation.count_outcomes(_load_test_scores(spark, data_dir), BY_EPOCH),
        BY_EPOCH,
    )


CONFUSION_MATRIX_SQL = f"""
    SELECT model_name, epoch_no, unnest([0, 0, 1, 1]) AS label, unnest([0, 1, 0, 1]) AS predicted,
           unnest([tn, fp, fn, tp]) AS n_rows
    FROM {EPOCH_QUALITY}
"""


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the accuracy, error rate, F1 and AUC of the hard predictions per model and epoch."""
    return evaluation.count_outcomes(
        _load_test_scores(spark, data_dir), BY_EPOCH
    ).select(
        *BY_EPOCH,
        measures.row_count().alias("n_rows"),
        measures.accuracy().alias("accuracy"),
        measures.error_rate().alias("error_rate"),
        measures.f1().alias("f1"),
        measures.hard_auc().alias("hard_auc"),
    )


CLASSIFICATION_METRICS_SQL = f"""
    SELECT model_name, epoch_no, n_rows, accuracy, (fp + fn) / n_rows AS error_rate, f1,
           (tp / nullif(n_spam, 0) + tn / nullif(n_ham, 0)) / 2 AS hard_auc
    FROM {EPOCH_QUALITY}
"""


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC curve per model and epoch, with a point for each distinct score."""
    return evaluation.compute_roc_curve(_load_test_scores(spark, data_dir), BY_EPOCH)


ROC_CURVE_SQL = f"""
    SELECT model_name, epoch_no, point_no, threshold, fp / n_ham AS fpr, tp / n_spam AS tpr FROM {_SWEEP}
    UNION ALL SELECT model_name, epoch_no, 0, NULL, 0 / n_ham, 0 / n_spam FROM {_SWEEP} WHERE point_no = 1
"""


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the spam precision-recall curve per model and epoch, with a point for each distinct score."""
    return evaluation.compute_precision_recall_curve(
        _load_test_scores(spark, data_dir), BY_EPOCH
    )


PR_CURVE_SQL = f"""
    SELECT model_name, epoch_no, point_no, threshold, (tp + fp)::BIGINT AS n_flagged,
           tp / (tp + fp) AS spam_precision, tp / n_spam AS spam_recall
    FROM {_SWEEP}
"""


def auc_from_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact AUC of the predicted probabilities per model and epoch."""
    label_counts = evaluation.count_labels_by_score(
        _load_test_scores(spark, data_dir), BY_EPOCH
    )
    return evaluation.compute_metrics(label_counts, BY_EPOCH).select(
        *BY_EPOCH, "n_spam", "n_ham", "auc"
    )


AUC_FROM_SCORES_SQL = (
    f"SELECT model_name, epoch_no, n_spam, n_ham, auc FROM {EPOCH_QUALITY}"
)


def approx_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the AUC per model and epoch to within 0.0025, without sorting the scores."""
    return sketches.estimate_auc(_load_test_scores(spark, data_dir), BY_EPOCH)


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean cross-entropy per model, epoch and split.

    Both ways of avoiding an infinite loss are reported: clipping the probability and capping the loss.
    """
    group_cols = [*BY_EPOCH, "split_name"]
    return evaluation.compute_mean_losses(
        _deduplicate_scores(
            _load_valid_scores(spark, data_dir, TRAIN, TEST), *group_cols
        ),
        group_cols,
    )


LOG_LOSS_SQL = f"""
    SELECT model_name, epoch_no, split_name, count(*) AS n_rows,
           avg(-ln(least(greatest(p, 1e-7), 1 - 1e-7))) AS clipped_loss, avg({_CAPPED_LOSS}) AS capped_loss
    FROM {_CHANCES} GROUP BY ALL
"""


def epoch_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's per-epoch training history: test AUC, accuracy and F1, plus train and test loss."""
    batch_cols = ["client_id", "batch_no"]
    scores_df = _deduplicate_scores(
        _load_valid_scores(spark, data_dir, TRAIN, TEST),
        *BY_EPOCH,
        "split_name",
        *batch_cols,
    )
    return evaluation.compute_training_history(scores_df, BY_EPOCH, batch_cols)


EPOCH_HISTORY_SQL = f"""
    SELECT model_name, epoch_no, auc, accuracy, f1, train_loss, test_loss
    FROM (SELECT model_name, epoch_no, avg(loss) FILTER (split_name = 'train') AS train_loss,
                 avg(loss) FILTER (split_name = 'test') AS test_loss
          FROM (SELECT model_name, epoch_no, split_name, client_id, batch_no, avg({_CAPPED_LOSS}) AS loss
                FROM {_CHANCES} GROUP BY ALL)
          GROUP BY ALL)
    LEFT JOIN {EPOCH_QUALITY} USING (model_name, epoch_no)
"""


def metrics_by_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, F1 and AUC per client for each model's latest evaluated epoch."""
    valid_df = _load_valid_scores(spark, data_dir, TEST)
    last_epochs_df = materialize(
        valid_df.groupBy("model_name").agg(F.max("epoch_no").alias("_last"))
    )
    latest_df = (
        Lookup(last_epochs_df, "model_name")
        .join(valid_df)
        .filter(col("epoch_no") == col("_last"))
    )
    group_cols = ["model_name", "client_id"]
    metrics_df = evaluation.compute_metrics(
        evaluation.count_labels_by_score(
            _deduplicate_scores(latest_df, *group_cols), group_cols
        ),
        group_cols,
    )
    return metrics_df.select(*group_cols, "n_rows", "n_spam", "accuracy", "f1", "auc")


_LAST_EPOCHS = f"(SELECT * FROM {_TEST_SCORES} QUALIFY epoch_no = max(epoch_no) OVER (PARTITION BY model_name))"
METRICS_BY_CLIENT_SQL = f"""
    SELECT model_name, client_id, n_rows, n_spam, accuracy, f1, auc
    FROM {_metrics_sql(_LAST_EPOCHS, "model_name, client_id")}
"""


def _load_valid_scores(
    spark: SparkSession, data_dir: str, *split_names: str
) -> DataFrame:
    return filter_valid_scores(load_table(spark, data_dir, "score_log"), *split_names)


def _deduplicate_scores(scores_df: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate log rows, shuffling only the columns that the report needs."""
    return scores_df.select("log_id", *columns, "label", "score").distinct()


def _load_test_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return _deduplicate_scores(_load_valid_scores(spark, data_dir, TEST), *BY_EPOCH)
