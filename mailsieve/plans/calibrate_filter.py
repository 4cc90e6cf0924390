"""Calibrate an SVM spam filter's probabilities and choose a threshold that limits the false positive rate."""

from dataclasses import replace

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count_if, when

from mailsieve.functions import measures
from mailsieve.functions.labels import is_spam
from mailsieve.operators.balance import repartition_if_needed
from mailsieve.operators.evaluation import compute_reliability_bins
from mailsieve.operators.splits import TRAIN, VALIDATION, random_split
from mailsieve.sources.tables import CLEANING, read_table, stop_list
from mailsieve.stages.calibration import FalsePositiveRateLimiter, SigmoidCalibrator
from mailsieve.stages.chains import FilterChain, save_chain
from mailsieve.stages.classifiers import SupportVectorClassifier
from mailsieve.stages.validation import fold_of_text
from mailsieve.storage import materialize, write_table


def run(
    spark: SparkSession,
    mails: str,
    stop_words: str,
    output: str,
    max_false_alarm_rate: float = 0.02,
) -> DataFrame:
    """Fit an SVM filter, calibrate it on held-out emails, and save both as one pipeline model under ``chain``.

    Of the 70% of emails outside the test set, a quarter of the texts are held out as 'validation'. Predictions for the
    validation and test sets are written to ``verdicts``, and their reliability bins to ``reliability``. The
    ``report``, which is also returned, has each set's ``n_ham``, ``n_spam``, ``false_alarm_rate``, ``spam_recall``
    and ``log_loss``.
    """
    labelled_df = read_table(spark, mails, "mails").withColumn(
        "target", is_spam(col("label"))
    )
    split_name = col("split_name")
    is_validation = (split_name == TRAIN) & (fold_of_text(4) == 0)
    split_df = repartition_if_needed(
        random_split(labelled_df, "mail_id").rows, "mail_id"
    ).select(
        "mail_id",
        "email",
        "target",
        when(is_validation, VALIDATION).otherwise(split_name).alias("split_name"),
    )
    chain = FilterChain.standard(
        stop_list(read_table(spark, stop_words, "stop_words"), CLEANING)
    )
    model = replace(chain, classifier=SupportVectorClassifier()).fit(
        materialize(split_df.filter(split_name == TRAIN))
    )

    holdout_df = model.transform(split_df.filter(split_name != TRAIN))
    scored_df = materialize(
        holdout_df.select("mail_id", "split_name", "target", "score")
    )
    calibration_pipeline = Pipeline(
        stages=[
            SigmoidCalibrator(),
            FalsePositiveRateLimiter(maxRate=max_false_alarm_rate),
        ]
    )
    calibration_model = calibration_pipeline.fit(
        scored_df.filter(split_name == VALIDATION)
    )
    save_chain(
        spark,
        PipelineModel([*model.stages, *calibration_model.stages]),
        f"{output}/chain",
    )

    predictions_df = write_table(
        calibration_model.transform(scored_df), f"{output}/verdicts"
    )
    eval_df = predictions_df.selectExpr(
        "split_name", "target AS label", "probability AS score", "predicted"
    )
    write_table(
        compute_reliability_bins(eval_df, ["split_name"]), f"{output}/reliability"
    )
    return write_table(_compute_split_metrics(eval_df), f"{output}/report")


def _compute_split_metrics(eval_df: DataFrame) -> DataFrame:
    label = col("label")
    return eval_df.groupBy("split_name").agg(
        count_if(label == 0).alias("n_ham"),
        count_if(label == 1).alias("n_spam"),
        avg(when(label == 0, col("predicted"))).alias("false_alarm_rate"),
        avg(when(label == 1, col("predicted"))).alias("spam_recall"),
        avg(measures.clipped_loss(label, col("score"))).alias("log_loss"),
    )
