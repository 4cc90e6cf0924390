"""Maintain counts incrementally. Each micro-batch is aggregated once and merged into a stored table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, to_date

from mailsieve.functions import measures, text
from mailsieve.functions.labels import is_spam
from mailsieve.models.linear import LinearModel
from mailsieve.operators.balance import deduplicate_stream, repartition_if_needed
from mailsieve.operators.evaluation import count_outcomes
from mailsieve.operators.splits import TEST
from mailsieve.operators.vocabulary import count_terms
from mailsieve.sources.merged_tables import CountTable
from mailsieve.sources.tables import read_table, filter_valid_scores
from mailsieve.streaming.feeds import TriggerConfig, run_stream, read_table_stream


def track_daily_spam(
    spark: SparkSession,
    inbox: str,
    weights: str,
    output: str,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain per-day counts of all messages and of those flagged by a linear model in the ``days`` table.

    Messages are grouped by sent date, falling back to arrival date. Duplicate deliveries are ignored.
    """
    model = LinearModel(read_table(spark, weights, "linear_weights"))
    table = CountTable(
        spark,
        f"{output}/days",
        "sent_day date, n_messages bigint, n_flagged bigint",
        ["sent_day"],
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts = [
            count("*").alias("n_messages"),
            count_if(col("margin") > 0).alias("n_flagged"),
        ]
        table.merge(
            model.score(batch_df, ["message_id", "sent_day"])
            .groupBy("sent_day")
            .agg(*counts),
            batch_id,
        )

    sent_day = to_date(coalesce("sent_at", "arrived_at")).alias("sent_day")
    deliveries_df = read_table_stream(spark, inbox, "inbox_mails", pace).select(
        "message_id", sent_day, "email"
    )
    run_stream(
        deduplicate_stream(deliveries_df, "message_id"), merge_batch, output, pace
    )
    return table.read().withColumn("spam_share", col("n_flagged") / col("n_messages"))


def track_term_totals(
    spark: SparkSession, mails: str, output: str, pace: TriggerConfig = TriggerConfig()
) -> DataFrame:
    """Maintain each term's total count and document frequency per class in the ``terms`` table."""
    schema = "target int, term string, n_total bigint, n_mails bigint"
    table = CountTable(spark, f"{output}/terms", schema, ["target", "term"])

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(
            count_terms(
                repartition_if_needed(batch_df), text.terms("email"), ["target"]
            ),
            batch_id,
        )

    labelled_df = read_table_stream(spark, mails, "mails", pace).select(
        is_spam(col("label")).alias("target"), "email"
    )
    run_stream(labelled_df, merge_batch, output, pace)
    return table.read()


def track_model_quality(
    spark: SparkSession,
    score_log: str,
    output: str,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain test-set confusion matrices per model and epoch in ``outcomes``; return them with accuracy and F1."""
    group_cols = ["model_name", "epoch_no"]
    schema = (
        "model_name string, epoch_no int, tp bigint, fp bigint, fn bigint, tn bigint"
    )
    table = CountTable(spark, f"{output}/outcomes", schema, group_cols)
    scores_df = filter_valid_scores(
        read_table_stream(spark, score_log, "score_log", pace), TEST
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(count_outcomes(batch_df, group_cols), batch_id)

    run_stream(
        deduplicate_stream(
            scores_df.select("log_id", *group_cols, "label", "score"), "log_id"
        ),
        merge_batch,
        output,
        pace,
    )
    return table.read().withColumns(
        {"accuracy": measures.accuracy(), "f1": measures.f1()}
    )
