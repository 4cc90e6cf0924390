"""Score incoming mail, producing one result per message no matter how late a duplicate delivery arrives."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date, trunc

from mailsieve.models.linear import LinearModel
from mailsieve.models.recurrent.cells import GRU
from mailsieve.models.recurrent.word_models import WordModel
from mailsieve.models.sealed import EncryptedModel
from mailsieve.operators.balance import deduplicate_rows
from mailsieve.operators.encryption import select_public_keys
from mailsieve.sources.merged_tables import KeyedTable
from mailsieve.sources.tables import read_table
from mailsieve.streaming.feeds import TriggerConfig, run_stream, read_table_stream

_MESSAGE = ["message_id", "client_id", "arrival_week"]
_MESSAGE_SCHEMA = "message_id bigint, client_id bigint, arrival_week date"


def score_with_linear_model(
    spark: SparkSession,
    inbox: str,
    weights: str,
    output: str,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Score each message with a linear model and merge its ``margin`` and ``verdict`` into ``verdicts``."""
    model = LinearModel(read_table(spark, weights, "linear_weights"))
    return _run_scoring_stream(
        spark,
        inbox,
        model.score,
        "margin double, verdict int",
        output,
        "verdicts",
        pace,
    )


def score_with_network(
    spark: SparkSession,
    inbox: str,
    networks: str,
    output: str,
    model_name: str = GRU,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Score each message with a recurrent model and merge its ``score`` and ``predicted`` class into ``verdicts``."""
    model = WordModel.load(read_table(spark, networks, "net_weights"), model_name)
    return _run_scoring_stream(
        spark,
        inbox,
        model.classify,
        "score double, predicted int",
        output,
        "verdicts",
        pace,
    )


def score_with_sealed_model(
    spark: SparkSession,
    inbox: str,
    weights: str,
    keys: str,
    output: str,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Merge each message's encrypted score into ``outbox``, which contains no mail text. Only public keys are read."""
    model = EncryptedModel(
        read_table(spark, weights, "sealed_weights"),
        select_public_keys(read_table(spark, keys, "key_pairs")),
    )
    return _run_scoring_stream(
        spark,
        inbox,
        model.score,
        "key_id bigint, ciphertext binary",
        output,
        "outbox",
        pace,
    )


def _run_scoring_stream(
    spark: SparkSession,
    inbox: str,
    score_fn: Callable[[DataFrame, Sequence[str]], DataFrame],
    score_schema: str,
    output: str,
    table_name: str,
    pace: TriggerConfig,
) -> DataFrame:
    """Score the inbox stream, deduplicating against the output table so that the query is stateless.

    All deliveries of a message carry its first arrival time, so each batch is only compared with the week partitions
    it touches.
    """
    schema = f"{_MESSAGE_SCHEMA}, {score_schema}"
    table = KeyedTable(
        spark, f"{output}/{table_name}", schema, ["message_id"], "arrival_week"
    )

    def merge_batch(batch_df: DataFrame, _: int) -> None:
        weeks = [
            week for (week,) in batch_df.select("arrival_week").distinct().collect()
        ]
        table.merge(
            score_fn(deduplicate_rows(batch_df, "message_id"), _MESSAGE).hint(
                "rebalance", "arrival_week"
            ),
            weeks,
        )

    stream_df = read_table_stream(spark, inbox, "inbox_mails", pace)
    with_week_df = stream_df.withColumn(
        "arrival_week", trunc(to_date("arrived_at"), "week")
    )
    run_stream(with_week_df.select(*_MESSAGE, "email"), merge_batch, output, pace)
    return table.read().drop("arrival_week")
