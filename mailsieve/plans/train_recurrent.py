"""Train recurrent spam classifiers on CSV exports, evaluate them on the test set and classify new mail."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from mailsieve.errors import InputError
from mailsieve.models.recurrent import cells as cell_kinds
from mailsieve.models.recurrent.lanes import Lanes
from mailsieve.models.recurrent.word_models import N_EPOCHS, EncodedCorpus, WordModel
from mailsieve.operators.balance import deduplicate_rows
from mailsieve.operators.evaluation import compute_metrics, count_labels_by_score
from mailsieve.operators.ordering import add_record_sort_key
from mailsieve.operators.splits import TEST, TRAIN, VALIDATION
from mailsieve.runtime import background_steps, run_concurrently, create_small_dataframe
from mailsieve.sources.delimited import CSV_WITH_HEADER, read_delimited
from mailsieve.sources.tables import read_table
from mailsieve.storage import materialize, write_table

CELLS = {
    "SimpleRNN": cell_kinds.SIMPLE_RNN,
    "LSTM": cell_kinds.LSTM,
    "GRU": cell_kinds.GRU,
}
REPORT_SCHEMA = (
    "model_name string, n_train bigint, n_validation bigint, n_test bigint, validation_loss double, test_loss double, "
    "test_accuracy double, test_auc double, n_new bigint, n_new_spam bigint"
)


def run(
    spark: SparkSession,
    exports: str,
    inbox: str,
    output: str,
    cells: Sequence[str] = tuple(CELLS),
    n_epochs: int = N_EPOCHS,
    drop_last: int = 2,
    n_lanes: int = Lanes.n_lanes,
    batches_per_turn: int = Lanes.batches_per_turn,
) -> DataFrame:
    """Train one model per cell type in ``cells``, then write and return a ``report`` with one row per model.

    The mail is read and encoded once, producing ``vocabulary`` and ``quarantine``. Each model gets a directory with
    its per-epoch ``networks`` and ``report``, the final ``model`` and its inbox predictions in ``verdicts``. Rerunning
    with the same output directory resumes each model from its last completed epoch. ``n_lanes`` model replicas train
    in parallel and are synchronized every ``batches_per_turn`` steps.
    """
    if not cells or not CELLS.keys() >= set(cells):
        raise InputError(f"cells must be among {', '.join(CELLS)}, not {list(cells)}")
    lanes = Lanes(n_lanes, batches_per_turn)
    records_df, rejected_df = read_delimited(spark, exports, CSV_WITH_HEADER)
    with background_steps(spark, 2) as submit:
        submit(write_table, rejected_df, f"{output}/quarantine")
        corpus = EncodedCorpus.prepare(
            add_record_sort_key(materialize(records_df)), "place", drop_last
        )
        submit(write_table, corpus.index.table, f"{output}/vocabulary")
        inbox_df = deduplicate_rows(
            read_table(spark, inbox, "inbox_mails").select("message_id", "email"),
            "message_id",
        )
        new_mail = materialize(corpus.index.encode(inbox_df, ["message_id"]))
        tasks = [
            partial(
                _train_and_evaluate, corpus, new_mail, name, output, n_epochs, lanes
            )
            for name in dict.fromkeys(cells)
        ]
        report_rows = run_concurrently(spark, *tasks)
    return write_table(
        create_small_dataframe(spark, report_rows, REPORT_SCHEMA).coalesce(1),
        f"{output}/report",
    )


def _train_and_evaluate(
    corpus: EncodedCorpus,
    new_mail: DataFrame,
    name: str,
    output: str,
    n_epochs: int,
    lanes: Lanes,
) -> tuple:
    """Train and evaluate one model, classify the new mail with it, and return its report row."""
    model_dir = f"{output}/{CELLS[name]}"
    model = WordModel.fit(corpus, CELLS[name], model_dir, n_epochs, lanes)
    last_epoch = (
        WordModel.history(new_mail.sparkSession, model_dir)
        .filter(col("epoch_no") == n_epochs)
        .first()
    )
    label_counts = count_labels_by_score(model.judge_test(corpus), [])
    test_metrics = (
        compute_metrics(label_counts, [], inclusive=False)
        .select("clipped_loss", "accuracy", "auc")
        .first()
    )
    predictions_df = write_table(model.judge(new_mail), f"{model_dir}/verdicts")
    inbox_counts = predictions_df.agg(
        count("*"), count_if(col("predicted") == 1)
    ).first()
    split_sizes = [
        corpus.split.sizes[split_name] for split_name in (TRAIN, VALIDATION, TEST)
    ]
    return name, *split_sizes, last_epoch.validation_loss, *test_metrics, *inbox_counts
