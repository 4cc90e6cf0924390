"""Command-line interface: ``python -m mailsieve <command> --option value ...``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from mailsieve.errors import InputError, ModelError
from mailsieve.plans import (
    calibrate_filter,
    classify_mail,
    collect_corpus,
    compare_classifiers,
    compare_stages,
    encrypted_federation,
    encrypted_scoring,
    evaluate_predictions,
    federated_filter,
    prepare_sequences,
    profile_corpus,
    train_federated,
    train_recurrent,
    tune_filter,
)
from mailsieve.queries.catalog import all_queries
from mailsieve.session import build_session
from mailsieve.storage import write_table
from mailsieve.streaming import ingest, tallies, verdicts
from mailsieve.streaming.feeds import TriggerConfig

COMMANDS: dict[str, Callable[..., DataFrame]] = {
    "ingest": collect_corpus.ingest_folders,
    "collect": collect_corpus.run,
    "profile": profile_corpus.run,
    "compare": compare_classifiers.run,
    "compare-stages": compare_stages.run,
    "tune": tune_filter.run,
    "calibrate": calibrate_filter.run,
    "evaluate": evaluate_predictions.run,
    "curves": evaluate_predictions.curves,
    "classify": classify_mail.run,
    "classify-chain": classify_mail.with_chain,
    "classify-network": classify_mail.with_network,
    "train-recurrent": train_recurrent.run,
    "prepare-sequences": prepare_sequences.run,
    "train-federated": train_federated.run,
    "federated-filter": federated_filter.run,
    "classify-federated": federated_filter.classify,
    "fine-tune": train_federated.fine_tune,
    "encrypted-train": encrypted_scoring.train,
    "encrypted-score": encrypted_scoring.score,
    "encrypted-decrypt": encrypted_scoring.decrypt,
    "pooled-prepare": encrypted_federation.prepare,
    "pooled-fit": encrypted_federation.fit,
    "pooled-add": encrypted_federation.pool,
    "pooled-score": encrypted_federation.score,
    "pooled-decrypt": encrypted_federation.decrypt,
    "pooled-compare": encrypted_federation.compare,
    "stream-ingest": ingest.ingest_folders,
    "stream-linear": verdicts.score_with_linear_model,
    "stream-network": verdicts.score_with_network,
    "stream-encrypted": verdicts.score_with_sealed_model,
    "stream-daily-spam": tallies.track_daily_spam,
    "stream-terms": tallies.track_term_totals,
    "stream-quality": tallies.track_model_quality,
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per job parameter."""
    parser = argparse.ArgumentParser(
        prog="mailsieve", description="Spam filtering jobs on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master; leave it out under spark-submit"
    )
    parser.add_argument(
        "--checkpoint-dir",
        metavar="PATH",
        help="sets spark.checkpoint.dir, for intermediate results",
    )
    parser.add_argument(
        "--quiet", action="store_true", help="log warnings only, and no progress"
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    for name, job in COMMANDS.items():
        _add_command(commands, name, job)
    query_command = commands.add_parser(
        "query", help="Run one of the ready-made queries over a data folder."
    )
    queries = query_command.add_subparsers(required=True, metavar="name")
    for name, query in all_queries().items():
        _add_command(queries, name, query).add_argument(
            "--save-to", metavar="PATH", help="write the result as Parquet"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job or query and show the first rows of its result."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    result_path = options.pop("save_to", None)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("mailsieve").setLevel(
        logging.WARNING if options.pop("quiet") else logging.INFO
    )
    checkpoint_dir = options.pop("checkpoint_dir")
    spark = build_session(
        options.pop("master"),
        {"spark.checkpoint.dir": checkpoint_dir} if checkpoint_dir else None,
    )
    if "poll_seconds" in options:
        options["pace"] = TriggerConfig(
            options.pop("max_batch_bytes"), options.pop("poll_seconds")
        )
    try:
        result_df = job(spark, **options)
        (write_table(result_df, result_path) if result_path else result_df).show()
    except (InputError, ModelError) as error:
        raise SystemExit(f"mailsieve: {error}") from None


def _add_command(
    subparsers, name: str, job: Callable[..., DataFrame]
) -> argparse.ArgumentParser:
    description = inspect.getdoc(job).replace("``", "'")
    summary = description.splitlines()[0].replace("%", "%%")
    parser = subparsers.add_parser(name, help=summary, description=description)
    parser.set_defaults(job=job)
    for parameter in list(inspect.signature(job).parameters.values())[1:]:
        _add_option(parser, parameter)
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    default = parameter.default
    if isinstance(default, TriggerConfig):
        parser.add_argument(
            "--max-batch-bytes", type=int, default=default.max_batch_bytes
        )
        parser.add_argument(
            "--poll-seconds",
            type=int,
            help="keep running, and look for new files this often",
        )
    elif default is parameter.empty or default is None:
        parser.add_argument(flag, required=default is parameter.empty, metavar="PATH")
    elif isinstance(default, bool):
        parser.add_argument(flag, action="store_true")
    elif isinstance(default, tuple):
        default_text = " ".join(map(str, default))
        parser.add_argument(
            flag,
            nargs="+",
            type=type(default[0]),
            default=default,
            help=f"default: {default_text}",
        )
    else:
        parser.add_argument(
            flag, type=type(default), default=default, help="default: %(default)s"
        )
