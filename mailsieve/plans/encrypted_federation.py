"""Federated logistic regression with encrypted aggregation, so that no party ever sees the aggregated weights.

Each step is a separate entry point, and the party running it only needs the directories passed to that step. All
parties share ``exchange``, which contains only the vocabulary, the public key and ciphertexts. The private key and the
predictions stay in the key owner's ``owner`` directory. Each data holder's plaintext weights and margins stay under
``holders``.

The last 20% of mails by id are held out as the test set. The rest are split into one contiguous shard per data holder.
"""

import secrets
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count_distinct, lit

from mailsieve.errors import InputError, ModelError
from mailsieve.functions import text
from mailsieve.functions.labels import is_spam
from mailsieve.functions.paillier import generate_key_pair
from mailsieve.models import linear_fit
from mailsieve.models.linear import LinearModel, build_weight_table
from mailsieve.models.saving import load_artifact, save_artifact
from mailsieve.models.sealed import (
    MARGIN_TOLERANCE,
    EncryptedModel,
    sum_encrypted_models,
    decrypt_scores,
    encrypt_weights,
)
from mailsieve.operators.balance import repartition_if_needed
from mailsieve.operators.encryption import select_public_keys
from mailsieve.operators.lookup import Lookup
from mailsieve.operators.splits import TEST, TRAIN, assign_shards, tail_split
from mailsieve.operators.vectors import build_sparse_vectors
from mailsieve.operators.vocabulary import build_pruned_vocabulary
from mailsieve.runtime import run_concurrently, create_small_dataframe
from mailsieve.sources.tables import COUNTING, SCHEMAS, read_table, stop_list
from mailsieve.storage import create_private_folder, materialize, write_table

N_SHARDS = 3
KEY_BITS = 2048


def run(
    spark: SparkSession,
    mails: str,
    stop_words: str,
    output: str,
    n_shards: int = N_SHARDS,
    key_bits: int = KEY_BITS,
) -> DataFrame:
    """Run every party's steps, with all three directories under ``output``, and return the ``comparison`` table."""
    owner, holders, exchange = (
        f"{output}/{name}" for name in ("owner", "holders", "exchange")
    )
    prepare(spark, mails, stop_words, owner, exchange, n_shards, key_bits)
    run_concurrently(
        spark,
        *[
            partial(fit, spark, mails, holders, exchange, shard_no)
            for shard_no in range(n_shards)
        ],
    )
    pool(spark, exchange)
    score(spark, mails, exchange)
    decrypt(spark, owner, exchange)
    return compare(spark, holders, owner)


def prepare(
    spark: SparkSession,
    mails: str,
    stop_words: str,
    owner: str,
    exchange: str,
    n_shards: int = N_SHARDS,
    key_bits: int = KEY_BITS,
) -> DataFrame:
    """Create the shard boundaries, a new key pair and the ``vocabulary``.

    The vocabulary contains the terms that occur in at least 0.1% of training mails, excluding stop words.
    """
    mails_df = _read_mails(spark, mails)
    split = assign_shards(
        tail_split(mails_df.select("mail_id", "target"), ["mail_id"]), n_shards
    )
    shard_stats_df = (
        split.part(TRAIN)
        .groupBy("shard_no")
        .agg(F.min("mail_id"), count_distinct("target"))
    )
    min_ids = {
        shard_no: min_id
        for shard_no, min_id, n_classes in shard_stats_df.collect()
        if n_classes == 2
    }
    if invalid_shards := [
        shard_no for shard_no in range(n_shards) if shard_no not in min_ids
    ]:
        raise InputError(
            f"the training mail of shard {invalid_shards[0]} lacks a class"
        )
    boundaries = [
        *sorted(min_ids.values()),
        split.part(TEST).agg(F.min("mail_id")).first()[0],
    ]

    key_id = secrets.randbits(62)
    key_pair_df = create_small_dataframe(
        spark, [(key_id, *generate_key_pair(key_bits))], SCHEMAS["key_pairs"]
    )
    create_private_folder(spark, owner)
    write_table(key_pair_df, f"{owner}/key_pair")
    write_table(select_public_keys(key_pair_df), f"{exchange}/public_key")

    stop_terms = stop_list(read_table(spark, stop_words, "stop_words"), COUNTING)
    vocabulary_df, n_terms = build_pruned_vocabulary(
        repartition_if_needed(mails_df.filter(col("mail_id") < boundaries[-1])),
        text.terms("email"),
        stop_terms,
    )
    config = {"key_id": key_id, "borders": boundaries}
    return save_artifact(
        vocabulary_df.select("term", "term_id"),
        f"{exchange}/vocabulary",
        config,
        n_terms,
    )


def fit(
    spark: SparkSession, mails: str, holders: str, exchange: str, shard_no: int = 0
) -> DataFrame:
    """Fit a model on one shard and write its encrypted weights under ``shard_models``. Run by each data holder."""
    vocabulary_df, config = load_artifact(spark, f"{exchange}/vocabulary")
    mails_df = _read_mails(spark, mails)
    key_id = config["key_id"]
    boundaries = config["borders"]
    if shard_no not in range(len(boundaries) - 1):
        raise InputError(f"shard_no must be from 0 to {len(boundaries) - 2}")
    shard_df = mails_df.filter(
        col("mail_id").between(boundaries[shard_no], boundaries[shard_no + 1] - 1)
    )
    vectors_df = build_sparse_vectors(
        shard_df,
        ["mail_id", "target"],
        text.terms("email"),
        Lookup(vocabulary_df, "term"),
    )
    train_df = materialize(vectors_df.withColumnRenamed("counts", "values"))
    fitted = linear_fit.fit_weights(
        train_df, "mail_id", config["n_rows"], linear_fit.LOGISTIC
    )

    holder_dir = f"{holders}/{shard_no}"
    metadata = {"key_id": key_id, "n_train": train_df.count()}
    create_private_folder(spark, holder_dir)
    weights_df = write_table(
        build_weight_table(fitted, vocabulary_df), f"{holder_dir}/weights"
    )
    margins_df = LinearModel(weights_df).score(
        _select_test_mails(mails_df, boundaries), ["mail_id", "target"]
    )
    save_artifact(
        margins_df.select("mail_id", "target", "margin"),
        f"{holder_dir}/margins",
        metadata,
    )
    return save_artifact(
        encrypt_weights(weights_df, key_id, _read_public_key(spark, exchange)),
        _shard_model_path(exchange, shard_no),
        metadata,
    )


def pool(spark: SparkSession, exchange: str) -> DataFrame:
    """Write ``pooled_model``, the encrypted sum of the shard models weighted by training set size. Run by any party.

    Ciphertexts cannot be divided, so the sum is only converted to a mean when a score is decrypted.
    """
    config = load_artifact(spark, f"{exchange}/vocabulary")[1]
    shard_models = [
        load_artifact(spark, _shard_model_path(exchange, i))
        for i in range(len(config["borders"]) - 1)
    ]
    weighted_models = [
        (model_df, metadata["n_train"]) for model_df, metadata in shard_models
    ]
    aggregated_df = sum_encrypted_models(
        weighted_models, config["key_id"], _read_public_key(spark, exchange)
    )
    metadata = {
        "key_id": config["key_id"],
        "borders": config["borders"],
        "train_sizes": [size for _, size in weighted_models],
    }
    return save_artifact(aggregated_df, f"{exchange}/pooled_model", metadata)


def score(
    spark: SparkSession, mails: str, exchange: str, conceal: bool = False
) -> DataFrame:
    """Score the test set with the aggregated model and write the encrypted ``scores``. Run by the test set's holder.

    With ``conceal``, each ciphertext is re-randomized so that the key owner cannot verify guesses of the mail text.
    """
    aggregated_df, metadata = load_artifact(spark, f"{exchange}/pooled_model")
    test_df = _select_test_mails(_read_mails(spark, mails), metadata["borders"])
    scores_df = EncryptedModel(aggregated_df, _read_public_key(spark, exchange)).score(
        test_df, ["mail_id"], conceal=conceal
    )
    return save_artifact(scores_df, f"{exchange}/scores", metadata)


def decrypt(spark: SparkSession, owner: str, exchange: str) -> DataFrame:
    """Decrypt the scores (never the weights) and write the predictions to ``verdicts``. Run by the key owner."""
    scores_df, metadata = load_artifact(spark, f"{exchange}/scores")
    decrypted_df = decrypt_scores(
        scores_df,
        read_table(spark, f"{owner}/key_pair", "key_pairs"),
        divisor=sum(metadata["train_sizes"]),
    )
    return save_artifact(
        decrypted_df.selectExpr("mail_id", "margin", "int(margin > 0) AS predicted"),
        f"{owner}/verdicts",
        metadata,
    )


def compare(spark: SparkSession, holders: str, owner: str) -> DataFrame:
    """Audit each prediction against the data holders' plaintext ``shard_margins`` and write ``comparison``.

    Raises ``ModelError`` if any decrypted margin differs from the mean shard margin, weighted by training set size.
    """
    predictions_df, metadata = load_artifact(spark, f"{owner}/verdicts")
    train_sizes = metadata["train_sizes"]
    margin_cols = [f"margin_{i}" for i in range(len(metadata["train_sizes"]))]
    plaintext_dfs = [
        load_artifact(spark, f"{holders}/{shard_no}/margins")[0].withColumnRenamed(
            "margin", col_name
        )
        for shard_no, col_name in enumerate(margin_cols)
    ]
    joined_df = reduce(
        lambda left, right: left.drop("target").join(right, "mail_id", "full"),
        plaintext_dfs,
        predictions_df,
    )
    margins_df = joined_df.select(
        "mail_id",
        "target",
        array(*margin_cols).alias("shard_margins"),
        "margin",
        "predicted",
    )
    comparison_df = write_table(margins_df, f"{owner}/comparison")

    weighted_mean = sum(
        col("shard_margins")[shard_no] * size
        for shard_no, size in enumerate(train_sizes)
    ) / sum(train_sizes)
    if n_mismatches := comparison_df.filter(
        coalesce(F.abs(weighted_mean - col("margin")) > MARGIN_TOLERANCE, lit(True))
    ).count():
        raise ModelError(
            f"{n_mismatches} decrypted margins are not the mean of the holders' own"
        )
    return comparison_df


def _read_mails(spark: SparkSession, mails: str) -> DataFrame:
    return read_table(spark, mails, "mails").withColumn("target", is_spam(col("label")))


def _select_test_mails(mails_df: DataFrame, boundaries: list[int]) -> DataFrame:
    return repartition_if_needed(mails_df.filter(col("mail_id") >= boundaries[-1]))


def _read_public_key(spark: SparkSession, exchange: str) -> DataFrame:
    return select_public_keys(read_table(spark, f"{exchange}/public_key", "key_pairs"))


def _shard_model_path(exchange: str, shard_no: int) -> str:
    return f"{exchange}/shard_models/{shard_no}"
