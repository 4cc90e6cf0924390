"""Two-party encrypted scoring with a logistic regression spam filter.

The owner trains and encrypts the model, the user scores mail without seeing the weights, and the owner decrypts the
scores. The three steps are separate entry points, so each party can run them in its own Spark application. The parties
share only the ``exchange`` directory, which contains the encrypted model, the public key and the encrypted scores. The
private key and all plaintext data stay in the ``owner`` directory.
"""

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from mailsieve.errors import InputError
from mailsieve.functions import text
from mailsieve.functions.paillier import generate_key_pair
from mailsieve.models import linear_fit
from mailsieve.models.features import train_spam_share
from mailsieve.models.linear import LinearModel, build_weight_table
from mailsieve.models.saving import load_artifact, save_artifact
from mailsieve.models.sealed import (
    EncryptedModel,
    compare_margins,
    decrypt_scores,
    encrypt_weights,
)
from mailsieve.operators.balance import repartition_if_needed
from mailsieve.operators.encryption import select_public_keys
from mailsieve.operators.lookup import Lookup
from mailsieve.operators.splits import TEST, TRAIN, Split, fixed_train_split
from mailsieve.operators.vectors import build_sparse_vectors
from mailsieve.operators.vocabulary import build_pruned_vocabulary
from mailsieve.runtime import run_concurrently, create_small_dataframe
from mailsieve.sources.mail_folders import decode_leniently, load_mail_files
from mailsieve.sources.tables import COUNTING, SCHEMAS, read_table, stop_list
from mailsieve.storage import create_private_folder, materialize, write_table

N_TRAIN = 500
KEY_BITS = 2048
SCORE_SCHEMA = "file_path string, key_id bigint, ciphertext binary"


def run(
    spark: SparkSession,
    folders: str,
    stop_words: str,
    output: str,
    n_train: int = N_TRAIN,
    key_bits: int = KEY_BITS,
) -> DataFrame:
    """Run all three steps, with ``owner`` and ``exchange`` under ``output``, and return the report."""
    owner = f"{output}/owner"
    exchange = f"{output}/exchange"
    train(spark, folders, stop_words, owner, exchange, n_train, key_bits)
    score(spark, folders, exchange, n_train)
    return decrypt(spark, owner, exchange)


def train(
    spark: SparkSession,
    folders: str,
    stop_words: str,
    owner: str,
    exchange: str,
    n_train: int = N_TRAIN,
    key_bits: int = KEY_BITS,
) -> DataFrame:
    """Fit the model, encrypt it with a new key, and return the encrypted weights. Run by the owner."""
    split = _load_and_split_mails(spark, folders, n_train)
    terms = text.terms("email")
    spam_share = train_spam_share(split)
    stop_terms = stop_list(read_table(spark, stop_words, "stop_words"), COUNTING)
    vocabulary_df, n_terms = build_pruned_vocabulary(
        repartition_if_needed(split.rows), terms, stop_terms
    )
    vectors_df = build_sparse_vectors(
        split.part(TRAIN), ["file_path", "target"], terms, Lookup(vocabulary_df, "term")
    )
    # The small training set is spread across all input partitions, so rebalance it before the iterative fit.
    train_df = materialize(
        vectors_df.withColumnRenamed("counts", "values").hint("rebalance")
    )
    fitted = linear_fit.fit_weights(train_df, "file_path", n_terms, linear_fit.LOGISTIC)

    create_private_folder(spark, owner)
    weights_df = write_table(
        build_weight_table(fitted, vocabulary_df), f"{owner}/weights"
    )
    margins_df = LinearModel(weights_df).score(
        repartition_if_needed(split.part(TEST), "file_path"), ["file_path", "target"]
    )
    metadata = {
        "n_terms": n_terms,
        "n_train": split.sizes[TRAIN],
        "train_spam_share": spam_share,
    }
    key_id = secrets.randbits(62)
    key_pair_df = create_small_dataframe(
        spark, [(key_id, *generate_key_pair(key_bits))], SCHEMAS["key_pairs"]
    )
    encrypted_df, *_ = run_concurrently(
        spark,
        lambda: write_table(
            encrypt_weights(weights_df, key_id, select_public_keys(key_pair_df)),
            f"{exchange}/model",
        ),
        lambda: write_table(select_public_keys(key_pair_df), f"{exchange}/public_key"),
        lambda: write_table(key_pair_df, f"{owner}/key_pair"),
        lambda: save_artifact(
            margins_df, f"{owner}/plain_margins", metadata, split.sizes[TEST]
        ),
    )
    return encrypted_df


def score(
    spark: SparkSession,
    folders: str,
    exchange: str,
    n_train: int = N_TRAIN,
    conceal: bool = False,
) -> DataFrame:
    """Write and return each test message's encrypted score. Run by the user, who needs no access to ``owner``.

    With ``conceal``, each ciphertext is re-randomized so that the owner cannot verify guesses of the mail text.
    """
    public_keys_df = select_public_keys(
        read_table(spark, f"{exchange}/public_key", "key_pairs")
    )
    model = EncryptedModel(
        read_table(spark, f"{exchange}/model", "sealed_weights"), public_keys_df
    )
    scores_df = model.score(
        repartition_if_needed(
            _load_and_split_mails(spark, folders, n_train).part(TEST)
        ),
        ["file_path"],
        conceal=conceal,
    )
    return write_table(scores_df, f"{exchange}/scores")


def decrypt(spark: SparkSession, owner: str, exchange: str) -> DataFrame:
    """Decrypt the scores, then write and return a ``report`` of plaintext vs. decrypted error. Run by the owner."""
    plaintext_df, metadata = load_artifact(spark, f"{owner}/plain_margins")
    scores_df = spark.read.schema(SCORE_SCHEMA).parquet(f"{exchange}/scores")
    if (n_scores := scores_df.count()) != metadata["n_rows"]:
        raise InputError(
            f"the user sent {n_scores} scores for {metadata['n_rows']} test messages"
        )
    decrypted_df = decrypt_scores(
        scores_df, read_table(spark, f"{owner}/key_pair", "key_pairs")
    )
    report_df = compare_margins(plaintext_df, decrypted_df, "file_path").select(
        lit(metadata["n_terms"]).cast("long").alias("n_terms"),
        lit(metadata["n_train"]).cast("long").alias("n_train"),
        "n_test",
        lit(metadata["train_spam_share"]).alias("train_spam_share"),
        *("plain_error", "accuracy", "f1", "decrypted_error", "max_gap"),
    )
    return write_table(report_df, f"{owner}/report")


def _load_and_split_mails(spark: SparkSession, folders: str, n_train: int) -> Split:
    return fixed_train_split(
        decode_leniently(load_mail_files(spark, folders)), "file_path", n_train
    )
