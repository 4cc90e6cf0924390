"""Column encryption and encrypted scoring queries. Client-side steps only receive the public keys."""

from pyspark.sql import DataFrame, SparkSession

from mailsieve.errors import InputError
from mailsieve.models.linear import LinearModel
from mailsieve.models.sealed import (
    EncryptedModel,
    compare_margins,
    decrypt_scores,
    encrypt_weights,
)
from mailsieve.operators import encryption
from mailsieve.operators.balance import deduplicate_rows
from mailsieve.operators.splits import TEST
from mailsieve.queries.inputs import load_inbox_messages, split_mail_texts
from mailsieve.sources.tables import load_table
from mailsieve.storage import resolve_output_folder, write_table


def encrypt_column(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Encrypt each row's ``factor`` with its key, write ``ciphertexts``, and verify the round trip."""
    factors_df = (
        load_table(spark, data_dir, "sealed_values")
        .select("value_id", "key_id", "factor")
        .distinct()
    )
    encrypted_df = encryption.encrypt_rows(
        factors_df, "factor", _load_public_keys(spark, data_dir)
    )
    written_df = write_table(
        encrypted_df, f"{resolve_output_folder(spark, output)}/ciphertexts"
    )
    verified_df = encryption.verify_round_trip(
        written_df, factors_df, "value_id", "factor", _load_key_pairs(spark, data_dir)
    )
    return verified_df.select(
        "value_id", encryption.to_hex("ciphertext").alias("encrypted"), "round_trip"
    )


def encrypt_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Encrypt the linear model with the first key, write it to ``model``, and verify the round trip."""
    encrypted_df = _encrypt_linear_model(
        spark, data_dir, resolve_output_folder(spark, output)
    )
    weights_df = load_table(spark, data_dir, "linear_weights")
    verified_df = encryption.verify_round_trip(
        encrypted_df, weights_df, "term", "weight", _load_key_pairs(spark, data_dir)
    )
    return verified_df.select(
        "term",
        "key_id",
        encryption.to_hex("ciphertext").alias("encrypted"),
        "round_trip",
    )


def decrypt_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plaintext of each encrypted value, or a status explaining why it is invalid."""
    values_df = (
        load_table(spark, data_dir, "sealed_values")
        .select("value_id", "key_id", "ciphertext")
        .distinct()
    )
    return encryption.decrypt_rows(values_df, _load_key_pairs(spark, data_dir)).select(
        "value_id", "status", "plain_value"
    )


def encrypted_weighted_sum(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sum the encrypted values, weighted by ``factor``, per client and key. Writes rejected rows to ``quarantine``."""
    values_df = deduplicate_rows(
        load_table(spark, data_dir, "sealed_values"), "value_id"
    )
    result = encryption.sum_encrypted_values(
        values_df, ["client_id"], _load_public_keys(spark, data_dir)
    )
    sums_df = result.quarantine(f"{resolve_output_folder(spark, output)}/quarantine")
    return sums_df.withColumn("encrypted_sum", encryption.to_hex("ciphertext")).drop(
        "ciphertext"
    )


def score_encrypted(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score each inbox message with the encrypted model. Writes the encrypted ``scores`` for the key owner."""
    return _export_scores(_score_inbox(spark, data_dir), output)


def score_encrypted_concealed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Like ``score_encrypted``, but re-randomize each ciphertext so the owner cannot verify guesses of the text."""
    return _export_scores(_score_inbox(spark, data_dir, conceal=True), output)


def classify_encrypted_inbox(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Classify the inbox: clients write encrypted ``scores``; the key owner decrypts only those into ``verdicts``."""
    output_dir = resolve_output_folder(spark, output)
    scores_df = write_table(_score_inbox(spark, data_dir), f"{output_dir}/scores")
    return write_table(
        decrypt_scores(scores_df, _load_key_pairs(spark, data_dir)),
        f"{output_dir}/verdicts",
    )


def encrypted_error_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare the linear model's test error with and without encryption. Writes encrypted ``model`` and ``scores``."""
    output_dir = resolve_output_folder(spark, output)
    test_df = split_mail_texts(spark, data_dir).part(TEST)
    model = EncryptedModel(
        _encrypt_linear_model(spark, data_dir, output_dir),
        _load_public_keys(spark, data_dir),
    )
    scores_df = write_table(model.score(test_df, ["mail_id"]), f"{output_dir}/scores")
    plaintext_df = LinearModel(load_table(spark, data_dir, "linear_weights")).score(
        test_df, ["mail_id", "target"]
    )
    return compare_margins(
        plaintext_df,
        decrypt_scores(scores_df, _load_key_pairs(spark, data_dir)),
        "mail_id",
    ).drop("max_gap")


def _load_key_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "key_pairs")


def _load_public_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return encryption.select_public_keys(_load_key_pairs(spark, data_dir))


def _encrypt_linear_model(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    public_keys_df = _load_public_keys(spark, data_dir)
    first_key = public_keys_df.orderBy("key_id").first()
    if first_key is None:
        raise InputError("there is no key to encrypt the model with")
    encrypted_df = encrypt_weights(
        load_table(spark, data_dir, "linear_weights"), first_key.key_id, public_keys_df
    )
    return write_table(encrypted_df, f"{folder}/model")


def _score_inbox(
    spark: SparkSession, data_dir: str, conceal: bool = False
) -> DataFrame:
    model = EncryptedModel(
        load_table(spark, data_dir, "sealed_weights"),
        _load_public_keys(spark, data_dir),
    )
    return model.score(
        load_inbox_messages(spark, data_dir, "client_id"),
        ["message_id", "client_id"],
        conceal=conceal,
    )


def _export_scores(scores_df: DataFrame, output: str | None) -> DataFrame:
    written_df = write_table(
        scores_df, f"{resolve_output_folder(scores_df.sparkSession, output)}/scores"
    )
    return written_df.select(
        "message_id", "key_id", encryption.to_hex("ciphertext").alias("encrypted_score")
    )
