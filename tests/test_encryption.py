"""Tests for encrypted columns and scores against textbook Paillier arithmetic. All keys are for testing only."""

import math
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr, lit

from mailsieve.errors import ModelError
from mailsieve.functions import paillier
from mailsieve.models.sealed import EncryptedModel, decrypt_scores
from mailsieve.operators import encryption
from mailsieve.queries import encrypted
from mailsieve.runtime import create_small_dataframe
from mailsieve.sources.tables import SCHEMAS, load_table
from tests import brute_force
from tests.support import assert_same_rows, get_physical_plan, read_table_rows

MODULUS, *PRIMES = paillier.generate_key_pair(256)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(-(2**70), 2**70), st.integers(-2000, 2000)), max_size=6
    )
)
def test_homomorphic_weighted_sum_matches_plaintext_sum(addends):
    public_key = paillier.PublicKey(MODULUS)
    total = public_key.weighted_sum(
        (public_key.encrypt(plaintext), factor) for plaintext, factor in addends
    )
    assert paillier.PrivateKey(*PRIMES).decrypt(total) == sum(
        plaintext * factor for plaintext, factor in addends
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(-(2**600), 2**600), st.integers(1, 2**31)), max_size=6
    ),
    st.integers(1, 2**520),
)
def test_product_of_powers_matches_builtin_pow(powers, modulus):
    assert (
        paillier.product_of_powers(powers, modulus)
        == math.prod(pow(*power, modulus) for power in powers) % modulus
    )


def test_weighted_sum_is_correct_across_batches(monkeypatch):
    monkeypatch.setattr(paillier, "_ADDENDS_AT_ONCE", 3)
    key = paillier.PrivateKey(*PRIMES)
    addends = [(plaintext, plaintext % 7 - 3) for plaintext in range(-5, 20)]
    total = key.weighted_sum(
        (key.encrypt(plaintext), factor) for plaintext, factor in addends
    )
    assert key.decrypt(total) == sum(
        plaintext * factor for plaintext, factor in addends
    )


def test_encryption_is_randomized():
    key = paillier.PrivateKey(*PRIMES)
    ciphertexts = [key.encrypt(-7) for _ in range(500)]
    assert len(set(ciphertexts)) == 500 and set(map(key.decrypt, ciphertexts)) == {-7}


def test_detects_overflow_when_plaintext_is_small_modulo_only_one_prime(spark):
    modulus, *primes = paillier.generate_key_pair(1024)
    keys_df = create_small_dataframe(
        spark, [(1, modulus, *primes)], SCHEMAS["key_pairs"]
    )
    for prime in primes:
        ciphertext = paillier.PublicKey(modulus).encrypt(
            int.from_bytes(prime) + 5 * 2**32
        )
        with pytest.raises(PySparkException, match="overflow"):
            decrypt_scores(
                create_small_dataframe(
                    spark, [(1, ciphertext)], "key_id bigint, ciphertext binary"
                ),
                keys_df,
            ).collect()


def test_key_has_requested_bit_length_and_rejects_oversized_plaintext():
    key = paillier.PrivateKey(*PRIMES)
    assert key.n.bit_length() == 256
    assert key.decrypt(key.encrypt(10 - 5)) == 5
    with pytest.raises(OverflowError):
        key.encrypt(2**255)


def test_encrypted_column_round_trips_with_unique_ciphertexts(
    spark, data_dir, tmp_path
):
    keys = read_table_rows(data_dir, "key_pairs")
    values_by_id = {
        row["value_id"]: row for row in read_table_rows(data_dir, "sealed_values")
    }
    rows = encrypted.encrypt_column(spark, data_dir, str(tmp_path)).collect()
    assert sorted(row.value_id for row in rows) == sorted(values_by_id)
    for value_id, ciphertext, round_trip in rows:
        factor = values_by_id[value_id]["factor"]
        key_id = values_by_id[value_id]["key_id"]
        if factor is None or brute_force.get_modulus(keys, key_id) is None:
            assert (ciphertext, round_trip) == (None, None)
        else:
            assert ciphertext == f"{int(ciphertext, 16):x}"
            assert (
                brute_force.decrypt(keys, key_id, int(ciphertext, 16))
                == factor * 2**32
                == round_trip * 2**32
            )
    ciphertexts = [row.encrypted for row in rows if row.encrypted]
    assert len(set(ciphertexts)) == len(ciphertexts)
    assert spark.read.parquet(f"{tmp_path}/ciphertexts").columns == [
        "value_id",
        "key_id",
        "ciphertext",
    ]


def test_encrypted_model_preserves_all_weights(spark, odd_dir, tmp_path):
    keys = read_table_rows(odd_dir, "key_pairs")
    rows = encrypted.encrypt_model(spark, odd_dir, str(tmp_path)).collect()
    decrypted = [
        (
            *row[:2],
            brute_force.decrypt(keys, 11, int(row.encrypted, 16)) / 2**32,
            row.round_trip,
        )
        for row in rows
    ]
    expected = [
        (row["term"], 11, row["weight"], row["weight"])
        for row in read_table_rows(odd_dir, "linear_weights")
    ]
    assert_same_rows(decrypted, expected)
    assert (
        spark.read.parquet(f"{tmp_path}/model").schema
        == load_table(spark, odd_dir, "sealed_weights").schema
    )


def test_round_trip_rounds_half_to_even_and_detects_mismatches(spark, odd_dir):
    keys_df = load_table(spark, odd_dir, "key_pairs")
    values_df = create_small_dataframe(
        spark,
        [(step, 11, step / 2**33) for step in range(-3, 4)],
        "id int, key_id bigint, x double",
    )
    encrypted_df = encryption.encrypt_rows(values_df, "x", keys_df)
    verified_rows = (
        encryption.verify_round_trip(encrypted_df, values_df, "id", "x", keys_df)
        .orderBy("id")
        .collect()
    )
    assert [row.round_trip * 2**32 for row in verified_rows] == [-2, -1, 0, 0, 0, 1, 2]
    with pytest.raises(ModelError, match="7 written ciphertexts"):
        encryption.verify_round_trip(
            encrypted_df, values_df.withColumn("x", lit(1.0)), "id", "x", keys_df
        )


def check_decryption(spark, data_dir):
    keys = read_table_rows(data_dir, "key_pairs")
    expected = []
    for row in brute_force.deduplicate(
        read_table_rows(data_dir, "sealed_values"), "value_id"
    ):
        n = brute_force.get_modulus(keys, row["key_id"])
        if n is None or not brute_force.is_sound(row["ciphertext"], n):
            expected.append(
                (row["value_id"], "bad_ciphertext" if n else "unknown_key", None)
            )
        else:
            plaintext = brute_force.decrypt(
                keys, row["key_id"], int.from_bytes(row["ciphertext"])
            )
            expected.append(
                (
                    row["value_id"],
                    *(
                        ("ok", plaintext / 2**32)
                        if abs(plaintext) < 2**63
                        else ("overflow", None)
                    ),
                )
            )
    assert_same_rows(encrypted.decrypt_column(spark, data_dir), expected, tolerance=0)


def check_weighted_sums(spark, data_dir, output_dir):
    keys = read_table_rows(data_dir, "key_pairs")
    groups = defaultdict(lambda: [0, 0, 1])
    quarantined = []
    for row in brute_force.deduplicate(
        read_table_rows(data_dir, "sealed_values"), "value_id"
    ):
        n = brute_force.get_modulus(keys, row["key_id"])
        is_valid = n is not None and brute_force.is_sound(row["ciphertext"], n)
        if not is_valid:
            quarantined.append(
                (row["value_id"], "bad_ciphertext" if n else "unknown_key")
            )
        if n is not None:
            group = groups[row["client_id"], row["key_id"]]
            is_used = is_valid and bool(row["factor"])
            group[not is_used] += 1
            if is_used:
                group[2] = (
                    group[2]
                    * pow(int.from_bytes(row["ciphertext"]), row["factor"], n * n)
                    % (n * n)
                )
    expected = [
        (*group_key, n_used, n_skipped, f"{total:x}")
        for group_key, (n_used, n_skipped, total) in groups.items()
    ]
    assert_same_rows(
        encrypted.encrypted_weighted_sum(spark, data_dir, str(output_dir)), expected
    )
    assert_same_rows(
        spark.read.parquet(f"{output_dir}/quarantine").select("value_id", "reason"),
        quarantined,
    )


def expected_inbox_scores(data_dir):
    tables = (
        read_table_rows(data_dir, name)
        for name in ("sealed_weights", "key_pairs", "inbox_mails")
    )
    return brute_force.compute_encrypted_scores(*tables)


def check_scores(spark, data_dir):
    expected = [
        (message_id, key_id, f"{score:x}")
        for message_id, key_id, score in expected_inbox_scores(data_dir)
    ]
    assert_same_rows(encrypted.score_encrypted(spark, data_dir), expected)


def test_decryption_sums_and_scores_match_reference(
    spark, data_dir, tiny_arrow_batches, tmp_path
):
    check_decryption(spark, data_dir)
    check_weighted_sums(spark, data_dir, tmp_path)
    check_scores(spark, data_dir)


def test_decryption_sums_and_scores_match_reference_without_broadcast(
    spark, odd_dir, nothing_fits, tmp_path
):
    check_decryption(spark, odd_dir)
    check_weighted_sums(spark, odd_dir, tmp_path)
    check_scores(spark, odd_dir)


def test_rerandomized_scores_preserve_margins_with_unique_ciphertexts(spark, data_dir):
    keys = read_table_rows(data_dir, "key_pairs")
    reference_scores = expected_inbox_scores(data_dir)
    rerandomized_scores = [
        (*row[:2], int(row[2], 16))
        for row in encrypted.score_encrypted_concealed(spark, data_dir).collect()
    ]

    def decrypt_margins(scores):
        return [
            (message_id, brute_force.decrypt(keys, key_id, score))
            for message_id, key_id, score in scores
        ]

    assert_same_rows(
        decrypt_margins(rerandomized_scores), decrypt_margins(reference_scores)
    )
    assert len(
        {row[2] for row in rerandomized_scores} - {row[2] for row in reference_scores}
    ) == len(reference_scores)


def test_classifies_inbox_without_persisting_email_text(spark, data_dir, tmp_path):
    keys = read_table_rows(data_dir, "key_pairs")
    client_by_message = {
        row["message_id"]: row["client_id"]
        for row in read_table_rows(data_dir, "inbox_mails")
    }
    expected = []
    for message_id, key_id, score in expected_inbox_scores(data_dir):
        margin = brute_force.decrypt(keys, key_id, score) / 2**32
        expected.append(
            (
                message_id,
                client_by_message[message_id],
                margin,
                (margin > 0) - (margin < 0),
            )
        )
    assert_same_rows(
        encrypted.classify_encrypted_inbox(spark, data_dir, str(tmp_path)),
        expected,
        tolerance=0,
    )
    assert spark.read.parquet(f"{tmp_path}/scores").columns == [
        "message_id",
        "client_id",
        "key_id",
        "ciphertext",
    ]


def test_encryption_preserves_accuracy(spark, odd_dir):
    weight_by_term = {
        row["term"]: row["weight"] for row in read_table_rows(odd_dir, "linear_weights")
    }
    test_mails = brute_force.train_test_split(
        read_table_rows(odd_dir, "mails"), "mail_id"
    )[1]
    documents = [
        [*brute_force.terms(mail["email"]), "(intercept)"] for mail in test_mails
    ]
    margins = [
        sum(weight_by_term.get(term, 0) for term in document) for document in documents
    ]
    labels = [int(mail["label"] == "spam") for mail in test_mails]
    predictions = [int(margin > 0) for margin in margins]
    accuracy = brute_force.accuracy(labels, predictions)
    f1 = brute_force.f1(labels, predictions)
    sign_error = sum(
        margin * (2 * label - 1) <= 0 for margin, label in zip(margins, labels)
    ) / len(test_mails)
    expected = (
        len(test_mails),
        1 - accuracy,
        accuracy,
        f1,
        sign_error,
        margins.count(0),
        sum(margins),
        0,
    )
    assert_same_rows(encrypted.encrypted_error_report(spark, odd_dir), [expected])


def test_rejects_invalid_model_or_score(spark, odd_dir):
    weights_df = load_table(spark, odd_dir, "sealed_weights")
    keys_df = load_table(spark, odd_dir, "key_pairs")
    with pytest.raises(ModelError, match="intercept"):
        EncryptedModel(weights_df.filter("term != '(intercept)'"), keys_df)
    with pytest.raises(ModelError, match="mixes keys"):
        EncryptedModel(
            weights_df.withColumn("key_id", expr("if(term = 'prize', 12, key_id)")),
            keys_df,
        )
    with pytest.raises(ModelError, match="unknown"):
        EncryptedModel(weights_df, keys_df.filter("key_id = 12"))
    with pytest.raises(PySparkException, match="cannot be decrypted: bad_ciphertext"):
        decrypt_scores(
            weights_df.withColumn("ciphertext", lit(b"\0")), keys_df
        ).collect()


def test_private_keys_are_not_read_for_encryption_or_leaked_in_plans(spark, odd_dir):
    keys_df = load_table(spark, odd_dir, "key_pairs")
    values_df = load_table(spark, odd_dir, "sealed_values")
    assert "prime_" not in get_physical_plan(
        encryption.encrypt_rows(values_df.drop("ciphertext"), "factor", keys_df)
    )
    plan = get_physical_plan(encryption.decrypt_rows(values_df, keys_df)).lower()
    assert not any(
        key["prime_p"].hex() in plan for key in read_table_rows(odd_dir, "key_pairs")
    )
