"""A linear model with encrypted weights, so that clients can score their emails without learning the weights.

A client needs only the public modulus and cannot read its own scores, which are sent to the key owner for decryption.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    arrow_udf,
    avg,
    col,
    concat,
    count_if,
    lit,
    raise_error,
    when,
)

from mailsieve.errors import ModelError
from mailsieve.functions import measures, text
from mailsieve.functions.labels import predict_by_sign, to_signed_label
from mailsieve.functions.paillier import PublicKey
from mailsieve.models.linear import INTERCEPT
from mailsieve.operators.balance import repartition_evenly
from mailsieve.operators.encryption import (
    OK,
    decrypt_rows,
    encrypted,
    get_modulus,
    compute_weighted_sums,
)
from mailsieve.operators.lookup import Lookup, find_row_indices_in_lists

# Plaintext and decrypted margins within this absolute tolerance are considered equal.
MARGIN_TOLERANCE = 1e-4


def encrypt_weights(
    weights_df: DataFrame, key_id: int, keys_df: DataFrame
) -> DataFrame:
    """Encrypt each term's ``weight``, including zeros, and return ``term``, ``key_id`` and ``ciphertext``."""
    ciphertext = encrypted(col("weight"), lit(get_modulus(keys_df, key_id))).alias(
        "ciphertext"
    )
    return repartition_evenly(weights_df).select(
        "term", lit(key_id).cast("long").alias("key_id"), ciphertext
    )


def sum_encrypted_models(
    models: Sequence[tuple[DataFrame, int]], key_id: int, keys_df: DataFrame
) -> DataFrame:
    """Homomorphically sum encrypted models, each weighted by a plaintext factor. Missing terms count as zero.

    Only the public key is used. Raises ``ModelError`` if a model is encrypted under a key other than ``key_id``.
    """
    addends_df = reduce(
        DataFrame.union,
        [
            model_df.withColumn("factor", lit(factor).cast("long"))
            for model_df, factor in models
        ],
    )
    if mismatched_row := addends_df.filter(col("key_id") != key_id).first():
        raise ModelError(
            f"a model to be added is under the key {mismatched_row.key_id}, not {key_id}"
        )
    sums_df = compute_weighted_sums(
        addends_df.withColumn("modulus", lit(get_modulus(keys_df, key_id))),
        ["term", "key_id"],
    )
    return sums_df.select("term", "key_id", "ciphertext")


class EncryptedModel:
    """A linear model that applies encrypted weights to the term counts of raw emails."""

    def __init__(self, sealed_weights: DataFrame, keys_df: DataFrame):
        """Validate the weights, raising ``ModelError`` for mixed or unknown keys or a missing intercept."""
        summary_df = sealed_weights.agg(
            F.min("key_id"), F.max("key_id"), count_if(col("term") == INTERCEPT)
        )
        self.key_id, max_key_id, n_intercepts = summary_df.first()
        if not n_intercepts:
            raise ModelError(f"the encrypted model has no {INTERCEPT} row")
        if self.key_id != max_key_id:
            raise ModelError(
                f"the encrypted model mixes keys, among them {self.key_id} and {max_key_id}"
            )
        self.modulus = get_modulus(keys_df, self.key_id)
        self.weights = Lookup(sealed_weights.select("term", "ciphertext"), "term")

    def score(
        self, emails_df: DataFrame, id_cols: Sequence[str], *, conceal: bool = False
    ) -> DataFrame:
        """Return ``id_cols``, which must uniquely identify an email, with ``key_id`` and the margin's ``ciphertext``.

        Identical texts produce identical ciphertexts, so anyone with the model can confirm a guessed text. ``conceal``
        prevents this by re-randomizing every score. That is nondeterministic, so write the result before reusing it.
        """
        modulus = self.modulus

        def compute_margins(
            term_lists: pa.ListArray, weights: pa.RecordBatch
        ) -> pa.Array:
            key, (row_indices, offsets) = PublicKey(modulus), find_row_indices_in_lists(
                term_lists, weights["term"]
            )
            unique_indices, inverse_indices = np.unique(
                row_indices, return_inverse=True
            )
            index_lists = [
                inverse_indices[start:end] for start, end in pairwise(offsets)
            ]
            return pa.array(
                key.sums(
                    weights["ciphertext"].take(unique_indices).to_pylist(), index_lists
                ),
                pa.binary(),
            )

        tokens = array_append(text.terms("email"), INTERCEPT)
        scored_df = self.weights.map_lists(
            emails_df, id_cols, tokens, compute_margins, "ciphertext", "binary"
        )
        if conceal:
            scored_df = scored_df.withColumn(
                "ciphertext", self._refreshed(col("ciphertext"))
            )
        return scored_df.select(
            *id_cols, lit(self.key_id).cast("long").alias("key_id"), "ciphertext"
        )

    def _refreshed(self, ciphertext: Column) -> Column:
        modulus = self.modulus

        @arrow_udf("binary")
        def rerandomize(ciphertexts: pa.Array) -> pa.Array:
            return pa.array(
                map(PublicKey(modulus).refresh, ciphertexts.to_pylist()), pa.binary()
            )

        return rerandomize.asNondeterministic()(ciphertext)


def decrypt_scores(
    scores_df: DataFrame, key_pairs_df: DataFrame, divisor: int = 1
) -> DataFrame:
    """Replace each encrypted score with its ``margin`` and the margin's sign, ``verdict``. Run by the key owner.

    For a sum of models, set ``divisor`` to the sum of their factors to get the scores of their weighted mean.
    """
    error_message = concat(lit("an encrypted score cannot be decrypted: "), "status")
    margin = when(col("status") == OK, col("plain_value")).otherwise(
        raise_error(error_message)
    )
    passthrough_cols = scores_df.drop("key_id", "ciphertext").columns
    decrypted_df = decrypt_rows(scores_df, key_pairs_df, divisor).select(
        *passthrough_cols, margin.alias("margin")
    )
    return decrypted_df.withColumn("verdict", predict_by_sign(col("margin")))


def compare_margins(
    plaintext_df: DataFrame, decrypted_df: DataFrame, join_key: str
) -> DataFrame:
    """Return one row of error metrics comparing plaintext and decrypted margins. ``plaintext_df`` provides ``target``.

    The plaintext model classifies a zero margin as ham. A decrypted zero matches neither class and is always an error.
    """
    decrypted_margin = col("_opened")
    target = col("target")
    abs_diff = F.abs(col("margin") - decrypted_margin)
    joined_df = plaintext_df.select(join_key, "target", "margin").join(
        decrypted_df.select(join_key, col("margin").alias("_opened")), join_key
    )
    return joined_df.agg(
        *measures.confusion_counts(target, col("margin") > 0),
        avg(
            (predict_by_sign(decrypted_margin) != to_signed_label(target)).cast("int")
        ).alias("decrypted_error"),
        count_if(decrypted_margin == 0).alias("n_zero"),
        F.sum(decrypted_margin).alias("margin_sum"),
        count_if(abs_diff > MARGIN_TOLERANCE).alias("n_different"),
        F.max(abs_diff).alias("max_gap"),
    ).select(
        measures.row_count().alias("n_test"),
        measures.error_rate().alias("plain_error"),
        measures.accuracy().alias("accuracy"),
        measures.f1().alias("f1"),
        *("decrypted_error", "n_zero", "margin_sum", "n_different", "max_gap"),
    )
