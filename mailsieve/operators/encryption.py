"""Encrypt, homomorphically sum and decrypt numeric columns.

Each row identifies its key in ``key_id``. Values are encrypted in fixed point, as integer multiples of 2^-32. Only
``decrypt_rows`` reads private keys, and it gets them through a join, so they never appear in plans, logs or output.
"""

from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    lower,
    ltrim,
    rint,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema

from mailsieve.errors import ModelError
from mailsieve.functions.paillier import PrivateKey, PublicKey
from mailsieve.operators.balance import repartition_evenly
from mailsieve.operators.lookup import Lookup, fits_broadcast, salted_join
from mailsieve.sources.quarantine import Screened
from mailsieve.storage import materialize

SCALE = 2**32
# A decrypted integer of at least this magnitude is treated as an overflow or a corrupt ciphertext.
OVERFLOW = 2**63

OK = "ok"
UNKNOWN_KEY = "unknown_key"
BAD_CIPHERTEXT = "bad_ciphertext"

_MAX_GROUPS_PER_BATCH = 4096
_CIPHERTEXT_CACHE_SIZE = 4096


def select_public_keys(key_pairs_df: DataFrame) -> DataFrame:
    """Select only ``key_id`` and ``modulus``. Column pruning then avoids reading a stored table's private columns."""
    return key_pairs_df.select("key_id", "modulus")


def quantize(value: Column) -> Column:
    """Round a value to the fixed-point precision that encryption preserves."""
    return rint(value.cast("double") * SCALE) / SCALE


def to_hex(ciphertext: Column | str) -> Column:
    """Format a ciphertext as lowercase hex without leading zeros."""
    return ltrim(lower(F.hex(ciphertext)), lit("0"))


def get_modulus(keys_df: DataFrame, key_id: int) -> bytes:
    """Return the public modulus for ``key_id``. Raises ``ModelError`` if the key is not in ``keys_df``."""
    key_row = select_public_keys(keys_df).where(col("key_id") == key_id).first()
    if key_row is None:
        raise ModelError(f"the key {key_id} is unknown")
    return bytes(key_row.modulus)


def encrypted(value: Column, modulus: Column) -> Column:
    """Return a ciphertext of the value, or null if the value or the modulus is null.

    Every evaluation draws fresh randomness, so write the result before reusing it.
    """

    @arrow_udf("binary")
    def encrypt(values: pa.Array, moduli: pa.Array) -> pa.Array:
        get_key = lru_cache(PublicKey)
        pairs = zip(values.to_pylist(), moduli.to_pylist())
        ciphertexts = [
            None if None in (x, n) else get_key(n).encrypt(round(x * SCALE))
            for x, n in pairs
        ]
        return pa.array(ciphertexts, pa.binary())

    return encrypt.asNondeterministic()(value.cast("double"), modulus)


def encrypt_rows(df: DataFrame, value_col: str, keys_df: DataFrame) -> DataFrame:
    """Replace ``value_col`` with its encrypted form, ``ciphertext``, which is null if the row's key is unknown."""
    joined_df = Lookup(select_public_keys(keys_df), "key_id").join(
        repartition_evenly(df), "left"
    )
    return joined_df.select(
        *df.drop(value_col).columns,
        encrypted(col(value_col), col("modulus")).alias("ciphertext"),
    )


def decrypt_rows(df: DataFrame, key_pairs_df: DataFrame, divisor: int = 1) -> DataFrame:
    """Decrypt ``ciphertext``, adding a ``status`` and, where it is 'ok', the ``plain_value`` divided by ``divisor``.

    The other statuses are 'unknown_key', 'bad_ciphertext' and 'overflow'.
    """

    @arrow_udf("status string, plain_value double")
    def decrypt(
        ciphertexts: pa.Array, primes_p: pa.Array, primes_q: pa.Array
    ) -> pa.Array:
        get_key = lru_cache(PrivateKey)

        # Duplicate emails from a mass mailing have identical encrypted scores, so cache to decrypt them only once.
        @lru_cache(_CIPHERTEXT_CACHE_SIZE)
        def decrypt_value(
            ciphertext: bytes | None, p: bytes | None, q: bytes | None
        ) -> tuple[str, float | None]:
            return (
                (UNKNOWN_KEY, None)
                if p is None
                else _open(ciphertext, get_key(p, q), divisor)
            )

        results = map(
            decrypt_value,
            ciphertexts.to_pylist(),
            primes_p.to_pylist(),
            primes_q.to_pylist(),
        )
        return pa.array(
            results, pa.struct({"status": pa.string(), "plain_value": pa.float64()})
        )

    # Avoid Lookup here: it may write part of a large table, and thus private keys, to the shared checkpoint folder.
    private_keys_df = key_pairs_df.select("key_id", "prime_p", "prime_q")
    if fits_broadcast(private_keys_df):
        joined_df = repartition_evenly(df).join(
            broadcast(private_keys_df), "key_id", "left"
        )
    else:
        joined_df = salted_join(df, private_keys_df, "key_id", "left")
    return joined_df.withColumn(
        "_opened", decrypt("ciphertext", "prime_p", "prime_q")
    ).select(*df.columns, "_opened.*")


def verify_round_trip(
    written_df: DataFrame,
    original_df: DataFrame,
    join_key: str,
    value_col: str,
    key_pairs_df: DataFrame,
) -> DataFrame:
    """Decrypt the written rows into ``round_trip``, raising ``ModelError`` if any differs from its quantized input."""
    decrypted_df = decrypt_rows(written_df, key_pairs_df)
    round_trip_df = materialize(
        decrypted_df.withColumnRenamed("plain_value", "round_trip")
    )
    joined_df = round_trip_df.join(
        original_df.select(join_key, value_col), join_key, "full"
    )
    is_mismatch = ~col("round_trip").eqNullSafe(quantize(col(value_col))) & ~col(
        "status"
    ).eqNullSafe(UNKNOWN_KEY)
    if n_mismatches := joined_df.where(
        is_mismatch & (F.abs(quantize(col(value_col))) < OVERFLOW / SCALE)
    ).count():
        raise ModelError(
            f"{n_mismatches} written ciphertexts do not decrypt to their {value_col}"
        )
    return round_trip_df.drop("status")


def sum_encrypted_values(
    values_df: DataFrame, group_cols: Sequence[str], keys_df: DataFrame
) -> Screened:
    """Sum ``factor`` times the encrypted value into one ``ciphertext`` per group and known key, without decrypting.

    ``n_used`` counts the values in the sum, and ``n_skipped`` those with an invalid ciphertext or a null or zero
    factor. Values with an unknown key or an invalid ciphertext are rejected.
    """

    @arrow_udf("string")
    def validate_batch(ciphertexts: pa.Array, moduli: pa.Array) -> pa.Array:
        get_key = lru_cache(PublicKey)

        def get_rejection_reason(
            ciphertext: bytes | None, modulus: bytes | None
        ) -> str | None:
            if modulus is None:
                return UNKNOWN_KEY
            return None if get_key(modulus).is_sound(ciphertext) else BAD_CIPHERTEXT

        return pa.array(
            map(get_rejection_reason, ciphertexts.to_pylist(), moduli.to_pylist()),
            pa.string(),
        )

    joined_df = Lookup(select_public_keys(keys_df), "key_id").join(values_df, "left")
    validated_df = materialize(
        joined_df.withColumn("reason", validate_batch("ciphertext", "modulus"))
    )
    factor = when(col("reason").isNull(), coalesce("factor", lit(0))).otherwise(0)
    addends_df = validated_df.where(col("modulus").isNotNull()).withColumn(
        "factor", factor
    )
    rejected_df = validated_df.where(col("reason").isNotNull()).select(
        *values_df.columns, "reason"
    )
    return Screened(
        compute_weighted_sums(addends_df, [*group_cols, "key_id"]), rejected_df
    )


def compute_weighted_sums(
    addends_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return ``n_used``, ``n_skipped`` and the homomorphic sum of ``factor`` times ``ciphertext`` for each group.

    Rows in a group must share one ``modulus``, and those with a factor of 0 are skipped. Each partition is
    pre-aggregated, so even a skewed group with a third of all rows shuffles only one ciphertext per partition.
    """
    is_used = (col("factor") != 0).cast("long")
    count_cols = is_used.alias("n_used"), (1 - is_used).alias("n_skipped")
    df = addends_df.select(*group_cols, "modulus", *count_cols, "ciphertext", "factor")
    schema = df.schema.toNullable()
    n_key_cols = len(group_cols) + 1
    arrow_schema = to_arrow_schema(schema)

    def sum_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_key, sums = lru_cache(PublicKey), []
        rows = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        for group, group_rows in groupby(rows, lambda row: row[:n_key_cols]):
            sums.append(
                (
                    *group,
                    *_sum_ciphertext_group(
                        get_key(group[-1]), (row[n_key_cols:] for row in group_rows)
                    ),
                    1,
                )
            )
            if len(sums) == _MAX_GROUPS_PER_BATCH:
                yield pa.record_batch(list(zip(*sums)), arrow_schema)
                sums = []
        if sums:
            yield pa.record_batch(list(zip(*sums)), arrow_schema)

    partial_df = df.sortWithinPartitions(*group_cols).mapInArrow(sum_groups, schema)
    return (
        partial_df.repartition(*group_cols)
        .sortWithinPartitions(*group_cols)
        .mapInArrow(sum_groups, schema)
        .drop("modulus", "factor")
    )


def _sum_ciphertext_group(
    key: PublicKey, rows: Iterator[tuple[int, int, bytes, int]]
) -> tuple[int, int, bytes]:
    counts = [0, 0]

    def iter_addends() -> Iterator[tuple[bytes, int]]:
        for n_used, n_skipped, ciphertext, factor in rows:
            counts[0] += n_used
            counts[1] += n_skipped
            if factor:
                yield ciphertext, factor

    total = key.weighted_sum(iter_addends())
    return *counts, total


def _open(
    ciphertext: bytes | None, key: PrivateKey, divisor: int
) -> tuple[str, float | None]:
    if not key.is_sound(ciphertext):
        return BAD_CIPHERTEXT, None
    plaintext = key.decrypt(ciphertext)
    return (
        (OK, plaintext / (SCALE * divisor))
        if abs(plaintext) < OVERFLOW * divisor
        else ("overflow", None)
    )
