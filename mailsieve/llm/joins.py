"""Join helpers that avoid shuffling document text and mitigate skew by salting hot keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    xxhash64,
)

from mailsieve.operators.balance import get_shuffle_parallelism
from mailsieve.storage import materialize

_FILTER_WORDS = 2**20
_MAX_HOT_KEYS = 100_000
_ROWS_PER_SALT = 64


def document_key(id_col: str, text_col: str) -> Column:
    """Return the document join key: a struct of the id and a hash of the text.

    The key is never null, so documents with a null id still join to their results. Rows with the same id and text
    are duplicates of one document, and rows that share only an id are different documents.
    """
    return struct(col(id_col).alias("id"), xxhash64(text_col).alias("text_hash")).alias(
        "key"
    )


def left_join_annotations(
    df: DataFrame, key: Column, annotations: DataFrame
) -> DataFrame:
    """Left-join ``annotations``, which has one row per ``key`` and covers a minority of the rows in ``df``.

    Each input row is returned in the struct column ``row`` to avoid column name collisions. Only rows that pass a
    Bloom filter of the annotated keys are shuffled. The filter has at most 2^26 bits, and false positives do not
    affect the result.
    """
    annotations = materialize(annotations)
    word_index = pmod(shiftright(xxhash64("key"), 6), lit(_FILTER_WORDS))
    bit_mask = expr("shiftleft(1L, int(xxhash64(key) & 63))")
    bloom_filter = broadcast(
        annotations.groupBy(word_index.alias("word")).agg(
            bit_or(bit_mask).alias("bits")
        )
    )
    might_match = (word_index == col("word")) & (col("bits").bitwiseAND(bit_mask) != 0)

    keyed = df.select(struct("*").alias("row"), key.alias("key"))
    joined = keyed.join(bloom_filter, might_match, "left_semi").join(
        annotations.hint("merge"), "key", "left"
    )
    return joined.unionByName(
        keyed.join(bloom_filter, might_match, "left_anti"), allowMissingColumns=True
    )


def unwrap_rows(annotated: DataFrame, new_columns: dict[str, Column]) -> DataFrame:
    """Flatten the ``row`` struct from ``left_join_annotations`` and add ``new_columns``, replacing same-named ones."""
    input_columns = {
        name: col("row")[name] for name in annotated.schema["row"].dataType.names
    }
    columns = {
        name.lower(): column.alias(name)
        for name, column in [*input_columns.items(), *new_columns.items()]
    }
    return annotated.select(*columns.values())


def join_salted(
    df: DataFrame, lookup_df: DataFrame, on: str, salt_col: str
) -> DataFrame:
    """Inner-join a materialized ``lookup_df`` with one row per key, whose ``n_rows`` column is the key's row count.

    Rows with a hot key are spread across tasks by a hash of ``salt_col``, and the lookup row is replicated per salt.
    Only the 100,000 most frequent keys are broadcast for salting, so no other key has over 1/100,000 of the rows.
    """
    target_salts = least(
        ceil(col("n_rows") / _ROWS_PER_SALT), lit(4 * get_shuffle_parallelism(df))
    )
    hot_keys = (
        lookup_df.filter(col("n_rows") > _ROWS_PER_SALT)
        .orderBy(desc("n_rows"), on)
        .limit(_MAX_HOT_KEYS)
    )
    salt_counts = broadcast(hot_keys.select(on, target_salts.alias("_n_salts")))
    n_salts = coalesce("_n_salts", lit(1))

    salted = df.join(salt_counts, on, "left").withColumn(
        "_salt", pmod(xxhash64(salt_col), n_salts)
    )
    replicated = lookup_df.join(salt_counts, on, "left").withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    return (
        salted.drop("_n_salts")
        .join(replicated.drop("_n_salts", "n_rows").hint("merge"), [on, "_salt"])
        .drop("_salt")
    )
