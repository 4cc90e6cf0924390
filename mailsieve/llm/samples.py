"""Bounded, deterministic samples of labelled documents for training classifiers."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    xxhash64,
)

from mailsieve.llm.joins import document_key
from mailsieve.storage import materialize


class LabelledSample(NamedTuple):
    """The classifier input and label of each sampled document."""

    inputs: pa.Array
    labels: np.ndarray


def collect_labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    inputs: Column,
    max_rows: int,
    max_bytes: int,
    id_col: str,
    text_col: str,
) -> LabelledSample:
    """Collect ``inputs``, an expression over ``text``, for the first labelled documents in hash order.

    ``labels`` has the columns ``id_col`` and ``label``. Ids that are null, have no 0 or 1 label, or have conflicting
    labels are excluded. Duplicate rows count once, and null text is treated as empty. Texts are never truncated: the
    sample contains at most ``max_rows`` of them, totalling at most ``max_bytes``.
    """
    consistent_labels = (
        labels.filter(col("label").isin(0, 1))
        .groupBy(col(id_col).alias("id"))
        .agg(avg("label").alias("label"))
        .filter(col("label").isin(0, 1))
    )
    texts = docs.select(
        document_key(id_col, text_col), coalesce(text_col, lit("")).alias("text")
    )
    sizes = (
        texts.select("key", octet_length("text").alias("size"))
        .filter(col("size") <= max_bytes)
        .distinct()
    )
    eligible = materialize(sizes.join(consistent_labels, col("key.id") == col("id")))
    # Hashes are uniformly distributed, so the first max_rows rows fall well within this fraction of the hash range.
    # Filter to it first to avoid sorting every row.
    fraction = (2 * max_rows + 1000) / max(eligible.count(), 1)
    sort_keys = [xxhash64("key"), col("key")]
    sampled_keys = (
        eligible.filter(sort_keys[0] <= (fraction - 0.5) * 2.0**64)
        .orderBy(*sort_keys)
        .limit(max_rows)
        .withColumn("size", F.sum("size").over(Window.orderBy(*sort_keys)))
        .filter(col("size") <= max_bytes)
    )
    sample = (
        texts.join(broadcast(sampled_keys), "key")
        .select("key", "label", inputs.alias("inputs"))
        .distinct()
    )
    table = (
        sample.select(xxhash64("key").alias("order"), "label", "inputs")
        .toArrow()
        .sort_by("order")
    )
    return LabelledSample(
        table["inputs"].combine_chunks(), table["label"].to_numpy().astype(np.int64)
    )
