"""Bag-of-words features: term counts per email, in long format or as one sparse vector per email."""

import operator
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    coalesce,
    col,
    get,
    inline_outer,
    lit,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from mailsieve.operators.lookup import Lookup, find_row_indices


def build_term_entries(
    mails_df: DataFrame, keep_cols: Sequence[str], tokens: Column, lookup: Lookup
) -> DataFrame:
    """Return one row per email and distinct matched ``term``, with ``keep_cols``, ``n_times`` and the lookup columns."""

    def explode_term_counts(df: DataFrame) -> DataFrame:
        return build_bag_of_words(df, keep_cols, tokens).select(
            *keep_cols, inline_outer("bag")
        )

    return lookup.join_expanded(mails_df, explode_term_counts)


def build_sparse_vectors(
    mails_df: DataFrame,
    id_cols: Sequence[str],
    tokens: Column,
    vocabulary: Lookup,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Return ``id_cols``, which must uniquely identify an email, with its ascending ``term_ids`` and their ``counts``.

    The vocabulary's ``term`` and ``term_id`` must have the same sort order. Each vocabulary column in ``extra_cols``
    adds a parallel array. An email with no vocabulary terms gets empty arrays.
    """
    lookup_cols = ["term_id", *extra_cols]
    dtypes = dict(vocabulary.table.dtypes)
    fields = {"term_ids": dtypes["term_id"], "counts": "int"} | {
        name: dtypes[name] for name in extra_cols
    }

    def vectorize_batch(
        term_lists: pa.ListArray, vocab_batch: pa.RecordBatch
    ) -> pa.Array:
        term_indices = find_row_indices(term_lists.flatten(), vocab_batch["term"])
        n_terms = max(vocab_batch.num_rows, 1)
        mail_indices = pc.list_parent_indices(term_lists).to_numpy()
        flat_indices, counts = np.unique(
            (mail_indices * n_terms + term_indices)[term_indices >= 0],
            return_counts=True,
        )
        offsets = np.searchsorted(
            flat_indices, np.arange(len(term_lists) + 1) * n_terms
        ).astype(np.int32)
        term_ids, *extra_arrays = (
            vocab_batch.select(lookup_cols).take(flat_indices % n_terms).columns
        )
        columns = [term_ids, counts.astype(np.int32), *extra_arrays]
        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(offsets, column) for column in columns], [*fields]
        )

    data_type = ", ".join(
        f"{name} array<{element_type}>" for name, element_type in fields.items()
    )
    return vocabulary.map_lists(
        mails_df, id_cols, tokens, vectorize_batch, "_lists", data_type
    ).select(*id_cols, "_lists.*")


def dot(left: Column | str, right: Column | str) -> Column:
    """Return the dot product of two parallel arrays, or 0 if they are empty."""
    return aggregate(zip_with(left, right, operator.mul), lit(0.0), operator.add)


def build_bag_of_words(
    mails_df: DataFrame, keep_cols: Sequence[str], tokens: Column
) -> DataFrame:
    """Run-length encode the sorted tokens into ``bag``, an array of ``term`` and ``n_times``, keeping ``keep_cols``."""
    sorted_tokens = col("_sorted")
    run_ends = col("_ends")
    run_end_or_null = transform(
        sorted_tokens,
        lambda term, i: when(~term.eqNullSafe(get(sorted_tokens, i + 1)), i),
    )

    def build_entry(end: Column, run_index: Column) -> Column:
        run_length = end - coalesce(get(run_ends, run_index - 1), lit(-1))
        return struct(
            get(sorted_tokens, end).alias("term"), run_length.alias("n_times")
        )

    return (
        mails_df.select(*keep_cols, sort_array(tokens).alias("_sorted"))
        .withColumn("_ends", array_compact(run_end_or_null))
        .select(*keep_cols, transform(run_ends, build_entry).alias("bag"))
    )
