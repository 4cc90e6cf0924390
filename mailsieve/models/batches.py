"""Vectorized conversion of list columns between Arrow batches and NumPy arrays."""

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array
from pyspark.sql.types import ArrayType


def union_tables(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by name, filling missing array columns with empty arrays and other missing columns with null.

    Spark takes quadratic time to write consecutive null arrays to an Arrow batch, but linear time for empty ones.
    """
    dtypes = {field.name: field.dataType for df in dfs for field in df.schema}
    defaults = {
        name: array().cast(dtype)
        for name, dtype in dtypes.items()
        if isinstance(dtype, ArrayType)
    }
    filled_dfs = (
        df.withColumns(
            {name: defaults[name] for name in defaults if name not in df.columns}
        )
        for df in dfs
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), filled_dfs)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[pa.Table]:
    """Combine consecutive batches into tables of at least ``min_rows`` rows. The last table may be smaller."""
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        if (n_buffered := n_buffered + len(batch)) >= min_rows:
            yield pa.Table.from_batches(buffer)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield pa.Table.from_batches(buffer)


def unpack_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and the start offset of each list, followed by the end offset of the last."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return lists.flatten().to_numpy(zero_copy_only=False), offsets - offsets[0]


def pack_rows(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated index ranges given by ``starts`` and ``lengths``."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate([[True], values[1:] != values[:-1]])[: len(values)]
    )


def search_sorted(
    sorted_values: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the ``queries`` found in ``sorted_values``, and the index of each match in that array."""
    indices = np.searchsorted(sorted_values, queries)
    is_found = indices < len(sorted_values)
    is_found[is_found] = sorted_values[indices[is_found]] == queries[is_found]
    return is_found, indices[is_found]
