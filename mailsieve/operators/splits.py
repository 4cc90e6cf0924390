"""Deterministic splits, shards and mini-batches of exact size."""

import math
from collections.abc import Callable, Sequence
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    concat_ws,
    least,
    lit,
    md5,
    struct,
    substring,
    when,
)

from mailsieve.errors import InputError
from mailsieve.operators.ordering import NumberedRows, number_rows

TRAIN = "train"
VALIDATION = "validation"
TEST = "test"
DROPPED = "dropped"

SEED = 13
TEST_SHARE = Fraction(3, 10)
TAIL_SHARE = Fraction(1, 5)

_PREFIX_STEP = 3
_MAX_ROWS_TO_SORT = 100_000


class Split(NamedTuple):
    """A DataFrame with a ``split_name`` column, and the row count of each subset."""

    rows: DataFrame
    sizes: dict[str, int]

    def part(self, name: str) -> DataFrame:
        """Return the rows of the named subset."""
        return self.rows.filter(col("split_name") == name)

    def only(self, name: str) -> "Split":
        """Return a split containing only the named subset."""
        return Split(self.part(name), {name: self.sizes[name]})

    def require(self, *names: str) -> "Split":
        """Return this split, or raise ``InputError`` if any of the named subsets is empty."""
        for name in names:
            if not self.sizes[name]:
                raise InputError(
                    f"the {name} set would be empty: only {sum(self.sizes.values())} rows to split"
                )
        return self


def shuffle_hash(key: Column | str, seed: int = SEED) -> Column:
    """Return the hex MD5 of ``<seed>:<key>``. Sorting by it gives a shuffled order that any tool can reproduce."""
    return md5(concat_ws(":", lit(str(seed)), key))


def shuffle_rows(df: DataFrame, key: str, seed: int = SEED) -> NumberedRows:
    """Add ``pos``, the row's zero-based position in the seeded shuffle of a unique key."""
    hashed_df = df.withColumn("_hash", shuffle_hash(key, seed))
    numbered_df, n_rows = number_rows(hashed_df, ["_hash", key])
    return NumberedRows(numbered_df.drop("_hash"), n_rows)


def split_by_position(numbered_df: DataFrame, sizes: dict[str, int]) -> Split:
    """Assign consecutive ranges of ``pos`` to subsets, using the names, order and lengths in ``sizes``."""
    names = array(*map(lit, sizes))
    return Split(
        numbered_df.withColumn(
            "split_name", names[_segment_index(col("pos"), list(sizes.values()))]
        ),
        sizes,
    )


def compute_random_split_sizes(
    n_rows: int, test_fraction: Fraction = TEST_SHARE
) -> dict[str, int]:
    """Return the test and train sizes. The test set comes first in the shuffled order and its size is rounded up."""
    n_test = math.ceil(test_fraction * n_rows)
    return {TEST: n_test, TRAIN: n_rows - n_test}


def random_split(
    df: DataFrame, key: str, test_fraction: Fraction = TEST_SHARE, seed: int = SEED
) -> Split:
    """Make an unstratified split of exact size, without repartitioning the rows.

    The first rows in the shuffled order form the test set and the rest form the training set.
    """
    return _split_at_shuffle_rank(
        df,
        key,
        seed,
        lambda n_rows: compute_random_split_sizes(n_rows, test_fraction)[TEST],
    )


def fixed_train_split(
    df: DataFrame, key: str, n_train: int = 500, seed: int = SEED
) -> Split:
    """Use the last ``n_train`` shuffled rows for training, or the last half if there are at most ``n_train`` rows."""
    split = _split_at_shuffle_rank(
        df,
        key,
        seed,
        lambda n_rows: n_rows - (n_train if n_rows > n_train else n_rows // 2),
    )
    return split.require(TRAIN, TEST)


def three_way_split(
    df: DataFrame, order_by: Sequence[str], drop_last: int = 0
) -> Split:
    """Add ``pos`` and split in that order: the last fifth is test, and the last fifth of the rest is validation.

    The last ``drop_last`` test rows are labelled 'dropped' instead.
    """
    numbered_df, n_rows = number_rows(df, order_by)
    n_train_val = math.floor((1 - TAIL_SHARE) * n_rows)
    n_train = math.floor((1 - TAIL_SHARE) * n_train_val)
    n_test = max(n_rows - n_train_val - drop_last, 0)
    sizes = {
        TRAIN: n_train,
        VALIDATION: n_train_val - n_train,
        TEST: n_test,
        DROPPED: n_rows - n_train_val - n_test,
    }
    return split_by_position(numbered_df, sizes)


def tail_split(
    df: DataFrame, order_by: Sequence[str], test_fraction: Fraction = TAIL_SHARE
) -> Split:
    """Add ``pos`` and hold out the last ``test_fraction`` of the rows, rounded down, as the test set."""
    numbered_df, n_rows = number_rows(df, order_by)
    n_test = math.floor(test_fraction * n_rows)
    return split_by_position(
        numbered_df, {TRAIN: n_rows - n_test, TEST: n_test}
    ).require(TRAIN, TEST)


def assign_shards(split: Split, n_shards: int = 3) -> Split:
    """Divide each subset of a ``tail_split`` into contiguous shards, adding ``split_pos`` and ``shard_no``."""
    is_train = col("split_name") == TRAIN
    split_pos = col("pos") - when(is_train, 0).otherwise(split.sizes[TRAIN])
    train_shard, test_shard = (
        _segment_index(split_pos, compute_shard_sizes(split.sizes[name], n_shards))
        for name in (TRAIN, TEST)
    )
    columns = {
        "split_pos": split_pos,
        "shard_no": when(is_train, train_shard).otherwise(test_shard),
    }
    return Split(split.rows.withColumns(columns), split.sizes)


def compute_shard_sizes(n_rows: int, n_shards: int) -> list[int]:
    """Return the shard sizes. Shard k ends at ``floor((k + 1) * n_rows / n_shards)``, so 10 rows give 3, 3 and 4."""
    return [
        (shard + 1) * n_rows // n_shards - shard * n_rows // n_shards
        for shard in range(n_shards)
    ]


def form_batches(
    split: Split, key: str, n_shards: int = 3, batch_size: int = 32, seed: int = SEED
) -> DataFrame:
    """Shard a ``tail_split`` and add ``batch_no``, ``slot_no`` and ``batch_size`` within each shard.

    Train rows are shuffled within their shard and test rows keep their order. A shard's final partial batch is kept.
    """
    is_test = col("split_name") == TEST
    sharded_df = assign_shards(split, n_shards).rows.withColumn(
        "_hash", when(~is_test, shuffle_hash(key, seed))
    )
    # Number the rows globally across all shards, so that no shard has to fit in a single task.
    numbered_df = number_rows(
        sharded_df, [is_test, "shard_no", "_hash", "pos"], "_place"
    ).rows
    sizes = [
        size
        for name in (TRAIN, TEST)
        for size in compute_shard_sizes(split.sizes[name], n_shards)
    ]
    return numbered_df.withColumns(
        build_batch_columns(col("_place"), sizes, batch_size)
    ).drop("_hash", "_place")


def build_batch_columns(
    place: Column, shard_sizes: Sequence[int], batch_size: int
) -> dict[str, Column]:
    """Derive ``batch_no``, ``slot_no`` and ``batch_size`` from ``place``, the row's position across all shards."""
    shard = _segment_index(place, shard_sizes)
    shard_pos = place - lit([0, *accumulate(shard_sizes)])[shard]
    slot_no = shard_pos % batch_size
    remaining_rows = lit(list(shard_sizes))[shard] - (shard_pos - slot_no)
    return {
        "batch_no": call_function("div", shard_pos, lit(batch_size)),
        "slot_no": slot_no.cast("int"),
        "batch_size": least(remaining_rows, lit(batch_size)).cast("int"),
    }


def _segment_index(position: Column, lengths: Sequence[int]) -> Column:
    """Return the index of the segment containing a position, given the lengths of consecutive segments."""
    ends = (sum(lengths[:i]) for i in range(1, len(lengths)))
    return sum(((position >= end).cast("int") for end in ends), lit(0))


def _split_at_shuffle_rank(
    df: DataFrame, key: str, seed: int, get_test_size: Callable[[int], int]
) -> Split:
    """Split at a rank in the shuffled order by finding the boundary row and comparing every row with it.

    Hashes are uniformly distributed, so counting them by prefix narrows the search 4,096-fold per pass over the keys.
    """
    hashed_df = df.select(shuffle_hash(key, seed).alias("hash"), col(key).alias("key"))

    def count_by_longer_prefix(prefix: str) -> list[tuple[str, int]]:
        longer_prefix = substring("hash", 1, len(prefix) + _PREFIX_STEP)
        return sorted(
            hashed_df.filter(col("hash").startswith(prefix))
            .groupBy(longer_prefix)
            .count()
            .collect()
        )

    counts = count_by_longer_prefix("")
    n_rows = sum(count for _, count in counts)
    n_test = get_test_size(n_rows)
    sizes = {TEST: n_test, TRAIN: n_rows - n_test}
    if n_test == n_rows:
        return Split(df.withColumn("split_name", lit(TEST)), sizes)

    prefix, count, rank = _find_prefix_for_rank(n_test, counts)
    while count > _MAX_ROWS_TO_SORT:
        if len(prefix) == 32:
            raise InputError(
                f"{key} must be unique to split on it, but {count} rows share one value"
            )
        prefix, count, rank = _find_prefix_for_rank(
            rank, count_by_longer_prefix(prefix)
        )
    first_train = (
        hashed_df.filter(col("hash").startswith(prefix))
        .orderBy("hash", "key")
        .offset(rank)
        .first()
    )

    sort_key = struct(shuffle_hash(key, seed).alias("hash"), col(key).alias("key"))
    key_type = df.schema[key].dataType
    boundary = struct(
        lit(first_train["hash"]).alias("hash"),
        lit(first_train["key"]).cast(key_type).alias("key"),
    )
    return Split(
        df.withColumn("split_name", when(sort_key < boundary, TEST).otherwise(TRAIN)),
        sizes,
    )


def _find_prefix_for_rank(
    rank: int, counts: Sequence[tuple[str, int]]
) -> tuple[str, int, int]:
    """Return the hash prefix containing the row at ``rank``, its row count, and the rank within that prefix."""
    for prefix, count in counts:
        if rank < count:
            return prefix, count, rank
        rank -= count
    raise InputError("the rows changed while they were being split")
