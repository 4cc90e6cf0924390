"""Group rare spelling variants under frequent words at edit distance one.

Two words whose edit falls within a given range share the prefix before it and the suffix after it, which serve as
the blocking key. The initial ranges are the two halves of a word, and the range of any oversized block is bisected
again. Each pair belongs to exactly one block, where ``tiles`` runs a dense comparison. Tasks emit per-word
aggregates rather than pairs.
"""

import string
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    left,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    right,
    shiftright,
    size,
    struct,
    translate,
    when,
    xxhash64,
)

from mailsieve.errors import InputError
from mailsieve.llm.tiles import WordBlocks, find_single_edit_pairs
from mailsieve.operators.lookup import Lookup
from mailsieve.storage import materialize

WORD_PATTERN = r"[A-Za-zÀ-ÿ]+"


def extract_words(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return one row of ``id_col`` and ``word`` per maximal run of Latin-1 letters, lowercasing only A-Z.

    Texts are never truncated, null and empty texts produce no rows, and duplicate rows are not deduplicated.
    """
    token = col("_run")
    ascii_lowered = translate(token, string.ascii_uppercase, string.ascii_lowercase)
    word = when(octet_length(token) == length(token), lower(token)).otherwise(
        ascii_lowered
    )
    tokens_df = docs.select(
        id_col,
        explode(regexp_extract_all(text_col, lit(WORD_PATTERN), 0)).alias("_run"),
    )
    return tokens_df.select(id_col, word.alias("word"))


def group_spellings(
    occurrences_df: DataFrame,
    word_col: str = "word",
    min_length: int = 5,
    min_count: int = 3,
    min_ratio: float = 2,
    max_block: int = 128,
) -> DataFrame:
    """Return one row per ``word`` of at least ``min_length`` code points that occurs ``n`` >= ``min_count`` times.

    ``n_near`` counts the other qualifying words that differ by one inserted, deleted or substituted code point. The
    most frequent of them (ties broken by code point order) is the word's ``form`` if its count ``form_n`` is at least
    ``min_ratio`` times ``n``; otherwise both are null. ``root`` is the word at the end of the chain of ``form`` links.

    Each input row is one occurrence, so duplicate rows all count. Null and empty words are ignored, as are other
    columns. There is no maximum word length, and empty input gives empty output. ``max_block`` does not affect the
    result.
    """
    if min_length < 1 or max_block < 1 or min_ratio <= 1:
        raise InputError(
            "min_length and max_block must be at least 1, and min_ratio above 1"
        )
    words_df = occurrences_df.select(col(word_col).alias("word"))
    counts_df = words_df.groupBy("word").agg(count("*").alias("n"))
    vocabulary_df = materialize(
        counts_df.filter((length("word") >= min_length) & (col("n") >= min_count))
    )

    neighbours_df = _summarize_neighbours(
        reduce(DataFrame.union, _assign_blocks(vocabulary_df, max_block))
    )
    best_count = -col("best.minus_n")
    meets_min_ratio = best_count >= min_ratio * col("n")
    linked_df = vocabulary_df.join(neighbours_df, "word", "left").select(
        "word",
        when(meets_min_ratio, col("best.near")).alias("form"),
        "n",
        coalesce("n_near", lit(0)).alias("n_near"),
        when(meets_min_ratio, best_count).alias("form_n"),
    )
    resolved_df = reduce(
        DataFrame.unionByName, _resolve_roots_by_level(materialize(linked_df))
    )
    return resolved_df.select("word", "form", "root", "n", "n_near", "form_n")


def _assign_blocks(vocabulary_df: DataFrame, max_block: int) -> Iterator[DataFrame]:
    """Yield DataFrames of words keyed by ``block``. A block can exceed ``max_block`` words only if its range is a
    single code point, in which case the alphabet bounds its size."""
    pair_widths = explode(array(length("word"), length("word") + 1))
    members_df = vocabulary_df.withColumn("width", pair_widths).selectExpr(
        "*", "0 AS first", "width AS stop"
    )
    while True:
        members_df = materialize(_bisect_blocks(members_df))
        sizes_df = (
            members_df.filter("stop - first > 1")
            .groupBy("block")
            .agg(count("*").alias("crowd"))
        )
        oversized_df = materialize(sizes_df.filter(col("crowd") > max_block))
        if oversized_df.isEmpty():
            yield members_df
            return
        flagged_df = Lookup(oversized_df, "block").join(members_df, "left")
        yield flagged_df.filter("crowd IS NULL").select(*members_df.columns)
        members_df = flagged_df.filter("crowd IS NOT NULL")


def _bisect_blocks(members_df: DataFrame) -> DataFrame:
    start, stop = col("first"), col("stop")
    midpoint = shiftright(start + stop, 1)
    halves = array(
        struct(start, midpoint.alias("stop")), struct(midpoint.alias("first"), stop)
    )
    prefix_and_suffix = left("word", start), right("word", col("width") - stop)
    bisected_df = members_df.select("word", "n", "width", inline(halves)).filter(
        start < stop
    )
    return bisected_df.withColumn(
        "block", xxhash64("width", start, stop, *prefix_and_suffix)
    )


def _summarize_neighbours(members_df: DataFrame) -> DataFrame:
    """For each ``word`` with neighbours, return their count ``n_near`` and the most frequent one as ``best``."""

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = pa.RecordBatch.from_struct_array(batch["members"].flatten())
            block_fields = (
                batch["members"].value_lengths(),
                batch["width"],
                batch["first"],
                batch["stop"],
            )
            sort_order = pc.sort_indices(
                members, [("n", "descending"), ("word", "ascending")]
            ).to_numpy()
            ranks = sort_order.argsort()
            n_near = np.zeros(len(members), np.int64)
            best_ranks = np.full(len(members), len(members))
            words = members["word"].to_numpy(zero_copy_only=False)
            for pairs in find_single_edit_pairs(
                words,
                WordBlocks(
                    *(field.to_numpy().astype(np.int64) for field in block_fields)
                ),
            ):
                for word_idx, neighbour_idx in (pairs, pairs[::-1]):
                    np.add.at(n_near, word_idx, 1)
                    np.minimum.at(best_ranks, word_idx, ranks[neighbour_idx])
            matched_idx = np.flatnonzero(n_near)
            columns = [
                members["word"].take(matched_idx),
                n_near[matched_idx],
                *members.take(sort_order[best_ranks[matched_idx]]).columns,
            ]
            yield pa.record_batch(columns, ["word", "n_near", "near", "near_n"])

    member_list = collect_list(struct("word", "n")).alias("members")
    blocks_df = (
        members_df.groupBy("block", "width", "first", "stop")
        .agg(member_list)
        .filter(size("members") > 1)
    )
    summaries_df = blocks_df.mapInArrow(
        summarize_partition, "word string, n_near long, near string, near_n long"
    )
    best_neighbour = F.min(struct((-col("near_n")).alias("minus_n"), "near"))
    return summaries_df.groupBy("word").agg(
        F.sum("n_near").alias("n_near"), best_neighbour.alias("best")
    )


def _resolve_roots_by_level(linked_df: DataFrame) -> Iterator[DataFrame]:
    """Yield words with their ``root`` breadth-first: the roots, then the words whose ``form`` is a root, and so on.

    Counts shrink by a fixed ratio at each level, so the depth is logarithmic. A third of all words may descend from
    one root, but the join key is ``form``, whose fan-out is limited to its direct neighbours.
    """
    level_df = linked_df.filter("form IS NULL").withColumn("root", col("word"))
    while True:
        yield level_df
        level_df = materialize(
            linked_df.join(level_df.select(col("word").alias("form"), "root"), "form")
        )
        if level_df.isEmpty():
            return
