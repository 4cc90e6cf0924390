"""Near-duplicate detection with SimHash and covering LSH (Pagh, 2016), which has no false negatives."""

from collections.abc import Iterator
from functools import reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    inline,
    isnull,
    lit,
    size,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from mailsieve.errors import InputError
from mailsieve.llm.components import connected_components
from mailsieve.llm.joins import left_join_annotations, document_key, join_salted
from mailsieve.operators.lookup import Lookup
from mailsieve.runtime import create_small_dataframe
from mailsieve.storage import materialize

MAX_RADIUS = 7

_HASH_SEED = 42
_SHINGLES_PER_CHUNK = 2**15


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's ``id_col``, 64-bit ``fingerprint`` and ``component_id``, the smallest id in its component.

    Fingerprints are connected when their Hamming distance is at most ``radius``. Null texts and texts without words
    have fingerprint zero and are matched like any other. Duplicate rows each produce an output row. Rows with a null
    id are matched too, but ``component_id`` is null only if every id in the group is null. Other columns are dropped,
    and empty input gives empty output.
    """
    groups_df = _assign_groups(docs, shingle_words, radius, id_col, text_col)
    return groups_df.select(
        col("key.id").alias(id_col),
        "fingerprint",
        col("first.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep one row with the smallest id per group from ``find_near_duplicate_groups``, preserving all columns."""
    groups_df = _assign_groups(docs, shingle_words, radius, id_col, text_col)
    key_counts_df = groups_df.groupBy(
        "key", (col("key") == col("first")).alias("stays")
    ).count()
    annotated_df = left_join_annotations(
        docs,
        document_key(id_col, text_col),
        key_counts_df.filter("NOT stays OR count > 1"),
    )
    return (
        annotated_df.filter("stays IS NULL")
        .union(annotated_df.filter("stays").dropDuplicates(["key"]))
        .select("row.*")
    )


def fingerprint(text: Column, shingle_words: int) -> Column:
    """Compute the signed 64-bit SimHash: the bits set in over half of the XXH64 hashes of the text's word shingles.

    Only A-Z are lowercased, and words are split on ASCII whitespace. A text with fewer than ``shingle_words`` words
    is treated as a single shingle.
    """

    @arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            _compute_simhash(text or b"", shingle_words)
            for text in texts.to_numpy(zero_copy_only=False)
        )
        return pa.array(np.frombuffer(packed, np.int64))

    return simhash_udf(text.cast("binary"))


def build_covering_masks(radius: int, fixed_mask: int = 0) -> list[int]:
    """Build signed masks so that fingerprints within ``radius`` that match under ``fixed_mask`` match under one of them.

    Each free bit is assigned a non-zero vector over GF(2) of length ``radius + 1``, and mask v contains the bits whose
    vectors have an odd dot product with v. For any ``radius`` bits, some non-zero v is orthogonal to all their vectors.
    """
    n_masks = 2 ** (radius + 1) - 1
    free_bits = [
        1 << bit if bit < 63 else -(1 << bit)
        for bit in range(64)
        if not fixed_mask >> bit & 1
    ]
    # Assign the unit vectors first so that every mask gains a bit as long as more than ``radius`` bits are free.
    vectors = sorted(range(1, n_masks + 1), key=int.bit_count)
    return [
        fixed_mask
        + sum(
            bit
            for i, bit in enumerate(free_bits)
            if (vectors[i % n_masks] & v).bit_count() % 2
        )
        for v in vectors
    ]


def link_fingerprints(
    fingerprints_df: DataFrame, radius: int, max_bucket: int = 4096
) -> DataFrame:
    """Return ``(node, root)`` edges with the same connected components as all fingerprint pairs within ``radius``.

    The input must be materialized and have distinct ``fingerprint`` values. Each bucket emits a spanning forest rather
    than all its pairs. A bucket with more than ``max_bucket`` fingerprints is split by applying covering masks to its
    remaining free bits, until too few bits are free for it to be oversized.
    """

    @arrow_udf("array<struct<node: long, root: long>>")
    def spanning_forest_udf(buckets: pa.Array) -> pa.Array:
        forests = [
            list(_spanning_forest(bucket.values.to_numpy(), radius))
            for bucket in buckets
        ]
        return pa.array(
            forests, pa.list_(pa.struct([("node", pa.int64()), ("root", pa.int64())]))
        )

    bucketed_df = reduce(
        DataFrame.union,
        _assign_buckets(fingerprints_df, radius, max(max_bucket, 2**radius)),
    )
    buckets_df = bucketed_df.groupBy("bucket").agg(
        collect_set("fingerprint").alias("members")
    )
    return buckets_df.filter(size("members") > 1).select(
        inline(spanning_forest_udf("members"))
    )


def _assign_groups(
    docs: DataFrame, shingle_words: int, radius: int, id_col: str, text_col: str
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``first``, the smallest key in its group."""
    if shingle_words < 1 or not 0 <= radius <= MAX_RADIUS:
        raise InputError(
            f"shingle_words must be at least 1, and radius from 0 to {MAX_RADIUS}"
        )
    fingerprint_col = fingerprint(col(text_col), shingle_words).alias("fingerprint")
    hashed_df = materialize(
        docs.select(document_key(id_col, text_col), fingerprint_col)
    )
    nulls_last = struct(isnull("key.id").alias("is_unnamed"), "key")
    min_key = F.min(nulls_last).alias("lowest")
    fingerprints_df = materialize(
        hashed_df.groupBy("fingerprint").agg(min_key, count("*").alias("n_rows"))
    )

    roots_df = connected_components(
        link_fingerprints(fingerprints_df, radius)
    ).withColumnRenamed("node", "fingerprint")
    members_df = fingerprints_df.join(roots_df, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    min_keys_df = members_df.groupBy("root").agg(
        F.min("lowest")["key"].alias("first"), count("*").alias("n_rows")
    )
    labels_df = join_salted(
        members_df, materialize(min_keys_df), "root", "fingerprint"
    ).select("fingerprint", "first", "n_rows")
    return join_salted(hashed_df, materialize(labels_df), "fingerprint", "key")


def _assign_buckets(
    fingerprints_df: DataFrame, radius: int, max_bucket: int
) -> Iterator[DataFrame]:
    """Yield one ``(bucket, fingerprint)`` DataFrame per split level, with no bucket larger than ``max_bucket``."""
    masks = lit(build_covering_masks(radius)).cast("array<long>")
    masked_df = fingerprints_df.select("fingerprint", explode(masks).alias("mask"))
    while True:
        bucketed_df = masked_df.withColumn(
            "bucket", xxhash64("mask", col("fingerprint").bitwiseAND(col("mask")))
        )
        sizes_df = bucketed_df.groupBy("bucket").agg(count("*").alias("crowd"))
        oversized_df = materialize(sizes_df.filter(col("crowd") > max_bucket))
        if not oversized_df.count():
            yield bucketed_df.select("bucket", "fingerprint")
            return
        flagged_df = Lookup(oversized_df, "bucket").join(bucketed_df, "left")
        yield flagged_df.filter("crowd IS NULL").select("bucket", "fingerprint")
        pending_df = materialize(
            flagged_df.filter("crowd IS NOT NULL").selectExpr(
                "mask AS fixed", "fingerprint"
            )
        )
        # The number of distinct masks collected to the driver is bounded by the radius alone.
        active_masks = pending_df.select("fixed").distinct().collect()
        refined_masks = [
            (fixed, mask)
            for (fixed,) in active_masks
            for mask in build_covering_masks(radius, fixed)
        ]
        masked_df = pending_df.join(
            broadcast(
                create_small_dataframe(
                    pending_df.sparkSession, refined_masks, "fixed long, mask long"
                )
            ),
            "fixed",
        )
        masked_df = masked_df.select("fingerprint", "mask").distinct()


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_CHUNK):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_CHUNK].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def _spanning_forest(unvisited: np.ndarray, radius: int) -> Iterator[tuple[int, int]]:
    while len(unvisited) > 1:
        root, unvisited = int(unvisited[0]), unvisited[1:]
        frontier = [root]
        while frontier and len(unvisited):
            within_radius = (
                np.bitwise_count((unvisited ^ frontier.pop()).view(np.uint64)) <= radius
            )
            neighbours = unvisited[within_radius].tolist()
            unvisited = unvisited[~within_radius]
            frontier += neighbours
            yield from zip(neighbours, repeat(root))
