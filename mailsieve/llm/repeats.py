"""Exact substring deduplication of a corpus using partitioned suffix arrays.

A suffix array of the whole corpus would not fit on one machine. Identical windows have the same anchor (see
``windows``), so the corpus is partitioned by anchor into small groups of segments, each with its own suffix array in
which identical windows are adjacent.

- Anchors are counted first, without the text. Only segments with a repeated anchor are shuffled.
- Identical texts and segments are deduplicated before grouping.
- A group that is still oversized is split by where its segments differ from the most frequent one (the pivot). This
  separates near-duplicates immediately, and each segment yields at most three parts, so the row count stays
  proportional to the input.
"""

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    unhex,
    when,
)

from mailsieve.errors import InputError
from mailsieve.llm.arrays import RollingHash
from mailsieve.llm.joins import (
    left_join_annotations,
    document_key,
    join_salted,
    unwrap_rows,
)
from mailsieve.llm.windows import (
    SegmentBatch,
    SegmentPart,
    split_at_anchors,
    split_by_pivot,
    find_repeated_spans,
)
from mailsieve.operators.lookup import Lookup
from mailsieve.storage import materialize

_SLACK_DIVISOR = 5
_SEGMENTS_PER_BATCH = 2**13
_SEGMENTS_PER_TASK = 2**12
_SEGMENT_FIELDS_DDL = "start long, length long, anchor long, recurs boolean"
_PIVOT_FIELDS = [f"pivot.{name} AS pivot_{name}" for name in ("key", "start", "bytes")]


def remove_repeated_substrings(
    docs: DataFrame,
    min_bytes: int = 400,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_group: int = 256,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` UTF-8 bytes that occurs more than once in the corpus.

    Adds ``removed_spans``, the maximal removed ranges as end-exclusive byte offsets, and ``kept_bytes``, which may
    not be valid UTF-8. All occurrences are removed, including overlapping ones, and matches never cross document
    boundaries. ``max_group`` caps the number of segments collected per group and does not affect the result.

    Null text is treated as empty, texts shorter than ``min_bytes`` are unchanged, and long texts are never truncated.
    Every row is returned, even if its id is null. Duplicate rows count as repeats of each other, and empty input
    gives empty output. Other columns are preserved unless they share a name with one of the two added columns.
    """
    if min_bytes < 1 or max_group < 1:
        raise InputError("min_bytes and max_group must be at least 1")
    key = document_key(id_col, text_col)
    texts = docs.select(
        key,
        lit(0).cast("long").alias("start"),
        col(text_col).cast("binary").alias("bytes"),
    )
    eligible_texts = texts.filter(length("bytes") >= min_bytes)
    spans = reduce(
        DataFrame.union, _find_repeated_spans(eligible_texts, min_bytes, max_group)
    )
    spans_by_key = spans.groupBy("key").agg(
        collect_set(struct("start", "end")).alias("stretches")
    )

    text_bytes = coalesce(col("row")[text_col].cast("binary"), lit(b""))
    result = _remove_spans(
        when(col("stretches").isNotNull(), text_bytes), sort_array("stretches")
    )
    new_columns = {
        "removed_spans": col("outcome.spans"),
        "kept_bytes": coalesce("outcome.kept", text_bytes),
    }
    return unwrap_rows(
        left_join_annotations(docs, key, spans_by_key).withColumn("outcome", result),
        new_columns,
    )


def _find_repeated_spans(
    texts: DataFrame, width: int, max_group: int
) -> Iterator[DataFrame]:
    """Yield DataFrames of ``key``, ``start`` and ``end`` whose union covers exactly the repeated windows."""
    digests = materialize(texts.select("key", "start", *_end_and_digest_columns()))
    digest_counts = digests.groupBy("digest").agg(
        F.min("key").alias("first"), count("*").alias("n_rows")
    )
    duplicates = materialize(
        join_salted(
            digests, materialize(digest_counts.filter("n_rows > 1")), "digest", "key"
        )
    )
    yield duplicates.select("key", "start", "end")

    redundant_keys = (
        duplicates.filter("key != first")
        .select("key", lit(True).alias("is_spare"))
        .distinct()
    )
    distinct_texts = (
        left_join_annotations(texts, col("key"), redundant_keys)
        .filter("is_spare IS NULL")
        .select("row.*")
    )
    slack = width - width // 4
    segments = _segments_with_shared_anchors(distinct_texts, texts, width, slack)
    levels = list(_refine_segments(segments, width, slack, max_group))

    # A segment is a duplicate unless it is the only occurrence of its variant. The keys of those singletons are
    # never frequent, so they do not skew the anti join.
    join_keys = ["key", "start", "anchor"]
    segment_spans = reduce(
        DataFrame.union,
        [
            level.segments.selectExpr(*join_keys, "start + length AS end")
            for level in levels
        ],
    )
    singletons = reduce(
        DataFrame.union,
        [level.variants.filter("n_rows = 1").select(*join_keys) for level in levels],
    )
    yield segment_spans.filter("anchor IS NOT NULL").join(
        singletons, join_keys, "left_anti"
    ).drop("anchor")
    yield segment_spans.filter("anchor IS NULL").drop("anchor")
    searchable = reduce(DataFrame.union, [level.settled for level in levels])
    n_searchable = sum(level.n_settled for level in levels)
    yield materialize(
        _search_groups(searchable, width, _choose_num_partitions(texts, n_searchable))
    )


class _RefinementLevel(NamedTuple):
    """The output of one refinement iteration.

    ``variants`` holds the distinct ``segments``, and ``settled`` the variants whose groups are small enough to
    search. A segment with a null anchor is already known to be repeated and has no variant.
    """

    segments: DataFrame
    variants: DataFrame
    settled: DataFrame
    n_settled: int


def _refine_segments(
    segments: DataFrame, width: int, slack: int, max_group: int
) -> Iterator[_RefinementLevel]:
    """Deduplicate and split segments until no group is oversized. Each level extends the bytes a group shares."""
    while True:
        segments = materialize(segments)
        n_partitions = _choose_num_partitions(segments, segments.count())
        variants = materialize(
            _deduplicate_segments(segments.filter("anchor IS NOT NULL")).coalesce(
                n_partitions
            )
        )
        most_frequent = F.max(
            struct("n_rows", length("bytes"), "key", "start", "bytes")
        ).alias("pivot")
        group_sizes = variants.groupBy("anchor").agg(count("*").alias("crowd"))
        oversized_groups = materialize(
            group_sizes.filter(col("crowd") > max_group).coalesce(n_partitions)
        )
        if not (n_to_split := oversized_groups.agg(F.sum("crowd")).first()[0]):
            yield _RefinementLevel(segments, variants, variants, variants.count())
            return
        pivots = (
            Lookup(oversized_groups, "anchor")
            .join(variants)
            .groupBy("anchor")
            .agg(most_frequent)
        )
        pivots = materialize(pivots.coalesce(n_partitions)).selectExpr(
            "anchor", *_PIVOT_FIELDS
        )
        with_pivots = Lookup(pivots, "anchor").join(variants, "left")
        searchable = with_pivots.filter("pivot_bytes IS NULL").select(*variants.columns)
        yield _RefinementLevel(
            segments, variants, searchable, variants.count() - n_to_split
        )
        segments = _split_variants(
            with_pivots.filter("pivot_bytes IS NOT NULL").coalesce(
                _choose_num_partitions(segments, n_to_split)
            ),
            width,
            slack,
        )


def _split_variants(variants: DataFrame, width: int, slack: int) -> DataFrame:
    """Split each variant where it differs from its group's pivot. Parts with the same difference share a new anchor."""

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = RollingHash()
        for batch in batches:
            pairs = enumerate(
                zip(batch["bytes"].to_pylist(), batch["pivot_bytes"].to_pylist())
            )
            indexed_parts = [
                (row, tuple(part))
                for row, pair in pairs
                for part in split_by_pivot(*pair, width, slack, hasher)
            ]
            row_indices, parts = map(list, zip(*indexed_parts))
            part_type = pa.struct(dict.fromkeys(SegmentPart._fields, pa.int64()))
            yield batch.drop_columns("pivot_bytes").take(row_indices).append_column(
                "part", pa.array(parts, part_type)
            )

    part_fields_ddl = ", ".join(f"{name}: long" for name in SegmentPart._fields)
    parts = variants.mapInArrow(
        split_batches,
        f"{variants.drop('pivot_bytes').schema.toNullable().toDDL()}, part struct<{part_fields_ddl}>",
    )
    variant_position = "named_struct('key', key, 'start', start + part.start)"
    pivot_position = (
        "named_struct('key', pivot_key, 'start', pivot_start + part.start + part.shift)"
    )
    return parts.filter(
        f"part.difference IS NOT NULL OR {variant_position} != {pivot_position}"
    ).selectExpr(
        f"inline(if(part.difference IS NULL, array({variant_position}, {pivot_position}), array({variant_position})))",
        "part.end - part.start AS length",
        "if(part.difference IS NULL, NULL, xxhash64(anchor, part.difference)) AS anchor",
        "false AS recurs",
        "if(part.difference IS NULL, NULL, substring(bytes, part.start + 1, part.end - part.start)) AS bytes",
    )


def _choose_num_partitions(df: DataFrame, n_segments: int) -> int:
    """Choose a partition count. Suffix arrays are built in batches, so a small task costs almost as much as a full one."""
    return max(
        df.sparkSession.sparkContext.defaultParallelism,
        n_segments // _SEGMENTS_PER_TASK,
    )


def _end_and_digest_columns() -> list[Column]:
    return [
        (col("start") + length("bytes")).alias("end"),
        unhex(sha2("bytes", 256)).alias("digest"),
    ]


def _schema_with_key(df: DataFrame, fields_ddl: str) -> str:
    return f"key {df.schema['key'].dataType.simpleString()}, {fields_ddl}"


def _segments_with_shared_anchors(
    distinct_texts: DataFrame, texts: DataFrame, width: int, slack: int
) -> DataFrame:
    """Return the segments that may contain a repeated window, with their bytes."""
    segments = materialize(_segment_texts(distinct_texts, width, slack))
    anchor_counts = segments.groupBy("anchor").agg(
        F.sum(1 + col("recurs").cast("int")).alias("n_rows")
    )
    candidates = join_salted(
        segments, materialize(anchor_counts.filter("n_rows > 1")), "anchor", "key"
    )
    candidates_by_key = candidates.groupBy("key").agg(
        collect_set(struct(*SegmentBatch._fields)).alias("cuts")
    )

    def extract_segment_bytes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parent_indices = batch["cuts"].value_parent_indices().to_numpy()
            fields = [
                field.to_numpy(zero_copy_only=False)
                for field in batch["cuts"].flatten().flatten()
            ]
            yield from _iter_segment_batches(
                batch, parent_indices, SegmentBatch(*fields), with_bytes=True
            )

    matched_texts = left_join_annotations(texts, col("key"), candidates_by_key).filter(
        "cuts IS NOT NULL"
    )
    matched_texts = matched_texts.select("row.*", sort_array("cuts").alias("cuts"))
    return matched_texts.mapInArrow(
        extract_segment_bytes,
        _schema_with_key(texts, f"{_SEGMENT_FIELDS_DDL}, bytes binary"),
    )


def _segment_texts(texts: DataFrame, width: int, slack: int) -> DataFrame:
    """Split each text into segments and return their offsets, lengths and anchors."""

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = RollingHash()
        for batch in batches:
            indexed_texts = enumerate(batch["bytes"].to_numpy(zero_copy_only=False))
            indexed_chunks = [
                (row, chunk)
                for row, text in indexed_texts
                for chunk in split_at_anchors(text, width, slack, hasher)
            ]
            row_indices, chunks = zip(*indexed_chunks)
            parent_indices = np.repeat(
                row_indices, [len(chunk.start) for chunk in chunks]
            )
            yield from _iter_segment_batches(
                batch,
                parent_indices,
                SegmentBatch(*map(np.concatenate, zip(*chunks))),
                with_bytes=False,
            )

    return texts.mapInArrow(
        segment_batches, _schema_with_key(texts, _SEGMENT_FIELDS_DDL)
    )


def _iter_segment_batches(
    batch: pa.RecordBatch,
    parent_indices: np.ndarray,
    segments: SegmentBatch,
    with_bytes: bool,
) -> Iterator[pa.RecordBatch]:
    contents = batch["bytes"].to_numpy(zero_copy_only=False) if with_bytes else None
    for offset in range(0, len(parent_indices), _SEGMENTS_PER_BATCH):
        row_indices, starts, lengths, anchors, recurs = (
            field[offset : offset + _SEGMENTS_PER_BATCH]
            for field in (parent_indices, *segments)
        )
        columns = {
            "key": batch["key"].take(row_indices),
            "start": batch["start"].to_numpy()[row_indices] + starts,
        }
        columns |= {"length": lengths, "anchor": anchors, "recurs": recurs}
        if with_bytes:
            slices = zip(
                contents[row_indices], starts.tolist(), (starts + lengths).tolist()
            )
            columns["bytes"] = pa.array(
                [text[start:end] for text, start, end in slices], pa.binary()
            )
        yield pa.record_batch(columns)


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    """Return the first occurrence of each distinct segment, with its occurrence count in ``n_rows``."""
    deduplicated = segments.groupBy("anchor", "bytes").agg(
        F.min(struct("key", "start")).alias("first"),
        F.max("recurs").alias("recurs"),
        count("*").alias("n_rows"),
    )
    return deduplicated.select("first.*", "anchor", "recurs", "bytes", "n_rows")


def _search_groups(variants: DataFrame, width: int, n_partitions: int) -> DataFrame:
    """Find repeated spans by building a suffix array over the segments of each anchor."""

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, segment_starts, contents = batch["segments"].flatten().flatten()
            group_boundaries = (
                batch["segments"].value_lengths().to_numpy().cumsum()[:-1]
            )
            groups = np.split(contents.to_numpy(zero_copy_only=False), group_boundaries)
            for segment_indices, starts, ends in find_repeated_spans(groups, width):
                offsets = segment_starts.to_numpy()[segment_indices]
                yield pa.record_batch(
                    {
                        "key": keys.take(segment_indices),
                        "start": offsets + starts,
                        "end": offsets + ends,
                    }
                )

    groups = variants.groupBy("anchor").agg(
        collect_list(struct("key", "start", "bytes")).alias("segments"),
        F.max("recurs").alias("recurs"),
    )
    candidate_groups = groups.filter((size("segments") > 1) | col("recurs")).select(
        "segments"
    )
    return candidate_groups.coalesce(n_partitions).mapInArrow(
        search_batches, _schema_with_key(variants, "start long, end long")
    )


def _remove_spans(content: Column, sorted_spans: Column) -> Column:
    """Return a struct of the merged ``spans`` and ``kept``, the bytes outside them (null for null content)."""
    span_type = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    result_type = pa.struct([("spans", pa.list_(span_type)), ("kept", pa.binary())])

    @arrow_udf("spans array<struct<start: long, end: long>>, kept binary")
    def merge_and_remove_spans(contents: pa.Array, span_lists: pa.Array) -> pa.Array:
        results = [([], None)] * len(contents)
        for row in np.flatnonzero(contents.is_valid()):
            starts, ends = (
                field.to_numpy() for field in span_lists[row].values.flatten()
            )
            running_max_end = np.maximum.accumulate(ends)
            has_gap = starts[1:] > running_max_end[:-1]
            starts, ends = (
                starts[np.append(True, has_gap)].tolist(),
                running_max_end[np.append(has_gap, True)].tolist(),
            )
            text = contents[row].as_py()
            kept_bytes = b"".join(
                text[start:end] for start, end in zip([0, *ends], [*starts, len(text)])
            )
            results[row] = (list(zip(starts, ends)), kept_bytes)
        return pa.array(results, result_type)

    return merge_and_remove_spans(content, sorted_spans)
