"""Exact substring deduplication: remove long word sequences repeated in a corpus, using sharded Aho-Corasick automata.

A single automaton of all repeated passages would not fit on one machine, and scanning every document against every
shard would be quadratic in corpus size. Identical word windows have identical anchors (see ``windows``), so passages
are sharded by anchor, and each document segment is scanned only by the shard that can match it (see ``automata``).

- Anchors are counted first, without the text. A segment whose anchor occurs once cannot match and is not shuffled.
- Segments of a skewed anchor are split by where they differ from its most frequent segment, the *pivot*. Parts with
  the same difference get a new anchor, and parts with no difference go into small buckets, each with a copy of the
  pivot.
"""

from collections.abc import Iterator
from functools import lru_cache, partial, reduce
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    lit,
    struct,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from mailsieve.errors import InputError
from mailsieve.llm.arrays import RollingHash, runs
from mailsieve.llm.automata import MAX_DISTINCT_WORDS, locate_repeats, merge_spans
from mailsieve.llm.joins import (
    left_join_annotations,
    document_key,
    join_salted,
    unwrap_rows,
)
from mailsieve.llm.windows import SegmentBatch, split_at_anchors, split_by_pivot
from mailsieve.operators.lookup import Lookup
from mailsieve.storage import materialize

# Small groups share an automaton up to this size. Root edges are scanned linearly, so larger automata are slower.
_SHARD_BYTES = 2**15
_SEGMENTS_PER_BATCH = 2**13
_SEGMENT_COLUMNS = ["key", "offset", "anchor", "text"]
_SPAN_TYPE = pa.struct([("start", pa.int64()), ("end", pa.int64())])


def remove_repeated_phrases(
    docs: DataFrame,
    min_words: int = 35,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_group: int = 1024,
) -> DataFrame:
    """Remove every word covered by a window of ``min_words`` words that occurs more than once in the corpus.

    Text is split on ASCII whitespace and words are compared without normalization. Adds ``n_words`` (the word count),
    ``removed_spans`` (maximal spans as word indices, end exclusive) and ``kept_text`` (the remaining words joined with
    spaces). All occurrences are removed, including overlapping ones, and matches never cross document boundaries.
    Each automaton is built from at most about ``max_group`` segments; this setting does not affect the result.

    Null text has no words, text shorter than ``min_words`` loses no words, and long text is never truncated. Every
    row is returned, even if its id is null. Duplicate rows count as repeats of each other, and empty input returns an
    empty result. Existing columns with the three output names are overwritten; all others are preserved.
    """
    if (
        min_words < 1
        or not 0 < 2 * min_words * max_group < MAX_DISTINCT_WORDS - _SHARD_BYTES
    ):
        raise InputError(
            "min_words and max_group must be at least 1, and their product at most half a million"
        )
    key = document_key(id_col, text_col)
    texts = docs.select(key, col(text_col).cast("binary").alias("text"))
    spans = _find_repeated_spans(
        texts.filter("text IS NOT NULL"),
        min_words,
        min_words - min_words // 5,
        max_group,
    )
    spans_by_doc = spans.groupBy("key").agg(
        collect_set(struct("start", "end")).alias("spans")
    )

    result = _remove_spans(col("row")[text_col].cast("binary"), col("spans"))
    output_cols = {
        name: col("outcome")[name] for name in ("n_words", "removed_spans", "kept_text")
    }
    return unwrap_rows(
        left_join_annotations(docs, key, spans_by_doc).withColumn("outcome", result),
        output_cols,
    )


def _find_repeated_spans(
    texts: DataFrame, width: int, slack: int, max_group: int
) -> DataFrame:
    """Return the ``key``, ``start`` and ``end`` of spans that cover exactly the repeated windows."""
    segments = materialize(
        _segments_with_shared_anchors(texts, width, slack, max_group)
    )
    ready_dfs = []
    while True:
        ready_dfs.append(segments.filter("NOT is_crowded").select(_SEGMENT_COLUMNS))
        if (skewed := segments.filter("is_crowded")).isEmpty():
            return _match_segments_by_shard(reduce(DataFrame.union, ready_dfs), width)
        pivots = Lookup(materialize(_select_pivots(skewed)), "anchor")
        parts = materialize(
            _split_segments(
                pivots.join(skewed).sortWithinPartitions("anchor"),
                width,
                slack,
                max_group,
            )
        )

        matching = parts.filter("difference IS NULL")
        pivot_copies = pivots.join(matching.select("anchor", "lot").distinct()).select(
            "lot", "pivot.*"
        )
        ready_dfs += [
            df.withColumn("anchor", col("lot")).select(_SEGMENT_COLUMNS)
            for df in (matching, pivot_copies)
        ]

        differing = parts.filter("difference IS NOT NULL").withColumn(
            "anchor", xxhash64("anchor", "difference")
        )
        skew_flags = differing.groupBy("anchor").agg(
            (count("*") > max_group).alias("is_crowded")
        )
        segments = (
            Lookup(materialize(skew_flags.filter("is_crowded")), "anchor")
            .join(differing, "left")
            .fillna(False)
        )


def _select_pivots(segments: DataFrame) -> DataFrame:
    """Return each ``anchor``'s ``pivot``: the first copy of its most frequent segment, with the count ``n_copies``."""
    first_occurrence = F.min(struct("key", "offset")).alias("first")
    variants = segments.groupBy("anchor", "text").agg(
        count("*").alias("n_copies"), first_occurrence
    )
    sort_key = struct(
        "n_copies",
        F.length("text").alias("length"),
        "first.key",
        "first.offset",
        "text",
    )
    return variants.groupBy("anchor").agg(F.max(sort_key).alias("pivot"))


def _split_segments(
    segments: DataFrame, width: int, slack: int, max_group: int
) -> DataFrame:
    """Split segments into parts with at most one ``difference`` from their ``pivot``, and bucket them by ``lot``."""

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cached_split = lru_cache(max_group)(
            partial(
                _split_segment_by_pivot, width=width, slack=slack, hasher=RollingHash()
            )
        )
        for batch in batches:
            inputs = zip(
                *(batch[name].to_pylist() for name in ("text", "pivot", "is_pivot"))
            )
            if records := [
                (row_idx, *part)
                for row_idx, args in enumerate(inputs)
                for part in cached_split(*args)
            ]:
                row_indices, *arrays = map(
                    pa.array, zip(*records), [pa.int64()] * 3 + [pa.binary()]
                )
                sources = batch.select(["key", "offset", "anchor"]).take(row_indices)
                yield pa.record_batch(
                    sources.columns + arrays,
                    [*sources.column_names, "start", "difference", "text"],
                )

    is_pivot = "pivot.n_copies = 1 AND text = pivot.text AS is_pivot"
    with_pivot = segments.selectExpr(
        "key", "offset", "anchor", "text", "pivot.text AS pivot", is_pivot
    )
    fields_ddl = "offset long, anchor long, start long, difference long, text binary"
    bucket_id = xxhash64(
        "anchor", lit("lot"), expr(f"monotonically_increasing_id() DIV {max_group}")
    )
    parts = with_pivot.mapInArrow(
        split_batches, f"{_key_field_ddl(segments)}, {fields_ddl}"
    )
    return parts.withColumns({"offset": expr("offset + start"), "lot": bucket_id})


def _split_segment_by_pivot(
    text: bytes,
    pivot: bytes,
    is_pivot: bool,
    width: int,
    slack: int,
    hasher: RollingHash,
) -> list[tuple]:
    """Return the start word index, difference and text of each part.

    A window that occurs anywhere in the pivot has no difference, so periodic text stays in one part. A pivot with no
    duplicates must not match itself, so it emits an empty part that only ensures its bucket exists.
    """

    def is_in_pivot(passage: bytes) -> bool:
        return b" %b " % passage in b" %b " % pivot

    if is_in_pivot(text):
        return [(0, None, b"" if is_pivot else text)]
    words, parts, part_start = text.split(), [], 0
    differences = (
        (
            None
            if is_in_pivot(b" ".join(words[start : start + width]))
            else span.difference or 0
        )
        for span in split_by_pivot(
            _hash_words(words), _hash_words(pivot.split()), width, slack, hasher
        )
        for start in range(span.start, span.end - width + 1)
    )
    for difference, windows in groupby(differences):
        next_start = part_start + len(list(windows))
        parts.append(
            (
                part_start,
                difference,
                b" ".join(words[part_start : next_start + width - 1]),
            )
        )
        part_start = next_start
    return parts


def _segments_with_shared_anchors(
    texts: DataFrame, width: int, slack: int, max_group: int
) -> DataFrame:
    """Return the segments that may contain a repeated window, with ``is_crowded`` flagging skewed anchors."""

    @arrow_udf("array<long>")
    def anchors_udf(contents: pa.Array) -> pa.Array:
        hasher, doc_anchors = RollingHash(), []
        for content in contents:
            batches = _segment_words(content.as_py().split(), width, slack, hasher)
            doc_anchors.append(
                np.concatenate(
                    [
                        np.empty(0, np.int64),
                        *(b.anchor.repeat(1 + b.recurs) for b in batches),
                    ]
                )
            )
        return pa.array(doc_anchors, pa.list_(pa.int64()))

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = RollingHash()
        for batch in batches:
            buffer = []
            for row_idx, (content, shared) in enumerate(
                zip(batch["text"], batch["anchors"])
            ):
                anchors, flags = (
                    field.to_numpy(zero_copy_only=False).tolist()
                    for field in shared.values.flatten()
                )
                words = content.as_py().split()
                skew_by_anchor = dict(zip(anchors, flags))
                for segment_batch in _segment_words(words, width, slack, hasher):
                    for start, length, anchor in zip(
                        *(field.tolist() for field in segment_batch[:3])
                    ):
                        if anchor in skew_by_anchor:
                            text = b" ".join(words[start : start + length])
                            buffer.append(
                                (row_idx, start, anchor, text, skew_by_anchor[anchor])
                            )
                if buffer and (
                    len(buffer) >= _SEGMENTS_PER_BATCH or row_idx == len(batch) - 1
                ):
                    row_indices, *arrays = map(pa.array, zip(*buffer))
                    columns = [batch["key"].take(row_indices), *arrays]
                    yield pa.record_batch(
                        columns, ["key", "offset", "anchor", "text", "is_crowded"]
                    )
                    buffer = []

    with_anchors = materialize(
        texts.select("key", anchors_udf("text").alias("anchors"))
    )
    exploded = with_anchors.select("key", explode("anchors").alias("anchor"))
    counts = exploded.groupBy("anchor").agg(count("*").alias("n_rows"))
    repeated_anchors = materialize(
        counts.filter("n_rows > 1").selectExpr(
            "anchor", "n_rows", f"n_rows > {max_group} AS is_crowded"
        )
    )
    occurrences = join_salted(exploded, repeated_anchors, "anchor", "key")
    anchors_by_doc = occurrences.groupBy("key").agg(
        collect_set(struct("anchor", "is_crowded")).alias("anchors")
    )
    candidates = (
        left_join_annotations(texts, col("key"), anchors_by_doc)
        .filter("anchors IS NOT NULL")
        .select("row.*", "anchors")
    )
    fields_ddl = "offset long, anchor long, text binary, is_crowded boolean"
    return candidates.mapInArrow(
        extract_segments, f"{_key_field_ddl(texts)}, {fields_ddl}"
    )


def _segment_words(
    words: list[bytes], width: int, slack: int, hasher: RollingHash
) -> Iterator[SegmentBatch]:
    return split_at_anchors(_hash_words(words), width, slack, hasher)


def _hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def _match_segments_by_shard(segments: DataFrame, width: int) -> DataFrame:
    """Scan each segment with its anchor's shard automaton and return the ``key``, ``start`` and ``end`` of matches."""

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, offsets, texts = batch["segments"].flatten().flatten()
            group_bounds = np.append(
                0, batch["segments"].value_lengths().to_numpy().cumsum()
            )
            matches = []
            sizes = pc.binary_length(texts).to_numpy()
            for first_group, n_groups in zip(
                *runs((sizes.cumsum() - sizes)[group_bounds[:-1]] // _SHARD_BYTES)
            ):
                shard_bounds = group_bounds[
                    first_group : first_group + n_groups + 1
                ].tolist()
                groups = [
                    texts[start:end].to_numpy(zero_copy_only=False)
                    for start, end in pairwise(shard_bounds)
                ]
                matches += [
                    (shard_bounds[0] + idx, *span)
                    for idx, *span in locate_repeats(groups, width)
                ]
            if matches:
                segment_indices, *span_bounds = map(pa.array, zip(*matches))
                absolute_bounds = (
                    pc.add(offsets.take(segment_indices), bound)
                    for bound in span_bounds
                )
                yield pa.record_batch(
                    [keys.take(segment_indices), *absolute_bounds],
                    ["key", "start", "end"],
                )
            pa.default_memory_pool().release_unused()

    segment_list = collect_list(struct("key", "offset", "text")).alias("segments")
    groups = segments.groupBy("anchor").agg(segment_list).select("segments")
    return groups.mapInArrow(
        match_batches, f"{_key_field_ddl(segments)}, start long, end long"
    )


def _key_field_ddl(df: DataFrame) -> str:
    return f"key {df.schema['key'].dataType.simpleString()}"


def _remove_spans(content: Column, spans: Column) -> Column:
    """Remove ``spans`` from the text and return a struct of the output columns. Null ``spans`` is treated as empty."""
    result_type = pa.struct(
        [
            ("n_words", pa.int64()),
            ("removed_spans", pa.list_(_SPAN_TYPE)),
            ("kept_text", pa.string()),
        ]
    )

    def remove_from_text(
        text: bytes | None, matches: pa.StructArray | None
    ) -> tuple[int, list, bytes]:
        words = (text or b"").split()
        removed = (
            []
            if matches is None
            else merge_spans(
                zip(*(bound.to_numpy().tolist() for bound in matches.flatten()))
            )
        )
        boundaries = [0, *chain.from_iterable(removed), len(words)]
        kept_words = chain.from_iterable(
            words[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        )
        return len(words), removed, b" ".join(kept_words)

    @arrow_udf(
        "n_words long, removed_spans array<struct<start: long, end: long>>, kept_text string"
    )
    def remove_spans_udf(contents: pa.Array, span_lists: pa.Array) -> pa.Array:
        return pa.array(
            [
                remove_from_text(text.as_py(), matches.values)
                for text, matches in zip(contents, span_lists)
            ],
            result_type,
        )

    return remove_spans_udf(content, spans)
