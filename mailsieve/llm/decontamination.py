"""Find benchmark passages in training documents using spaced seeds, allowing for word substitutions.

Document seeds are joined to benchmark seeds, and every hit is verified (see ``spaced_seeds``).

Many items may share a passage, such as an instruction, and many documents may contain it. Documents are therefore
matched to *classes* of items that share a passage, and a separate membership table maps classes to items. A hot
seed, one that occurs in many different contexts, is not compared with each context. Instead, the windows around it
are looked up by their masked variants, at a cost that is independent of the number of items.
"""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    bit_xor,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    greatest,
    lit,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from mailsieve.llm.joins import left_join_annotations, document_key, unwrap_rows
from mailsieve.llm.spaced_seeds import (
    OverlapRule,
    masked_variant_hashes,
    extract_seeds,
    verify_hits,
    extract_seed_windows,
)
from mailsieve.operators.lookup import Lookup
from mailsieve.storage import materialize

# Shorter items, such as 'Paris' or 'none of the above', occur in clean text by chance.
MIN_CONTAMINATION_WORDS = 5
# When counting items, classes up to this size are expanded per document. Larger ones are counted once for all documents.
_MAX_EXPANDED_CLASS_SIZE = 8


class BenchmarkMatches(NamedTuple):
    """Matches between documents and a benchmark. Each table grows with only one of the two inputs."""

    # Columns: the document ``key`` (which includes its ``id``), the matched ``class_id``, ``first_word``, ``end_word``.
    hits: DataFrame
    # Columns: ``class_id``, the class size ``n_items``, and ``item_id``, with one row per member.
    members: DataFrame


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    id_col: str = "doc_id",
    text_col: str = "text",
    max_sites: int | None = None,
) -> BenchmarkMatches:
    """Return every document span that overlaps a benchmark item, with the class of items that share that overlap.

    A hit is compared with at most ``max_sites`` contexts of its seed, which defaults to the number of masked variants
    per window. Seeds with more contexts are verified through those variants. Both paths find the same overlaps.

    ``benchmark`` has the columns ``item_id`` and ``text``, and may be of any size. Null and empty texts never match,
    and an empty table yields no hits. Null ids are treated like any other id, and duplicate rows count once. Texts
    are never truncated, and no other column is read.
    """
    sites, seed_index, candidates = _build_seed_tables(
        docs, benchmark, rule, id_col, text_col
    )
    max_sites = (
        math.comb(rule.window, rule.substitutions) if max_sites is None else max_sites
    )
    seed_stats = seed_index.groupBy("seed").agg(
        count("*").alias("n_sites"), collect_set("length").alias("lengths")
    )
    hot_seeds = Lookup(
        materialize(seed_stats.filter(col("n_sites") > max_sites).drop("n_sites")),
        "seed",
    )

    sites, seed_index = (hot_seeds.join(df, "left") for df in (sites, seed_index))
    classes, members = _build_item_classes(sites.filter("lengths IS NULL"), "site")
    seed_hits = Lookup(
        materialize(seed_index.join(classes, "site").drop("lengths", "site")), "seed"
    ).join(candidates)
    verified = verify_hits(seed_hits.withColumnRenamed("class_id", "site"), rule)
    hits = verified.selectExpr(
        "owner AS key", "site AS class_id", "first_word", "end_word"
    )
    if not hot_seeds.table.isEmpty():
        hot_candidates = hot_seeds.join(candidates).withColumn(
            "length", explode("lengths")
        )
        window_matches = _match_windows(
            hot_candidates, sites.filter("lengths IS NOT NULL"), rule
        )
        hits = hits.union(window_matches.hits)
        members = members.union(window_matches.members)
    return BenchmarkMatches(hits.distinct(), members.distinct())


def measure_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    id_col: str = "doc_id",
    text_col: str = "text",
    max_sites: int | None = None,
) -> DataFrame:
    """Add ``n_items``, the number of items that a row overlaps, and ``longest_overlap``, measured in words.

    Windows that share words are merged into one overlap, while an item shorter than a window is measured separately.
    Both columns are 0 where ``find_benchmark_matches`` finds nothing. All rows are returned, including duplicates.
    Existing columns with either name are replaced, and all others are preserved.
    """
    hits, members = find_benchmark_matches(
        docs, benchmark, rule, id_col, text_col, max_sites
    )
    doc_matches = materialize(
        hits.groupBy("key").agg(
            _longest_overlap(rule), collect_set("class_id").alias("class_ids")
        )
    )
    annotations = doc_matches.drop("class_ids").join(
        _count_distinct_items(doc_matches, materialize(members)), "key"
    )
    new_columns = {
        name: coalesce(name, lit(0)) for name in ("n_items", "longest_overlap")
    }
    return unwrap_rows(
        left_join_annotations(docs, document_key(id_col, text_col), annotations),
        new_columns,
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    id_col: str = "doc_id",
    text_col: str = "text",
    min_overlap_words: int = MIN_CONTAMINATION_WORDS,
) -> DataFrame:
    """Drop rows whose longest overlap (see ``measure_overlaps``) is at least ``min_overlap_words`` words."""
    annotations = (
        find_benchmark_matches(docs, benchmark, rule, id_col, text_col)
        .hits.groupBy("key")
        .agg(_longest_overlap(rule))
    )
    annotated = left_join_annotations(docs, document_key(id_col, text_col), annotations)
    return annotated.filter(
        coalesce("longest_overlap", lit(0)) < min_overlap_words
    ).select("row.*")


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``overlaps``: the ``item_id``, ``first_word`` and exclusive ``end_word`` of each alignment with an item.

    This lists every item of a shared passage for every document, so it is intended for inspecting flagged documents.
    Nulls, empty texts and duplicates are handled as in ``find_benchmark_matches``. Every row gets an array, which may
    be empty. An existing ``overlaps`` column is replaced, and all others are preserved.
    """
    sites, seed_index, candidates = _build_seed_tables(
        docs, benchmark, rule, id_col, text_col
    )
    occurrences = sites.select(
        "site", col("owner").alias("item_id"), col("position").alias("item_position")
    )
    alignments = (
        Lookup(occurrences, "site")
        .join(verify_hits(Lookup(seed_index, "seed").join(candidates), rule))
        .groupBy(
            col("owner").alias("key"), "item_id", col("position") - col("item_position")
        )
        .agg(
            F.min("first_word").alias("first_word"), F.max("end_word").alias("end_word")
        )
    )
    annotations = alignments.groupBy("key").agg(
        collect_set(struct("item_id", "first_word", "end_word")).alias("found")
    )
    annotated = left_join_annotations(docs, document_key(id_col, text_col), annotations)
    return unwrap_rows(annotated, {"overlaps": coalesce(sort_array("found"), array())})


def _build_seed_tables(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule, id_col: str, text_col: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the item seeds, an index of each distinct ``site`` (seed and context), and the candidate document seeds."""
    items = benchmark.select(col("item_id").alias("owner"), "text")
    sites = materialize(
        extract_seeds(items, rule)
        .distinct()
        .withColumn("site", xxhash64("seed", "context"))
    )
    seed_index = materialize(
        sites.select(
            "seed", "site", "length", col("context").alias("item_context")
        ).distinct()
    )
    texts = docs.select(
        document_key(id_col, text_col).alias("owner"), col(text_col).alias("text")
    )
    return (
        sites,
        seed_index,
        materialize(extract_seeds(texts, rule, seed_index).drop("length")),
    )


def _build_item_classes(
    occurrences: DataFrame, passage_col: str
) -> tuple[DataFrame, DataFrame]:
    """Return each passage's ``class_id``, a hash of its set of ``owner`` values, and the class membership table."""
    passage_items = occurrences.select(
        passage_col, col("owner").alias("item_id")
    ).distinct()
    aggregates = bit_xor(xxhash64("item_id")).alias("class_id"), count("*").alias(
        "n_items"
    )
    classes = materialize(passage_items.groupBy(passage_col).agg(*aggregates))
    representatives = classes.groupBy("class_id", "n_items").agg(
        F.min(passage_col).alias(passage_col)
    )
    members = (
        Lookup(representatives, passage_col)
        .join(passage_items)
        .select("class_id", "n_items", "item_id")
    )
    return classes.drop("n_items"), members


def _match_windows(
    candidates: DataFrame, sites: DataFrame, rule: OverlapRule
) -> BenchmarkMatches:
    """Join the document and item seed windows on their masked variants. Each distinct window is looked up once."""
    variant = explode(masked_variant_hashes("words", rule)).alias("variant")
    classes, members = _build_item_classes(
        extract_seed_windows(sites, rule).select("owner", variant), "variant"
    )
    windows = materialize(extract_seed_windows(candidates, rule))
    variant_matches = Lookup(classes, "variant").join(
        windows.select("words").distinct().select("words", variant)
    )
    window_classes = materialize(
        variant_matches.groupBy("words").agg(collect_set("class_id").alias("class_ids"))
    )
    hits = (
        Lookup(window_classes, "words")
        .join(windows)
        .withColumn("class_id", explode("class_ids"))
    )
    return BenchmarkMatches(
        hits.selectExpr("owner AS key", "class_id", "first_word", "end_word"), members
    )


def _longest_overlap(rule: OverlapRule) -> Column:
    """Return an aggregate expression for the length in words of the longest overlap among a document's hits."""

    def merge_span(acc: Column, span: Column) -> Column:
        start = when(span.first_word < acc.end, acc.first).otherwise(span.first_word)
        end = greatest(acc.end, span.end_word)
        return struct(
            start.alias("first"),
            end.alias("end"),
            greatest(acc.longest, end - start).alias("longest"),
        )

    length = col("end_word") - col("first_word")
    windows = sort_array(
        collect_set(when(length >= rule.window, struct("first_word", "end_word")))
    )
    merged = aggregate(
        windows, expr("named_struct('first', 0L, 'end', 0L, 'longest', 0L)"), merge_span
    )
    return greatest(F.max(length), merged["longest"]).alias("longest_overlap")


def _count_distinct_items(doc_matches: DataFrame, members: DataFrame) -> DataFrame:
    """Count the distinct items across the ``class_ids`` of each ``key``.

    Documents that match the same set of large classes share a *profile*, whose items are counted once. Each document
    then adds the items from its small classes that are not already in its profile.
    """
    members = members.withColumn("item", xxhash64("item_id"))
    is_small = col("n_items") <= _MAX_EXPANDED_CLASS_SIZE
    class_items = members.groupBy("class_id").agg(
        collect_list(when(is_small, col("item"))).alias("items")
    )
    doc_classes = Lookup(class_items, "class_id").join(
        doc_matches.select("key", explode("class_ids").alias("class_id"))
    )
    per_document = doc_classes.groupBy("key").agg(
        array_distinct(flatten(collect_list("items"))).alias("items"),
        sort_array(collect_set(when(size("items") == 0, col("class_id")))).alias(
            "profile"
        ),
    )
    if (large_class_members := members.filter(~is_small)).isEmpty():
        return per_document.select("key", size("items").alias("n_items"))

    per_document = materialize(
        per_document.withColumn("profile_id", xxhash64("profile"))
    )
    profiles = per_document.select(
        "profile_id", explode("profile").alias("class_id")
    ).distinct()
    profile_items = materialize(
        profiles.join(large_class_members, "class_id")
        .select("profile_id", "item")
        .distinct()
    )
    profile_sizes = Lookup(
        profile_items.groupBy("profile_id").agg(count("*").alias("n_items")),
        "profile_id",
    )
    pair_key = xxhash64("profile_id", "item").alias("pair")
    doc_items = per_document.withColumn("item", explode("items")).select(
        "key", pair_key
    )
    extra_counts = (
        Lookup(profile_items.select(pair_key, lit(0).alias("n_items")), "pair")
        .join(doc_items, "left")
        .fillna(1, ["n_items"])
    )
    counts = (
        profile_sizes.join(per_document)
        .select("key", "n_items")
        .union(extra_counts.select("key", "n_items"))
    )
    return counts.groupBy("key").agg(F.sum("n_items").cast("int").alias("n_items"))
