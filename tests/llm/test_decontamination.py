"""Test spaced-seed decontamination against a brute-force comparison of all alignments."""

import random
import re
from itertools import combinations

import pytest

from mailsieve.llm import queries
from mailsieve.llm.decontamination import (
    OverlapRule,
    drop_contaminated,
    find_overlaps,
    find_benchmark_matches,
    measure_overlaps,
)
from mailsieve.runtime import create_small_dataframe
from tests.llm.corpus import documents, generate_prose, words, write_corpus
from tests.support import assert_same_rows, read_table_rows


def reference_overlaps(text, item, rule):
    doc_words, item_words = (
        re.findall(r"[^\W_]+", (value or "").lower()) for value in (text, item)
    )
    window_size = min(len(item_words), rule.window)
    max_substitutions = (
        rule.substitutions * window_size // rule.window
        if window_size >= rule.min_words
        else 0
    )
    return window_size > 0 and any(
        sum(
            a != b
            for a, b in zip(
                doc_words[doc_start : doc_start + window_size], item_words[item_start:]
            )
        )
        <= max_substitutions
        for doc_start in range(len(doc_words) - window_size + 1)
        for item_start in range(len(item_words) - window_size + 1)
    )


def benchmark(spark, items):
    return create_small_dataframe(spark, items, "item_id long, text string")


@pytest.mark.parametrize("rule", [OverlapRule(), OverlapRule(9, 0), OverlapRule(17, 3)])
def test_spaced_masks_tolerate_all_allowed_substitutions(rule):
    shifted_masks = [
        {start + offset for offset in mask}
        for mask in rule.spaced_masks
        for start in range(rule.window - mask[-1])
    ]
    for substituted in combinations(range(rule.window), rule.substitutions):
        assert any(positions.isdisjoint(substituted) for positions in shifted_masks)


@pytest.mark.parametrize("route", ["tiny_arrow_batches", "nothing_fits"])
def test_find_overlaps_matches_brute_force(spark, request, route):
    request.getfixturevalue(route)
    rng = random.Random(0)
    rule = OverlapRule(window=9, substitutions=2, min_words=4)
    items = [(i, " ".join(rng.choices("abcd", k=i))) for i in range(16)]
    rows = [(i, " ".join(rng.choices("abcd", k=i))) for i in range(90)]
    actual = find_overlaps(
        documents(spark, rows), benchmark(spark, items), rule
    ).collect()
    expected = {
        (doc_id, item_id)
        for doc_id, text in rows
        for item_id, item in items
        if reference_overlaps(text, item, rule)
    }
    assert {
        (row.doc_id, overlap.item_id) for row in actual for overlap in row.overlaps
    } == expected
    assert 50 < len([pair for pair in expected if pair[1] >= rule.min_words]) < 500


@pytest.mark.parametrize("max_sites", [1, 1000])
def test_hits_joined_to_class_members_match_brute_force_for_any_max_sites(
    spark, max_sites
):
    rng = random.Random(0)
    rule = OverlapRule(window=9, substitutions=2, min_words=4)
    items = [(i, " ".join(rng.choices("abc", k=i % 16))) for i in range(32)]
    rows = [(i, " ".join(rng.choices("abcd", k=i))) for i in range(60)]
    hits_df, members_df = find_benchmark_matches(
        documents(spark, rows), benchmark(spark, items), rule, max_sites=max_sites
    )
    expected = [
        (doc_id, item_id)
        for doc_id, text in rows
        for item_id, item in items
        if reference_overlaps(text, item, rule)
    ]
    assert_same_rows(
        hits_df.join(members_df, "class_id").select("key.id", "item_id").distinct(),
        expected,
    )


def make_texts_with_preamble(n_rows, prefix):
    """Return (id, text) rows with a shared 15-word preamble followed by 15 unique words."""
    preamble = [f"shared{pos}" for pos in range(15)]
    return [
        (i, " ".join(preamble + [f"{prefix}{i}x{pos}" for pos in range(15)]))
        for i in range(n_rows)
    ]


def test_shared_preamble_matches_one_class_without_pairwise_expansion(spark):
    hits_df, members_df = find_benchmark_matches(
        documents(spark, make_texts_with_preamble(300, "d")),
        benchmark(spark, make_texts_with_preamble(300, "q")),
    )
    # Five windows contain at least 11 preamble words, and two longer spans fall entirely within the preamble.
    (class_id, n_hits), *other_classes = hits_df.groupBy("class_id").count().collect()
    assert n_hits == (5 + 2) * 300 and not other_classes
    member_rows = members_df.collect()
    assert (
        sorted(row.item_id for row in member_rows if row.class_id == class_id)
        == list(range(300))
        and len(member_rows) == 600
    )


def test_items_are_counted_once_across_large_and_small_classes(spark):
    items = make_texts_with_preamble(20, "q")
    unrelated_item = " ".join(words(random.Random(4), 14))
    rows = [
        *make_texts_with_preamble(1, "d"),
        (1, items[3][1]),
        (2, f"{items[3][1]} a b c d e {unrelated_item}"),
        (3, unrelated_item),
        (3, unrelated_item),
        (4, None),
    ]
    docs = documents(spark, rows, ["key", "n_items"])
    overlaps_df = measure_overlaps(
        docs, benchmark(spark, [*items, (None, unrelated_item)]), max_sites=4
    )
    expected = [
        (0, 20, 17),
        (1, 20, 30),
        (2, 21, 30),
        (3, 1, 14),
        (3, 1, 14),
        (4, 0, 0),
    ]
    assert_same_rows(
        overlaps_df.select("doc_id", "n_items", "longest_overlap"), expected
    )


def test_detects_injected_passages_and_handles_edge_cases(spark):
    rng = random.Random(1)
    item_words = words(rng, 30)
    edited_text = ", ".join(
        "other" if i % 7 == 3 else word.title() for i, word in enumerate(item_words)
    )
    contaminated_rows = [
        (1, "one two " + " ".join(item_words)),
        (2, edited_text),
        (2, edited_text),
        (None, edited_text),
        (3, "x " * 600_000 + edited_text),
    ]
    clean_rows = [
        (4, None),
        (5, ""),
        (6, " ".join(item_words[:10]) + " z" * 9),
        (None, generate_prose(rng, 30)),
        (1, "an id that repeats"),
    ]
    benchmark_df = benchmark(
        spark, [(7, " ".join(item_words))] * 2 + [(8, None), (None, "")]
    )
    docs = documents(
        spark, contaminated_rows + clean_rows, ["key", "whole", "found", "overlaps"]
    )
    overlaps_df = find_overlaps(docs, benchmark_df).selectExpr(
        "doc_id", "inline(overlaps)"
    )
    assert_same_rows(
        overlaps_df,
        [
            (1, 7, 2, 32),
            (2, 7, 0, 30),
            (2, 7, 0, 30),
            (None, 7, 0, 30),
            (3, 7, 600_000, 600_030),
        ],
    )
    assert_same_rows(
        drop_contaminated(docs, benchmark_df),
        [(*row, *["extra"] * 4) for row in clean_rows],
    )


def test_short_item_matches_with_any_single_substitution(spark):
    items, rows, expected = [], [], []
    for size in range(8, 13):
        item_words = [f"w{size}x{pos}" for pos in range(size)]
        items.append((size, " ".join(item_words)))
        rows.append((len(rows), " ".join(item_words[1:])))
        # Generate synthetic quotations with up to two substituted words.
        for substituted in (
            substituted
            for count in range(3)
            for substituted in combinations(range(size), count)
        ):
            expected += [(len(rows), size, 2, 2 + size)] * (len(substituted) < 2)
            quoted_words = [
                "other" if pos in substituted else word
                for pos, word in enumerate(item_words)
            ]
            rows.append((len(rows), " ".join(["one", "two", *quoted_words, "end"])))
    overlaps_df = find_overlaps(documents(spark, rows), benchmark(spark, items))
    assert_same_rows(overlaps_df.selectExpr("doc_id", "inline(overlaps)"), expected)


def test_query_matches_very_short_items_and_items_without_spaces(spark, tmp_path):
    # Synthetic benchmark questions.
    short_item = "Which river runs through old Paris today?"
    cjk_item = "下列哪一条河流经过法国的首都巴黎？"
    texts = [
        f"Quiz: {short_item} Go.",
        short_item.replace("old", "new"),
        f"测验{cjk_item}好",
        cjk_item.replace("河", "江"),
        "法国很美",
    ]
    rows = [(i, text, "", "", 0) for i, text in enumerate(texts)]
    data_dir = write_corpus(
        spark,
        tmp_path,
        documents=rows,
        benchmark=[(1, short_item), (2, cjk_item), (3, "Paris")],
    )
    expected = [
        (0, True, 2, 7),
        (1, False, 1, 1),
        (2, True, 1, 16),
        (3, True, 1, 16),
        (4, False, 0, 0),
    ]
    assert_same_rows(queries.benchmark_overlaps(spark, data_dir), expected)


def test_empty_tables(spark):
    text = "a b c d e f g h i j k l m n"
    assert (
        drop_contaminated(documents(spark, [(1, text)]), benchmark(spark, [])).count()
        == 1
    )
    assert (
        drop_contaminated(documents(spark, []), benchmark(spark, [(1, text)])).count()
        == 0
    )


def test_query_flags_documents_containing_a_benchmark_item(spark, small_dir):
    def normalize_text(row):
        return " ".join(re.findall(r"[^\W_]+", row["text"].lower()))

    items = [normalize_text(row) for row in read_table_rows(small_dir, "benchmark")]
    texts = {
        row["doc_id"]: normalize_text(row)
        for row in read_table_rows(small_dir, "documents")
    }
    expected = [
        (doc_id,)
        for doc_id, text in texts.items()
        if any(item in text for item in items)
    ]
    assert_same_rows(
        queries.benchmark_overlaps(spark, small_dir)
        .filter("contaminated")
        .select("doc_id"),
        expected,
    )
