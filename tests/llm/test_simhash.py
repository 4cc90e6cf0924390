"""Test SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from mailsieve.llm import queries
from mailsieve.llm.components import connected_components
from mailsieve.llm.simhash import (
    build_covering_masks,
    drop_near_duplicates,
    link_fingerprints,
    find_near_duplicate_groups,
)
from mailsieve.runtime import create_small_dataframe
from tests.llm.corpus import documents, generate_prose
from tests.support import assert_same_rows, read_table_rows


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_groups(fingerprints, radius=2):
    groups = {fingerprint: {fingerprint} for fingerprint in fingerprints}
    for left, right in combinations(groups, 2):
        if ((left ^ right) % 2**64).bit_count() <= radius and right not in groups[left]:
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return groups


def reference_components(rows):
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    groups = reference_groups(fingerprint for _, fingerprint in doc_fingerprints)
    for doc_id, fingerprint in doc_fingerprints:
        yield doc_id, fingerprint, min(
            (
                other_id
                for other_id, other_fingerprint in doc_fingerprints
                if other_fingerprint in groups[fingerprint] and other_id is not None
            ),
            default=None,
        )


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_covering_masks_tolerate_all_bit_flips_within_radius(radius):
    for fixed_mask in (0, build_covering_masks(radius)[-1]):
        masks, free_bits = build_covering_masks(radius, fixed_mask), [
            1 << bit for bit in range(64) if not fixed_mask >> bit & 1
        ]
        assert all(
            any(not mask & sum(bits) for mask in masks)
            for bits in combinations(free_bits, radius)
        )


def test_oversized_buckets_preserve_connectivity(spark):
    rng = random.Random(0)
    fingerprints = {
        -12345 ^ sum(1 << bit for bit in rng.sample(range(0, 63, 3), rng.randint(2, 5)))
        for _ in range(400)
    }
    edges_df = link_fingerprints(
        create_small_dataframe(
            spark, [(fingerprint,) for fingerprint in fingerprints], "fingerprint long"
        ),
        2,
        max_bucket=6,
    )
    expected = [
        (fingerprint, min(group))
        for fingerprint, group in reference_groups(fingerprints).items()
        if fingerprint != min(group)
    ]
    assert_same_rows(connected_components(edges_df), expected)


def test_connected_components_span_multiple_tasks(spark):
    chain = random.Random(1).sample(range(40), 40)
    edges = sorted(
        [*zip(chain, chain[1:]), *((500, leaf) for leaf in range(100, 300))], key=hash
    )
    expected = [(node, 0) for node in range(1, 40)] + [
        (node, 100) for node in (*range(101, 300), 500)
    ]
    assert_same_rows(
        connected_components(
            create_small_dataframe(spark, edges, "node long, root long"),
            links_per_task=25,
        ),
        expected,
    )


def test_groups_and_drops_near_duplicates_including_edge_cases(
    spark, tiny_arrow_batches
):
    rng = random.Random(2)
    base_text = generate_prose(rng, 80)
    rows = [(i, f"{base_text} {i}") for i in range(20)] + [
        (i, "Hot copy") for i in range(100, 300)
    ]
    rows += [
        (30, None),
        (31, ""),
        (32, " \t\n"),
        (33, "HOT\x0bcopy"),
        (34, "É a\xa0b"),
        (35, "é a\xa0b"),
        (36, generate_prose(rng, 4500)),
    ]
    rows += [(40, "a row that repeats")] * 3 + [
        (40, "another text"),
        (None, "hot copy"),
        (None, "all alone"),
    ]
    docs = documents(spark, rows, ["key", "first", "stays", "row"])
    expected = list(reference_components(rows))
    actual = find_near_duplicate_groups(docs).collect()
    assert Counter(
        (doc_id, fingerprint % 2**64, canonical_id)
        for doc_id, fingerprint, canonical_id in actual
    ) == Counter(expected)
    assert len({canonical_id for doc_id, _, canonical_id in expected[:20]}) < len(
        {fingerprint for _, fingerprint, _ in expected[:20]}
    )

    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        {
            row
            for row, (doc_id, _, canonical_id) in zip(rows, expected)
            if doc_id == canonical_id
        },
    )


def test_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_query_matches_brute_force(spark, tiny_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(tiny_dir, "documents")
    ]
    expected = [
        (doc_id, f"{fingerprint:016x}", canonical_id)
        for doc_id, fingerprint, canonical_id in reference_components(rows)
    ]
    assert_same_rows(queries.near_duplicates(spark, tiny_dir), expected)
