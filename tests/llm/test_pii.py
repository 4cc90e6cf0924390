"""Test PII detection and redaction against reference regexes. All addresses, numbers and secrets are synthetic."""

import hashlib
import math
import random
import re

from mailsieve.llm import queries
from mailsieve.llm.pii import BootstrapConfig, find_pii, redact_pii
from mailsieve.runtime import create_small_dataframe
from tests.llm.corpus import documents
from tests.support import assert_same_rows, read_table_rows

_PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def reference_spans(text):
    for kind, regex in _PII_PATTERNS.items():
        for match in re.finditer(regex, text or ""):
            digits = [int(digit) for digit in re.findall("[0-9]", match[0])]
            luhn_sum = sum(
                sum(divmod(digit * (1 + pos % 2), 10))
                for pos, digit in enumerate(reversed(digits))
            )
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (kind == "card" and 16 <= len(digits) <= 19 and luhn_sum % 10 == 0)
                or (kind == "phone" and 8 <= len(digits) <= 15)
            ):
                yield kind, *match.span()


def collect_learned_values(pii_df):
    return {
        (span.kind, row.text[span.start : span.end])
        for row in pii_df.collect()
        for span in row.pii_spans
        if span.is_learned
    }


def test_validated_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    fragments = [
        *"..  --+@()_%😀é\n",
        "a",
        "b.c",
        "x@y.z",
        "1",
        "0255",
        "256",
        "1.2.3.4",
        "99999999999",
        "4111 1111 1111 1111",
        "+1 (555) 0100",
    ]
    rows = [
        (i, "".join(rng.choices(fragments, k=rng.randint(0, 25)))) for i in range(1500)
    ]
    rows += [
        (2000, None),
        (None, "x@y.z"),
        (None, "to x@y.z"),
        (2001, "a@b.c_d@e.f"),
        (2001, "a@b.c_d@e.f"),
    ]
    actual = find_pii(documents(spark, rows)).collect()
    assert len(actual) == len(rows)
    for row in actual:
        assert [span[:3] for span in row.pii_spans if not span.is_learned] == list(
            reference_spans(row.text)
        ), row.text


def test_redaction_handles_very_long_texts(spark):
    texts = [
        "7" * 200_000,
        "1 " * 100_000,
        "a" * 200_000 + "@",
        "x@" + "a." * 50_000 + "z",
        "é x@y.z " * 20_000,
    ]
    expected = [*texts[:3], "[EMAIL]", "é [EMAIL] " * 20_000]
    assert_same_rows(
        redact_pii(documents(spark, enumerate(texts))), enumerate(expected)
    )


def test_bootstrap_propagates_confidence_from_seeds_to_new_patterns(spark):
    local_numbers = [f"555-01{i:02}" for i in range(40)]
    texts = [f"please call +1 202 555 {i:04} today" for i in range(160)]
    texts += [f"please call {value} today" for value in local_numbers] + [
        f"our hotline: {value}" for value in local_numbers
    ]
    texts += [
        "our hotline: EXT-77123",
        "please call nobody today",
        "order 123456 shipped",
        "order +1 202 555 0001 shipped",
    ]
    docs = documents(spark, enumerate(texts))
    assert collect_learned_values(find_pii(docs)) == {
        ("phone", value) for value in (*local_numbers, "EXT-77123")
    }
    assert collect_learned_values(
        find_pii(docs, bootstrap=BootstrapConfig(max_steps=1))
    ) == {("phone", value) for value in local_numbers}


def test_bootstrap_learns_from_custom_seeds_but_not_duplicate_values(spark):
    values = [f"ZZ{i:07}" for i in range(22)]
    seeds_df = create_small_dataframe(
        spark,
        [("passport", value) for value in values[:20]],
        "kind string, value string",
    )
    texts = (
        [f"passport no. {value}." for value in values]
        + ["write to x@y.z"] * 200
        + ["write to ROOM-101"]
    )
    assert collect_learned_values(
        find_pii(documents(spark, enumerate(texts)), seeds_df)
    ) == {("passport", value) for value in values}


def test_trusted_pattern_detects_identifiers_without_digits(spark):
    values = ["alice@intranet", "@alice", "@bob", "@josé", "carol_smith", "dave.jones"]
    texts = [f"write to user{i}@example.org today" for i in range(60)]
    texts += [
        f"write to {value} today" for value in (*values, "somebody", "well-known")
    ] + ["open notes.txt now"]
    assert collect_learned_values(find_pii(documents(spark, enumerate(texts)))) == {
        ("email", value) for value in values
    }


def test_short_identifier_is_detected_only_within_trusted_pattern(spark):
    texts = ["please call 4711 today", "order 4711 shipped"] + [
        f"please call +1 202 555 {i:04} today" for i in range(20)
    ]
    spans_df = find_pii(documents(spark, enumerate(texts), ["pii_spans"])).selectExpr(
        "doc_id", "inline(pii_spans)"
    )
    assert_same_rows(spans_df.filter("is_learned"), [(0, "phone", 12, 16, True)])


def test_bootstrap_graph_scoring_matches_python_reference(spark):
    rng = random.Random(0)
    config = BootstrapConfig(min_confidence=0.55, prior=0.5, max_steps=3)
    seeds = [f"user{i}@example.org" for i in range(60)]
    candidates = [f"ID{i:06}" for i in range(80)]
    patterns = [first + second for first in "abcdefg" for second in "abcdefg"]
    graph = {pattern: rng.sample(seeds + candidates, 6) for pattern in patterns}
    confidence, trusted = dict.fromkeys(seeds, 1.0), {}
    for _ in range(config.max_steps):
        scores = {
            pattern: sum(confidence.get(value, 0) for value in values)
            / (len(values) + config.prior)
            for pattern, values in graph.items()
        }
        previous_trusted, trusted = trusted, {
            pattern: score
            for pattern, score in scores.items()
            if score >= config.min_confidence
        }
        if len(trusted) == len(previous_trusted):
            break
        confidence |= {
            value: 1
            - math.prod(
                1 - trusted[pattern] for pattern in trusted if value in graph[pattern]
            )
            for value in candidates
        }
    docs = documents(
        spark,
        enumerate(
            f"{pattern} {value}"
            for pattern, values in graph.items()
            for value in values
        ),
    )
    expected = {("email", value) for value in candidates if confidence[value]}
    assert (
        collect_learned_values(find_pii(docs, bootstrap=config)) == expected
        and 10 < len(expected) < 70
    )


def test_seeds_of_any_format_match_once_on_word_boundaries(spark):
    values = ["Ann", "Ann O'Neil (jr.)", "@alice", "A7", "ZZ0000001", "", None]
    seeds_df = create_small_dataframe(
        spark, [("person", value) for value in values], "kind string, value string"
    )
    texts = [
        "Ann met Ann O'Neil (jr.) at the Annex",
        "é @alice, A7, ZZ0000001",
        "nobody",
        None,
    ]
    spans_df = find_pii(documents(spark, enumerate(texts)), seeds_df).selectExpr(
        "doc_id", "inline(pii_spans)"
    )
    expected = [(0, 0, 3), (0, 8, 24), (1, 2, 8), (1, 10, 12), (1, 14, 23)]
    assert_same_rows(
        spans_df,
        [(doc_id, "person", start, end, True) for doc_id, start, end in expected],
    )


def test_redaction_merges_overlapping_spans_and_preserves_other_data(spark):
    rows = [
        (1, "😀 a@b.c, 10.0.0.1@b.c; +1 202 555 0100."),
        (2, None),
        (3, ""),
        (4, "version 2.0"),
        (5, "4111111111111111"),
    ]
    expected = [(1, "😀 [EMAIL], [EMAIL]; [PHONE]."), *rows[1:4], (5, "[CARD]")]
    redacted_df = redact_pii(documents(spark, rows, ["spans", "key", "kind"]))
    assert_same_rows(
        redacted_df, [(*row, "extra", "extra", "extra") for row in expected]
    )
    assert redact_pii(documents(spark, [])).count() == 0


def test_redacts_keyword_secrets_everywhere_learns_their_pattern_and_keeps_checksums(
    spark,
):
    secrets = [hashlib.sha1(bytes([i])).hexdigest() for i in range(13)]
    redactions = {
        f'token = "{secret}"': 'token = "[SECRET]"' for secret in secrets[:12]
    } | {
        f"pasted {secrets[0]} by mistake": "pasted [SECRET] by mistake",
        "TOKEN: made-up-77": "TOKEN: [SECRET]",
        f"commit {secrets[12]}": f"commit {secrets[12]}",
        "the key 2024-report and the key 4": "the key 2024-report and the key 4",
    }
    redacted_df = redact_pii(documents(spark, enumerate(redactions), ["pii_spans"]))
    assert_same_rows(
        redacted_df, [(*row, "extra") for row in enumerate(redactions.values())]
    )


def test_query_flags_all_secrets_without_false_positives(spark, small_dir):
    expected = {
        (row["doc_id"], f"secret:{match.start()}:{match.end()}")
        for row in read_table_rows(small_dir, "documents")
        for match in re.finditer(r"\b[0-9a-fA-F]{40}\b", row["text"] or "")
    }
    actual = {
        (row.doc_id, span)
        for row in queries.personal_data(spark, small_dir).collect()
        for span in row.spans.split(",")
    }
    assert (
        expected
        and {(doc_id, span) for doc_id, span in actual if span.startswith("secret")}
        == expected
    )


def test_query_returns_counts_and_digest_of_validated_spans(spark, small_dir):
    expected = []
    for row in read_table_rows(small_dir, "documents"):
        spans = list(reference_spans(row["text"]))
        digest = hashlib.sha256(
            ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans).encode()
        ).hexdigest()
        expected.append(
            (
                row["doc_id"],
                *(sum(span[0] == kind for span in spans) for kind in _PII_PATTERNS),
                digest,
            )
        )
    assert_same_rows(queries.personal_data(spark, small_dir).drop("spans"), expected)
