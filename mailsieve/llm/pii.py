"""Detect and redact personally identifiable information (PII) using only built-in Spark expressions.

Regexes with validation checks detect email addresses, IP addresses, card numbers and phone numbers. These are the
bootstrap seeds, along with secrets: long alphanumeric tokens that follow a credential keyword in some document. The
words around a mention form its context patterns. A pattern that mostly occurs with known identifiers of one kind
becomes trusted and propagates that kind to its other identifiers, which may in turn make further patterns trusted.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_max,
    array_position,
    array_union,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    desc,
    exp,
    explode,
    forall,
    format_string,
    get,
    inline,
    left,
    length,
    lit,
    log1p,
    lower,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    try_element_at,
    upper,
    when,
)

from mailsieve.errors import InputError
from mailsieve.llm.joins import (
    left_join_annotations,
    document_key,
    join_salted,
    unwrap_rows,
)
from mailsieve.storage import materialize

# Regexes for the seed formats. Possessive quantifiers and lookbehinds do not change the matches, but keep the search
# linear and avoid JVM stack overflows on very long runs of letters or digits.
PII_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
PII_KINDS = tuple(PII_PATTERNS)
SECRET = "secret"

# Keywords that precede a credential. Without one, a token matching the secret regex could just be a checksum.
_CREDENTIAL_WORDS = ("apikey", "bearer", "key", "passwd", "password", "secret", "token")
_SECRET_PATTERN = r"^(?=[^0-9]*+[0-9])(?=[^A-Za-z]*+[A-Za-z]).*?[A-Za-z0-9]{20}"

# Candidate identifiers for context patterns to label: grouped digits, or a token containing a digit.
_IDENTIFIER_PATTERN = r"(?<![\w./@+-])(?:\(?[0-9][0-9 ().-]{4,}[0-9](?![\w@])|(?=[A-Za-z_./@+-]*+[0-9])[\w./@+-]*\w)"
# Tokens without digits are also candidates if they contain an @, an underscore or an inner dot.
_NAME_PATTERN = (
    r"(?U)(?<![\w./@+-])(?=[\w./+-]*?(?:[@_]|\b\.\w))(?![\w./@+-]*?[0-9])[\w./@+-]*\w"
)
_WORD_CHAR_PATTERN = r"[\p{L}\p{M}\p{N}_]"
# Shorter tokens, such as '4711', can mean different things in different contexts.
_MIN_UNAMBIGUOUS_LENGTH = 6
_CONTEXT_CHARACTERS = 60

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BootstrapConfig:
    """Settings for pattern bootstrapping.

    A pattern is trusted once the mean confidence of its identifiers reaches ``min_confidence``. The mean is smoothed
    by adding ``prior`` to the denominator, so that a few chance co-occurrences are not enough. Scoring stops when no
    new pattern is trusted, or after ``max_steps`` iterations to limit semantic drift.
    """

    min_confidence: float = 0.7
    prior: float = 3.0
    max_steps: int = 4

    def __post_init__(self) -> None:
        if not (0.5 < self.min_confidence < 1 and self.prior > 0):
            raise InputError(
                "min_confidence must lie between 0.5 and 1, and the prior must be positive"
            )


def find_pii(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    bootstrap: BootstrapConfig = BootstrapConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``pii_spans``, an array of ``kind``, ``start``, ``end`` and ``is_learned`` sorted by kind, then start.

    Offsets are in code points, end exclusive. Non-learned spans are the leftmost matches of each format that pass
    validation; those of different kinds may overlap. A secret that follows a credential keyword in one document is a
    learned span in all documents. ``seeds`` may supply additional known identifiers by ``kind`` and ``value``; these
    are matched regardless of format, wherever they are not part of a longer word.

    Null or empty text yields an empty array. Null ids are treated like any other id. Duplicate rows each get their
    spans but add no weight to a pattern. Text is never truncated, and empty input returns an empty result. An
    existing ``pii_spans`` column is overwritten; all others are preserved.
    """
    annotated = _with_spans(docs, seeds, bootstrap, id_col, text_col)
    return unwrap_rows(annotated, {"pii_spans": coalesce("spans", array())})


def redact_pii(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    bootstrap: BootstrapConfig = BootstrapConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Replace each ``find_pii`` span with a placeholder for its kind, such as ``[EMAIL]``, merging overlapping spans.

    All rows and columns are preserved. Text without spans, including null text, is left unchanged.
    """
    text = col("row")[text_col]
    starts = transform(
        "spans", lambda span: struct(span.start.alias("start"), span.kind.alias("kind"))
    )
    sorted_starts = sort_array(starts)
    sorted_ends = sort_array("spans.end")
    parts = struct(
        split(text, "").alias("characters"),
        sorted_starts.alias("spans"),
        sorted_ends.alias("ends"),
    )
    # Wrap in a single-element array so that Spark evaluates the parts once per text rather than once per span.
    redacted = when(col("spans").isNull(), text).otherwise(
        transform(array(parts), _redact_spans)[0]
    )
    return unwrap_rows(
        _with_spans(docs, seeds, bootstrap, id_col, text_col), {text_col: redacted}
    )


def _redact_spans(parts: Column) -> Column:
    """Build the redacted text from independently sorted span starts and ends.

    The text between end i - 1 and start i is retained, unless the spans overlap there.
    """

    def slice_text(start: Column, end: Column) -> Column:
        return array_join(F.slice(parts.characters, start + 1, end - start), "")

    def render_span(span: Column, idx: Column) -> Column:
        prev_end = coalesce(get(parts.ends, idx - 1), lit(0))
        with_placeholder = format_string(
            "%s[%s]", slice_text(prev_end, span.start), upper(span.kind)
        )
        return when(span.start >= prev_end, with_placeholder)

    suffix = slice_text(array_max(parts.ends), size(parts.characters))
    return concat(array_join(transform(parts.spans, render_span), ""), suffix)


def _with_spans(
    docs: DataFrame,
    seeds: DataFrame | None,
    bootstrap: BootstrapConfig,
    id_col: str,
    text_col: str,
) -> DataFrame:
    key = document_key(id_col, text_col)
    mentions = materialize(
        _find_mentions(docs.select(key, col(text_col).alias("text")), seeds)
    )
    labelled = _score_identifiers(mentions, seeds, bootstrap)
    validated = mentions.filter("kind IS NOT NULL").withColumn("is_learned", lit(False))
    learned = join_salted(
        mentions.filter("kind IS NULL").drop("kind"), labelled, "value", "key"
    )
    spans = validated.unionByName(
        learned.drop("confidence").withColumn("is_learned", lit(True))
    )

    kind_rank = array_position(array(*map(lit, PII_KINDS), "kind"), col("kind"))
    span_set = collect_set(
        struct(kind_rank, struct("kind", "start", "end", "is_learned").alias("span"))
    )
    return left_join_annotations(
        docs, key, spans.groupBy("key").agg(sort_array(span_set)["span"].alias("spans"))
    )


def _find_mentions(texts: DataFrame, seeds: DataFrame | None) -> DataFrame:
    """Return validated matches with their ``kind``, plus candidates that overlap none of them, with a null ``kind``.

    The ``value`` of a short token includes its context patterns, so its label only applies in that same context.
    """
    matches = _find_matches(texts, seeds).withColumn(
        "kind", when(_is_valid_match(), col("format"))
    )
    is_short = (length("value") < _MIN_UNAMBIGUOUS_LENGTH) & ~col("value").contains("@")
    is_identifier = col("format").isin("seed", "identifier", "name")
    is_valid = col("kind").isNotNull()
    prev_end = F.max(when(is_valid, col("end"))).over(
        Window.partitionBy("key").orderBy("start")
    )
    next_start = F.min(when(is_valid, col("start"))).over(
        Window.partitionBy("key").orderBy(desc("start"))
    )
    overlaps = coalesce(
        (prev_end > col("start")) | (next_start < col("end")), lit(False)
    )
    filtered = (
        matches.filter(is_valid | is_identifier)
        .withColumn("is_kept", is_valid | ~overlaps)
        .filter("is_kept")
    )
    patterns = _context_patterns(col("before"), col("after"))
    scoped_value = when(
        is_short & (col("format") != "seed"), concat_ws("\n", "value", "patterns")
    )
    mentions = filtered.withColumn("patterns", patterns).withColumn(
        "value", coalesce(scoped_value, "value")
    )
    return mentions.select("key", "kind", "value", "start", "end", "patterns")


def _with_seed_regex(texts: DataFrame, seeds: DataFrame) -> DataFrame:
    """Add ``seed_regex``, which matches the seeds whose longest word occurs in the text, or null if there are none."""

    def tokenize(col_name: str) -> Column:
        """Return the distinct words plus the empty string, which is the join key for seeds with no words."""
        return array_union(
            regexp_extract_all(col_name, lit(f"{_WORD_CHAR_PATTERN}++"), 0),
            array(lit("")),
        )

    longest_word = array_max(
        transform(
            tokenize("value"), lambda word: struct(length(word), word.alias("word"))
        )
    ).word
    keyed_seeds = seeds.filter(trim("value") != "").select(
        "value", longest_word.alias("word")
    )
    candidates = texts.select("key", explode(tokenize("text")).alias("word")).join(
        keyed_seeds, "word"
    )
    escaped_value = regexp_replace("value", r"\p{Punct}", r"\\$0")
    # Sort descending so that a seed is tried before any seed that is a prefix of it.
    alternation = array_join(sort_array(collect_set(escaped_value), asc=False), "|")
    regex = format_string(
        f"(?<!{_WORD_CHAR_PATTERN})(?:%s)(?!{_WORD_CHAR_PATTERN})", alternation
    )
    annotated = left_join_annotations(
        texts, col("key"), candidates.groupBy("key").agg(regex.alias("seed_regex"))
    )
    return annotated.select("row.*", "seed_regex")


def _find_matches(texts: DataFrame, seeds: DataFrame | None) -> DataFrame:
    """Return all matches of every format, with their offsets and surrounding text.

    Offsets are computed as a running sum of the lengths of the matches and the gaps between them.
    """
    text = col("text")
    regexes = {
        name: lit(regex)
        for name, regex in {
            **PII_PATTERNS,
            "identifier": _IDENTIFIER_PATTERN,
            "name": _NAME_PATTERN,
        }.items()
    }
    prefilters = {
        "email": text.contains("@"),
        "phone": text.contains("+"),
        "name": text.rlike(r"(?U)[@_]|\.\w"),
    }
    if seeds is not None:
        texts = _with_seed_regex(texts, seeds)
        regexes["seed"], prefilters["seed"] = (
            col("seed_regex"),
            col("seed_regex").isNotNull(),
        )
    extractions = [
        when(
            prefilters.get(name, col("has_digit")),
            struct(
                lit(name).alias("format"),
                regexp_extract_all(text, regex, 0).alias("value"),
                split(text, regex).alias("gap"),
            ),
        )
        for name, regex in regexes.items()
    ]
    values_with_gaps = arrays_zip(
        "value", "gap", F.slice("gap", 2, size("value")).alias("next_gap")
    )
    matches = (
        texts.withColumn("has_digit", text.rlike("[0-9]"))
        .select("key", inline(array(*extractions)))
        .select("key", "format", posexplode(values_with_gaps).alias("number", "match"))
        .filter("match.value IS NOT NULL")
        .select(
            "key",
            "format",
            "number",
            "match.value",
            (length("match.gap") + length("match.value")).alias("advance"),
            right("match.gap", lit(_CONTEXT_CHARACTERS)).alias("before"),
            left("match.next_gap", lit(_CONTEXT_CHARACTERS)).alias("after"),
        )
    )
    end = (
        F.sum("advance")
        .over(Window.partitionBy("key", "format").orderBy("number"))
        .cast("int")
    )
    with_end = matches.distinct().repartition("key").withColumn("end", end)
    return with_end.withColumn("start", col("end") - length("value"))


def _is_valid_match() -> Column:
    digits = regexp_extract_all("value", lit("[0-9]"), 0).cast("array<int>")
    luhn_terms = transform(reverse(digits), lambda digit, idx: digit * (1 + idx % 2))
    luhn_sum = aggregate(
        luhn_terms,
        lit(0),
        lambda acc, term: acc + when(term > 9, term - 9).otherwise(term),
    )
    format_name = col("format")
    return (
        when(
            format_name == "ip",
            forall(split("value", r"\."), lambda octet: octet.try_cast("int") <= 255),
        )
        .when(
            format_name == "card", size(digits).between(16, 19) & (luhn_sum % 10 == 0)
        )
        .when(format_name == "phone", size(digits).between(8, 15))
        .otherwise(format_name == "email")
    )


def _is_secret_with_keyword() -> Column:
    follows_keyword = get("patterns", 0).isin(
        [f"{word} _" for word in _CREDENTIAL_WORDS]
    )
    return follows_keyword & col("value").rlike(_SECRET_PATTERN)


def _context_patterns(before: Column, after: Column) -> Column:
    """Return a mention's context patterns: the previous word, the previous two words, and one word on each side.

    ``_`` marks the position of the mention.
    """
    left_words, right_words = (
        regexp_extract_all(lower(side), lit(r"\p{L}+"), 0) for side in (before, after)
    )
    last, second_last = (
        try_element_at(left_words, lit(-distance)) for distance in (1, 2)
    )
    left_pattern = concat(last, lit(" _"))
    two_sided_pattern = concat(left_pattern, lit(" "), get(right_words, 0))
    return array_compact(
        array(
            left_pattern, concat(second_last, lit(" "), left_pattern), two_sided_pattern
        )
    )


def _score_identifiers(
    mentions: DataFrame, seeds: DataFrame | None, bootstrap: BootstrapConfig
) -> DataFrame:
    """Propagate confidence over the bipartite graph of patterns and values, and return the values that have a kind."""
    value_kinds = mentions.select(
        "value", coalesce("kind", when(_is_secret_with_keyword(), SECRET)).alias("kind")
    )
    value_kinds = (
        value_kinds
        if seeds is None
        else value_kinds.union(seeds.select("value", "kind"))
    )
    values = materialize(
        value_kinds.groupBy("value").agg(
            F.min("kind").alias("kind"), count("*").alias("n_rows")
        )
    )
    edges = materialize(
        mentions.select("value", explode("patterns").alias("pattern")).distinct()
    )
    degrees = edges.groupBy("pattern").agg(count("*").alias("n_rows"))

    labelled = seed_values = values.filter("kind IS NOT NULL").withColumn(
        "confidence", lit(1.0)
    )
    n_trusted = 0
    for _ in range(bootstrap.max_steps):
        pattern_votes = join_salted(edges, labelled, "value", "pattern").groupBy(
            "pattern", "kind"
        )
        support = pattern_votes.agg(
            _deterministic_sum(col("confidence")).alias("confidence")
        ).join(degrees, "pattern")
        scored = support.withColumn(
            "confidence", col("confidence") / (col("n_rows") + bootstrap.prior)
        )
        trusted = materialize(
            scored.filter(col("confidence") >= bootstrap.min_confidence)
        )
        prev_n_trusted = n_trusted
        n_trusted = trusted.count()
        if n_trusted == prev_n_trusted:
            break
        value_votes = join_salted(edges, trusted, "pattern", "value").groupBy(
            "value", "kind"
        )
        noisy_or = value_votes.agg(
            (1 - exp(_deterministic_sum(log1p(-col("confidence"))))).alias("confidence")
        )
        best_kinds = noisy_or.groupBy("value").agg(
            F.max(struct("confidence", "kind")).alias("best")
        )
        learned = (
            values.filter("kind IS NULL")
            .join(best_kinds, "value")
            .select("value", "n_rows", "best.*")
        )
        labelled = materialize(seed_values.unionByName(learned))
    else:
        _log.warning(
            "patterns were still earning trust after %d steps; raise max_steps to go on",
            bootstrap.max_steps,
        )
    return labelled


def _deterministic_sum(term: Column) -> Column:
    """Sum as decimals so that the result is independent of row order and threshold checks are reproducible."""
    return F.sum(term.cast("decimal(20, 12)")).cast("double")
