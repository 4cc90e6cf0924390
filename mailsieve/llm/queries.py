"""Predefined queries that apply each training-data operator to a whole table with production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    expr,
    length,
    lit,
    lower,
    lpad,
    make_valid_utf8,
    octet_length,
    sha2,
    size,
    transform,
)

from mailsieve.errors import InputError
from mailsieve.llm.decontamination import MIN_CONTAMINATION_WORDS, measure_overlaps
from mailsieve.llm.html_text import extract_main_text
from mailsieve.llm.packing import pack_pieces
from mailsieve.llm.periodic import collapse_periodic_runs, most_repetitive_run
from mailsieve.llm.phrases import remove_repeated_phrases
from mailsieve.llm.pii import PII_KINDS, find_pii
from mailsieve.llm.quality import fit_quality_model, score_quality
from mailsieve.llm.repeats import remove_repeated_substrings
from mailsieve.llm.rules import RuleEnsemble
from mailsieve.llm.search import quantize, top_k_inner_products
from mailsieve.llm.sharding import shuffle_into_shards
from mailsieve.llm.simhash import find_near_duplicate_groups
from mailsieve.llm.tables import load_corpus_table
from mailsieve.llm.tokenizing import narrowest_id_type, tokenize_into_pieces, widen_ids
from mailsieve.llm.toxicity import fit_toxicity_model
from mailsieve.operators.balance import repartition_if_needed

SEQUENCE_TOKENS = 4096
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
SHINGLE_WORDS = 3
MAX_DIFFERING_BITS = 2
MIN_SCORE = 0.7
N_SHARDS = 40
ROW_OVERHEAD_BYTES = 16


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the 4,096-token training sequences and a checksum of its token ids."""
    return sequence_layout(_load_documents(spark, data_dir)).drop("token_ids")


def sequence_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Compute ``packed_sequences`` for any documents, keeping each piece's ``token_ids`` for ``assemble_sequences``.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    if not (resolved_dir := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise InputError(f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}")
    tokenizer_path = os.path.join(resolved_dir, TOKENIZER_FILE)
    # Store and shuffle token ids in the narrowest type that fits the vocabulary.
    id_type = narrowest_id_type(tokenizer_path)
    pieces = tokenize_into_pieces(
        docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT, id_type=id_type
    )
    packed = pack_pieces(pieces, SEQUENCE_TOKENS).withColumn(
        "token_ids", widen_ids("token_ids", id_type)
    )
    return packed.select(
        *pieces.drop("token_ids").columns,
        crc32("token_ids").alias("ids_crc32"),
        "sequence_id",
        "offset",
        "token_ids",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbours by quantized inner product for each embedding whose id is divisible by 100."""
    embeddings = load_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.withColumn("embedding", quantize(col("embedding"), 1024))
    return top_k_inner_products(vectors.filter(col("vec_id") % 100 == 0), vectors, k=10)


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS components
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.components, c.components)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 10
"""


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated substrings of at least 400 bytes and return per-document counts and the remaining text.

    ``kept_sha256`` hashes the raw remaining bytes. In ``kept_text``, U+FFFD replaces any partially removed character.
    """
    n_bytes = _text_byte_length()
    return remove_repeated_substrings(
        _load_documents(spark, data_dir), min_bytes=400
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
        (size("removed_spans") > 0).alias("has_repeats"),
        make_valid_utf8(col("kept_bytes").cast("string")).alias("kept_text"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component (Hamming distance <= 2)."""
    groups = find_near_duplicate_groups(
        _load_documents(spark, data_dir), SHINGLE_WORDS, MAX_DIFFERING_BITS
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of matched benchmark items and longest overlap in words.

    Very short items count towards ``n_items`` but are not enough to mark a document as ``contaminated``.
    """
    overlaps = measure_overlaps(
        _load_documents(spark, data_dir),
        load_corpus_table(spark, data_dir, "benchmark"),
    )
    is_contaminated = col("longest_overlap") >= MIN_CONTAMINATION_WORDS
    return overlaps.select(
        "doc_id", is_contaminated.alias("contaminated"), "n_items", "longest_overlap"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability. A third of the ids are held out from training."""
    docs = _load_documents(spark, data_dir)
    is_held_out = _is_in_fold(1, of=3)
    classifier = fit_toxicity_model(
        docs, _load_labels(spark, data_dir, "toxic").filter(~is_held_out)
    )
    return _select_predictions(
        docs.withColumn("score", classifier.score(col("text"))), is_held_out
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts by kind and a digest of validated PII, plus all spans including learned ones."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(validated_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    validated_spans = F.filter("pii_spans", lambda span: ~span.is_learned)
    return find_pii(
        load_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *map(count_spans, PII_KINDS),
        sha2(format_spans(validated_spans), 256).alias("base_sha256"),
        format_spans(col("pii_spans")).alias("spans"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manifest of a uniform shuffle of all documents into 40 shards, balanced to within one row."""
    docs = load_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return shuffle_into_shards(docs, N_SHARDS).select(
        "doc_id",
        (_text_byte_length() + ROW_OVERHEAD_BYTES).alias("size"),
        crc32(coalesce("text", lit("")).cast("binary")).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main content of each web page as plain text, with its length in characters."""
    texts = extract_main_text(
        repartition_if_needed(load_corpus_table(spark, data_dir, "pages"))
    )
    return texts.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality. A quarter of the ids are held out from training."""
    return _select_predictions(
        score_quality(_load_documents(spark, data_dir), quality_rules(spark, data_dir)),
        _is_in_fold(2, of=4),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> RuleEnsemble:
    """Fit the rule ensemble used by ``quality_scores``."""
    return fit_quality_model(
        _load_documents(spark, data_dir),
        _load_labels(spark, data_dir, "quality").filter(~_is_in_fold(2, of=4)),
    )


def repeated_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated phrases of at least 35 words and return per-document word counts and the remaining text."""
    n_removed = aggregate(
        "removed_spans",
        lit(0).cast("long"),
        lambda total, span: total + span.end - span.start,
    )
    return remove_repeated_phrases(
        _load_documents(spark, data_dir), min_words=35
    ).select(
        "doc_id",
        "n_words",
        n_removed.alias("n_removed"),
        sha2("kept_text", 256).alias("kept_sha256"),
        "kept_text",
    )


REPEATED_PHRASES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words FROM texts
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 34 FOLLOWING)
              AS phrase
    FROM placed
), judged AS (
    SELECT doc_id, word, place, place + 34 <= n_words AND count(*) OVER (PARTITION BY phrase) > 1 AS recurs FROM windows
), covered AS (
    SELECT *, bool_or(recurs) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS is_removed FROM judged
), kept AS (
    SELECT doc_id, count(word) AS n_words, count(*) FILTER (is_removed) AS n_removed,
           coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), '') AS kept_text
    FROM texts LEFT JOIN covered USING (doc_id) GROUP BY doc_id
)
SELECT doc_id, n_words, n_removed, sha256(kept_text) AS kept_sha256, kept_text FROM kept
"""


def build_periodic_run_report(docs: DataFrame) -> DataFrame:
    """Return each document's number of periodic runs, its most repetitive run and two digests.

    A run spans at least 24 words and three periods. ``runs_sha256`` hashes one 'start,length,period' line per run,
    and ``collapsed_sha256`` hashes the collapsed text.
    """
    lines = transform(
        "runs",
        lambda run: concat(
            concat_ws(",", run.start, run.length, run.period), lit("\n")
        ),
    )
    collapsed = collapse_periodic_runs(
        docs.select("doc_id", "text"), min_words=24, min_repeats=3
    )
    return collapsed.withColumn("top", most_repetitive_run(col("runs"))).select(
        "doc_id",
        size("runs").cast("long").alias("n_runs"),
        "top.*",
        expr("1000 * top.length DIV top.period AS exponent_milli"),
        sha2(array_join(lines, ""), 256).alias("runs_sha256"),
        sha2("collapsed_text", 256).alias("collapsed_sha256"),
    )


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_needed(
        load_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def _load_labels(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return load_corpus_table(spark, data_dir, "labels").select(
        "doc_id", col(name).alias("label")
    )


def _text_byte_length() -> Column:
    return coalesce(octet_length("text"), lit(0)).cast("long")


def _is_in_fold(fold: int, of: int) -> Column:
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % of == fold, lit(False)
    )


def _select_predictions(scored: DataFrame, is_held_out: Column) -> DataFrame:
    predicted = (col("score") >= MIN_SCORE).cast("int")
    return scored.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
