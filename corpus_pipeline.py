"""Turn raw documents into packed training sequences: filter, deduplicate, decontaminate, redact and pack.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the corpus tables. All stages
treat null text as empty, never truncate their input text, accept null ids and duplicate rows, and return an empty
result for empty input. All stages except the last preserve the input columns, regardless of their names.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length

from mailsieve.llm.decontamination import drop_contaminated
from mailsieve.llm.pii import redact_pii
from mailsieve.llm.quality import filter_by_quality
from mailsieve.llm.queries import (
    MAX_DIFFERING_BITS,
    MIN_SCORE,
    SHINGLE_WORDS,
    quality_rules,
    sequence_layout,
)
from mailsieve.llm.simhash import drop_near_duplicates
from mailsieve.llm.tables import load_corpus_table
from mailsieve.storage import resolve_output_folder, write_table

_log = logging.getLogger("mailsieve.corpus_pipeline")


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by quality rules fitted on the labelled documents in ``sf_dir``. Keep all rows if no rule is learned."""
    rules = quality_rules(spark, sf_dir)
    if not rules.weights:
        _log.warning(
            "the labels under %s teach no quality rule, so every document is kept",
            sf_dir,
        )
        return docs
    return filter_by_quality(docs, rules, MIN_SCORE)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each group of exact or near-duplicate texts."""
    return drop_near_duplicates(docs, SHINGLE_WORDS, MAX_DIFFERING_BITS)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark table in ``sf_dir``."""
    return drop_contaminated(docs, load_corpus_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``, if present, for non-null texts. No rows are dropped."""
    redacted_df = redact_pii(docs)
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn("n_chars", coalesce(length("text"), col("n_chars")))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every document and assign each chunk of token ids a position in a training sequence."""
    return sequence_layout(docs)


STAGES = [
    ("quality", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("pii", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result under ``output`` and reading it back."""
    docs = load_corpus_table(spark, sf_dir, "documents")
    output_dir = resolve_output_folder(spark, output)
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs
