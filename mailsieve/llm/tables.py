"""Explicit schemas and a loader for the Parquet tables of a training corpus."""

from pyspark.sql import DataFrame, SparkSession

from mailsieve.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<double>",
    "pages": "page_id bigint, url string, html string",
}


def load_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table from ``data_dir``, ignoring columns that are not in its schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
