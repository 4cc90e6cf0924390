"""Save and load model artifacts as Parquet tables, with a manifest used to validate completeness."""

from pyspark.sql import DataFrame, SparkSession

from mailsieve.errors import ModelError
from mailsieve.storage import is_complete, read_json, write_json, write_table

# Spark's readers ignore files that start with an underscore, so the folder remains a plain Parquet table.
MANIFEST = "_manifest.json"


def save_artifact(
    df: DataFrame, path: str, settings: dict, n_rows: int | None = None
) -> DataFrame:
    """Write the table, then its manifest, and return the table as read back. Counts rows unless ``n_rows`` is given."""
    saved_df = write_table(df, path)
    write_manifest(saved_df, path, settings, n_rows)
    return saved_df


def write_manifest(
    saved_df: DataFrame, path: str, settings: dict, n_rows: int | None = None
) -> None:
    """Write the manifest for a table that has been fully written to ``path``."""
    metadata = {
        "schema": saved_df.schema.toDDL(),
        "n_rows": saved_df.count() if n_rows is None else n_rows,
    }
    write_json(saved_df.sparkSession, f"{path}/{MANIFEST}", settings | metadata)


def load_artifact(spark: SparkSession, path: str) -> tuple[DataFrame, dict]:
    """Load the table and settings written by ``save_artifact``. Raises ``ModelError`` if missing or incomplete."""
    settings = read_json(spark, f"{path}/{MANIFEST}")
    if settings is None or not is_complete(spark, path):
        raise ModelError(
            f"the saved model is missing or incomplete: nothing finished at {path}"
        )
    df = spark.read.schema(settings["schema"]).parquet(path)
    if (n_rows := df.count()) != settings["n_rows"]:
        raise ModelError(
            f"the saved model is incomplete: {path} has {n_rows} of {settings['n_rows']} rows"
        )
    return df, settings
