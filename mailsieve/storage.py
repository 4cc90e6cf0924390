"""Checkpoints and job outputs on the cluster's shared file system."""

import json
import logging
import re
import uuid
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from mailsieve.errors import InputError
from mailsieve.runtime import create_small_dataframe

# Data files get a custom prefix so that the library can distinguish its own outputs from other tables.
_OWN_FILE_PREFIX = "part-mailsieve"
_METADATA_PREFIXES = ("_", "._", f".{_OWN_FILE_PREFIX}", ".spark-staging")
# Matches Spark's scientific notation for a size estimate with over a thousand digits.
_HUGE_SIZE_ESTIMATE_PATTERN = re.compile(r"E\+\d{4}")

_log = logging.getLogger(__name__)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Where that is unset, a folder in the session's warehouse."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    folder = (
        folder
        or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/mailsieve-checkpoints"
    )
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared folder, so later steps can reuse the result and it survives executor loss.

    A checkpoint inherits its plan's size estimate, and joins multiply estimates. In iterative jobs the number of
    digits therefore keeps doubling until query planning stalls. Well before that point, the rows are written as a
    table, which resets the size statistics.
    """
    get_shared_folder(rows.sparkSession)
    checkpointed_df = rows.checkpoint()
    if _HUGE_SIZE_ESTIMATE_PATTERN.search(
        checkpointed_df._jdf.queryExecution().analyzed().stats().simpleString()
    ):
        return write_table(
            checkpointed_df, resolve_output_folder(rows.sparkSession, None)
        )
    return checkpointed_df


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if given, otherwise a unique path under the shared folder."""
    return (
        output.rstrip("/")
        if output
        else f"{get_shared_folder(spark)}/mailsieve/{uuid.uuid4().hex}"
    )


def create_overwrite_writer(rows: DataFrame, path: str) -> DataFrameWriter:
    """Return a writer that overwrites this library's output at ``path``. Raise ``InputError`` if it has other data."""
    if foreign_path := _find_foreign_entry(rows.sparkSession, path):
        raise InputError(
            f"{foreign_path} was not written by this library; refusing to replace {path}"
        )
    options = {
        "partitionOverwriteMode": "static",
        "mapreduce.output.basename": _OWN_FILE_PREFIX,
    }
    return rows.write.mode("overwrite").options(**options)


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``rows`` and return a DataFrame that reads it back."""
    create_overwrite_writer(rows, path).partitionBy(*partition_by).parquet(path)
    _log.info("wrote %s", path)
    stored_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return stored_df.select(*rows.columns) if partition_by else stored_df


def read_if_present(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet table with the given schema, or return an empty DataFrame if it does not exist yet."""
    empty_df = create_small_dataframe(spark, [], schema)
    return (
        spark.read.schema(schema).parquet(path).select(*empty_df.columns)
        if exists(spark, path)
        else empty_df
    )


def create_private_folder(spark: SparkSession, path: str) -> None:
    """Create a folder with owner-only access, on file systems that support permissions."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.setPermission(
        hadoop_path, spark._jvm.org.apache.hadoop.fs.permission.FsPermission("700")
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the table at ``path`` was fully written, as indicated by its ``_SUCCESS`` marker."""
    return exists(spark, f"{path}/_SUCCESS")


def list_child_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names of a folder, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def list_folder_entries(
    spark: SparkSession, path: str
) -> Iterator[tuple[str, int | None]]:
    """Yield the name and size of each entry in a folder, using a paginated listing. Subfolders have size ``None``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    # Resolve mounts first: a mount table lists a whole folder at once, while the underlying file system can paginate.
    file_system, hadoop_path = _resolve_hadoop_path(
        spark, file_system.resolvePath(hadoop_path).toString()
    )
    statuses = file_system.listStatusIterator(hadoop_path)
    while statuses.hasNext():
        status = statuses.next()
        yield status.getPath().getName(), status.getLen() if status.isFile() else None


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read the contents of a small file into memory."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, including its scheme, as file sources report it."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def write_json(spark: SparkSession, path: str, content: dict) -> None:
    """Write a small dict of settings to a single JSON file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(json.dumps(content, sort_keys=True).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> dict | None:
    """Read a file written by ``write_json``. Return ``None`` if it is missing or truncated."""
    try:
        return json.loads(read_bytes(spark, path)) if exists(spark, path) else None
    except json.JSONDecodeError:
        return None


def _find_foreign_entry(spark: SparkSession, folder: str) -> str | None:
    """Return the first path in a table's folder or partitions that this library did not write, if any."""
    for name in list_child_names(spark, folder):
        if name.startswith((_OWN_FILE_PREFIX, *_METADATA_PREFIXES)):
            continue
        path = f"{folder}/{name}"
        is_partition = "=" in name and not folder.endswith(name)
        if foreign_path := _find_foreign_entry(spark, path) if is_partition else path:
            return foreign_path
    return None


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path`` via the JVM, as PySpark wraps neither."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
