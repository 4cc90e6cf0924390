"""Read a directory tree as one row per file, using the session's Hadoop file systems, mounts and credentials."""

import re
from collections.abc import Collection, Iterable, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substr

from mailsieve.runtime import background_steps, session_setting, create_small_dataframe
from mailsieve.storage import (
    list_folder_entries,
    resolve_output_folder,
    qualify_path,
    read_bytes,
    read_if_present,
    write_table,
)

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
FILE_SCHEMA = "file_path string, file_bytes binary"
FILES_PER_PAGE = 50_000

# Spark's readers skip names that start with a dot, start with an underscore and contain no '=', or end in '._COPYING_'.
_HIDDEN_NAME = re.compile(r"(^|/)(\.|_[^=/]*(/|\Z))|\._COPYING_(/|\Z)")
_HIDDEN_BYTES_PER_PAGE = 16 * 2**20
_MAX_CONCURRENT_PAGES = 4
_SPLITS_PER_TASK = 1024
# By default, Spark launches one task per input path during file discovery.
_DISCOVERY_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)


class ListedFile(NamedTuple):
    """A file's path relative to the root directory, and its size in bytes."""

    path: str
    n_bytes: int

    @property
    def has_hidden_name(self) -> bool:
        """Whether Spark's readers skip this file even when given its exact path."""
        return bool(_HIDDEN_NAME.search(self.path.rpartition("/")[2]))

    @property
    def is_skipped_by_scans(self) -> bool:
        """Whether ``scan_files`` skips this file because it is empty, hidden or inside a hidden directory."""
        return not self.n_bytes or bool(_HIDDEN_NAME.search(self.path))


def relative_path(path: Column, root: str) -> Column:
    """Return ``path`` relative to the fully qualified directory ``root``."""
    return substr(path, lit(len(root.rstrip("/")) + 2))


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[\\\[\]{}*?]", r"\\\g<0>", path)


def scan_files(
    spark: SparkSession, root: str, reader=None, paths: Sequence[str] = ()
) -> DataFrame:
    """Return ``file_path`` (relative to ``root``), ``n_bytes`` and ``file_bytes`` for files visible to Spark's readers.

    ``reader`` defaults to ``spark.read`` and may be a stream reader. If ``paths`` is given, only those files are read.
    """
    root = qualify_path(spark, root)
    binary_reader = (
        (reader or spark.read)
        .format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", True)
    )
    return binary_reader.load(
        [escape_glob(f"{root.rstrip('/')}/{path}") for path in paths]
        or escape_glob(root)
    ).select(
        relative_path(col("path"), root).alias("file_path"),
        col("length").alias("n_bytes"),
        col("content").alias("file_bytes"),
    )


def coalesce_small_files(files: DataFrame) -> DataFrame:
    """Coalesce a file scan so that each task can read thousands of small files.

    Spark counts each file as at least 4 MiB, so by default it would run one task and write one file per 32 mails.
    """
    n_cores = files.sparkSession.sparkContext.defaultParallelism
    return files.coalesce(
        max(n_cores, files.rdd.getNumPartitions() // _SPLITS_PER_TASK)
    )


def list_files(
    spark: SparkSession, root: str, folder_names: Collection[str]
) -> Iterator[ListedFile]:
    """Lazily list the files matching ``<any folder>/<one of folder_names>/<file>`` under ``root``."""

    def list_subdirs(path: str) -> Iterator[str]:
        return (
            name
            for name, n_bytes in list_folder_entries(spark, path)
            if n_bytes is None
        )

    for parent_dir in list_subdirs(root):
        for subdir in list_subdirs(f"{root}/{parent_dir}"):
            entries = (
                list_folder_entries(spark, f"{root}/{parent_dir}/{subdir}")
                if subdir in folder_names
                else ()
            )
            yield from (
                ListedFile(f"{parent_dir}/{subdir}/{name}", size)
                for name, size in entries
                if size is not None
            )


def read_listed_files(
    spark: SparkSession, root: str, listed_files: Iterable[ListedFile]
) -> DataFrame:
    """Copy the listed files to a staging table in the shared directory and return ``file_path`` and ``file_bytes``.

    The listing is paginated, so neither the driver nor any task holds all of it in memory. Each page is read in
    parallel across all cores, regardless of directory layout, while the following pages are being listed.
    """
    staging_path = resolve_output_folder(spark, None)
    pending_writes = []
    with background_steps(spark, _MAX_CONCURRENT_PAGES) as submit:
        for page_no, page in enumerate(_paginate_files(listed_files)):
            pending_writes.append(
                submit(
                    _write_file_table,
                    _read_page(spark, root, page),
                    f"{staging_path}/page_no={page_no}",
                )
            )
            if len(pending_writes) == _MAX_CONCURRENT_PAGES:
                pending_writes.pop(0).result()
    return read_if_present(spark, staging_path, FILE_SCHEMA)


def _paginate_files(listed_files: Iterable[ListedFile]) -> Iterator[list[ListedFile]]:
    page, n_hidden_bytes = [], 0
    for file in listed_files:
        page.append(file)
        n_hidden_bytes += file.n_bytes * file.has_hidden_name
        if len(page) >= FILES_PER_PAGE or n_hidden_bytes >= _HIDDEN_BYTES_PER_PAGE:
            yield page
            page, n_hidden_bytes = [], 0
    if page:
        yield page


def _read_page(spark: SparkSession, root: str, page: list[ListedFile]) -> DataFrame:
    """Read one page of files. Empty files need no I/O; hidden files, which Spark skips, are read on the driver."""
    paths, driver_rows = [], []
    for file in page:
        if file.n_bytes and not file.has_hidden_name:
            paths.append(file.path)
        else:
            driver_rows.append(
                (
                    file.path,
                    read_bytes(spark, f"{root}/{file.path}") if file.n_bytes else b"",
                )
            )
    files_df = create_small_dataframe(spark, driver_rows, FILE_SCHEMA).coalesce(1)
    if paths:
        with session_setting(
            spark,
            _DISCOVERY_PARALLELISM_SETTING,
            str(spark.sparkContext.defaultParallelism),
        ):
            files_df = (
                scan_files(spark, root, paths=paths).drop("n_bytes").union(files_df)
            )
    return coalesce_small_files(files_df)


def _write_file_table(files: DataFrame, path: str) -> None:
    """Write the table and return nothing, so that the completed future does not retain the table's file listing."""
    write_table(files, path)
