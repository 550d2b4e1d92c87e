"""File utilities and versioned directories for any Hadoop-compatible file system.

Files are never overwritten or deleted. Each write goes to a new ``version=N`` directory, which is
committed only once its success marker exists, so an interrupted write is never read.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

SUCCESS_MARKER = "_SUCCESS"
SUCCESS_MARKER_SETTING = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def to_stream_path(spark: SparkSession, path: str) -> str:
    """Convert a single file's path to a glob, because a file stream source requires a directory or glob."""
    parent, _, name = path.rpartition("/")
    return path if is_directory(spark, path) else f"{parent}/{{{name}}}"


def file_count(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getFileCount()


def byte_count(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def completed_at(spark: SparkSession, version_path: str) -> int:
    """Return a version's commit time in milliseconds since the epoch."""
    fs, marker_path = _get_fs_and_path(spark, f"{version_path}/{SUCCESS_MARKER}")
    return fs.getFileStatus(marker_path).getModificationTime()


def list_partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """Return the numeric or date partition values for ``column``, or an empty list if ``path`` does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    # Fetch the listing from the JVM as a single string to avoid a Py4J call per entry.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    return re.findall(
        rf"/{column}=([\d-]+)(?:,|}}$)",
        spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(paths),
    )


def has_partition(spark: SparkSession, path: str, column: str, value: str) -> bool:
    """Check whether the partition directory ``column=value`` exists, accounting for Spark's path escaping."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return any(
        unquote(entry.getPath().getName()) == f"{column}={value}"
        for entry in fs.listStatus(hadoop_path)
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI that is independent of the working directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


class VersionedDirectory:
    """A directory of numbered versions. Assumes a single writer at a time."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def newest_first(self) -> Iterator[str]:
        """Iterate over the paths of committed versions, newest first."""
        paths = map(self._path, reversed(self._numbers()))
        return (
            path for path in paths if exists(self.spark, f"{path}/{SUCCESS_MARKER}")
        )

    def newest(self) -> str | None:
        return next(self.newest_first(), None)

    @contextmanager
    def new(self) -> Iterator[str]:
        """Yield the path for a new multi-part version and commit it if the block exits without error."""
        path = self._next_path()
        yield path
        write_text(self.spark, f"{path}/{SUCCESS_MARKER}", "")

    def write(self, df: DataFrame, *partition_columns: str, **options: object) -> str:
        """Write ``df`` as the next version and return its path."""
        path = self._next_path()
        writer = df.write.option(SUCCESS_MARKER_SETTING, "true")
        writer.options(**options).partitionBy(*partition_columns).parquet(path)
        return path

    def _next_path(self) -> str:
        return self._path(max(self._numbers(), default=0) + 1)

    def _path(self, version: int) -> str:
        return f"{self.folder}/version={version}"

    def _numbers(self) -> list[int]:
        return sorted(
            map(int, list_partition_values(self.spark, self.folder, "version"))
        )
