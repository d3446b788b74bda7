"""File listing and marker file utilities for any file system that Spark can read."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession


class FileInfo(NamedTuple):
    """A file's full path, its size in bytes and its modification time in epoch milliseconds."""

    path: str
    size: int
    modified_ms: int

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]


def join_path(root: str, *names: str) -> str:
    """Join the path segments ``names`` onto ``root``."""
    return "/".join([str(root).rstrip("/"), *names])


def _get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and Path objects, for which PySpark has no public API."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so that paths can be compared."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a folder."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def literal(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(path))


def _to_file_info(status) -> FileInfo:
    return FileInfo(
        status.getPath().toString(), status.getLen(), status.getModificationTime()
    )


def _glob(spark: SparkSession, folder: str, pattern: str):
    fs, hadoop_path = _get_fs_and_path(spark, join_path(literal(folder), pattern))
    return fs.globStatus(hadoop_path) or []


def any_match(spark: SparkSession, folder: str, pattern: str) -> bool:
    """Return whether a glob pattern matches anything in a folder."""
    return len(_glob(spark, folder, pattern)) > 0


def iter_matching_files(
    spark: SparkSession, folder: str, pattern: str
) -> Iterator[FileInfo]:
    """Yield the files in a folder that match a glob pattern, recursing into matching folders."""
    for status in _glob(spark, folder, pattern):
        info = _to_file_info(status)
        yield from (
            iter_matching_files(spark, info.path, "*")
            if status.isDirectory()
            else [info]
        )


def get_file_info(spark: SparkSession, path: str) -> FileInfo:
    """Return the file system metadata for one file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return _to_file_info(fs.getFileStatus(hadoop_path))


def list_input_uris(df: DataFrame) -> DataFrame:
    """Return the ``uri`` of each input file, including empty ones. The list stays in the JVM."""
    spark = df.sparkSession
    to_scala_seq = getattr(
        spark._jvm, "scala.collection.immutable.ArraySeq"
    ).unsafeWrapArray
    uris = to_scala_seq(df._jdf.inputFiles())
    encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(uris, encoder).toDF(), spark
    ).toDF("uri")


def copy(spark: SparkSession, source: str, target: str) -> None:
    """Copy a file without deleting the source."""
    file_util = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil")
    conf = spark._jsc.hadoopConfiguration()
    file_util.copy(
        *_get_fs_and_path(spark, source), *_get_fs_and_path(spark, target), False, conf
    )


def write_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.create(hadoop_path, False).close()


def _create_folder(spark: SparkSession, parent: str):
    path = join_path(parent, f"mixlens-{uuid.uuid4().hex}")
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    return path, fs, hadoop_path


def create_application_folder(spark: SparkSession, parent: str) -> str:
    """Create a new folder in ``parent`` that is deleted when the Spark application exits."""
    path, fs, hadoop_path = _create_folder(spark, parent)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a new folder in ``parent`` that is deleted when the context exits."""
    path, fs, hadoop_path = _create_folder(spark, parent)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)
