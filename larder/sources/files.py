"""File system operations that Spark's readers and writers do not provide.

These use the Hadoop FileSystem API, so they support any path that Spark can read.
"""

import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import SparkSession


class FileState(NamedTuple):
    """A file's modification time (UTC) and size, used to detect changes."""

    modified_at: datetime
    size: int


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing regular file."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def file_state(spark: SparkSession, path: str) -> FileState | None:
    """Return the file's modification time and size, or None if the path is not a regular file."""
    if not is_file(spark, path):
        return None
    fs, hadoop_path = _resolve(spark, path)
    status = fs.getFileStatus(hadoop_path)
    since_epoch = timedelta(milliseconds=status.getModificationTime())
    return FileState(datetime(1970, 1, 1) + since_epoch, status.getLen())


def total_size(spark: SparkSession, uris: Iterable[str]) -> int:
    """Return the total size in bytes of the files listed by ``DataFrame.inputFiles``."""
    resolved_paths = (_resolve(spark, unquote(uri)) for uri in uris)
    return sum(
        fs.getFileStatus(hadoop_path).getLen() for fs, hadoop_path in resolved_paths
    )


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def has_non_spark_content(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file or contains anything but Spark part and marker files."""
    return is_file(spark, path) or any(
        not name.startswith(("part-", ".part-", "_SUCCESS", "._SUCCESS", "_temporary"))
        for name in list_child_names(spark, path)
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file into a string."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def delete_owned_dir(spark: SparkSession, folder: str) -> None:
    """Recursively delete a directory. The caller must have created it during this run."""
    fs, hadoop_path = _resolve(spark, folder)
    fs.delete(hadoop_path, True)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file atomically by writing a temporary file and renaming it."""
    parent_dir = path.rpartition("/")[0]
    fs, target_path = _resolve(spark, path)
    _, temp_path = _resolve(spark, f"{parent_dir}/.draft-{uuid.uuid4().hex}")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, target_path):
        raise OSError(f"Could not create {path}")


@contextmanager
def temporary_folder(spark: SparkSession, parent_dir: str) -> Iterator[str]:
    """Create a uniquely named temporary directory and delete it when the context exits."""
    temp_dir = f"{parent_dir}/temporary-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    try:
        yield temp_dir
    finally:
        delete_owned_dir(spark, temp_dir)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
