"""Utilities for any file system accessible to the Spark session. None of them delete data."""

import logging
import posixpath
from collections.abc import Callable
from urllib.parse import quote
from uuid import uuid4

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)


def locate(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and Path objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    file_system, hadoop_path = locate(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names directly under `folder`, or an empty list if it doesn't exist."""
    file_system, hadoop_path = locate(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files at or under `path`."""
    file_system, hadoop_path = locate(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def mark(spark: SparkSession, folder: str, number: int) -> None:
    """Create a marker for `number` in `folder`. The value is stored in the name, so the write is atomic."""
    file_system, hadoop_path = locate(spark, f"{folder}/{number}")
    file_system.mkdirs(hadoop_path)


def get_latest_marker(spark: SparkSession, folder: str) -> int | None:
    """Return the highest number recorded by `mark` in `folder`, or None if there are no markers."""
    return max(map(int, list_names(spark, folder)), default=None)


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return `path` as an absolute path, without scheme or host."""
    file_system, hadoop_path = locate(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().getPath()


def qualified_path(spark: SparkSession, path: str) -> str:
    """Qualify `path` with the scheme and host Spark would use, so it resolves identically on every node."""
    file_system, hadoop_path = locate(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def resolve_arrow_path(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a `qualified_path` result to a PyArrow file system and path, for use on executors."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@=')}"
    )


def write_atomically(
    spark: SparkSession,
    path: str,
    write_fn: Callable[[str], None],
    replace: bool = True,
) -> None:
    """Call `write_fn` with a staging folder, then rename that folder to `path`.

    Readers never see partial output, and a failed run leaves the previous output in place. Replaced
    output is moved to a sibling `_replaced` folder, where the owner can restore or expire it.
    """
    parent, name = posixpath.split(path.rstrip("/"))
    version = f"{name}-{uuid4().hex}"
    staging_path = posixpath.join(parent, "_staging", version)
    write_fn(staging_path)
    if exists(spark, path):
        if not replace:
            raise FileExistsError(f"Another run has written {path} in the meantime.")
        _rename(spark, path, posixpath.join(parent, "_replaced", version))
    _rename(spark, staging_path, path)
    log.info("Wrote %s", path)


def write_parquet_atomically(df: DataFrame, path: str) -> DataFrame:
    """Atomically write `df` as Parquet and return a DataFrame that reads the written files."""
    write_atomically(df.sparkSession, path, df.write.parquet)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _rename(spark: SparkSession, source: str, target: str) -> None:
    file_system, destination = locate(spark, target)
    file_system.mkdirs(destination.getParent())
    if not file_system.rename(locate(spark, source)[1], destination):
        raise OSError(f"Could not rename {source} to {target}")
