"""Incremental file listing that skips folders unchanged since the last scan.

On HDFS and POSIX file systems, a folder's timestamp changes whenever an entry is added or removed, regardless of
the file's own age. A scan checks each known folder's timestamp and lists the folder only if it has changed. This
costs one request per folder plus the entries of the changed folders, independent of the total number of files.

Object store folders have no timestamp and are always listed. Don't use this on a mount with synthetic timestamps.
"""

import os
import time
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched, chain

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from filingwake.operators.dedupe import filter_new_keys
from filingwake.scratch import checkpoint
from filingwake.sources import files
from filingwake.sources.folder import (
    ENTRIES_PER_BATCH,
    iter_folder_entries,
    repartition_folders,
)

_TIMESTAMPS_SCHEMA = "path string, nanos bigint"

# `kind` is 'file' or 'subfolder' for a discovered entry, and 'listed' or 'skipped' for a visited folder.
_SCAN_RESULT_SCHEMA = pa.schema(
    {"kind": pa.string(), "path": pa.string(), "nanos": pa.int64(), "size": pa.int64()}
)


@dataclass(frozen=True)
class FolderTimestampIndex:
    """A table at `path` with each folder's timestamp as of its last listing. Only the latest version is needed.

    A timestamp is trusted only once it is `settle_seconds` old, since a file that lands within the same clock tick
    wouldn't change it. Allow for timestamp granularity, attribute caching and clock skew between machines.
    """

    spark: SparkSession
    path: str
    settle_seconds: float

    @contextmanager
    def changed_files(self, root: str, suffix: str) -> Iterator[DataFrame]:
        """Yield a full listing, in `list_files` format, of every folder that may have changed.

        New timestamps are committed only if the block succeeds, so an interrupted run lists those folders again.
        """
        version = max(
            (
                int(name)
                for name in files.list_names(self.spark, self.path)
                if name.isdigit()
            ),
            default=0,
        )
        if version:
            index_df = self.spark.read.schema(_TIMESTAMPS_SCHEMA).parquet(
                f"{self.path}/{version}"
            )
        else:
            index_df = self.spark.sql("SELECT '' AS path, bigint(NULL) AS nanos")
        scan_fn = partial(
            _scan_folders,
            files.qualified_path(self.spark, root),
            suffix,
            self.settle_seconds,
        )
        folders, levels = index_df, []
        while n_folders := folders.count():
            levels.append(
                checkpoint(
                    repartition_folders(folders, n_folders).mapInArrow(
                        scan_fn, from_arrow_schema(_SCAN_RESULT_SCHEMA)
                    )
                )
            )
            folders = filter_new_keys(
                levels[-1].where("kind = 'subfolder'"), index_df, ["path"]
            ).select(index_df.columns)
        scan_results = reduce(DataFrame.union, levels)

        file_columns = [
            "path AS file_path",
            "timestamp_millis(nanos div 1000000) AS landed_at",
            "size",
        ]
        yield scan_results.where("kind = 'file'").selectExpr(*file_columns)

        timestamps = scan_results.where("kind IN ('listed', 'skipped')").select(
            index_df.columns
        )
        if not timestamps.exceptAll(index_df).isEmpty():
            files.write_atomically(
                self.spark,
                f"{self.path}/{version + 1}",
                timestamps.write.parquet,
                replace=False,
            )


def _scan_folders(
    root: str, suffix: str, settle_seconds: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, base_path = files.resolve_arrow_path(root)

    def scan_folder(folder: str, previous_changed_at: int | None) -> Iterator[tuple]:
        folder_path = f"{base_path.rstrip('/')}/{folder}"
        cutoff_ns = time.time_ns() - round(settle_seconds * 10**9)
        try:
            # Read the timestamp first, so a file that lands during the listing is detected by the next scan.
            changed_at = _get_change_time(file_system, folder_path)
        except (FileNotFoundError, NotADirectoryError):
            if not folder:
                raise
            return
        if changed_at is not None and changed_at == previous_changed_at:
            yield "skipped", folder, previous_changed_at, None
            return
        for info in iter_folder_entries(file_system, folder_path):
            if info.type == fs.FileType.Directory:
                yield "subfolder", f"{folder}{info.base_name}/", None, None
            elif info.base_name.endswith(suffix):
                yield "file", folder + info.base_name, info.mtime_ns, info.size
        yield "listed", folder, (
            changed_at if changed_at and changed_at < cutoff_ns else None
        ), None

    scan_results = chain.from_iterable(
        scan_folder(*row.values()) for batch in batches for row in batch.to_pylist()
    )
    for chunk in batched(scan_results, ENTRIES_PER_BATCH):
        yield pa.RecordBatch.from_struct_array(
            pa.array(chunk, pa.struct(_SCAN_RESULT_SCHEMA))
        )


def _get_change_time(file_system: fs.FileSystem, folder: str) -> int | None:
    """Return a folder's change time in nanoseconds. Local and mounted folders use ctime, which copy tools can't backdate."""
    if isinstance(file_system, fs.LocalFileSystem):
        return os.stat(folder).st_ctime_ns
    if (info := file_system.get_file_info(folder)).type != fs.FileType.Directory:
        raise FileNotFoundError(folder)
    return info.mtime_ns
