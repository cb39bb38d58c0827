"""Read landing folders into DataFrames that match the feed table schemas.

Spark's file sources skip empty files and names that start with a dot or an underscore, so tasks
list and read the files through PyArrow instead. PyArrow must be able to access the file system.
"""

import math
import os
from collections import deque
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import batched, chain
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, make_valid_utf8, timestamp_millis
from pyspark.sql.pandas.types import from_arrow_schema

from filingwake.operators.filers import FILING_SUFFIX
from filingwake.operators.ranking import assign_row_numbers
from filingwake.scratch import checkpoint
from filingwake.sources.files import resolve_arrow_path, qualified_path

# A task lists roughly ENTRIES_PER_WALK entries under each assigned folder, then returns the unvisited folders for
# redistribution. A folder counts as ENTRIES_PER_FOLDER entries because listing it requires a separate request.
ENTRIES_PER_WALK = 10_000
ENTRIES_PER_FOLDER = 500
ENTRIES_PER_BATCH = 4096
FOLDERS_PER_TASK = 64

# Target number of bytes per read task, including a fixed cost for opening each file.
BYTES_PER_TASK = 32 * 2**20
FILE_OPEN_COST_BYTES = 2**14

ARRIVAL_ORDER = ("landed_at", "file_path")

_ENTRY_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "is_folder": pa.bool_(),
        "millis": pa.int64(),
        "size": pa.int64(),
    }
)


class FolderFeed(NamedTuple):
    """A feed's file name suffix and the transform that turns a file listing into feed rows.

    `shape` also receives the number of files the feed has already delivered.
    """

    suffix: str
    shape: Callable[[DataFrame, str, int], DataFrame]

    def read(self, spark: SparkSession, root: str) -> DataFrame:
        """Recursively read all of the feed's files under `root`."""
        return self.shape(list_files(spark, root, self.suffix), root, 0)


def list_files(spark: SparkSession, root: str, suffix: str) -> DataFrame:
    """Recursively list files ending in `suffix`, returning file_path (relative to `root`), landed_at and size."""
    root = qualified_path(spark, root)

    def walk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = resolve_arrow_path(root)
        start_paths = (
            path for batch in batches for path in batch["file_path"].to_pylist()
        )
        entries = chain.from_iterable(
            _walk(file_system, base_path.rstrip("/"), start, suffix)
            for start in start_paths
        )
        for chunk in batched(entries, ENTRIES_PER_BATCH):
            yield pa.RecordBatch.from_struct_array(
                pa.array(chunk, pa.struct(_ENTRY_SCHEMA))
            )

    folders = spark.range(1, numPartitions=1).select(lit("").alias("file_path"))
    listings = []
    while True:
        listings.append(
            checkpoint(
                folders.mapInArrow(walk_partition, from_arrow_schema(_ENTRY_SCHEMA))
            )
        )
        folders = listings[-1].where("is_folder")
        if not (n_folders := folders.count()):
            files = reduce(DataFrame.union, listings).where("NOT is_folder")
            return files.select(
                "file_path", timestamp_millis("millis").alias("landed_at"), "size"
            )
        folders = repartition_folders(folders, n_folders)


def repartition_folders(folders: DataFrame, n_folders: int) -> DataFrame:
    """Repartition `folders` for parallel listing. `n_folders` is its row count and must be at least 1."""
    parallelism = folders.sparkSession.sparkContext.defaultParallelism
    return folders.repartition(
        max(min(n_folders, parallelism), n_folders // FOLDERS_PER_TASK)
    )


def _walk(
    file_system: fs.FileSystem, base_path: str, start: str, suffix: str
) -> Iterator[tuple]:
    """Yield `_ENTRY_SCHEMA` rows breadth-first from the folder path `start`, which must be empty or end in a slash."""
    queue, cost = deque([start]), 0
    while queue:
        folder = queue.popleft()
        for info in iter_folder_entries(file_system, f"{base_path}/{folder}"):
            is_folder = info.type == fs.FileType.Directory
            cost += ENTRIES_PER_FOLDER if is_folder else 1
            if is_folder:
                queue.append(f"{folder}{info.base_name}/")
            elif info.base_name.endswith(suffix):
                yield folder + info.base_name, False, info.mtime_ns // 10**6, info.size
            while queue and cost > ENTRIES_PER_WALK:
                yield queue.popleft(), True, None, None


def iter_folder_entries(
    file_system: fs.FileSystem, folder: str
) -> Iterator[fs.FileInfo]:
    """Yield a folder's direct children. PyArrow lists eagerly, so local or mounted folders are streamed instead."""
    if not isinstance(file_system, fs.LocalFileSystem):
        yield from file_system.get_file_info(fs.FileSelector(folder))
        return
    with os.scandir(folder) as entries:
        for chunk in batched(entries, ENTRIES_PER_BATCH):
            infos = file_system.get_file_info([entry.path for entry in chunk])
            yield from (info for info in infos if info.type != fs.FileType.NotFound)


def with_file_text(files: DataFrame, root: str) -> DataFrame:
    """Add each file's full contents to a `list_files` result as `file_text`, or null if it can't be read."""
    spark = files.sparkSession
    root = qualified_path(spark, root)

    @arrow_udf("binary")
    def read_contents(paths: pa.Array) -> pa.Array:
        file_system, base_path = resolve_arrow_path(root)

        def read_file(path: str) -> bytes | None:
            try:
                with file_system.open_input_file(f"{base_path}/{path}") as file:
                    return file.read()
            except (FileNotFoundError, PermissionError):
                return None

        return pa.array(map(read_file, paths.to_pylist()), pa.binary())

    cost_bytes = files.agg(F.sum(col("size") + FILE_OPEN_COST_BYTES)).first()[0] or 0
    n_partitions = max(
        math.ceil(cost_bytes / BYTES_PER_TASK), spark.sparkContext.defaultParallelism
    )
    text = make_valid_utf8(
        read_contents.asNondeterministic()("file_path").cast("string")
    )
    return files.repartition(n_partitions, "file_path").withColumn("file_text", text)


def _filings(files: DataFrame, root: str, _: int) -> DataFrame:
    return with_file_text(files, root).select("file_path", "landed_at", "file_text")


def _files_to_responses(files: DataFrame, root: str, start_offset: int) -> DataFrame:
    """Build one response per `<ticker>.json` file. Its id combines the file's timestamp and rank by time and path."""
    numbered, _ = assign_row_numbers(files, "arrival", ARRIVAL_ORDER)
    return with_file_text(numbered, root).selectExpr(
        f"unix_millis(landed_at) * 1000000 + {start_offset} + arrival AS response_id",
        "regexp_extract(file_path, '([^/]*)[.]json$') AS ticker",
        "landed_at AS fetched_at",
        "file_text AS payload",
    )


FOLDER_FEEDS = {
    "candle_responses": FolderFeed(".json", _files_to_responses),
    "overview_responses": FolderFeed(".json", _files_to_responses),
    "filing_files": FolderFeed(FILING_SUFFIX, _filings),
}
