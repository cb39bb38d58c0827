"""Materialize intermediate tables in shared scratch storage and clean them up once they are no longer needed."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import count
from math import ceil

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, lit, struct, xxhash64

from filingwake.operators.joins import attach
from filingwake.scratch import new_scratch_path
from filingwake.session import apply_defaults
from filingwake.sources import files

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Target file size for a workspace whose maximum table size is known.
BYTES_PER_FILE = 8 * 2**20


def select_text_bytes(docs: DataFrame, *carried: str) -> DataFrame:
    """Select `doc_id` as a long, `text` as UTF-8 bytes (empty if null), and the `carried` pass-through columns."""
    apply_defaults(docs.sparkSession)
    text = coalesce(col("text").cast("binary"), lit(b""))
    return docs.select(col("doc_id").cast("long"), text.alias("text"), *carried)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def compact_partitions(rows: DataFrame) -> DataFrame:
    """Rebalance a small result spread over many partitions to avoid writing many small files."""
    return rows.hint("rebalance")


def stage(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write `rows` as Parquet to `path` or scratch storage, clean up upstream shuffle files, and read the table back."""
    spark = rows.sparkSession
    path = path or new_scratch_path(spark, "corpus")
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        rows.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(rows.schema).parquet(path)


def with_stored_position(rows: DataFrame, *columns: str) -> DataFrame:
    """Select `columns` from a Parquet table and add each row's zero-based `position` in write order.

    Spark reads the largest files first, so write order is lost unless it is captured in a column. Input that
    is not a direct Parquet scan is staged first.
    """
    is_file_scan = (
        rows._jdf.queryExecution().optimizedPlan().nodeName() == "LogicalRelation"
    )
    with_metadata = _with_file_metadata(
        rows if is_file_scan else stage(rows.select(*columns)), columns
    )
    row_counts = with_metadata.groupBy("path", "file").agg(
        (F.max("index") + 1).alias("n_rows")
    )
    # This unpartitioned window sees only one row per file. Sort by length first so longer part numbers come later.
    row_offset = F.sum("n_rows").over(Window.orderBy(length("path"), "path")) - col(
        "n_rows"
    )
    file_offsets = stage(row_counts.select("file", row_offset.alias("before")))
    with_offsets = attach(
        with_metadata.drop("path"), file_offsets, ["file"], spread=["index"]
    )
    return with_offsets.select(
        "row.*", (col("before") + col("index")).alias("position")
    )


def _with_file_metadata(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    metadata = rows.metadataColumn("_metadata")
    metadata_cols = [
        metadata.file_path,
        xxhash64(metadata.file_path),
        metadata.row_index,
    ]
    return rows.select(struct(*columns), *metadata_cols).toDF(
        "row", "path", "file", "index"
    )


class Workspace:
    """A temporary directory for the intermediate tables an operator needs until its result is staged."""

    def __init__(self, spark: SparkSession):
        self.folder = new_scratch_path(spark, "work")
        self._numbers = count()
        self._cores = spark.sparkContext.defaultParallelism
        self._most_files = None

    def expect(self, n_bytes: int) -> None:
        """Cap the file count of subsequent tables for a maximum size of about `n_bytes`, allowing at least one per core.

        Otherwise each table has one file per shuffle partition, and file-open overhead dominates a long chain of small tables.
        """
        self._most_files = max(ceil(n_bytes / BYTES_PER_FILE), self._cores)

    def fitted(self, rows: DataFrame) -> DataFrame:
        """Coalesce `rows` to the partition limit set by `expect`, if any."""
        return rows.coalesce(self._most_files) if self._most_files else rows

    def stage(self, rows: DataFrame) -> DataFrame:
        """Stage `rows` in this workspace."""
        return stage(self.fitted(rows), f"{self.folder}/{next(self._numbers)}")


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Workspace]:
    """Yield a `Workspace` and delete it, including all its staged tables, on exit."""
    work = Workspace(spark)
    try:
        yield work
    finally:
        file_system, folder = files.locate(spark, work.folder)
        file_system.delete(folder, True)
