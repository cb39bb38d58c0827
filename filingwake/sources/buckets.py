"""Parquet directories bucketed by one column, so that Spark can join on it without a shuffle.

Spark only supports bucketing for catalog tables. Each directory therefore stores its own bucket count and is
registered as an external table just long enough to write it or plan a scan.
No persistent metastore is needed, and any Parquet reader can still read the files.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from math import ceil
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from filingwake.operators.packing import dealt_in_packs
from filingwake.sources import files

NUM_BUCKETS_CONFIG_KEY = "spark.filingwake.buckets"

# Target bucket size on disk. One write or join task sorts each bucket, needing 10x this for text and 20x for tokens.
BUCKET_BYTES = 16 * 2**20

# Buckets may grow to this multiple of the target size before the table is rebucketed.
MAX_GROWTH_FACTOR = 4

# Expected number of distinct values per row group, used to size its Bloom filter.
BLOOM_FILTER_NDV = 10_000


@dataclass(frozen=True)
class Buckets:
    """A bucketing spec: `count` hash buckets on `column`."""

    column: str
    count: int

    @classmethod
    def sized_for(
        cls, spark: SparkSession, column: str, stored_bytes: int
    ) -> "Buckets":
        """Choose a bucket count from the Parquet size and core count, unless `NUM_BUCKETS_CONFIG_KEY` is set."""
        target_count = max(
            ceil(stored_bytes / BUCKET_BYTES), spark.sparkContext.defaultParallelism
        )
        capped_count = min(
            target_count, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        )
        return cls(
            column, int(spark.conf.get(NUM_BUCKETS_CONFIG_KEY, str(capped_count)))
        )

    @classmethod
    def of(cls, spark: SparkSession, column: str, directory: str) -> "Buckets | None":
        """Return the bucketing spec of `directory`, or None if it isn't bucketed by `column`."""
        count = files.get_latest_marker(spark, f"{directory}/_buckets/{column}")
        return cls(column, count) if count else None

    def are_outgrown(self, spark: SparkSession, stored_bytes: int) -> bool:
        """Return whether `stored_bytes` exceeds the growth limit and the session config allows more buckets."""
        is_oversized = stored_bytes > MAX_GROWTH_FACTOR * BUCKET_BYTES * self.count
        return (
            is_oversized
            and self.sized_for(spark, self.column, stored_bytes).count > self.count
        )

    def write(
        self,
        df: DataFrame,
        directory: str,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        in_place: bool = False,
    ) -> None:
        """Write `df` to a new directory with one file per bucket and partition.

        Rows are shuffled to their buckets in compressed batches. If the input already has the same bucketing,
        `in_place` skips the shuffle; each bucket then gets one file from every task that read part of it.
        Every file spans the full range of the first `sort_by` column, so that column gets a Bloom filter.
        """
        spark = df.sparkSession
        bucket_id = pmod(F.hash(self.column), lit(self.count))
        bucketed_df = df if in_place else dealt_in_packs(df, self.count, bucket_id)
        writer = bucketed_df.write.bucketBy(self.count, self.column)
        if sort_by:
            bloom_options = {"enabled": True, "expected.ndv": BLOOM_FILTER_NDV}
            writer = writer.options(
                **{
                    f"parquet.bloom.filter.{key}#{sort_by[0]}": bloom_options[key]
                    for key in bloom_options
                }
            )
        with _temp_table_name(spark) as table_name:
            writer = writer.sortBy(*(sort_by or [self.column])).partitionBy(
                *partition_by
            )
            writer.saveAsTable(
                table_name, "parquet", path=files.qualified_path(spark, directory)
            )
        files.mark(spark, f"{directory}/_buckets/{self.column}", self.count)

    def read(self, spark: SparkSession, pattern: str, schema: str) -> DataFrame:
        """Read all directories matching `pattern` in one scan. Each must have been written with this spec."""
        path = (
            files.qualified_path(spark, pattern)
            .replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        with _temp_table_name(spark) as table_name:
            spark.sql(
                f"""CREATE TABLE {table_name} ({schema}) USING parquet OPTIONS (path '{path}', recursiveFileLookup 'true')
                    CLUSTERED BY ({self.column}) INTO {self.count} BUCKETS"""
            )
            return spark.table(table_name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit. An external table's files and planned scans stay valid."""
    table_name = f"filingwake_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
