"""Checkpoint intermediate results to shared storage so that they survive executor loss."""

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {SHARED_DIR_CONFIG_KEY} to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="filingwake-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory, for jobs without an output directory."""
    return f"{get_shared_dir(spark)}/filingwake/{prefix}-{uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` and return the materialized result."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_to_parquet(
    df: DataFrame, read_schema: StructType | None = None
) -> DataFrame:
    """Checkpoint `df` as Parquet, so that reads can prune columns and coalesce small partitions."""
    path = new_scratch_path(df.sparkSession, "columns")
    df.write.parquet(path)
    return df.sparkSession.read.schema(read_schema or df.schema).parquet(path)
