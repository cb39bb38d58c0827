"""Joins that avoid shuffling long texts when the other side is known to be small enough to broadcast."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct
from pyspark.sql.types import ArrayType, StringType, StructType

from filingwake.operators.skew import salted_join

BROADCAST_LIMIT_SETTING = "spark.filingwake.broadcastBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 2**20
FIELD_BYTES = 8
WORD_ENTRY_BYTES = 128


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum broadcast size in bytes."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


def fixed_bytes(schema: StructType) -> int:
    """Return the size of a row in bytes, excluding the contents of its strings and arrays."""
    nested = [
        field.dataType for field in schema if isinstance(field.dataType, StructType)
    ]
    return FIELD_BYTES * (1 + len(schema)) + sum(map(fixed_bytes, nested))


def estimate_size_bytes(df: DataFrame, widened_to: StructType | None = None) -> int:
    """Estimate the in-memory size of a DataFrame of numbers, strings, numeric arrays and numeric structs.

    Pass a target schema as `widened_to` to estimate the size after adding fixed-width columns.
    """
    size_exprs = [str(fixed_bytes(widened_to or df.schema))]
    for field in df.schema:
        if isinstance(field.dataType, StringType):
            size_exprs.append(f"nvl(octet_length({field.name}), 0)")
        elif isinstance(field.dataType, ArrayType):
            size_exprs.append(f"nvl(array_size({field.name}), 0) * {FIELD_BYTES}")
    return df.selectExpr(f"nvl(sum({' + '.join(size_exprs)}), 0)").collect()[0][0]


def collect_if_small(words: DataFrame, known_rows: int = 0) -> pa.Table | None:
    """Collect a narrow word lookup table to Arrow, or return None if it is too large to send with every task."""
    max_rows = broadcast_limit(words.sparkSession) // WORD_ENTRY_BYTES
    if known_rows > max_rows:
        return None
    table = words.limit(max_rows + 1).toArrow()
    return (
        table
        if table.num_rows <= max_rows and table.nbytes <= max_rows * WORD_ENTRY_BYTES
        else None
    )


def attach(
    wide: DataFrame,
    narrow: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    narrow_bytes: float | None = None,
    spread: Sequence[str] = (),
) -> DataFrame:
    """Broadcast-join `narrow` to `wide` if it is small enough; otherwise use a sort-merge join, which can spill.

    Spark estimates size from file size, so it can mistake highly compressed text for the small side
    and collect it. This join never broadcasts `wide`. Pass `narrow_bytes` if an upper bound is known;
    otherwise `narrow` is computed an extra time to measure it. If `wide` has skewed join keys, pass the
    columns to salt by as `spread`.
    """
    if can_broadcast(narrow, narrow_bytes):
        return wide.join(narrow.hint("broadcast"), list(on), how)
    if spread:
        return salted_join(wide, narrow.hint("merge"), on, struct(*spread), how)
    return wide.join(narrow.hint("merge"), list(on), how)


def prefilter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter `df` with a semi-join on `keys` if they can be broadcast; otherwise return it unchanged.

    This lets a small batch be joined to a large table without shuffling the whole table.
    """
    return (
        df.join(keys.hint("broadcast"), keys.columns, "left_semi")
        if can_broadcast(keys)
        else df
    )


def can_broadcast(df: DataFrame, known_bytes: float | None = None) -> bool:
    """Return whether `df` can be broadcast, measuring its size unless `known_bytes` gives an upper bound."""
    spark = df.sparkSession
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return False
    return (
        estimate_size_bytes(df) if known_bytes is None else known_bytes
    ) <= broadcast_limit(spark)
