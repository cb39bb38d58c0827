"""Hot key detection and salted joins for skewed data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

ROWS_PER_SALT_SETTING = "spark.filingwake.rowsPerSalt"
DEFAULT_ROWS_PER_SALT = 100_000

# Maximum number of keys to salt. Any other key is less frequent than all of these, so it has a tiny share of the rows.
MAX_HOT_KEYS = 2**18
_SAMPLED_ROWS_PER_SALT = 100


def get_rows_per_salt(df: DataFrame) -> int:
    """Return the configured limit on rows per task for a single key."""
    return int(
        df.sparkSession.conf.get(ROWS_PER_SALT_SETTING, str(DEFAULT_ROWS_PER_SALT))
    )


def find_hot_keys(df: DataFrame, on: Sequence[str]) -> DataFrame | None:
    """Sample `df` and return the keys that need multiple tasks, with their salt counts as `fan`, or None if none do."""
    rows_per_salt = get_rows_per_salt(df)
    fraction = min(1.0, _SAMPLED_ROWS_PER_SALT / rows_per_salt)
    sample_df = df.select(*on).sample(fraction, seed=0)
    salt_counts = sample_df.groupBy(*on).agg(
        ceil(count("*") / (fraction * rows_per_salt)).alias("fan")
    )
    # The session's shuffle partition count is sized for far more data than this sample.
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    hot_keys = (
        salt_counts.where("fan > 1")
        .coalesce(parallelism)
        .orderBy(desc("fan"))
        .limit(MAX_HOT_KEYS)
        .toArrow()
    )
    return (
        broadcast(df.sparkSession.createDataFrame(hot_keys, salt_counts.schema))
        if hot_keys.num_rows
        else None
    )


def join_with_salt_counts(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    salt_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Salt and join two DataFrames that both carry each key's salt count in `fan`.

    Each row of `df` gets one salt, chosen by hashing `salt_by`; rows of `lookup_df` are replicated for every salt.
    """
    salted_df = df.withColumn("salt", pmod(xxhash64(salt_by), col("fan")))
    replicated_df = lookup_df.withColumn(
        "salt", explode(sequence(lit(0).cast("long"), col("fan") - 1))
    ).drop("fan")
    return salted_df.join(replicated_df, [*on, "salt"], how).drop("salt")


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    salt_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join `df`, whose join keys may be arbitrarily skewed, to `lookup_df`, which has few rows per key.

    Hot keys are detected by sampling `df`. The sample affects only partitioning, never the join result.
    """
    if (hot_keys := find_hot_keys(df, on)) is None:
        return df.join(lookup_df, list(on), how)
    df, lookup_df = (
        side.join(hot_keys, list(on), "left").fillna({"fan": 1})
        for side in (df, lookup_df)
    )
    return join_with_salt_counts(df, lookup_df.hint("merge"), on, salt_by, how).drop(
        "fan"
    )
