"""MD5-based bucketing and train/test splitting, deterministic across runs and engines."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, conv, lit, md5, substring, when

HASH_BUCKETS = 2**20
SEED = 42


def hash_bucket(text: Column, num_buckets: int = HASH_BUCKETS) -> Column:
    """Return the first 32 bits of the text's MD5 digest, modulo `num_buckets`."""
    return (conv(substring(md5(text), 1, 8), 16, 10).cast("bigint") % num_buckets).cast(
        "int"
    )


def stable_train_test_split(key: Column, seed: int = SEED) -> Column:
    """Assign about a quarter of keys to 'test' and the rest to 'train'. Adding rows never reassigns existing ones."""
    digest = md5(concat(lit(f"{seed}:"), key.cast("string")))
    return when(digest < "4", "test").otherwise("train")
