"""Compare and estimate word and n-gram frequencies."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    when,
    xxhash64,
)

from filingwake.operators.corpus import Corpus
from filingwake.operators.joins import attach
from filingwake.operators.ranking import top_n_per_group
from filingwake.scratch import checkpoint

# 2^15 registers give distinct counts a standard error of about 0.6 percent.
SKETCH_REGISTER_BITS = 15


def frequency_order(item: str) -> list[Column]:
    """Return sort expressions for descending frequency, breaking ties by `item`."""
    return [desc("occurrences"), asc(item)]


def top_k_by_frequency(
    counts: DataFrame, by: Sequence[str], item: str, limit: int | Mapping[str, int]
) -> DataFrame:
    """Return the `limit` most frequent items per group, ranked from 1 in `<item>_rank`."""
    return top_n_per_group(counts, by, frequency_order(item), limit, f"{item}_rank")


def filter_group_exclusive_items(
    top_items: DataFrame, by: Sequence[str], item: str
) -> DataFrame:
    """Keep the rows whose item appears in exactly one of its group's top-k lists."""
    appearances = count("*").over(Window.partitionBy(*by, item))
    return (
        top_items.withColumn("appearances", appearances)
        .where(col("appearances") == 1)
        .drop("appearances")
    )


def estimate_distinct_ngrams(
    corpus: Corpus, by: Sequence[str], sizes: Sequence[int]
) -> DataFrame:
    """Return the exact `occurrences` and a `distinct_estimate` per group and ngram_size.

    Only fixed-size HyperLogLog sketches are shuffled, never the n-grams themselves.
    """
    sketch = hll_sketch_agg(
        when(isnotnull("ngram"), xxhash64("ngram")), SKETCH_REGISTER_BITS
    )
    return (
        corpus.partial_ngram_counts(by, sizes, min_share=0.0)
        .groupBy(*by, "ngram_size")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            hll_sketch_estimate(sketch).alias("distinct_estimate"),
        )
    )


def estimate_frequent_ngrams(
    corpus: Corpus, by: Sequence[str], size: int, share: float, error: float
) -> DataFrame:
    """Return every `ngram` with at least `share` of its group's exact `total`, and its estimated `occurrences`.

    The long tail is pruned per chunk before the shuffle. Estimates never overcount, and undercount by at
    most `error` times the total, so n-grams with a share as low as `share - error` may also be returned.
    """
    counts = checkpoint(corpus.ngram_counts(by, size, min_share=error))
    totals = counts.groupBy(*by).agg(F.sum("occurrences").alias("total"))
    candidates = attach(counts.where(isnotnull("ngram")), totals, by)
    return candidates.where(col("occurrences") >= (share - error) * col("total"))
