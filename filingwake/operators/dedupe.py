"""Deduplicate rows by key, within a DataFrame and against an existing table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, min_by, struct


def _ordering_key(order_by: Sequence[str]) -> Column:
    return col(order_by[0]) if len(order_by) == 1 else struct(*order_by)


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each key in ascending `order_by` order.

    Using an aggregation rather than a window combines duplicates before the shuffle, so a heavily
    skewed key costs no more than any other.
    """
    sort_key = _ordering_key(order_by)
    first_values = [
        min_by(name, sort_key).alias(name) for name in df.columns if name not in key
    ]
    return df.groupBy(*key).agg(*first_values).select(*df.columns)


def filter_new_keys(
    df: DataFrame, stored_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in `stored_df`. A key containing a null never matches."""
    return df.join(stored_df.select(*key), list(key), "left_anti")


def filter_preceding_stored(
    df: DataFrame,
    stored_df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    row_id: str,
) -> DataFrame:
    """Return the rows that sort before the stored row with the same key, each with that stored row's `row_id`.

    A stored row with a null in `order_by` predates every feed, so no row precedes it.
    """
    stored_sort_keys = stored_df.dropna(subset=list(order_by)).select(
        *key, row_id, _ordering_key(order_by).alias("rival")
    )
    return (
        df.join(stored_sort_keys, list(key))
        .where(_ordering_key(order_by) < col("rival"))
        .drop("rival")
    )
