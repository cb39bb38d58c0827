"""Deduplicate quotes from overlapping loader runs to one candle per ticker and day."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, min_by, when, year

from filingwake.operators.dedupe import first_per_key
from filingwake.operators.skew import find_hot_keys

_DEDUP_KEY = ("ticker", "quote_date", "undated_id")


def deduplicate_quotes(quotes: DataFrame) -> DataFrame:
    """Keep the quote with the lowest quote_id per ticker and day, plus all quotes with a null date."""
    return first_per_key(_with_dedup_key(quotes), _DEDUP_KEY, ["quote_id"]).drop(
        "undated_id"
    )


def deduplicate_hot_keys(quotes: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Apply `deduplicate_quotes` to keys with too many quotes for one task, leaving all other quotes unchanged."""
    if (hot_keys := find_hot_keys(quotes, key_cols)) is None:
        return quotes
    hot_quotes, other_quotes = (
        quotes.join(hot_keys, list(key_cols), how) for how in ("left_semi", "left_anti")
    )
    return other_quotes.unionByName(deduplicate_quotes(hot_quotes))


def deduplicate_range_partitioned(quotes: DataFrame) -> DataFrame:
    """Deduplicate like `deduplicate_quotes`, range-partitioning by year, ticker and day in the same shuffle.

    Ticker-days with too many quotes for one task are deduplicated beforehand.
    """
    keyed_df = _with_dedup_key(deduplicate_hot_keys(quotes, ["ticker", "quote_date"]))
    key_cols = ("year", *_DEDUP_KEY)
    partitioned_df = keyed_df.withColumn("year", year("quote_date")).repartitionByRange(
        *key_cols
    )
    return first_per_key(partitioned_df, key_cols, ["quote_id"]).select(quotes.columns)


def deduplicate_with_conflict_counts(quotes: DataFrame) -> DataFrame:
    """Deduplicate like `deduplicate_quotes`, adding the counts `dropped_rows` and `revised_rows`.

    `revised_rows` counts dropped rows whose close differs from the retained row's. Pre-aggregating by day and
    close avoids joining the retained rows back to the input.
    """
    value_cols = [
        name for name in quotes.columns if name not in (*_DEDUP_KEY, "close_price")
    ]
    per_close = (
        _with_dedup_key(quotes)
        .groupBy(*_DEDUP_KEY, col("close_price").alias("close"))
        .agg(
            *_first_row_aggregates(*value_cols, "close_price"),
            count("*").alias("copies"),
        )
    )
    per_day = per_close.groupBy(*_DEDUP_KEY).agg(
        *_first_row_aggregates(*value_cols, "close_price"),
        (F.sum("copies") - 1).alias("dropped_rows"),
        (F.sum("copies") - min_by("copies", "quote_id")).alias("revised_rows"),
    )
    return per_day.select(*quotes.columns, "dropped_rows", "revised_rows")


def _with_dedup_key(quotes: DataFrame) -> DataFrame:
    return quotes.withColumn(
        "undated_id", when(isnull("quote_date"), col("quote_id")).otherwise(0)
    )


def _first_row_aggregates(*col_names: str) -> list[Column]:
    return [min_by(name, "quote_id").alias(name) for name in col_names]
