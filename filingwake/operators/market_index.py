"""Select a published market index or build one from quotes, and label filings by their excess return over it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expm1, lag, log, max_by, when

from filingwake.functions.targets import price_return
from filingwake.operators.dedupe import first_per_key
from filingwake.operators.event_study import (
    AFTER_LOOKUPS,
    BEFORE_LOOKUP,
    with_quote_matches,
)
from filingwake.operators.joins import attach, estimate_size_bytes
from filingwake.scratch import checkpoint


def build_equal_weight_index(quotes: DataFrame) -> DataFrame:
    """Build an index (quote_date, log_level) by accumulating the mean daily log return across all tickers.

    Only returns between consecutive trading days count, since the index already reflects market moves
    during a ticker's halt. Both window partitions are bounded by the number of days: the first window
    has one row per ticker and day, and the second has one row per day.
    """
    by_ticker = Window.partitionBy("ticker").orderBy("quote_date")
    returns = _get_log_closes(
        quotes.select("ticker", "quote_date", "quote_id", "close_price")
    ).select(
        "quote_date",
        lag("quote_date").over(by_ticker).alias("since"),
        (col("log_level") - lag("log_level").over(by_ticker)).alias("move"),
    )
    means = returns.groupBy("quote_date", "since").agg(avg("move").alias("move"))
    shortest = means.groupBy("quote_date").agg(
        F.max("since").alias("since"), max_by("move", "since").alias("move")
    )
    by_date = Window.orderBy("quote_date")
    is_daily = col("since") == lag("quote_date").over(by_date)
    daily_returns = shortest.withColumn(
        "move", when(is_daily, col("move")).otherwise(0.0)
    )
    return daily_returns.select(
        "quote_date", F.sum("move").over(by_date).alias("log_level")
    )


def get_published_index(index_quotes: DataFrame, name: str) -> DataFrame:
    """Return quote_date and log_level for the index that matches `name` exactly."""
    closes = index_quotes.where(col("index_name") == name).selectExpr(
        "index_name AS ticker",
        "quote_date",
        "index_quote_id AS quote_id",
        "close_level AS close_price",
    )
    return _get_log_closes(closes).drop("ticker")


def _get_log_closes(quotes: DataFrame) -> DataFrame:
    """Return the log of the first close loaded per ticker and day, if that close is positive and finite."""
    deduplicated = first_per_key(
        quotes.dropna(subset=["quote_date"]), ["ticker", "quote_date"], ["quote_id"]
    )
    close = col("close_price")
    valid_quotes = deduplicated.where((close > 0) & (close < float("inf")))
    return valid_quotes.select("ticker", "quote_date", log(close).alias("log_level"))


def with_excess_returns(
    filings: DataFrame, quotes: DataFrame, index: DataFrame, horizons: Sequence[int]
) -> DataFrame:
    """Add excess_return_<k> and target_<k>_index, which is 1 if the stock outperformed the index.

    Stock and index returns are both measured between the dates of the stock's two quotes. Both columns
    are null if the stock's return is unknown.
    """
    lookups = [BEFORE_LOOKUP, *(AFTER_LOOKUPS[horizon] for horizon in horizons)]
    index = checkpoint(index)
    index_bytes = estimate_size_bytes(index)
    df = with_quote_matches(filings, quotes, lookups)
    for lookup in lookups:
        levels = index.withColumnRenamed("log_level", f"level_{lookup.name}")
        df = df.withColumn("quote_date", col(f"{lookup.name}.quote_date"))
        df = attach(df, levels, ["quote_date"], "left", index_bytes)
    labels = []
    for horizon in horizons:
        after = AFTER_LOOKUPS[horizon].name
        stock_return = price_return("before.close_price", f"{after}.close_price")
        excess = stock_return - expm1(col(f"level_{after}") - col("level_before"))
        labels += [
            excess.alias(f"excess_return_{horizon}"),
            (excess > 0).cast("int").alias(f"target_{horizon}_index"),
        ]
    return df.select(*filings.columns, *labels)
