"""Exact descriptive statistics of an integer measure, such as a length or a day number.

Statistics are computed from a frequency table of distinct values, which Spark pre-aggregates before the
shuffle. Only that table is shuffled to one task per group, and it stays small: it takes at least k*(k-1)/2
words to have k distinct lengths, and dates are bounded by the calendar.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    date_from_unix_date,
    explode,
    expr,
    first,
    floor,
    greatest,
    least,
    lit,
    map_from_entries,
    percentile,
    percentile_approx,
    sequence,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    unix_date,
    when,
)

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Whiskers extend at most this many interquartile ranges beyond the box.
WHISKER_IQR_MULTIPLIER = 1.5


def tally(df: DataFrame, by: Sequence[str], value_column: str) -> DataFrame:
    """Count the rows per group and distinct non-null value, returning `value` and `frequency` columns."""
    non_null_df = df.where(col(value_column).isNotNull())
    return non_null_df.groupBy(*by, col(value_column).alias("value")).agg(
        count("*").alias("frequency")
    )


def describe(df: DataFrame, by: Sequence[str], value_column: str) -> DataFrame:
    """Compute count, mean, sample std, min, q1, median, q3 and max per group. Quartiles interpolate linearly."""
    counts = tally(df, by, value_column).withColumn("mean", group_mean(by))
    sum_of_squares = F.sum(F.pow(col("value") - col("mean"), 2) * col("frequency"))
    return counts.groupBy(*by).agg(
        F.sum("frequency").alias("count"),
        first("mean").alias("mean"),
        sqrt(try_divide(sum_of_squares, F.sum("frequency") - 1)).alias("std"),
        F.min("value").alias("min"),
        *_quartile_columns(_exact_quartiles()),
        F.max("value").alias("max"),
    )


def describe_dates(df: DataFrame, by: Sequence[str], date_column: str) -> DataFrame:
    """Compute count, mean, min, q1, median, q3 and max of dates per group. Fractional days are rounded down."""
    day_stats = describe(
        df.withColumn(date_column, unix_date(date_column)), by, date_column
    )
    date_stats = [
        date_from_unix_date(floor(name)).alias(name)
        for name in ("mean", "min", *QUARTILES, "max")
    ]
    return day_stats.select(*by, "count", *date_stats)


def describe_approximately(
    df: DataFrame, by: Sequence[str], value_column: str, rank_error: float
) -> DataFrame:
    """Compute exact count, min and max, and approximate quartiles within `rank_error` from bounded-size sketches."""
    quartiles = percentile_approx(
        value_column, list(QUARTILES.values()), int(1 / rank_error)
    )
    return df.groupBy(*by).agg(
        count(value_column).alias("count"),
        F.min(value_column).alias("min"),
        *_quartile_columns(quartiles),
        F.max(value_column).alias("max"),
    )


def histogram(
    df: DataFrame, by: Sequence[str], value_column: str, bins: Column
) -> DataFrame:
    """Return bin, bin_start, bin_end and count for `bins` equal-width bins per group, including empty bins.

    The last bin includes the maximum. If all values are equal, the range is widened by 0.5 on each side.
    """
    group_window = Window.partitionBy(*by)
    low = F.min("value").over(group_window).cast("bigint")
    high = F.max("value").over(group_window).cast("bigint")
    padding = (low == high).cast("int")
    # Bounds are doubled so that bins are assigned with exact integer arithmetic.
    counts_with_bounds = tally(df, by, value_column).withColumns(
        {"start": 2 * low - padding, "width": 2 * (high - low + padding), "bins": bins}
    )
    bin_counts = (
        counts_with_bounds.withColumn(
            "bin", expr("int(least((2L * value - start) * bins div width, bins - 1))")
        )
        .groupBy(*by, "start", "width", "bins", "bin")
        .agg(F.sum("frequency").alias("count"))
        .groupBy(*by, "start", "width", "bins")
        .agg(map_from_entries(collect_list(struct("bin", "count"))).alias("counts"))
    )

    def bin_edge(index: Column) -> Column:
        return (col("start") + index * col("width") / col("bins")) / 2

    return bin_counts.withColumn(
        "bin", explode(sequence(lit(0), col("bins") - 1))
    ).select(
        *by,
        "bin",
        bin_edge(col("bin")).alias("bin_start"),
        bin_edge(col("bin") + 1).alias("bin_end"),
        coalesce(try_element_at("counts", "bin"), lit(0)).alias("count"),
    )


def box_statistics(df: DataFrame, by: Sequence[str], value_column: str) -> DataFrame:
    """Compute box plot statistics per group: count, q1, median, q3, whisker_low, whisker_high and outliers."""
    counts = tally(df, by, value_column).withColumn(
        "quartiles", _exact_quartiles().over(Window.partitionBy(*by))
    )
    q1, q3 = col("q1"), col("q3")
    max_whisker_length = WHISKER_IQR_MULTIPLIER * (q3 - q1)
    inlier_value = when(
        col("value").between(q1 - max_whisker_length, q3 + max_whisker_length),
        col("value"),
    )
    stats = (
        counts.select("*", *_quartile_columns(col("quartiles")))
        .groupBy(*by, *QUARTILES)
        .agg(
            F.sum("frequency").alias("count"),
            least(F.min(inlier_value), q1).alias("whisker_low"),
            greatest(F.max(inlier_value), q3).alias("whisker_high"),
            F.sum(when(inlier_value.isNull(), col("frequency")).otherwise(0)).alias(
                "outliers"
            ),
        )
    )
    return stats.select(
        *by, "count", *QUARTILES, "whisker_low", "whisker_high", "outliers"
    )


def group_mean(by: Sequence[str]) -> Column:
    """Return a window expression for the frequency-weighted mean of each group in a `tally` result."""
    group_window = Window.partitionBy(*by)
    return F.sum(col("value") * col("frequency")).over(group_window) / F.sum(
        "frequency"
    ).over(group_window)


def _exact_quartiles() -> Column:
    return percentile("value", list(QUARTILES.values()), col("frequency"))


def _quartile_columns(quartiles: Column) -> list[Column]:
    return [quartiles[index].alias(name) for index, name in enumerate(QUARTILES)]
