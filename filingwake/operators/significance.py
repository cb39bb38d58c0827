"""Rank, normality and association tests over all rows, computed from moments or frequency tables.

See `distributions` for why window partitions over a frequency table stay small.
"""

import math
from collections.abc import Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asin,
    col,
    count,
    count_if,
    desc,
    exp,
    explode,
    floor,
    greatest,
    kurtosis,
    least,
    lit,
    log,
    log1p,
    sequence,
    signum,
    skewness,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from filingwake.functions.normal import (
    normal_quantile,
    normal_upper_tail,
    evaluate_polynomial,
)
from filingwake.operators.distributions import group_mean, tally
from filingwake.operators.joins import attach
from filingwake.scratch import checkpoint

# Polynomial coefficients, lowest power first, from Royston (1995), "Remark AS R94": corrections to the two
# outermost weights in 1/sqrt(n), and the null distribution of W for n up to 11 (in n) and beyond (in ln n).
_OUTER_WEIGHT_COEFFS = (0.0, 0.221157, -0.147981, -2.071190, 4.434685, -2.706056)
_SECOND_WEIGHT_COEFFS = (0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633)
_SMALL_N_BOUND_COEFFS = (-2.273, 0.459)
_SMALL_N_MEAN_COEFFS = (0.5440, -0.39978, 0.025054, -0.0006714)
_SMALL_N_LOG_STD_COEFFS = (1.3822, -0.77857, 0.062767, -0.0020322)
_LARGE_N_MEAN_COEFFS = (-1.5861, -0.31082, -0.083751, 0.0038915)
_LARGE_N_LOG_STD_COEFFS = (-0.4803, -0.082676, 0.0030302)
SHAPIRO_MAX_SIZE = 5000

RANKS_PER_CHUNK = 100_000

# Use the exact distribution of U when the smaller class has at most this many rows.
EXACT_TEST_MAX_SIZE = 8

# Smaller p-values are flushed to 0 before they lose precision to underflow.
MIN_P_VALUE = 1e-300

# P-values are bucketed into bands for ranking: this many per unit of sqrt(-ln p), and under 7,000 in total.
BANDS_PER_UNIT = 256


def mann_whitney(df: DataFrame, by: Sequence[str], value: str, label: str) -> DataFrame:
    """Run a two-sided Mann-Whitney test of `value` between labels 0 and 1 for each group that has both.

    Returns n0, n1, mean0, mean1, the u_statistic of class 0 and the normal-approximation p_value with tie and
    continuity correction. The p_value is null if all values are equal.
    """
    return _compute_rank_test(df, by, value, label).drop("distinct_values")


def exact_mann_whitney(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    label: str,
    max_exact_size: int = EXACT_TEST_MAX_SIZE,
) -> DataFrame:
    """Like `mann_whitney`, but use the exact p_value where the normal approximation is poor.

    A group `is_exact` if it has no ties and its smaller class has at most `max_exact_size` rows, regardless of
    the other class's size. The exact test needs only the class sizes and U, not the individual rows.
    """

    @arrow_udf("double")
    def exact_u_cdf(n_smaller: pa.Array, n_larger: pa.Array, u: pa.Array) -> pa.Array:
        cached_cdf = cache(rank_sum_share)
        inputs = zip(n_smaller.to_pylist(), n_larger.to_pylist(), u.to_pylist())
        return pa.array(
            [None if None in args else cached_cdf(*args) for args in inputs],
            pa.float64(),
        )

    n0, n1, u, is_exact = map(col, ("n0", "n1", "u_statistic", "is_exact"))
    use_exact = (least(n0, n1) <= max_exact_size) & (col("distinct_values") == n0 + n1)
    tail = exact_u_cdf(
        least(n0, n1),
        greatest(n0, n1),
        when(is_exact, least(u, n0 * n1 - u).cast("bigint")),
    )
    p_value = when(is_exact, least(2 * tail, lit(1.0))).otherwise(col("p_value"))
    results = (
        _compute_rank_test(df, by, value, label)
        .withColumn("is_exact", use_exact)
        .withColumn("p_value", p_value)
    )
    return results.select(
        *by,
        n0,
        n1,
        "mean0",
        "mean1",
        u,
        is_exact,
        _flush_to_zero(col("p_value")).alias("p_value"),
    )


def rank_sum_share(n_smaller: int, n_larger: int, u: int) -> float:
    """Return the exact P(U <= `u`) under the null hypothesis for two classes of these sizes with no ties.

    The frequencies of U are the coefficients of the product of (1 - q^(n_larger + i)) / (1 - q^i) over i up to
    `n_smaller`. They are computed as arbitrary-precision integers to avoid rounding error.
    """
    counts = np.zeros(u + 1, object)
    counts[0] = 1
    for step in range(1, n_smaller + 1):
        counts[n_larger + step :] = (
            counts[n_larger + step :] - counts[: -(n_larger + step)]
        )
        for start in range(step):
            counts[start::step] = counts[start::step].cumsum()
    return counts.sum() / math.comb(n_smaller + n_larger, n_smaller)


def jarque_bera(df: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Run the Jarque-Bera test for each group, returning count, skewness, kurtosis, jb_statistic and p_value.

    Central moments are merged across tasks, so one pass handles a group of any size. All results except count
    are null for fewer than 3 rows or if all values are equal. The kurtosis of a normal distribution is 3.
    """
    is_testable = (count(value) >= 3) & (F.min(value) < F.max(value))
    moments = df.groupBy(*by).agg(
        count(value).alias("count"),
        when(is_testable, skewness(value)).alias("skewness"),
        when(is_testable, kurtosis(value) + 3).alias("kurtosis"),
    )
    results = moments.selectExpr(
        "*", "count / 6 * (pow(skewness, 2) + pow(kurtosis - 3, 2) / 4) AS jb_statistic"
    )
    return results.withColumn("p_value", _flush_to_zero(exp(-col("jb_statistic") / 2)))


def chi_square_proportions(
    df: DataFrame, count1: str, count0: str, n1: str, n0: str
) -> DataFrame:
    """Test per row whether the proportions `count1` / `n1` and `count0` / `n0` differ, without continuity correction.

    Adds `direction` (the sign of the difference), `chi_square` (0 if any marginal total is zero) and `p_value`.
    """
    cross_diff = (
        f"cast({count1} AS decimal(18)) * {n0} - cast({count0} AS decimal(18)) * {n1}"
    )
    marginal_product = f"double({n0}) * {n1} * ({count1} + {count0}) * ({n1} + {n0} - {count1} - {count0})"
    statistic = f"nvl(try_divide(({n0} + {n1}) * pow({cross_diff}, 2), {marginal_product}), 0) AS chi_square"
    results = df.selectExpr("*", f"int(sign({cross_diff})) AS direction", statistic)
    results = results.withColumn("z", sqrt("chi_square")).withColumn(
        "p_value", 2 * normal_upper_tail(col("z"))
    )
    return results.withColumn("p_value", _flush_to_zero(col("p_value"))).drop("z")


def benjamini_hochberg(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add `q_value`: the lowest false discovery rate at which a row's `p_value` is significant within its group.

    This requires a rank and a running minimum over the whole group. Both are computed over distinct p-values
    within narrow bands and then across bands, so no task sorts a whole group. `df` is read more than once.
    """
    band = floor(
        -BANDS_PER_UNIT * sqrt(-log(greatest("p_value", lit(MIN_P_VALUE))))
    ).alias("band")
    p_value_counts = df.groupBy(*by, "p_value").count().select("*", band)
    cumulative_window = Window.partitionBy(*by).orderBy("band")
    bands = p_value_counts.groupBy(*by, "band").agg(F.sum("count").alias("size"))
    offset = (F.sum("size").over(cumulative_window) - col("size")).alias("before")
    bands = checkpoint(
        bands.select(
            *by,
            "band",
            offset,
            F.sum("size").over(Window.partitionBy(*by)).alias("total"),
        )
    )

    band_window = Window.partitionBy(*by, "band")
    rank = col("before") + F.sum("count").over(band_window.orderBy("p_value"))
    adjusted_df = attach(p_value_counts, bands, [*by, "band"]).withColumn(
        "rate", col("p_value") * col("total") / rank
    )
    adjusted_df = checkpoint(
        adjusted_df.withColumn(
            "rate", F.min("rate").over(band_window.orderBy(desc("p_value")))
        )
    )

    higher_bands_window = (
        Window.partitionBy(*by)
        .orderBy(desc("band"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    min_rates = adjusted_df.groupBy(*by, "band").agg(
        F.min(F.min("rate")).over(higher_bands_window).alias("later_rate")
    )
    q_values = attach(adjusted_df, min_rates, [*by, "band"]).selectExpr(
        *by, "p_value", "least(rate, later_rate) AS q_value"
    )
    joined_df = attach(df, checkpoint(q_values), [*by, "p_value"], spread=df.columns)
    return joined_df.select(*df.columns, "q_value")


def _flush_to_zero(p_value: Column) -> Column:
    return when(p_value < MIN_P_VALUE, 0.0).otherwise(p_value)


def _compute_rank_test(
    df: DataFrame, by: Sequence[str], value: str, label: str
) -> DataFrame:
    counts = (
        df.where(col(value).isNotNull() & col(label).isin(0, 1))
        .groupBy(*by, value)
        .agg(
            count_if(col(label) == 0).alias("in0"),
            count_if(col(label) == 1).alias("in1"),
        )
    )
    count0, count1 = col("in0"), col("in1")
    u_contribution = (
        F.sum(count1).over(Window.partitionBy(*by).orderBy(value)) - count1 / 2
    )
    group_stats = (
        counts.withColumn("beaten", u_contribution)
        .groupBy(*by)
        .agg(
            F.sum(count0).alias("n0"),
            F.sum(count1).alias("n1"),
            try_divide(F.sum(count0 * col(value)), F.sum(count0)).alias("mean0"),
            try_divide(F.sum(count1 * col(value)), F.sum(count1)).alias("mean1"),
            F.sum(count0 * col("beaten")).alias("u_statistic"),
            F.sum(F.pow(count0 + count1, 3) - (count0 + count1)).alias("ties"),
            count("*").alias("distinct_values"),
        )
    )
    n_pairs = col("n0").cast("double") * col("n1")
    n = (col("n0") + col("n1")).cast("double")
    variance = n_pairs / 12 * (n + 1 - col("ties") / (n * (n - 1)))
    z = when(
        col("distinct_values") > 1,
        (F.abs(col("u_statistic") - n_pairs / 2) - 0.5) / sqrt(variance),
    )
    p_value = when(col("z") <= 0, 1.0).otherwise(2 * normal_upper_tail(col("z")))
    results = group_stats.where(n_pairs > 0).withColumn("z", z)
    return results.select(
        *by,
        "n0",
        "n1",
        "mean0",
        "mean1",
        "u_statistic",
        p_value.alias("p_value"),
        "distinct_values",
    )


def shapiro_wilk(df: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Run the Shapiro-Wilk test for each group without sampling, returning count, w_statistic and p_value.

    Both w_statistic and p_value are null for fewer than 3 rows or if all values are equal. Above `SHAPIRO_MAX_SIZE`
    rows, only the p_value is null, because its approximation no longer holds.
    """
    n = col("n")
    rank = col("rank")
    score = col("score")
    deviation = col("deviation")
    scored_df = _order_statistics(df, by, value).withColumn(
        "score", normal_quantile((rank - 0.375) / (n + 0.25))
    )

    # The weights are the normal scores scaled to unit length, with a correction to the outermost
    # pair of ranks and, for n >= 6, to the second pair.
    depth = least(rank, n + 1 - rank)
    is_outer = depth == 1
    is_second = (depth == 2) & (n > 5)
    is_inner = ~is_outer & ~is_second
    group_stats = scored_df.groupBy(*by, "n").agg(
        F.sum(deviation * deviation).alias("squares"),
        sqrt(F.sum(score * score)).alias("norm"),
        F.max(when(is_outer, score)).alias("outer_score"),
        F.max(when(is_second, score)).alias("second_score"),
        F.sum(when(is_outer, signum(score) * deviation).otherwise(0)).alias(
            "outer_range"
        ),
        F.sum(when(is_second, signum(score) * deviation).otherwise(0)).alias(
            "second_range"
        ),
        F.sum(when(is_inner, score * score)).alias("inner_squares"),
        F.sum(when(is_inner, score * deviation)).alias("inner_product"),
    )
    weighted_df = group_stats.withColumns(
        {
            "outer": _corrected_shapiro_weight("outer_score", _OUTER_WEIGHT_COEFFS),
            "second": _corrected_shapiro_weight("second_score", _SECOND_WEIGHT_COEFFS),
        }
    )
    outer_weight = col("outer")
    second_weight = col("second")
    inner_scale = sqrt(
        (1 - 2 * outer_weight * outer_weight - 2 * second_weight * second_weight)
        / col("inner_squares")
    )
    weighted_sum = when(n == 3, math.sqrt(0.5) * col("outer_range")).otherwise(
        outer_weight * col("outer_range")
        + second_weight * col("second_range")
        + inner_scale * col("inner_product")
    )
    w = when(
        (n >= 3) & (col("outer_range") > 0),
        least(F.pow(weighted_sum, 2) / col("squares"), lit(1.0)),
    )
    results = weighted_df.withColumn("w_statistic", w).withColumn(
        "z", _shapiro_z(col("w_statistic"), n)
    )
    p_value = _shapiro_p(col("w_statistic"), col("z"), n)
    return results.select(
        *by, n.alias("count"), "w_statistic", p_value.alias("p_value")
    )


def _order_statistics(df: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Return n, rank and the deviation from the group mean for every row, without sorting the rows.

    Each distinct value covers a range of ranks. Long ranges are split into chunks and repartitioned across tasks.
    """
    group_window = Window.partitionBy(*by)
    rank_ranges = tally(df, by, value).select(
        *by,
        "frequency",
        F.sum("frequency").over(group_window).alias("n"),
        F.sum("frequency").over(group_window.orderBy("value")).alias("last_rank"),
        (col("value") - group_mean(by)).alias("deviation"),
    )
    chunk_starts = sequence(
        col("last_rank") - col("frequency") + 1, "last_rank", lit(RANKS_PER_CHUNK)
    )
    chunks = rank_ranges.withColumn("start", explode(chunk_starts)).repartition(
        *by, "start"
    )
    ranks = sequence("start", least(col("start") + (RANKS_PER_CHUNK - 1), "last_rank"))
    return chunks.select(*by, "n", "deviation", explode(ranks).alias("rank"))


def _corrected_shapiro_weight(score: str, correction_coeffs: Sequence[float]) -> Column:
    return zeroifnull(
        try_divide(score, "norm")
        + evaluate_polynomial(correction_coeffs, 1 / sqrt("n"))
    )


def _shapiro_z(w: Column, n: Column) -> Column:
    log1m_w = log1p(-w)
    transformed_w = -log(evaluate_polynomial(_SMALL_N_BOUND_COEFFS, n) - log1m_w)
    small_n_z = (transformed_w - evaluate_polynomial(_SMALL_N_MEAN_COEFFS, n)) / exp(
        evaluate_polynomial(_SMALL_N_LOG_STD_COEFFS, n)
    )
    large_n_z = (log1m_w - evaluate_polynomial(_LARGE_N_MEAN_COEFFS, log(n))) / exp(
        evaluate_polynomial(_LARGE_N_LOG_STD_COEFFS, log(n))
    )
    return when(n <= 11, small_n_z).otherwise(large_n_z)


def _shapiro_p(w: Column, z: Column, n: Column) -> Column:
    exact_p_n3 = greatest(6 / math.pi * (asin(sqrt(w)) - math.pi / 3), lit(0.0))
    p_value = when(w == 1, 1.0).when(n == 3, exact_p_n3).otherwise(normal_upper_tail(z))
    return when(w.isNotNull() & (n <= SHAPIRO_MAX_SIZE), p_value)
