import math
import random
from statistics import NormalDist

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, lit

from filingwake.functions.normal import normal_quantile, normal_upper_tail
from filingwake.operators import distributions, significance
from filingwake.operators.metrics import build_classification_report
from filingwake.operators.ranking import (
    with_train_test_split,
    assign_row_numbers,
    rank_in_groups,
    top_n_per_group,
    with_new_ids,
)
from filingwake.plans import lengths, lengths_sql
from tests.support import assert_rows_equal, physical_plan

rng = random.Random(5)
SAMPLES = {
    "single": [7],
    "pair": [1, 4],
    "equal": [5] * 6,
    "even steps": [1, 2, 3],
    "three": [1, 2, 9],
    "four": [0, 0, 0, 1],
    "five": [3, 1, 4, 1, 50],
    "six": [2, 7, 1, 8, 2, 8],
    "on bin edges": list(range(13)),
    "skewed": [int(rng.lognormvariate(5, 1)) for _ in range(300)],
    "hot value": [0] * 2000 + [rng.randrange(2_000_000_000) for _ in range(3001)],
}


@pytest.fixture(scope="module")
def samples(spark):
    return spark.createDataFrame(
        [(name, x) for name, xs in SAMPLES.items() for x in [*xs, None]],
        "name string, x int",
    )


def upper_tail(z):
    return math.erfc(z / math.sqrt(2)) / 2


def reference_shapiro_wilk(values):
    """Compute the Shapiro-Wilk statistic and p-value using the textbook formula with an explicit weight vector."""
    x, n = np.sort(values).astype(float), len(values)
    if n < 3 or x[0] == x[-1]:
        return None, None
    scores = np.array(
        [NormalDist().inv_cdf((rank - 0.375) / (n + 0.25)) for rank in range(1, n + 1)]
    )
    corrections = [[-2.706056, 4.434685, -2.07119, -0.147981, 0.221157, 0]]
    corrections += (
        [[-3.582633, 5.682633, -1.752461, -0.293762, 0.042981, 0]] if n > 5 else []
    )
    weights = scores / np.linalg.norm(scores)
    if n > 3:
        tail_weights = [
            weights[-1 - i] + np.polyval(coeffs, n**-0.5)
            for i, coeffs in enumerate(corrections)
        ]
        middle_weights = scores[len(tail_weights) : -len(tail_weights)]
        middle_weights = (
            middle_weights
            / np.linalg.norm(middle_weights)
            * math.sqrt(1 - 2 * np.dot(tail_weights, tail_weights))
        )
        weights = np.concatenate(
            [np.negative(tail_weights), middle_weights, tail_weights[::-1]]
        )
    w = min(float(np.corrcoef(weights, x)[0, 1] ** 2), 1.0)
    if n == 3:
        return w, 6 / math.pi * (math.asin(math.sqrt(w)) - math.pi / 3)
    y = math.log(1 - w)
    if n <= 11:
        y = -math.log(0.459 * n - 2.273 - y)
        mean = np.polyval([-0.0006714, 0.025054, -0.39978, 0.544], n)
        log_std = np.polyval([-0.0020322, 0.062767, -0.77857, 1.3822], n)
    else:
        mean = np.polyval([0.0038915, -0.083751, -0.31082, -1.5861], math.log(n))
        log_std = np.polyval([0.0030302, -0.082676, -0.4803], math.log(n))
    return w, upper_tail((y - mean) / math.exp(log_std)) if n <= 5000 else None


def test_normal_functions_are_accurate_to_double_precision(spark):
    tails_df = (
        spark.range(-80, 370)
        .select((col("id") / 10).alias("z"))
        .withColumn("p", normal_upper_tail(col("z")))
    )
    for z, p in tails_df.collect():
        assert p == pytest.approx(upper_tail(z), rel=1e-12, abs=0)
    for z, p, quantile in (
        tails_df.where("abs(z) < 6.6")
        .withColumn("q", normal_quantile(col("p")))
        .collect()
    ):
        assert quantile == pytest.approx(NormalDist().inv_cdf(p), rel=1e-13), z


def test_describe_matches_numpy(samples):
    def reference_summary(xs):
        std = np.std(xs, ddof=1) if len(xs) > 1 else None
        return (
            len(xs),
            np.mean(xs),
            std,
            min(xs),
            *np.percentile(xs, [25, 50, 75]),
            max(xs),
        )

    assert_rows_equal(
        distributions.describe(samples, ["name"], "x"),
        [(name, *reference_summary(xs)) for name, xs in SAMPLES.items()],
    )


@pytest.mark.parametrize("bins", [3, 4])
def test_histogram_matches_numpy(samples, bins):
    expected = []
    for name, xs in SAMPLES.items():
        counts, edges = np.histogram(xs, bins)
        expected += [
            (name, i, edges[i], edges[i + 1], int(counts[i])) for i in range(bins)
        ]
    assert_rows_equal(
        distributions.histogram(samples, ["name"], "x", lit(bins)), expected
    )


def test_box_statistics_match_numpy(samples):
    def reference_box_statistics(xs):
        q1, median, q3 = np.percentile(xs, [25, 50, 75])
        inliers = [
            float(x) for x in xs if q1 - 1.5 * (q3 - q1) <= x <= q3 + 1.5 * (q3 - q1)
        ]
        return (
            len(xs),
            q1,
            median,
            q3,
            min(q1, *inliers),
            max(q3, *inliers),
            len(xs) - len(inliers),
        )

    expected = [(name, *reference_box_statistics(xs)) for name, xs in SAMPLES.items()]
    assert_rows_equal(distributions.box_statistics(samples, ["name"], "x"), expected)


def test_shapiro_wilk_matches_published_example(spark):
    """Check the example from Shapiro and Wilk (1965): the body weights of eleven men."""
    pounds = (148, 154, 158, 160, 161, 162, 166, 170, 182, 195, 236)
    weights_df = spark.createDataFrame([(0, x) for x in pounds], ["g", "x"])
    result = significance.shapiro_wilk(weights_df, ["g"], "x").first()
    assert (result.w_statistic, result.p_value) == (
        pytest.approx(0.78881, abs=1e-5),
        pytest.approx(0.006704, abs=1e-6),
    )


def test_shapiro_wilk_matches_reference_implementation(samples, monkeypatch):
    monkeypatch.setattr(significance, "RANKS_PER_CHUNK", 300)
    expected = [
        (name, len(xs), *reference_shapiro_wilk(xs)) for name, xs in SAMPLES.items()
    ]
    assert_rows_equal(
        significance.shapiro_wilk(samples, ["name"], "x"), expected, tolerance=1e-7
    )


def test_filing_length_normality_matches_reference_implementation(
    spark, data_dir, duck
):
    groups = duck.sql(
        f"SELECT report_type, target_3, list(words) FROM ({lengths_sql.LENGTHS}) GROUP BY ALL"
    ).fetchall()
    expected = [
        (form, target, len(xs), *reference_shapiro_wilk(xs))
        for form, target, xs in groups
    ]
    assert_rows_equal(lengths.length_normality_test(spark, data_dir), expected)


def test_approx_quartiles_are_within_rank_error_bound(spark, data_dir, duck):
    sql = f"SELECT report_type, year(publication_date), list(words ORDER BY words) FROM ({lengths_sql.LENGTHS})"
    groups = {
        (form, year): xs
        for form, year, xs in duck.sql(f"{sql} GROUP BY ALL").fetchall()
    }
    estimates = lengths.approx_length_quartiles(spark, data_dir).collect()
    assert len(estimates) == len(groups)
    for form, year, n, minimum, *quartiles, maximum in estimates:
        xs = groups[form, year]
        assert (n, minimum, maximum) == (len(xs), xs[0], xs[-1])
        for p, estimate in zip((0.25, 0.5, 0.75), quartiles):
            assert (
                estimate
                in xs[
                    max(math.floor((p - 0.01) * n), 1) - 1 : math.ceil((p + 0.01) * n)
                ]
            )


def test_mann_whitney_matches_pairwise_comparison(spark):
    groups = {
        "ties": (
            [rng.randrange(6) for _ in range(40)],
            [rng.randrange(1, 8) for _ in range(55)],
        ),
        "balanced": ([1, 4], [2, 3]),
        "equal": ([3, 3], [3]),
        "one class": ([1, 2], []),
    }

    def reference_mann_whitney(class_0, class_1):
        pooled = class_0 + class_1
        num_pairs = len(class_0) * len(class_1)
        n = len(pooled)
        tie_term = sum(pooled.count(x) ** 3 - pooled.count(x) for x in set(pooled))
        u = sum((a > b) + (a == b) / 2 for a in class_0 for b in class_1)
        variance = num_pairs / 12 * (n + 1 - tie_term / (n * (n - 1)))
        p = (
            min(
                1.0,
                2 * upper_tail((abs(u - num_pairs / 2) - 0.5) / math.sqrt(variance)),
            )
            if variance
            else None
        )
        return len(class_0), len(class_1), np.mean(class_0), np.mean(class_1), u, p

    rows = [
        (name, label, x)
        for name, classes in groups.items()
        for label, xs in enumerate(classes)
        for x in [*xs, None]
    ]
    result_df = significance.mann_whitney(
        spark.createDataFrame(rows, "g string, label int, x int"), ["g"], "x", "label"
    )
    assert_rows_equal(
        result_df,
        [
            (name, *reference_mann_whitney(*classes))
            for name, classes in groups.items()
            if all(classes)
        ],
    )


def test_classification_report_includes_predicted_class_with_zero_support(spark):
    df = spark.createDataFrame(
        [(0, 0), (0, 0), (0, 2), (1, 0), (1, None)], "label int, prediction int"
    )
    assert_rows_equal(
        build_classification_report(df, []),
        [
            ("0", 2 / 3, 2 / 3, 2 / 3, 3),
            ("1", 0.0, 0.0, 0.0, 1),
            ("2", 0.0, 0.0, 0.0, 0),
            ("accuracy", 0.5, 0.5, 0.5, 4),
            ("macro avg", 2 / 9, 2 / 9, 2 / 9, 4),
            ("weighted avg", 0.5, 0.5, 0.5, 4),
        ],
    )


def test_rows_are_numbered_across_partitions(spark, nothing_fits):
    df = spark.range(1000).selectExpr("id", "least(id % 10, 2) AS kind").repartition(7)
    numbered_df, row_count = assign_row_numbers(df, "number", [desc("id")])
    assert row_count == 1000 and numbered_df.where("number != 999 - id").isEmpty()
    assert assign_row_numbers(df.limit(0), "number")[1] == 0
    expected_df = df.selectExpr(
        "kind", "id", "row_number() OVER (PARTITION BY kind ORDER BY id)"
    )
    assert_rows_equal(
        rank_in_groups(df, ["kind"], ["id"], "rank").select("kind", "id", "rank"),
        expected_df,
    )


@pytest.mark.parametrize("taken", [[], [-5, 2**40], [-(2**63), 0, 2**63 - 1]])
def test_new_ids_do_not_collide_with_existing_ids(spark, taken):
    existing_df = spark.createDataFrame([(key,) for key in taken], "key bigint")
    new_ids = {
        row.key
        for row in with_new_ids(
            spark.range(50, numPartitions=5), existing_df, "key"
        ).collect()
    }
    assert len(new_ids) == 50 and new_ids.isdisjoint(taken)


def test_top_n_per_group_applies_limit_before_shuffle(spark):
    df = spark.range(100).selectExpr("if(id % 2 = 0, 'even', 'odd') AS kind", "id")
    top_df = top_n_per_group(df, ["kind"], ["id"], {"even": 2, "odd": 1}, "rank")
    assert "row_number(), 2, Partial" in physical_plan(top_df)
    assert_rows_equal(top_df, [("even", 0, 1), ("even", 2, 2), ("odd", 1, 1)])


@pytest.mark.parametrize("size, held_out", [(1, 1), (8, 2), (4001, 1001)])
def test_split_holds_out_one_quarter_regardless_of_partitioning(
    spark, nothing_fits, size, held_out
):
    split_df = with_train_test_split(spark.range(size), "id")
    assert_rows_equal(
        with_train_test_split(spark.range(size).repartition(3), "id"), split_df
    )
    test_ids = [row.id for row in split_df.collect() if row.split == "test"]
    assert len(test_ids) == held_out
    assert abs(np.mean(test_ids) - size / 2) < 2 * math.sqrt(size)
