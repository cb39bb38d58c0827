"""Validate exact rank tests, moment tests and false discovery rates against enumeration and published examples."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from filingwake.operators import significance
from filingwake.operators.significance import (
    benjamini_hochberg,
    chi_square_proportions,
    exact_mann_whitney,
    jarque_bera,
    mann_whitney,
    rank_sum_share,
)
from tests.support import assert_rows_equal

# The weights of eleven men from Shapiro and Wilk (1965), used in the Jarque-Bera example in the SciPy docs.
WEIGHTS = [148, 154, 158, 160, 161, 162, 166, 170, 182, 195, 236]


def brute_force_p_value(class0, class1):
    values = class0 + class1

    def compute_u(sample):
        return sum(x > y for x in sample for y in values if y not in sample)

    max_u = max(compute_u(class0), len(class0) * len(class1) - compute_u(class0))
    in_tail = [
        compute_u(sample) >= max_u for sample in combinations(values, len(class0))
    ]
    return min(1.0, 2 * sum(in_tail) / len(in_tail))


def make_two_class_df(spark, groups):
    rows = [
        (name, x, label)
        for name, pair in groups.items()
        for label, values in enumerate(pair)
        for x in values
    ]
    return spark.createDataFrame(rows, "name string, x int, label int")


@pytest.mark.parametrize("smaller, larger", [(1, 1), (1, 9), (3, 3), (4, 11), (8, 9)])
def test_u_distribution_matches_enumeration(smaller, larger):
    u_counts = Counter(
        sum(ranks) - sum(range(smaller))
        for ranks in combinations(range(smaller + larger), smaller)
    )
    for u in range(smaller * larger + 1):
        assert (
            rank_sum_share(smaller, larger, u)
            == sum(u_counts[k] for k in range(u + 1)) / u_counts.total()
        )


def test_u_distribution_is_exact_when_one_class_is_very_large():
    assert rank_sum_share(8, 50_000, 2) == 4 / math.comb(50_008, 8)
    assert rank_sum_share(7, 50_001, 7 * 50_001 // 2) == 0.5


def test_small_groups_without_ties_get_exact_p_values(spark):
    rng = random.Random(1)
    groups = {
        "one each": ([1], [2]),
        "apart": ([1, 2, 3], [4, 5, 6, 7]),
        "balanced": ([1, 4], [2, 3]),
    }
    for n0, n1 in ((2, 12), (12, 2), (5, 4), (6, 7)):
        values = rng.sample(range(100), n0 + n1)
        groups[f"{n0} and {n1}"] = values[:n0], values[n0:]
    result_df = exact_mann_whitney(
        make_two_class_df(spark, groups), ["name"], "x", "label"
    )
    expected = [
        (name, True, brute_force_p_value(*pair)) for name, pair in groups.items()
    ]
    assert_rows_equal(result_df.select("name", "is_exact", "p_value"), expected)


def test_large_or_tied_groups_fall_back_to_normal_approximation(spark):
    groups = {
        "tie": ([1, 2], [2, 3]),
        "equal": ([4], [4]),
        "nine each": (range(9), range(20, 29)),
    }
    df = make_two_class_df(spark, groups | {"one class": ([1], [])})
    result_df = exact_mann_whitney(df, ["name"], "x", "label")
    assert_rows_equal(
        result_df.where("NOT is_exact").drop("is_exact"),
        mann_whitney(df, ["name"], "x", "label"),
    )


def test_jarque_bera_matches_published_example_and_is_shift_invariant(spark):
    groups = {
        "weights": WEIGHTS,
        "shifted": [x + 10**7 for x in WEIGHTS],
        "two": [1, 9],
        "equal": [3] * 7,
    }
    df = spark.createDataFrame(
        [(name, x) for name, values in groups.items() for x in values],
        "name string, x int",
    )
    published_result = 11, 6.982848237344646, 0.03045746622458189
    assert_rows_equal(
        jarque_bera(df.repartition(5), ["name"], "x").drop("skewness", "kurtosis"),
        [
            ("weights", *published_result),
            ("shifted", *published_result),
            ("two", 2, None, None),
            ("equal", 7, None, None),
        ],
    )


def test_jarque_bera_handles_groups_too_large_for_shapiro_wilk(spark):
    normal_sample = np.random.default_rng(0).normal(
        50_000, 900, 4 * significance.SHAPIRO_MAX_SIZE
    )
    rows = [("normal", float(x)) for x in normal_sample] + [
        ("skewed", float(abs(x - 50_000))) for x in normal_sample
    ]
    result_df = jarque_bera(
        spark.createDataFrame(rows, "name string, x double"), ["name"], "x"
    )
    z_scores = (normal_sample - normal_sample.mean()) / normal_sample.std()
    statistic = (
        len(normal_sample)
        / 6
        * ((z_scores**3).mean() ** 2 + ((z_scores**4).mean() - 3) ** 2 / 4)
    )
    assert_rows_equal(
        result_df.select("name", "p_value"),
        [("normal", math.exp(-statistic / 2)), ("skewed", 0.0)],
    )


def test_chi_square_proportions_matches_contingency_table_formula(spark):
    cases = [
        (30, 10, 50, 70),
        (0, 5, 3, 9),
        (2, 4, 5, 10),
        (4 * 10**9, 10**9, 5 * 10**9, 6 * 10**9),
    ]
    expected = [(3, 9, 3, 9, 0, 0.0, 1.0)]
    for a, b, n1, n0 in cases:
        observed = np.array([[a, n1 - a], [b, n0 - b]], float)
        expected_counts = (
            np.outer(observed.sum(axis=1), observed.sum(axis=0)) / observed.sum()
        )
        statistic = float(((observed - expected_counts) ** 2 / expected_counts).sum())
        expected.append(
            (
                a,
                b,
                n1,
                n0,
                int(np.sign(a / n1 - b / n0)),
                statistic,
                math.erfc(math.sqrt(statistic / 2)),
            )
        )
    df = spark.createDataFrame(
        [row[:4] for row in expected], "a long, b long, n1 long, n0 long"
    )
    assert_rows_equal(chi_square_proportions(df, "a", "b", "n1", "n0"), expected)


def test_q_values_match_definition_across_p_value_bins_and_ties(spark, keys_are_hot):
    rng = random.Random(2)
    p_values = [rng.random() ** rng.choice([1, 3, 200]) for _ in range(600)]
    groups = {
        "spread": [*p_values, *p_values[:50], 0.0, 0.0, *[1.0] * 40],
        "close": [0.3, 0.3001, 0.3002],
        "one": [0.2],
    }
    expected = []
    for name, values in groups.items():
        scaled_p_values = [
            p * len(values) / rank for rank, p in enumerate(sorted(values), 1)
        ]
        expected += [
            (name, index, p, min(scaled_p_values[index:]))
            for index, p in enumerate(sorted(values))
        ]
    p_values_df = spark.createDataFrame(
        [row[:3] for row in expected], "name string, place int, p_value double"
    )
    assert_rows_equal(
        benjamini_hochberg(p_values_df, ["name"]), expected, tolerance=1e-15
    )
