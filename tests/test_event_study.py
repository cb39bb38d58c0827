import random
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, spark_partition_id

from filingwake.operators.asof import Lookup
from filingwake.operators.event_study import (
    CLOSE_COLUMNS,
    TARGET_COLUMNS,
    by_publication,
    with_closes,
    with_quote_matches,
    with_targets,
)
from filingwake.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    attach,
    estimate_size_bytes,
)
from filingwake.operators.market_index import (
    with_excess_returns,
    build_equal_weight_index,
    get_published_index,
)
from filingwake.operators.quote_history import deduplicate_with_conflict_counts
from filingwake.plans import features, lengths, prices
from tests.support import assert_rows_equal, make_df, physical_plan, settings

NAN = float("nan")


def date_from_offset(offset):
    return None if offset is None else date(2024, 1, 1) + timedelta(offset)


def make_quotes_df(spark, rows):
    """Build a quotes DataFrame from (ticker, day offset, close) tuples, assigning IDs in load order."""
    indexed_rows = [
        (i, ticker, date_from_offset(offset), None, None, None, close)
        for i, (ticker, offset, close) in enumerate(rows)
    ]
    return make_df(spark, "daily_quotes", indexed_rows[::-1])


def make_reports_df(spark, rows):
    """Build a reports DataFrame from (ticker, day offset) tuples, assigning IDs from 0."""
    indexed_rows = [
        (i, ticker, "10-K", date_from_offset(offset), date_from_offset(0), "text")
        for i, (ticker, offset) in enumerate(rows)
    ]
    return make_df(spark, "reports", indexed_rows)


def test_close_prices_use_strict_asof_matching(spark):
    quotes = make_quotes_df(
        spark,
        [
            *[("A", day, float(day)) for day in (9, 10, 11, 13, 14, 20, 900)],
            ("A", 9, -1.0),
            ("A", None, -2.0),
            ("a", 12, -3.0),
            *[
                ("B", 8, 8.0),
                ("B", 9, None),
                ("B", 9, 9.0),
                ("B", 11, NAN),
                ("B", 15, 0.0),
            ],
        ],
    )
    reports = make_reports_df(
        spark, [("A", 10), ("A", -500), ("A", 2000), ("B", 10), ("A ", 10)]
    )
    assert_rows_equal(
        with_closes(reports, quotes).select("report_id", *CLOSE_COLUMNS),
        [
            (0, 9.0, 11.0, 14.0, 900.0, 900.0),
            (1, None, 9.0, 9.0, 9.0, 9.0),
            (2, 900.0, None, None, None, None),
            (3, None, None, 0.0, None, None),
            (4, None, None, None, None, None),
        ],
    )


def test_asof_lookups_match_brute_force_with_skewed_ticker(spark):
    rng = random.Random(1)
    tickers = ["HOT"] * 5 + list("ABCDE")
    quotes = [
        (rng.choice(tickers), rng.randrange(0, 120, rng.choice([1, 7])), rng.random())
        for _ in range(150)
    ]
    reports = [
        (rng.choice([*tickers, "NONE"]), rng.randrange(-20, 140)) for _ in range(200)
    ]
    configs = [
        (forward, offset, exact)
        for forward in (True, False)
        for offset in (-4, 0, 3)
        for exact in (True, False)
    ]
    lookups = [Lookup(f"match_{i}", *config) for i, config in enumerate(configs)]

    def find_expected_quote_id(ticker, publication_day, lookup):
        sign = 1 if lookup.forward else -1
        target_day = publication_day + lookup.offset_days
        gaps = [
            (sign * (day - target_day), i)
            for i, (quote_ticker, day, _) in enumerate(quotes)
            if quote_ticker == ticker
        ]
        return min(
            (gap for gap in gaps if gap[0] >= 1 - lookup.allow_exact), default=(0, None)
        )[1]

    matched_df = with_quote_matches(
        make_reports_df(spark, reports),
        make_quotes_df(spark, quotes).repartition(5),
        lookups,
    )
    assert_rows_equal(
        matched_df.select(
            "report_id", *[f"{lookup.name}.quote_id" for lookup in lookups]
        ).collect(),
        [
            (i, *[find_expected_quote_id(*report, lookup) for lookup in lookups])
            for i, report in enumerate(reports)
        ],
    )


@pytest.mark.parametrize("unknown", [0, None])
def test_targets_handle_boundary_values(spark, unknown):
    cases = {
        (100.0, 100.0): (0, 0),
        (100.0, 100.49): (1, 0),
        (100.0, 100.51): (1, 1),
        (100.0, 99.51): (0, 0),
        (100.0, 99.49): (0, -1),
        (100.0, 0.0): (0, -1),
        (100.0, None): (unknown, unknown),
        (100.0, NAN): (unknown, unknown),
        (0.0, 5.0): (unknown, unknown),
        (float("inf"), float("inf")): (unknown, unknown),
        (None, 5.0): (None, None),
    }
    schema = ", ".join(["id int", *(f"{name} double" for name in CLOSE_COLUMNS)])
    closes = spark.createDataFrame(
        [(i, before, *[after] * 4) for i, (before, after) in enumerate(cases)], schema
    )
    assert_rows_equal(
        with_targets(closes, unknown=unknown).select("id", *TARGET_COLUMNS),
        [
            (i, *[binary_label] * 4, *[ternary_label] * 4)
            for i, (binary_label, ternary_label) in enumerate(cases.values())
        ],
    )


def test_stock_underperforming_market_is_labelled_zero(spark):
    quotes = make_quotes_df(
        spark,
        [("A", 1, 10.0), ("A", 3, 20.0), ("B", 1, 10.0), ("B", 3, 80.0), ("C", 3, 0.0)],
    )
    reports = make_reports_df(spark, [("A", 2), ("B", 2), ("C", 2)])
    labelled_df = with_excess_returns(
        reports, quotes, build_equal_weight_index(quotes), [1]
    )
    assert_rows_equal(
        labelled_df.select("ticker", "excess_return_1", "target_1_index"),
        [("A", -2.0, 0), ("B", 4.0, 1), ("C", None, None)],
    )


def test_index_does_not_double_count_return_across_trading_halt(spark):
    market_quotes = [
        (ticker, day, close)
        for ticker in "AB"
        for day, close in ((1, 100.0), (3, 110.0), (4, 121.0))
    ]
    quotes = make_quotes_df(
        spark, [*market_quotes, ("HALTED", 1, 100.0), ("HALTED", 4, 123.4)]
    )
    labelled_df = with_excess_returns(
        make_reports_df(spark, [("HALTED", 2)]),
        quotes,
        build_equal_weight_index(quotes),
        [1],
    )
    assert_rows_equal(
        labelled_df.select("excess_return_1", "target_1_index"), [(0.234 - 0.21, 1)]
    )


def test_published_index_keeps_first_loaded_quote_and_requires_exact_date(spark):
    closes = [
        ("ALL", 1, 50.0),
        ("ALL", 3, 60.0),
        ("ALL", 3, 99.0),
        ("ALL", 4, NAN),
        ("all", 4, 70.0),
    ]
    rows = [
        (i, name, date_from_offset(day), close)
        for i, (name, day, close) in enumerate(closes)
    ]
    index = get_published_index(make_df(spark, "index_quotes", rows), "ALL")
    quotes = make_quotes_df(
        spark, [("A", 1, 10.0), ("A", 3, 11.0), ("B", 1, 10.0), ("B", 4, 20.0)]
    )
    labelled_df = with_excess_returns(
        make_reports_df(spark, [("A", 2), ("B", 2)]), quotes, index, [1]
    )
    assert_rows_equal(
        labelled_df.select("ticker", "excess_return_1", "target_1_index"),
        [("A", -0.1, 0), ("B", None, None)],
    )


def test_deduplication_distinguishes_null_from_nan_and_keeps_null_dates(spark):
    closes_by_day = {
        1: [NAN, NAN, None, 2.0],
        2: [None, None, NAN],
        3: [0.0, -0.0],
        None: [7.0, 7.0],
    }
    quotes = make_quotes_df(
        spark,
        [
            ("A", day, close)
            for day, closes in closes_by_day.items()
            for close in closes
        ],
    )
    assert_rows_equal(
        deduplicate_with_conflict_counts(quotes).select(
            "quote_id", "close_price", "dropped_rows", "revised_rows"
        ),
        [
            (0, NAN, 3, 2),
            (4, None, 2, 1),
            (7, 0.0, 1, 0),
            (9, 7.0, 0, 0),
            (10, 7.0, 0, 0),
        ],
    )


def test_event_study_is_sorted_by_publication_date(spark, data_dir):
    dates = (
        prices.event_study_prices(spark, data_dir)
        .toArrow()["publication_date"]
        .to_pylist()
    )
    assert dates == sorted(dates)


def test_skewed_date_is_split_across_partitions_preserving_order(spark):
    date_expr = "date'2024-01-01' + int(case when id % 2 = 0 then 50 when id > 1 then id % 100 end)"
    filings = spark.range(8000).selectExpr(
        "id AS report_id", f"{date_expr} AS publication_date"
    )
    partitions = by_publication(filings, filings).groupBy(spark_partition_id())
    partition_stats = partitions.agg(
        count("*"), F.min("publication_date"), F.max("publication_date")
    )
    _, sizes, min_dates, max_dates = zip(*sorted(partition_stats.collect()))
    assert sum(sizes) == 8000 and max(sizes) < 1200
    assert all(
        max_date <= next_min_date
        for max_date, next_min_date in zip(max_dates, min_dates[1:])
    )


def test_lookups_share_two_shuffles_and_prune_unused_columns(spark, data_dir):
    plan = physical_plan(prices.direction_targets(spark, data_dir))
    assert plan.count("Exchange hashpartitioning") == 2
    assert "full_content" not in plan and "open_price" not in plan


def test_unused_lookups_are_not_computed(spark, data_dir):
    plan = physical_plan(prices.direction_targets(spark, data_dir).select("target_3"))
    assert plan.count("windowspecdefinition") == 2


@pytest.mark.parametrize(
    "job",
    [lengths.length_summary, lengths.section_length_rank_tests, features.mda_slices],
)
def test_text_is_read_once_and_reduced_before_any_shuffle(spark, data_dir, job):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        plan = physical_plan(job(spark, data_dir))
    after_join, _, before_join = plan.partition("SortMergeJoin")
    assert before_join.count("ArrowEvalPython") == 1
    assert "full_content#" not in after_join and " mda#" not in after_join


def test_filings_with_skewed_ticker_and_date_are_spread_across_partitions(
    spark, nothing_fits
):
    filings = spark.range(30_000).selectExpr(
        "id AS report_id",
        "if(id % 3 = 0, 'HOT', string(id)) AS ticker",
        "date'2024-01-05' + int(id % 3) AS publication_date",
    )
    closes = with_closes(filings, make_quotes_df(spark, [("HOT", 1, 2.0)]))
    partition_counts = (
        closes.groupBy(spark_partition_id())
        .agg(count("close_day_before").alias("hot"))
        .collect()
    )
    assert "SortMergeJoin" in physical_plan(closes)
    assert sum(row.hot for row in partition_counts) == 10_000
    assert max(row.hot for row in partition_counts) < 2_000


def test_broadcasts_only_when_estimated_size_is_within_limit(spark):
    left_df = spark.range(10)
    right_df = spark.range(1000).withColumn("name", lit("x" * 100))
    size_bytes = estimate_size_bytes(right_df)
    assert size_bytes == 1000 * (100 + 3 * 8)
    for limit, expected_join in (
        (size_bytes, "BroadcastHashJoin"),
        (size_bytes - 1, "SortMergeJoin"),
    ):
        with settings(spark, {BROADCAST_LIMIT_SETTING: limit}):
            plan = physical_plan(attach(left_df, right_df, ["id"]))
        assert expected_join in plan and "BuildLeft" not in plan
