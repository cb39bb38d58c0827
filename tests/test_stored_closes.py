"""Compare incrementally updated close prices with a full recomputation, using synthetic quotes."""

import random

import pytest

from filingwake.operators.event_study import CLOSE_COLUMNS, with_closes
from filingwake.plans.priced_store import ClosePriceStore
from filingwake.sources.buckets import NUM_BUCKETS_CONFIG_KEY, Buckets
from filingwake.sources.catalog import open_table
from tests.feeds import january, quote_row
from tests.support import (
    assert_rows_equal,
    make_df,
    physical_plan,
    plan_nodes,
    settings,
    corrupt_parquet_files,
    inject_write_failure,
)


def filing_row(report_id, ticker, day):
    return report_id, ticker, f"form {report_id}", january(day), january(1), "text"


@pytest.fixture
def start(spark, tmp_path):
    def create_store(filings, quotes):
        tables = [
            open_table(spark, str(tmp_path), name).create_if_absent(
                lambda: make_df(spark, name, rows)
            )
            for name, rows in (("reports", filings), ("daily_quotes", quotes))
        ]
        store = ClosePriceStore(*tables, f"{tmp_path}/closes")
        store.read()
        return store

    with settings(spark, {NUM_BUCKETS_CONFIG_KEY: "2"}):
        yield create_store


def test_store_matches_full_recompute_after_inserts_updates_and_rebucketing(
    spark, start, nothing_fits
):
    rng = random.Random(5)
    ticker_days = rng.sample(
        [(ticker, day) for ticker in "AB" for day in range(1, 32)], 36
    )
    quotes = [
        quote_row(key, *pair, rng.choice([None, float("nan"), 1.0, 2.0, 3.0, 4.0]))
        for key, pair in enumerate(ticker_days)
    ]
    filings = [
        filing_row(key, rng.choice("AABZ"), rng.randint(1, 31)) for key in range(60)
    ]
    store = start(filings[:40], quotes[:12])

    store.quotes.insert(make_df(spark, "daily_quotes", quotes[12:24]))
    store.quotes.update(
        make_df(
            spark,
            "daily_quotes",
            [(*row[:-1], rng.choice([None, 9.0])) for row in quotes[6:18]],
        )
    )
    store.read()
    store.quotes.insert(make_df(spark, "daily_quotes", quotes[24:]))
    store.reports.insert(make_df(spark, "reports", filings[40:]))
    store.reports.update(make_df(spark, "reports", filings[35:45]))
    with settings(spark, {NUM_BUCKETS_CONFIG_KEY: "3"}):
        store.reports.compact()

    joined_df = store.reports.read().join(store.read().hint("merge"), "report_id")
    assert "Exchange" not in physical_plan(joined_df)
    expected_df = with_closes(store.reports.read(), store.quotes.read())
    assert_rows_equal(
        joined_df.select("report_id", *CLOSE_COLUMNS),
        expected_df.select("report_id", *CLOSE_COLUMNS),
        tolerance=0,
    )


def test_incremental_update_recovers_from_failure_without_reading_history(
    spark, start, tmp_path, monkeypatch
):
    store = start(
        [filing_row(1, "A", 10)],
        [quote_row(1, "A", 5, 5.0), quote_row(2, "A", 25, 25.0)],
    )
    store.quotes.insert(
        make_df(
            spark,
            "daily_quotes",
            [quote_row(3, "A", 12, 12.0), quote_row(4, "A", 2, 2.0)],
        )
    )
    for name in ("daily_quotes", "reports"):
        corrupt_parquet_files(tmp_path / f"{name}.parquet/batch=0")
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        inject_write_failure(patch, "reports-1-quotes-2-buckets-2")
        store.read()
    assert_rows_equal(store.read(), [(1, 5.0, 12.0, 25.0, 25.0, None)])


def test_initially_empty_store_picks_up_new_rows(spark, start):
    store = start([], [])
    store.quotes.insert(make_df(spark, "daily_quotes", [quote_row(1, "A", 5, 5.0)]))
    store.reports.insert(
        make_df(spark, "reports", [filing_row(1, "A", 10), filing_row(2, "B", 10)])
    )
    assert_rows_equal(store.read(), [(1, 5.0, *[None] * 4), (2, *[None] * 5)])


@pytest.fixture
def quote_shuffles(monkeypatch):
    """Record the number of shuffles of individual quote rows for each write of the close price table."""
    shuffle_counts, original_write = [], Buckets.write

    def write_spy(buckets, df, path, *args, **kwargs):
        if "before" in df.columns:
            exchange_columns = [
                node.schema().fieldNames()
                for node in plan_nodes(df)
                if node.nodeName() == "Exchange"
            ]
            shuffle_counts.append(
                sum(
                    "day" in columns and len(columns) > 3
                    for columns in exchange_columns
                )
            )
        original_write(buckets, df, path, *args, **kwargs)

    monkeypatch.setattr(Buckets, "write", write_spy)
    return shuffle_counts


def test_initial_build_shuffles_quote_history_once(start, quote_shuffles):
    quotes = [
        quote_row(2, "A", 5, 9.0),
        quote_row(1, "A", 5, 5.0),
        quote_row(3, "A", 25, 6.0),
    ]
    store = start([filing_row(1, "A", 10), filing_row(2, "B", 10)], quotes)
    assert_rows_equal(store.read(), [(1, 5.0, 6.0, 6.0, 6.0, None), (2, *[None] * 5)])
    assert quote_shuffles == [1]


def test_new_quotes_and_history_for_new_filings_are_each_shuffled_once(
    spark, start, quote_shuffles
):
    store = start([filing_row(1, "A", 10)], [quote_row(1, "A", 5, 5.0)])
    store.quotes.insert(make_df(spark, "daily_quotes", [quote_row(2, "A", 25, 6.0)]))
    store.reports.insert(make_df(spark, "reports", [filing_row(2, "A", 26)]))
    assert_rows_equal(
        store.read(), [(1, 5.0, 6.0, 6.0, 6.0, None), (2, 6.0, *[None] * 4)]
    )
    assert quote_shuffles == [1, 2]
