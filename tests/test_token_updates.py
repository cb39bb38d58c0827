"""Test incremental updates to the token dataset, using synthetic feeds and filings."""

import pytest

from filingwake.plans import datasets, exploration, token_updates
from filingwake.plans.token_updates import update_token_dataset
from tests.feeds import candle_response, company_row, filing_file, january, quote_row
from tests.support import (
    assert_rows_equal,
    append_table_files,
    inject_write_failure,
    count_text_shuffles,
)


@pytest.fixture
def data(tmp_path):
    """Write input tables covering each kind of update.

    Late-arriving candles reprice A's filing, add B's to the dataset and remove C's.
    D's filing is unchanged, and a new file adds another filing for A.
    """
    dates = january(10), january(1)
    return append_table_files(
        tmp_path / "data",
        reports=[
            (key, ticker, "10-K", *dates, f"The costs of {ticker}")
            for key, ticker in enumerate("ABCD")
        ],
        daily_quotes=[
            quote_row(key, ticker, 2, 2.0) for key, ticker in enumerate("ACD")
        ],
        candle_responses=[
            candle_response(1, "A", {20: 3.0}),
            candle_response(2, "B", {3: 3.0}),
            candle_response(3, "C", {4: "None"}),
            (4, "D", None, "{}"),
        ],
        filing_files=[filing_file("11.txt", 1, 5), filing_file("bad 11.txt", 1, 32)],
        companies=[company_row("A", "11")],
        watchlist=[("A", "main")],
        stop_words=[("the", "prose")],
        noun_lexicon=[("cost",)],
    )


@pytest.fixture
def cleaned(monkeypatch):
    """Record the ticker of each filing tokenised during an update."""
    tickers = []
    original_tokenised = token_updates.tokenised

    def tokenised_spy(filings_df, data_dir):
        tickers.extend(row.ticker for row in filings_df.select("ticker").collect())
        return original_tokenised(filings_df, data_dir)

    monkeypatch.setattr(token_updates, "tokenised", tokenised_spy)
    return tickers


def states(result_df):
    return dict(result_df.select("stored_id", "row_state").collect())


def assert_matches_full_rebuild(spark, output_dir):
    rebuilt_df = datasets.build_token_dataset(
        spark,
        append_table_files(
            output_dir, stop_words=[("the", "prose")], noun_lexicon=[("cost",)]
        ),
    )
    assert_rows_equal(
        datasets.read_token_dataset(spark, f"{output_dir}/token_table"), rebuilt_df
    )


def test_each_filing_is_tokenised_once_regardless_of_price_changes(
    spark, data, tmp_path, cleaned
):
    output_dir = str(tmp_path)
    datasets.build_token_dataset(spark, data, output_dir)
    first_update_df = update_token_dataset(spark, data, output_dir)
    assert states(first_update_df) == {
        0: "repriced",
        1: "added",
        3: "unchanged",
        None: "added",
    }
    assert_matches_full_rebuild(spark, tmp_path)
    for name in ("daily_quotes", "reports"):
        assert spark.read.parquet(f"{output_dir}/rejected/{name}/latest").count() == 1

    batch_dirs = sorted(tmp_path.glob("token_table/**/batch=*"))
    assert set(states(update_token_dataset(spark, data, output_dir)).values()) == {
        "unchanged"
    }
    assert sorted(tmp_path.glob("token_table/**/batch=*")) == batch_dirs

    result_df = update_token_dataset(
        spark,
        append_table_files(data, candle_responses=[candle_response(9, "C", {8: 8.0})]),
        output_dir,
    )
    assert count_text_shuffles(result_df) == 0
    assert_rows_equal(
        result_df.where("row_state = 'added'").select("stored_id", "tokens"),
        [(2, ["cost", "of", "c"])],
    )
    assert sorted(cleaned) == ["A", "B"]


def test_failed_update_completes_on_retry_and_supports_exploratory_report(
    spark, data, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        inject_write_failure(patch, "token_table/batch=2")
        update_token_dataset(spark, data, str(tmp_path))
    update_token_dataset(spark, data, str(tmp_path))
    assert_matches_full_rebuild(spark, tmp_path)
    summary_df = exploration.exploratory_report(
        spark, data, token_dataset=f"{tmp_path}/token_table"
    )
    assert_rows_equal(summary_df.select("target_3", "filings"), [(0, 2), (1, 2)])
