import os

import pytest
from pyspark.sql.functions import count_distinct

from filingwake.operators.event_study import CLOSE_COLUMNS, with_closes, with_targets
from filingwake.operators.filers import match_files, get_watched_ciks
from filingwake.plans import datasets, ingest, ingest_sql, refresh
from filingwake.sources.catalog import read_table
from tests.feeds import (
    candle_response,
    company_row,
    filing_file,
    january,
    overview_response,
    quote_row,
)
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    make_df,
    append_table_files,
    open_duckdb,
    corrupt_parquet_files,
    inject_write_failure,
)


def read_rejected_rows(spark, output_dir, table):
    return spark.read.parquet(f"{output_dir}/rejected/{table}/latest")


def test_ciks_of_any_length_match_as_file_name_substrings(spark):
    ciks = {
        "A": "0011",
        "B": "0011",
        "C": "112",
        "D": "",
        "E": "0No]-.\\",
        "F": "9",
        "G": "\U0001d400",
    }
    paths = ["x/00112.txt", "0011_0011.txt", "9/none.txt", "0011.TXT"]
    paths += ["a0No]-.\\b.txt", "0Nox-a\\.txt", "\U0001d400.txt"]
    matches_df = match_files(
        make_df(spark, "filing_files", [(path,) for path in paths]),
        make_df(spark, "companies", [company_row(*pair) for pair in ciks.items()]),
        keep_unmatched=True,
    )
    expected = []
    for path in paths:
        if path.endswith(".txt"):
            path_matches = [
                (path, cik, ticker)
                for ticker, cik in ciks.items()
                if cik and cik in path.split("/")[-1]
            ]
            expected += path_matches or [(path, None, None)]
    assert_rows_equal(matches_df, expected)


def test_cik_deduplication_considers_only_watchlist_tickers(spark, caplog):
    companies_df = make_df(
        spark,
        "companies",
        [
            company_row(*pair)
            for pair in [("A", "1"), ("B", "1"), ("C", "1"), ("D", "")]
        ],
    )
    watchlist_df = make_df(
        spark,
        "watchlist",
        [(ticker, "main") for ticker in ("A", "A", "B", "c", "D", None)],
    )
    assert_rows_equal(get_watched_ciks(companies_df, watchlist_df), [("1", "B", 2)])
    assert not caplog.text
    assert get_watched_ciks(companies_df, watchlist_df.where("ticker = 'c'")).isEmpty()
    assert "No watched ticker" in caplog.text


def test_quote_load_is_idempotent_and_preserves_existing_rows(spark, tmp_path, caplog):
    input_dir = append_table_files(
        tmp_path / "data",
        daily_quotes=[
            quote_row(7, "A", 2, 9),
            quote_row(5, "A", 2, None),
            quote_row(8, "A", None, 1),
            quote_row(9, "A", None, 1),
        ],
        candle_responses=[
            candle_response(2, "A", {2: 2.0, 3: 2.0, 4: 2.0}),
            candle_response(1, "A", {3: "None", 32: 1.0}),
            candle_response(3, "L" * 21, {3: 3.0}),
            (4, "A", None, "{}"),
        ],
    )
    output_dir = str(tmp_path / "warehouse")
    for _ in range(2):
        loaded_df = ingest.load_quotes_to_table(spark, input_dir, output_dir)
        assert_rows_equal(
            loaded_df.select("quote_date", "close_price", "response_id"),
            [(january(2), None, None), (january(3), None, 1), (january(4), 2.0, 2)],
        )
        quote_ids = [
            row.quote_id
            for row in read_table(spark, output_dir, "daily_quotes").collect()
        ]
        assert len(set(quote_ids)) == len(quote_ids) == 5
    assert_rows_equal(
        read_rejected_rows(spark, output_dir, "daily_quotes").select(
            "response_id", "reason"
        ),
        [(1, "not_null:quote_date"), (3, "max_length:ticker"), (4, "incomplete")],
    )
    assert "3 rows of input were rejected" in caplog.text


def test_company_load_creates_table_and_rejects_only_invalid_rows(spark, tmp_path):
    responses = [
        overview_response(1, "A", Name="n" * 51, Sector=None),
        overview_response(2, "A", Name="\U0001d400" * 50),
        overview_response(3, "A"),
        overview_response(4, "a", Name=""),
        (5, "B", None, None),
    ]
    output_dir = str(tmp_path / "warehouse")
    loaded_df = ingest.load_companies_to_table(
        spark,
        append_table_files(tmp_path / "data", overview_responses=responses),
        output_dir,
    )
    assert_rows_equal(loaded_df.select("ticker", "response_id"), [("A", 2), ("a", 4)])
    assert_rows_equal(
        read_rejected_rows(spark, output_dir, "companies").select(
            "requested_ticker", "reason"
        ),
        [("A", "not_null:sector, max_length:company_name"), ("B", "no_payload")],
    )


def test_quote_deduplication_prefers_oldest_response_file(spark, tmp_path):
    for folder, mtime, closes in (("a", 2000, {2: 2.0, 3: 2.0}), ("b", 1000, {2: 1.0})):
        path = tmp_path / "responses" / folder / "AB.C.json"
        path.parent.mkdir(parents=True)
        path.write_text(candle_response(0, "", closes)[-1])
        os.utime(path, (mtime, mtime))
    folder = str(tmp_path / "warehouse")
    loaded_df = ingest.load_quotes_to_table(
        spark, folder, folder, files_dir=str(tmp_path / "responses")
    )
    expected = [("AB.C", january(2), 1.0), ("AB.C", january(3), 2.0)]
    assert_rows_equal(loaded_df.select("ticker", "quote_date", "close_price"), expected)


def test_reports_load_from_nested_directories(spark, tmp_path):
    input_dir = append_table_files(
        tmp_path / "data",
        companies=[company_row("A", "0011")],
        watchlist=[("A", "main")],
    )
    year_dir = tmp_path / "tree" / "2024"
    year_dir.mkdir(parents=True)
    for name, filing_day in {"0011.txt": 5, "0011-bad.txt": 32, "22.txt": 5}.items():
        path, _, text = filing_file(name, 1, filing_day)
        (year_dir / path).write_bytes(text.encode())
    output_dir = str(tmp_path / "warehouse")
    loaded_df = ingest.load_reports_to_table(
        spark, input_dir, output_dir, files_dir=str(year_dir.parent)
    )
    assert_rows_equal(
        loaded_df.select("ticker", "publication_date", "file_path"),
        [("A", january(5), "2024/0011.txt")],
    )
    assert_rows_equal(
        read_rejected_rows(spark, output_dir, "reports").select("file_path", "reason"),
        [("2024/0011-bad.txt", "not_null:publication_date")],
    )


def test_report_load_assigns_unique_ids_and_is_idempotent(
    spark, data_dir, duck, tmp_path
):
    loaded_df = ingest.load_reports_to_table(spark, data_dir, str(tmp_path))
    assert_matches_sql(
        loaded_df.drop("report_id"), duck, ingest_sql.LOADED_REPORTS_WITHOUT_IDS
    )
    assert loaded_df.select(count_distinct("report_id")).first()[0] == loaded_df.count()
    existing_df = read_table(spark, data_dir, "reports").drop("full_content")
    assert_rows_equal(
        loaded_df.where("file_path IS NULL").select(existing_df.columns), existing_df
    )
    assert_rows_equal(
        ingest.load_reports_to_table(spark, data_dir, str(tmp_path)), loaded_df
    )


def test_ingestion_recovers_from_repeated_write_failures(
    spark, small_data_dir, tmp_path, monkeypatch
):
    for path_suffix in (
        "companies.parquet/batch=0",
        "reports.parquet/batch=1",
        "mda_dataset",
    ):
        with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
            inject_write_failure(patch, path_suffix)
            ingest.raw_feeds_to_dataset(spark, small_data_dir, str(tmp_path))
    result_df = ingest.raw_feeds_to_dataset(spark, small_data_dir, str(tmp_path))
    assert_matches_sql(
        result_df, open_duckdb(small_data_dir), ingest_sql.DATASET_AFTER_LOADS
    )
    assert (
        datasets.read_mda_csv(spark, str(tmp_path / "mda_dataset")).count()
        == result_df.count()
    )


def test_refresh_recovers_from_failure_matches_rebuild_and_is_idempotent(
    spark, data_dir, duck, tmp_path, monkeypatch
):
    output_dir = str(tmp_path)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        inject_write_failure(patch, "_updates/batch=1")
        refresh.refresh_prices_after_load(spark, data_dir, output_dir)
    assert_matches_sql(
        refresh.refresh_prices_after_load(spark, data_dir, output_dir),
        duck,
        ingest_sql.REFRESHED_PRICES,
    )
    assert refresh.refresh_prices_after_load(spark, data_dir, output_dir).isEmpty()

    reports_df = read_table(spark, data_dir, "reports")
    refreshed_df = refresh.EventStudyTable.at(spark, f"{output_dir}/event_study").read()
    rebuilt_df = with_targets(
        with_closes(reports_df, read_table(spark, output_dir, "daily_quotes"))
    )
    assert_rows_equal(refreshed_df, rebuilt_df.select(refreshed_df.columns))


def test_quote_load_prunes_year_partitions_and_rerun_adds_no_batch(spark, tmp_path):
    existing_quotes = [
        (900, "A", january(2).replace(year=2020)),
        quote_row(5, "A", 2, 2.0),
    ]
    input_dir = append_table_files(
        tmp_path / "data", daily_quotes=existing_quotes, candle_responses=[]
    )
    table_path = tmp_path / "daily_quotes.parquet"
    ingest.load_quotes_to_table(spark, input_dir, str(tmp_path))
    corrupt_parquet_files(table_path / "batch=0/year=2020")
    append_table_files(
        input_dir, candle_responses=[candle_response(1, "A", {2: 9.0, 3: 3.0})]
    )
    for _ in range(2):
        ingest.load_quotes_to_table(spark, input_dir, str(tmp_path))
        assert sorted(path.name for path in table_path.glob("batch=*")) == [
            "batch=0",
            "batch=1",
        ]
    (inserted_row,) = spark.read.parquet(str(table_path / "batch=1")).collect()
    assert inserted_row.quote_id > 900 and inserted_row.close_price == 3.0


def test_incremental_refresh_includes_new_filings_and_reads_only_new_candles(
    spark, tmp_path
):
    def filing_row(report_id, publication_day):
        return report_id, "A", "10-K", january(publication_day), january(1)

    def run_refresh(response, *filings):
        tables = {
            "daily_quotes": [quote_row(1, "A", 2, 2.0)],
            "reports": filings,
            "candle_responses": [response],
        }
        input_dir = append_table_files(tmp_path / f"data{response[0]}", **tables)
        changed_df = refresh.refresh_prices_after_load(spark, input_dir, str(tmp_path))
        return sorted(row.report_id for row in changed_df.collect())

    assert run_refresh(candle_response(1, "A", {5: 5.0}), filing_row(1, 3)) == [1]
    assert run_refresh(
        candle_response(2, "A", {11: 11.0}), filing_row(1, 3), filing_row(2, 10)
    ) == [1, 2]
    corrupt_parquet_files(tmp_path / "daily_quotes.parquet")
    next_year_response = (
        3,
        "A",
        None,
        candle_response(3, "A", {9: 99.0})[-1].replace("2024", "2025"),
    )
    assert run_refresh(next_year_response, filing_row(1, 3), filing_row(2, 10)) == [
        1,
        2,
    ]
    event_study_df = refresh.EventStudyTable.at(spark, f"{tmp_path}/event_study").read()
    assert_rows_equal(
        event_study_df.select("report_id", *CLOSE_COLUMNS),
        [(1, 2.0, 5.0, 11.0, 99.0, 99.0), (2, 5.0, 11.0, 99.0, 99.0, 99.0)],
    )
