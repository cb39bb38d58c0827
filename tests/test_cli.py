from datetime import date

import pytest

from filingwake import cli
from filingwake.plans import lengths_sql, prices_sql, words_sql
from filingwake.sources.catalog import open_table
from tests.support import assert_matches_sql, open_duckdb


@pytest.fixture
def run(spark, small_data_dir, tmp_path):
    return lambda *args: cli.main(
        [*args, "--data", small_data_dir, "--output", str(tmp_path), "--show", "0"]
    )


def test_load_writes_feed_to_csv_or_table(run, tmp_path):
    run("load", "companies", "--to", "csv")
    assert (tmp_path / f"companies_{date.today():%d-%m-%Y}").exists() and not (
        tmp_path / "companies.parquet"
    ).exists()
    run("load", "companies")
    assert (tmp_path / "companies.parquet").exists()


def test_explore_runs_on_saved_token_dataset(spark, small_data_dir, run, tmp_path):
    run("dataset", "tokens")
    run("explore", "--dataset", str(tmp_path / "token_dataset"))
    duck = open_duckdb(small_data_dir)
    for name, sql in {
        "length_summary": lengths_sql.LENGTH_SUMMARY,
        "length_histogram": lengths_sql.LENGTH_HISTOGRAM,
        "length_box_stats": lengths_sql.LENGTH_BOX_STATS,
        "long_report_share": lengths_sql.LONG_REPORT_SHARE,
        "long_report_date_summary": lengths_sql.LONG_REPORT_DATES,
        "long_report_top_tickers": lengths_sql.LONG_REPORT_TICKERS,
        "long_report_top_periods": lengths_sql.LONG_REPORT_PERIODS,
        "length_rank_test": lengths_sql.LENGTH_RANK_TEST,
        "target_balance": lengths_sql.TARGET_BALANCE,
        "top_words_by_class": words_sql.TOP_WORDS,
        "class_only_words": words_sql.CLASS_ONLY_WORDS,
        "length_moment_test": lengths_sql.LENGTH_MOMENT_TEST,
        "top_bigrams_by_class": words_sql.TOP_BIGRAMS,
        "hashed_bigram_buckets": words_sql.TOP_BIGRAM_BUCKETS,
    }.items():
        assert_matches_sql(
            spark.read.parquet(f"{tmp_path}/exploration/{name}"), duck, sql
        )


def test_query_prints_and_saves_result(spark, small_data_dir, tmp_path, capsys):
    cli.main(
        [
            "query",
            "price_coverage",
            "--data",
            small_data_dir,
            "--save",
            str(tmp_path / "saved"),
        ]
    )
    assert "missing_after_30" in capsys.readouterr().out
    saved_df = spark.read.parquet(str(tmp_path / "saved"))
    assert_matches_sql(saved_df, open_duckdb(small_data_dir), prices_sql.PRICE_COVERAGE)


def test_store_buckets_reports_and_learn_lemmas_writes_lexicon(spark, run, tmp_path):
    run("store", "reports")
    run("learn-lemmas", "--min-documents", "2")
    assert open_table(spark, str(tmp_path), "reports").buckets.column == "report_id"
    assert not open_table(spark, str(tmp_path), "noun_lexicon").read().isEmpty()
