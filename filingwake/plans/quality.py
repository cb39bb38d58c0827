"""Data quality checks on raw feeds and stored quotes, reporting what a load would reject and why."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_and, col, isnotnull, isnull, lit

from filingwake.functions.headers import filing_header
from filingwake.operators.filers import match_files
from filingwake.operators.joins import attach
from filingwake.operators.quote_history import deduplicate_with_conflict_counts
from filingwake.plans.ingest import read_landed_filings
from filingwake.plans.warehouse import COMPANY_RULES, QUOTE_RULES, REPORT_RULES
from filingwake.scratch import checkpoint, new_scratch_path
from filingwake.sources.catalog import read_table
from filingwake.sources.files import write_parquet_atomically
from filingwake.sources.vendor import parse_candle_series, parse_companies


def match_files_to_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each .txt filing to every company whose CIK is in its file name. Unmatched files get nulls."""
    files = read_table(spark, data_dir, "filing_files")
    companies = read_table(spark, data_dir, "companies")
    return match_files(files, companies, keep_unmatched=True)


def parse_filing_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the form type, filing date and reporting period from each raw file's header."""
    files = read_table(spark, data_dir, "filing_files")
    return files.withColumn("header", filing_header(col("file_text"))).select(
        "file_path", "header.*"
    )


def compact_quote_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the first candle loaded for each ticker and date, with counts of conflicting later loads."""
    deduplicated = deduplicate_with_conflict_counts(
        read_table(spark, data_dir, "daily_quotes").drop("loaded_at")
    )
    return write_parquet_atomically(
        deduplicated,
        f"{output_dir or new_scratch_path(spark, 'quality')}/compact_quotes",
    )


def table_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each validation rule for quotes, fetched companies and landed filings."""
    companies = parse_companies(
        read_table(spark, data_dir, "overview_responses")
    ).where(isnull("failure"))
    counts = {
        "quotes": QUOTE_RULES.count_violations(
            read_table(spark, data_dir, "daily_quotes")
        ),
        "companies": COMPANY_RULES.count_violations(companies),
        "reports": REPORT_RULES.count_violations(read_landed_filings(spark, data_dir)),
    }
    return reduce(
        DataFrame.union,
        [df.select(lit(name).alias("dataset"), "*") for name, df in counts.items()],
    )


def failed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failed vendor responses with the reason, flagging tickers with no successful response in that feed."""
    candles = parse_candle_series(read_table(spark, data_dir, "candle_responses"))
    overviews = parse_companies(read_table(spark, data_dir, "overview_responses"))
    outcomes = checkpoint(
        candles.select(lit("candles"), "response_id", "ticker", "failure")
        .union(
            overviews.select(
                lit("overview"), "response_id", "requested_ticker", "failure"
            )
        )
        .toDF("feed", "response_id", "ticker", "reason")
    )
    refetch_flags = outcomes.groupBy("feed", "ticker").agg(
        bool_and(isnotnull("reason")).alias("needs_refetch")
    )
    failed = outcomes.where(isnotnull("reason"))
    failed = attach(
        failed, checkpoint(refetch_flags), ["feed", "ticker"], spread=["response_id"]
    )
    return failed.select(*outcomes.columns, "needs_refetch")
