"""Export the quote, company and filing feeds to dated CSV files, or load them into warehouse tables.

Each feed is read from its table in `data_dir` or, if `files_dir` is set, from a directory tree of .txt
filings or `<ticker>.json` responses.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, length

from filingwake.functions.text import file_name, unix_line_ends
from filingwake.operators.event_study import CLOSE_COLUMNS, TARGET_COLUMNS
from filingwake.operators.filers import get_watched_ciks, parse_watched_filings
from filingwake.plans.datasets import write_mda_dataset
from filingwake.plans.warehouse import Warehouse, write_rejected_rows
from filingwake.scratch import checkpoint, new_scratch_path
from filingwake.session import run_concurrently
from filingwake.sources.catalog import (
    TABLE_KEYS,
    read_feed,
    read_folder_feed,
    read_table,
)
from filingwake.sources.csv import export_dated_csv
from filingwake.sources.table import Table
from filingwake.sources.vendor import CANDLE_FIELDS, parse_candles, parse_companies

LOADED_QUOTE_COLUMNS = ("ticker", "quote_date", *CANDLE_FIELDS.values(), "response_id")


def scan_filings(spark: SparkSession, files_dir: str) -> DataFrame:
    """Read the path, name and content of each filing under `files_dir`, normalizing line endings to LF."""
    return read_folder_feed(spark, files_dir, "filing_files").select(
        "file_path",
        file_name(col("file_path")).alias("file_name"),
        unix_line_ends(col("file_text")).alias("full_content"),
    )


def watchlist_cik_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CIK-to-ticker lookup for the watchlist. Filings under a shared CIK are assigned to one ticker."""
    return get_watched_ciks(
        read_table(spark, data_dir, "companies"),
        read_table(spark, data_dir, "watchlist"),
    )


def read_landed_filings(
    spark: SparkSession, data_dir: str, files_dir: str | None = None
) -> DataFrame:
    """Read watchlist companies' filing files with their ticker, header fields and text, without rejecting any."""
    files = read_feed(spark, data_dir, "filing_files", files_dir)
    return parse_watched_filings(files, watchlist_cik_lookup(spark, data_dir)).drop(
        "landed_at"
    )


def export_quotes_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_dir: str | None = None,
) -> DataFrame:
    """Export all vendor candles to `quotes_DD-MM-YYYY` and record responses without candles as rejected."""
    candles = parse_candles(read_feed(spark, data_dir, "candle_responses", files_dir))
    return _export_responses(
        candles.withColumn("requested_ticker", col("ticker")), "quotes", output_dir
    )


def export_companies_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_dir: str | None = None,
) -> DataFrame:
    """Export the vendor's company details to `companies_DD-MM-YYYY` and record invalid responses as rejected."""
    companies = parse_companies(
        read_feed(spark, data_dir, "overview_responses", files_dir)
    )
    return _export_responses(companies, "companies", output_dir)


def export_reports_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_dir: str | None = None,
) -> DataFrame:
    """Export watchlist companies' filings with header fields and full text to `reports_DD-MM-YYYY`."""
    filings = read_landed_filings(spark, data_dir, files_dir)
    return export_dated_csv(
        filings, output_dir or new_scratch_path(spark, "exports"), "reports"
    )


def load_quotes_to_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_dir: str | None = None,
) -> DataFrame:
    """Insert new daily quotes and return all rows with a non-null date. Inserted rows have a `response_id`."""
    responses = read_feed(spark, data_dir, "candle_responses", files_dir)
    table = _open_warehouse(spark, data_dir, output_dir).load_quotes(responses)
    return table.read().where(isnotnull("quote_date")).select(*LOADED_QUOTE_COLUMNS)


def load_companies_to_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_dir: str | None = None,
) -> DataFrame:
    """Insert new, valid companies and return the full table. Inserted rows have a `response_id`."""
    responses = read_feed(spark, data_dir, "overview_responses", files_dir)
    return _open_warehouse(spark, data_dir, output_dir).load_companies(responses).read()


def load_reports_to_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_dir: str | None = None,
) -> DataFrame:
    """Insert watchlist companies' new filings and return metadata for all rows. Inserted rows have a `file_path`."""
    files = read_feed(spark, data_dir, "filing_files", files_dir)
    ciks = watchlist_cik_lookup(spark, data_dir)
    reports = (
        _open_warehouse(spark, data_dir, output_dir).load_reports(files, ciks).read()
    )
    return reports.select(
        "report_id",
        *TABLE_KEYS["reports"],
        "file_path",
        length("full_content").alias("content_chars"),
    )


def raw_feeds_to_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_dir: str | None = None,
) -> DataFrame:
    """Load all three feeds, write the MD&A datasets from the loaded tables, and return a summary of each row.

    Companies are loaded before reports so that filings from newly added companies can be matched. To resume an
    interrupted run, rerun with the same `output_dir`. `is_new` flags filings that were loaded from a file.
    """
    warehouse = _open_warehouse(spark, data_dir, output_dir)

    def load_quotes() -> Table:
        return warehouse.load_quotes(read_table(spark, data_dir, "candle_responses"))

    def load_companies_and_reports() -> Table:
        companies = warehouse.load_companies(
            read_table(spark, data_dir, "overview_responses")
        )
        ciks = get_watched_ciks(
            companies.read(), read_table(spark, data_dir, "watchlist")
        )
        return warehouse.load_reports(
            read_feed(spark, data_dir, "filing_files", files_dir), ciks
        )

    quotes, reports = run_concurrently(spark, [load_quotes, load_companies_and_reports])
    mda_df = write_mda_dataset(reports.read(), quotes.read(), warehouse.folder)
    new_filing_flags = reports.read().select(
        "report_id", isnotnull("file_path").alias("is_new")
    )
    dataset = mda_df.withColumn("mda_chars", length("mda")).join(
        new_filing_flags.hint("merge"), "report_id"
    )
    return dataset.select(
        *TABLE_KEYS["reports"], "is_new", *CLOSE_COLUMNS, *TARGET_COLUMNS, "mda_chars"
    )


def _open_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> Warehouse:
    return Warehouse(
        spark, data_dir, output_dir or new_scratch_path(spark, "warehouse")
    )


def _export_responses(
    parsed_df: DataFrame, feed_name: str, output_dir: str | None
) -> DataFrame:
    spark = parsed_df.sparkSession
    export_dir = output_dir or new_scratch_path(spark, "exports")
    parsed_df = checkpoint(parsed_df)
    valid_df = parsed_df.where(isnull("failure")).drop("requested_ticker", "failure")
    rejected_df = parsed_df.where(isnotnull("failure")).selectExpr(
        "response_id", "requested_ticker", "failure AS reason"
    )
    write_jobs = [
        lambda: export_dated_csv(valid_df, export_dir, feed_name),
        lambda: write_rejected_rows(
            rejected_df, f"{export_dir}/rejected/{feed_name}_csv"
        ),
    ]
    return run_concurrently(spark, write_jobs)[0]
