"""Streaming quote and report loaders that read from a feed table or from files landing under `files_dir`."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from filingwake.plans.ingest import LOADED_QUOTE_COLUMNS, watchlist_cik_lookup
from filingwake.plans.warehouse import Warehouse
from filingwake.scratch import new_scratch_path
from filingwake.sources.catalog import TABLE_KEYS, read_stream
from filingwake.sources.folder import FOLDER_FEEDS
from filingwake.streaming.runner import AVAILABLE_NOW, Schedule


def stream_quote_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    runner: Schedule = AVAILABLE_NOW,
    files_dir: str | None = None,
) -> DataFrame:
    """Stream vendor responses into the quotes table and return the added rows.

    The lowest response_id determines a day's candle, regardless of processing order.
    """
    warehouse = Warehouse(
        spark, data_dir, output_dir or new_scratch_path(spark, "warehouse"), revise=True
    )
    _stream_feed(
        warehouse, "candle_responses", files_dir, runner, warehouse.load_quotes
    )
    return (
        warehouse.table("daily_quotes")
        .read()
        .where(isnotnull("response_id"))
        .select(*LOADED_QUOTE_COLUMNS)
    )


def stream_report_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    runner: Schedule = AVAILABLE_NOW,
    files_dir: str | None = None,
) -> DataFrame:
    """Stream filing files into the reports table and return the added rows.

    The file that landed first determines a filing's text, regardless of processing order.
    """
    warehouse = Warehouse(
        spark, data_dir, output_dir or new_scratch_path(spark, "warehouse"), revise=True
    )
    ciks = watchlist_cik_lookup(spark, data_dir)
    _stream_feed(
        warehouse,
        "filing_files",
        files_dir,
        runner,
        lambda df, batch_name: warehouse.load_reports(df, ciks, batch_name),
    )
    added = warehouse.table("reports").read().where(isnotnull("file_path"))
    return added.select(*TABLE_KEYS["reports"], "file_path", "full_content")


def _stream_feed(
    warehouse: Warehouse,
    feed: str,
    files_dir: str | None,
    runner: Schedule,
    load_fn: Callable[[DataFrame, str], object],
) -> None:
    spark = warehouse.spark
    checkpoint_dir = f"{warehouse.folder}/_progress/{feed}"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        load_fn(batch_df, f"{'files' if files_dir else 'stream'}-{batch_id}")

    if files_dir:
        runner.follow_folder(
            spark,
            FOLDER_FEEDS[feed],
            files_dir,
            process_batch,
            f"{checkpoint_dir}_arrivals",
        )
    else:
        runner.run(
            read_stream(spark, warehouse.seed_dir, feed, runner.files_per_batch),
            process_batch,
            checkpoint_dir,
        )
