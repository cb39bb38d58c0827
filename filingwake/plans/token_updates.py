"""Incremental updates that keep the token dataset in sync with the warehouse without re-tokenizing any text."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, struct, when

from filingwake.operators.event_study import (
    CLOSE_COLUMNS,
    EVENT_KEY,
    TARGET_COLUMNS,
    price_filings,
    with_closes,
    with_targets,
)
from filingwake.operators.joins import attach
from filingwake.plans.datasets import read_token_dataset, token_table, tokenised
from filingwake.plans.ingest import watchlist_cik_lookup
from filingwake.plans.prices import FILING_COLUMNS
from filingwake.plans.warehouse import Warehouse
from filingwake.scratch import checkpoint, new_scratch_path
from filingwake.session import run_concurrently
from filingwake.sources import files
from filingwake.sources.catalog import read_feed, read_table
from filingwake.sources.table import Table


@dataclass(frozen=True)
class TokenTable:
    """A token dataset stored as a table bucketed by report_id, using the word lists in `data_dir`.

    Updates write only changed rows. A filing that loses its pre-publication close is hidden from readers
    but keeps its tokens. A filing whose text is revised by a stream also keeps its existing tokens.
    """

    table: Table
    data_dir: str

    def read(self) -> DataFrame:
        """Return the same rows as `build_token_dataset`."""
        return read_token_dataset(self.table.spark, self.table.path)

    def update(self, reports: Table, quotes: DataFrame) -> DataFrame:
        """Sync the table with `reports` and `quotes`. An interrupted update is completed by the next one.

        Returns the report_id and `row_state` ('added', 'repriced' or 'removed') of each changed filing.
        Changes are detected from close prices alone, so text and tokens are read only from the affected files.
        """
        closes = struct(*CLOSE_COLUMNS)
        current = with_targets(
            with_closes(
                reports.read().select("report_id", *EVENT_KEY), quotes, in_place=False
            )
        )
        stored = self.table.read().select("report_id", closes.alias("held"))
        is_priced = isnotnull("close_day_before")
        was_priced = isnotnull("held.close_day_before")
        is_changed = closes != col("held")
        state = (
            when(~is_priced, when(was_priced, "removed"))
            .when(~was_priced, "added")
            .when(is_changed, "repriced")
        )
        diff = current.join(stored, "report_id", "full").withColumns(
            {"row_state": state, "is_new": isnull("held")}
        )
        changes = checkpoint(
            diff.where("row_state IS NOT NULL").drop("held", *EVENT_KEY)
        )

        if not (updates := changes.where("NOT is_new")).isEmpty():
            self.table.update(
                attach(
                    self.table.holding(updates)
                    .read()
                    .drop(*CLOSE_COLUMNS, *TARGET_COLUMNS),
                    updates,
                    ["report_id"],
                )
            )
        if not (inserts := changes.where("is_new")).isEmpty():
            self.table.insert(
                tokenised(
                    attach(reports.holding(inserts).read(), inserts, ["report_id"]),
                    self.data_dir,
                )
            )
        return changes.select("report_id", "row_state")


def update_token_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_dir: str | None = None,
    token_dataset: str | None = None,
) -> DataFrame:
    """Load new candles and filings, incrementally update `token_table`, and return the full dataset.

    The first run seeds the table from `token_dataset` (in `output_dir` by default), which must have been written by
    `build_token_dataset`. If there is none, the table is built from a pre-load snapshot of the warehouse.

    `row_state` is 'added', 'repriced' or 'unchanged', and `stored_id` is null for filings loaded by this run.
    """
    warehouse = Warehouse(
        spark, data_dir, output_dir or new_scratch_path(spark, "warehouse")
    )
    reports, quotes = run_concurrently(
        spark, [partial(warehouse.table, name) for name in ("reports", "daily_quotes")]
    )
    stored_reports = reports.read()
    stored_quotes = quotes.read()
    dataset = TokenTable(
        token_table(spark, f"{warehouse.folder}/token_table"), data_dir
    )

    def get_seed_rows() -> DataFrame:
        seed_path = token_dataset or f"{warehouse.folder}/token_dataset"
        if token_dataset or files.exists(spark, seed_path):
            return read_token_dataset(spark, seed_path)
        return tokenised(price_filings(stored_reports, stored_quotes), data_dir)

    landed_files = read_feed(spark, data_dir, "filing_files", files_dir)
    tasks = [
        lambda: dataset.table.create_if_absent(get_seed_rows, like=reports),
        lambda: warehouse.load_quotes(read_table(spark, data_dir, "candle_responses")),
        lambda: warehouse.load_reports(
            landed_files, watchlist_cik_lookup(spark, data_dir)
        ),
    ]
    run_concurrently(spark, tasks)
    changes = dataset.update(reports, quotes.read())

    stored_ids = stored_reports.selectExpr("report_id", "report_id AS stored_id")
    rows = (
        dataset.read()
        .join(changes.hint("merge"), "report_id", "left")
        .fillna({"row_state": "unchanged"})
    )
    return rows.join(stored_ids.hint("merge"), "report_id", "left").select(
        "stored_id",
        *FILING_COLUMNS[1:],
        "row_state",
        "tokens",
        "full_content_length",
        *CLOSE_COLUMNS,
        *TARGET_COLUMNS,
    )
