"""The quotes, companies and reports tables, and the batch load for each feed."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, current_timestamp, isnotnull, isnull

from filingwake.functions.text import unix_line_ends
from filingwake.operators.dedupe import (
    filter_new_keys,
    first_per_key,
    filter_preceding_stored,
)
from filingwake.operators.filers import parse_watched_filings
from filingwake.operators.joins import attach, prefilter_by_keys
from filingwake.operators.quote_history import deduplicate_range_partitioned
from filingwake.operators.ranking import with_new_ids
from filingwake.operators.rules import ValidationRules
from filingwake.scratch import checkpoint
from filingwake.session import run_concurrently
from filingwake.sources.catalog import TABLE_KEYS, open_table, read_table
from filingwake.sources.files import write_parquet_atomically
from filingwake.sources.table import Table
from filingwake.sources.vendor import COMPANY_FIELDS, parse_candles, parse_companies

log = logging.getLogger(__name__)

# Validation rules for the three tables. Maximum column lengths are in code points.
QUOTE_RULES = ValidationRules(TABLE_KEYS["daily_quotes"], ["ticker"], {"ticker": 20})
REPORT_RULES = ValidationRules(
    TABLE_KEYS["reports"], TABLE_KEYS["reports"], {"ticker": 20, "report_type": 10}
)
COMPANY_RULES = ValidationRules(
    TABLE_KEYS["companies"],
    list(COMPANY_FIELDS.values()),
    {
        "ticker": 30,
        "asset_type": 50,
        "company_name": 50,
        "cik": 20,
        "exchange_name": 50,
        "currency": 10,
        "country": 50,
        "sector": 200,
        "industry": 200,
        "address": 200,
        "fiscal_year_end": 20,
    },
)

# Require the full key: a candle with a null date never matches a stored row, so every rerun would insert it again.
NEW_QUOTE_RULES = replace(QUOTE_RULES, required=TABLE_KEYS["daily_quotes"])

# Lineage columns identifying the source of each loaded row; null for seed rows.
_LINEAGE_SCHEMAS = {
    "daily_quotes": "response_id bigint",
    "companies": "response_id bigint",
    "reports": "landed_at timestamp, file_path string",
}


@dataclass(frozen=True)
class Warehouse:
    """The writable tables in `folder`. A missing table is seeded with its rows from `seed_dir`, if any.

    Loads are idempotent and safe to interrupt: each inserts only new keys, in a single batch.
    A load reads only the keys of stored rows, pruned to the years and tickers in its input.
    Rejected rows are written to `rejected/<table>/<batch name>` with the reason. With `revise`,
    intended for feeds that arrive out of order, a row also replaces one that was loaded from a
    later response or file. Seed rows are never updated.
    """

    spark: SparkSession
    seed_dir: str
    folder: str
    revise: bool = False

    def table(self, name: str) -> Table:
        """Return one of the three tables, creating it if it does not exist."""
        is_quotes = name == "daily_quotes"

        def get_seed_rows() -> DataFrame:
            rows = read_table(self.spark, self.seed_dir, name, optional=True)
            return deduplicate_range_partitioned(rows) if is_quotes else rows

        table = open_table(self.spark, self.folder, name)
        table = replace(table, schema=f"{table.schema}, {_LINEAGE_SCHEMAS[name]}")
        return table.create_if_absent(
            get_seed_rows,
            like=open_table(self.spark, self.seed_dir, name),
            in_ranges=is_quotes,
        )

    def load_quotes(self, responses: DataFrame, batch_name: str = "latest") -> Table:
        """Load candles from vendor responses, keeping the earliest response for each ticker and date."""
        rows = parse_candles(responses).withColumn(
            "reason", coalesce("failure", NEW_QUOTE_RULES.broken())
        )

        def with_loaded_at(quotes: DataFrame) -> DataFrame:
            return quotes.withColumn("loaded_at", current_timestamp())

        return self._load(
            "daily_quotes",
            rows.drop("failure"),
            batch_name,
            ["response_id"],
            with_loaded_at,
        )

    def load_companies(self, responses: DataFrame, batch_name: str = "latest") -> Table:
        """Load companies from vendor responses, keeping the earliest valid response for each ticker."""
        rows = parse_companies(responses).withColumn(
            "reason", coalesce("failure", COMPANY_RULES.broken())
        )
        return self._load(
            "companies", rows.drop("failure"), batch_name, ["response_id"]
        )

    def load_reports(
        self, files: DataFrame, ciks: DataFrame, batch_name: str = "latest"
    ) -> Table:
        """Load filings for the watchlist `ciks`, keeping the earliest landed file for each filing.

        Deduplication uses only the headers, and text is re-read only for the retained files.
        """
        headers = (
            parse_watched_filings(files, ciks)
            .drop("full_content")
            .withColumn("reason", REPORT_RULES.broken())
        )
        texts = files.select(
            "file_path", unix_line_ends(col("file_text")).alias("full_content")
        )

        def with_full_content(filings: DataFrame) -> DataFrame:
            return attach(texts, checkpoint(filings), ["file_path"])

        return self._load(
            "reports",
            headers,
            batch_name,
            ["landed_at", "file_path"],
            with_full_content,
        )

    def _load(
        self,
        name: str,
        batch: DataFrame,
        batch_name: str,
        order_by: Sequence[str],
        enrich: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> Table:
        def validate_batch() -> DataFrame:
            rows = checkpoint(batch)
            write_rejected_rows(
                rows.where(isnotnull("reason")),
                f"{self.folder}/rejected/{name}/{batch_name}",
            )
            return rows.where(isnull("reason")).drop("reason")

        table, valid = run_concurrently(
            self.spark, [lambda: self.table(name), validate_batch]
        )
        deduplicated = first_per_key(valid, table.key, order_by)
        stored = prefilter_by_keys(table.around(valid).read(), valid.select(*table.key))
        inserts = checkpoint(filter_new_keys(deduplicated, stored, table.key))
        if not inserts.isEmpty():
            if table.row_id:
                inserts = with_new_ids(
                    inserts, table.read(), table.row_id, table.highest_id
                )
            table.insert(enrich(inserts))
        if self.revise:
            updates = checkpoint(
                filter_preceding_stored(
                    deduplicated, stored, table.key, order_by, table.row_id
                )
            )
            if not updates.isEmpty():
                table.update(enrich(updates))
        return table


def write_rejected_rows(rows: DataFrame, path: str) -> None:
    """Write rejected input rows to `path` and log a warning if there are any."""
    if count := write_parquet_atomically(rows, path).count():
        log.warning("%d rows of input were rejected; see %s", count, path)
