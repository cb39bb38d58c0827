"""Incremental refresh of the stored close prices and targets as new quotes arrive."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from filingwake.operators.dedupe import filter_new_keys
from filingwake.operators.event_study import (
    CLOSE_COLUMNS,
    EVENT_KEY,
    LOOKUPS,
    QUOTE_MATCH_FIELDS,
    TARGET_COLUMNS,
    matched_close_columns,
    update_quote_matches,
    with_quote_matches,
    with_targets,
)
from filingwake.operators.joins import prefilter_by_keys
from filingwake.plans.warehouse import Warehouse
from filingwake.scratch import checkpoint, new_scratch_path
from filingwake.session import run_concurrently
from filingwake.sources import files
from filingwake.sources.catalog import read_table
from filingwake.sources.table import Table

_MATCH_COLUMNS = [lookup.name for lookup in LOOKUPS]
_SCHEMA = ", ".join(
    [
        "report_id bigint, ticker string, publication_date date",
        *(f"{name} double" for name in CLOSE_COLUMNS),
        *(f"{name} int" for name in TARGET_COLUMNS),
        QUOTE_MATCH_FIELDS,
    ]
)


@dataclass(frozen=True)
class EventStudyTable:
    """Close prices and targets per filing, stored with the five matched quotes they derive from.

    New quotes only need to be compared with those matches, so the quote history is never rescanned.
    """

    table: Table

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> "EventStudyTable":
        """Open the table at `path`. If it does not exist, `take_in` creates it."""
        return cls(Table(spark, path, _SCHEMA, ["report_id"]))

    def take_in(self, filings: DataFrame, quotes: DataFrame | None = None) -> None:
        """Insert filings missing from the table, pricing them from the already processed `quotes`, if any."""

        def build_rows(events: DataFrame, quotes: DataFrame | None) -> DataFrame:
            return (
                events
                if quotes is None
                else _with_closes_and_targets(with_quote_matches(events, quotes))
            )

        events = filings.select("report_id", *EVENT_KEY)
        if not self.table.has_batches():
            self.table.create_if_absent(lambda: build_rows(events, quotes))
        elif not (
            new_events := checkpoint(
                filter_new_keys(events, self.table.read(), ["report_id"])
            )
        ).isEmpty():
            candidates = (
                None
                if quotes is None
                else prefilter_by_keys(quotes, new_events.select("ticker").distinct())
            )
            self.table.insert(build_rows(new_events, candidates))

    def read(self) -> DataFrame:
        """Return the report_id, close prices and targets of every filing."""
        return self.table.read().select("report_id", *CLOSE_COLUMNS, *TARGET_COLUMNS)

    def absorb(self, quotes: DataFrame) -> DataFrame:
        """Update filings for which `quotes` has a closer date, or an earlier load of the same date.

        Returns the updated filings with their `changed_closes` count. Quotes may arrive out of order or be
        replayed; a quote replayed with a different close price overwrites the stored value.
        """
        stored = prefilter_by_keys(
            self.table.read(), quotes.select("ticker").distinct()
        )
        best_matches = update_quote_matches(stored, quotes, in_place=False)
        change_count_sql = " + ".join(
            map(_count_changes_sql, ("quote_id", "quote_date", "close_price"))
        )
        changed_matches = best_matches.where(f"{change_count_sql} > 0").selectExpr(
            "report_id",
            *EVENT_KEY,
            *_MATCH_COLUMNS,
            f"{_count_changes_sql('close_price')} AS changed_closes",
        )
        updates = checkpoint(_with_closes_and_targets(changed_matches))
        if not updates.isEmpty():
            self.table.update(updates)
        return updates.select(
            "report_id", "changed_closes", *CLOSE_COLUMNS, *TARGET_COLUMNS
        )


def refresh_prices_after_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load new candles, refresh the `event_study` table, and return the filings that changed.

    New filings are inserted with their pre-load close prices. The table records the last quotes version it
    processed, so a refresh reads only later batches, including those from an interrupted run.
    """
    warehouse = Warehouse(
        spark, data_dir, output_dir or new_scratch_path(spark, "warehouse")
    )
    quotes = warehouse.table("daily_quotes")
    study = EventStudyTable.at(spark, f"{warehouse.folder}/event_study")
    marker_dir = f"{study.table.path}/_absorbed"
    processed_version = files.get_latest_marker(spark, marker_dir) or quotes.version
    files.mark(spark, marker_dir, processed_version)
    reports = read_table(spark, data_dir, "reports")
    responses = read_table(spark, data_dir, "candle_responses")
    prior_quotes = quotes.before(processed_version).read()
    run_concurrently(
        spark,
        [
            lambda: study.take_in(reports, prior_quotes),
            lambda: warehouse.load_quotes(responses),
        ],
    )
    changed = study.absorb(quotes.changes(since=processed_version))
    files.mark(spark, marker_dir, quotes.version)
    return changed.where(col("changed_closes") > 0)


def _count_changes_sql(field: str) -> str:
    return " + ".join(
        f"int({name}.{field} IS DISTINCT FROM held_{name}.{field})"
        for name in _MATCH_COLUMNS
    )


def _with_closes_and_targets(matches: DataFrame) -> DataFrame:
    return with_targets(matches.select("*", *matched_close_columns()))
