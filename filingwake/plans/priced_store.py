"""Co-bucketed storage of filings and their close prices, for studies that read the corpus repeatedly.

Attaching prices to filings is then a bucketed join, which needs no shuffle or broadcast regardless of table size.
The full quote history is searched only once. Later updates are incremental: stored closes are matched only
against new quotes, and only new filings are matched against the history.
"""

import re
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from filingwake.operators.dedupe import filter_new_keys
from filingwake.operators.event_study import (
    CLOSE_COLUMNS,
    EVENT_KEY,
    QUOTE_MATCH_FIELDS,
    TARGET_COLUMNS,
    matched_close_columns,
    update_quote_matches,
    with_quote_matches,
    with_targets,
)
from filingwake.operators.joins import prefilter_by_keys
from filingwake.plans import words
from filingwake.plans.ingest import watchlist_cik_lookup
from filingwake.plans.prices import FILING_COLUMNS, FORMS
from filingwake.plans.text import build_lemma_corpus
from filingwake.plans.warehouse import Warehouse
from filingwake.scratch import checkpoint, new_scratch_path
from filingwake.session import run_concurrently
from filingwake.sources import files
from filingwake.sources.buckets import Buckets
from filingwake.sources.catalog import TABLE_KEYS, read_feed, read_table
from filingwake.sources.table import Table

_EVENT_COLUMNS = ("report_id", *EVENT_KEY)
_SCHEMA = (
    f"report_id bigint, ticker string, publication_date date, {QUOTE_MATCH_FIELDS}"
)
_SNAPSHOT_NAME_TEMPLATE = "reports-{}-quotes-{}-buckets-{}"


class SnapshotVersion(NamedTuple):
    """The source table versions and bucket count that identify a close price snapshot."""

    reports: int
    quotes: int
    buckets: int


@dataclass(frozen=True)
class ClosePriceStore:
    """Stores the five matched quotes of each bucketed report, in one subfolder of `folder` per `SnapshotVersion`.

    Snapshots are immutable and committed by atomic rename, so closes are never stale or partially updated.
    Only the latest snapshot is needed; older ones may be expired.
    """

    reports: Table
    quotes: Table
    folder: str

    def read(self) -> DataFrame:
        """Return report_id and `CLOSE_COLUMNS` for the current table versions, co-bucketed with the reports."""
        spark = self.reports.spark
        buckets = self.reports.buckets
        current = SnapshotVersion(
            self.reports.version, self.quotes.version, buckets.count
        )
        usable_versions = [
            version
            for version in self._states()
            if version.reports <= current.reports and version.quotes <= current.quotes
        ]
        if current not in usable_versions:
            reports = self.reports.before(current.reports)
            quotes = self.quotes.before(current.quotes)
            if usable_versions:
                matches = self._carried_forward(max(usable_versions), reports, quotes)
            else:
                matches = with_quote_matches(
                    reports.read().select(*_EVENT_COLUMNS), quotes.read(), compact=True
                )
            files.write_atomically(
                spark, self._path(current), partial(buckets.write, matches)
            )
        return self._scan(current).select("report_id", *matched_close_columns())

    def _carried_forward(
        self, previous: SnapshotVersion, reports: Table, quotes: Table
    ) -> DataFrame:
        matches = existing = self._scan(previous)
        if quotes.version > previous.quotes:
            matches = update_quote_matches(
                existing, quotes.changes(since=previous.quotes), compact=True
            ).select(existing.columns)
        # Updates never change a filing's ticker or date, so only new report IDs need a quote history lookup.
        new_reports = checkpoint(
            filter_new_keys(
                reports.changes(since=previous.reports).select(*_EVENT_COLUMNS),
                existing,
                ["report_id"],
            )
        )
        if new_reports.isEmpty():
            return matches
        history = prefilter_by_keys(
            quotes.around(new_reports).read(), new_reports.select("ticker").distinct()
        )
        return matches.unionByName(
            with_quote_matches(new_reports, history, compact=True)
        )

    def _states(self) -> list[SnapshotVersion]:
        pattern = re.compile(
            _SNAPSHOT_NAME_TEMPLATE.format(*["([0-9]+)"] * len(SnapshotVersion._fields))
        )
        matches = map(
            pattern.fullmatch, files.list_names(self.reports.spark, self.folder)
        )
        return [
            SnapshotVersion(*map(int, match.groups())) for match in matches if match
        ]

    def _path(self, version: SnapshotVersion) -> str:
        return f"{self.folder}/{_SNAPSHOT_NAME_TEMPLATE.format(*version)}"

    def _scan(self, version: SnapshotVersion) -> DataFrame:
        return Buckets("report_id", version.buckets).read(
            self.reports.spark, self._path(version), _SCHEMA
        )


def open_close_price_store(warehouse: Warehouse) -> ClosePriceStore:
    """Open the close price store for the warehouse's reports, located under `filing_closes`.

    A legacy unbucketed reports table is compacted into buckets first.
    """
    table_openers = [
        partial(warehouse.table, name) for name in ("reports", "daily_quotes")
    ]
    reports, quotes = run_concurrently(warehouse.spark, table_openers)
    if not reports.buckets:
        reports.compact()
    return ClosePriceStore(reports, quotes, f"{warehouse.folder}/filing_closes")


def read_reports_with_closes(warehouse: Warehouse) -> DataFrame:
    """Return every report in the warehouse with its five closes from `open_close_price_store`."""
    store = open_close_price_store(warehouse)
    return store.reports.read().join(store.read().hint("merge"), "report_id", "left")


def load_feeds(warehouse: Warehouse, files_dir: str | None = None) -> None:
    """Load new candles and filings from the warehouse's seed directory."""
    spark = warehouse.spark
    data_dir = warehouse.seed_dir
    filing_files = read_feed(spark, data_dir, "filing_files", files_dir)
    load_tasks = [
        lambda: warehouse.load_quotes(read_table(spark, data_dir, "candle_responses")),
        lambda: warehouse.load_reports(
            filing_files, watchlist_cik_lookup(spark, data_dir)
        ),
    ]
    run_concurrently(spark, load_tasks)


def bucketed_event_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return every filing with its text, closes and targets from the warehouse in `output_dir` (created if missing)."""
    closes = read_reports_with_closes(
        Warehouse(spark, data_dir, output_dir or new_scratch_path(spark, "warehouse"))
    )
    return with_targets(closes).select(
        *FILING_COLUMNS, "full_content", *CLOSE_COLUMNS, *TARGET_COLUMNS
    )


def update_bucketed_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_dir: str | None = None,
) -> DataFrame:
    """Load new candles and filings, update stored closes incrementally, and return all filings with text and targets.

    `file_path` is null for filings from the warehouse's seed data.
    """
    warehouse = Warehouse(
        spark, data_dir, output_dir or new_scratch_path(spark, "warehouse")
    )
    open_close_price_store(warehouse).read()
    load_feeds(warehouse, files_dir)
    filings = with_targets(read_reports_with_closes(warehouse))
    return filings.select(
        *TABLE_KEYS["reports"],
        "file_path",
        "full_content",
        *CLOSE_COLUMNS,
        *TARGET_COLUMNS,
    )


def bucketed_word_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the four word study rankings per form and price direction from `bucketed_event_study`.

    `ranking` is 'top_word', 'class_only_word', 'top_bigram' or 'bigram_bucket'. Only counts are shuffled.
    """
    filings = bucketed_event_study(spark, data_dir, output_dir)
    corpus = build_lemma_corpus(
        filings.where(col("report_type").isin(*FORMS) & isnotnull("close_day_before")),
        data_dir,
    )
    word_counts = words.word_counts(corpus)
    bigram_counts = words.bigram_counts(corpus)
    rankings = [
        ("top_word", "word", words.top_words(word_counts)),
        ("class_only_word", "word", words.one_sided_words(word_counts)),
        ("top_bigram", "bigram", words.top_bigrams(bigram_counts)),
        ("bigram_bucket", "bucket", words.top_buckets(bigram_counts)),
    ]
    ranking_dfs = [
        df.selectExpr(
            *words.CLASS_COLUMNS,
            f"'{name}'",
            f"string({item_col})",
            "occurrences",
            f"{item_col}_rank",
        )
        for name, item_col, df in rankings
    ]
    return reduce(DataFrame.union, ranking_dfs).toDF(
        *words.CLASS_COLUMNS, "ranking", "item", "occurrences", "item_rank"
    )
