"""Streaming jobs that incrementally update closing prices, targets and word frequencies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit

from filingwake.functions.text import is_alphabetic
from filingwake.operators.event_study import label_filings
from filingwake.operators.joins import prefilter_by_keys
from filingwake.plans.prices import FORMS
from filingwake.plans.refresh import EventStudyTable
from filingwake.plans.text import build_lemma_corpus
from filingwake.plans.words import CLASS_COLUMNS
from filingwake.scratch import checkpoint, new_scratch_path
from filingwake.sources import files
from filingwake.sources.catalog import open_table, read_stream, read_table, table_path
from filingwake.sources.table import Table
from filingwake.streaming.runner import AVAILABLE_NOW, Schedule

_WORD_KEY = (*CLASS_COLUMNS, "word")
_WORD_COUNT_COLUMNS = ("occurrences", "filings")
_WORD_SCHEMA = "report_type string, target_3 int, word string, occurrences bigint, filings bigint, last_batch bigint"


def stream_event_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    runner: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Update each filing's closing prices and targets in the `event_study` table as quotes stream in.

    Quotes revised by the loader use their latest version. Filings are ingested at the start of each run.
    """
    folder = output_dir or new_scratch_path(spark, "studies")
    quotes = open_table(spark, data_dir, "daily_quotes")
    study = EventStudyTable.at(spark, f"{folder}/event_study")
    study.take_in(
        read_table(spark, data_dir, "reports"),
        quotes.read() if study.table.has_batches() else None,
    )
    runner.run(
        read_stream(spark, data_dir, "daily_quotes", runner.files_per_batch),
        lambda batch_df, _: study.absorb(quotes.newest(batch_df)),
        f"{folder}/_progress/event_study",
    )
    return study.read()


def stream_class_word_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    runner: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each word's occurrence and filing counts by form and price direction as filings stream in.

    A revision adds its own counts and subtracts the previous version's, so arrival order doesn't matter.
    Words that no longer appear in any filing remain in the output table with counts of 0.
    """
    if not files.exists(spark, table_path(data_dir, "noun_lexicon")):
        raise FileNotFoundError(
            "Running counts need lemmas that don't change; write a noun_lexicon table first."
        )
    folder = output_dir or new_scratch_path(spark, "studies")
    totals = Table(spark, f"{folder}/class_word_counts", _WORD_SCHEMA, _WORD_KEY)
    quotes = read_table(spark, data_dir, "daily_quotes")
    reports_table = open_table(spark, data_dir, "reports")

    def count_words(reports: DataFrame, sign: int) -> DataFrame:
        filings = label_filings(
            reports,
            prefilter_by_keys(quotes, reports.select("ticker").distinct()),
            "target_3",
        )
        corpus = build_lemma_corpus(
            filings.fillna({"revision": 0}), data_dir, key=("report_id", "revision")
        )
        counts = (
            corpus.ngram_statistics(CLASS_COLUMNS, [1])
            .toDF(*_WORD_KEY, *_WORD_COUNT_COLUMNS)
            .where(is_alphabetic(col("word")))
        )
        return counts.withColumns(
            {name: sign * col(name) for name in _WORD_COUNT_COLUMNS}
        )

    def process_batch(reports: DataFrame, batch_id: int) -> None:
        reports = reports.where(col("report_type").isin(*FORMS))
        counts = count_words(reports, 1)
        if (
            reports_table.has_updates()
            and not (revisions := reports.dropna(subset=["revision"])).isEmpty()
        ):
            deltas = counts.union(count_words(reports_table.replaced_by(revisions), -1))
            counts = deltas.groupBy(*_WORD_KEY).agg(
                *[F.sum(name).alias(name) for name in _WORD_COUNT_COLUMNS]
            )
        _merge_counts_idempotently(totals, counts, batch_id)

    stream = read_stream(spark, data_dir, "reports", runner.files_per_batch)
    runner.run(stream, process_batch, f"{folder}/_progress/class_word_counts")
    return totals.read_or_empty().where("occurrences > 0").drop("last_batch")


def _merge_counts_idempotently(totals: Table, counts: DataFrame, batch_id: int) -> None:
    """Add `counts` to `totals` with an upsert. Each row stores the last batch applied to it, so replays are no-ops."""
    stored = totals.read_or_empty().withColumnsRenamed(
        {name: f"stored_{name}" for name in _WORD_COUNT_COLUMNS}
    )
    is_new = isnull("last_batch")
    pending = counts.join(stored, list(_WORD_KEY), "left").where(
        is_new | (col("last_batch") < batch_id)
    )
    sums = [
        (col(name) + coalesce(f"stored_{name}", lit(0))).alias(name)
        for name in _WORD_COUNT_COLUMNS
    ]
    upserts_df = checkpoint(
        pending.select(
            *_WORD_KEY, *sums, lit(batch_id).alias("last_batch"), is_new.alias("is_new")
        )
    )
    if not (inserts_df := upserts_df.where("is_new")).isEmpty():
        totals.insert(inserts_df)
    if not (updates_df := upserts_df.where(~col("is_new"))).isEmpty():
        totals.update(updates_df)
