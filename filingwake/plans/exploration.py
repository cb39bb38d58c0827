"""Run the full exploratory analysis on the token dataset."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from filingwake.operators.corpus import Corpus
from filingwake.operators.frequencies import top_k_by_frequency
from filingwake.plans.datasets import build_token_dataset, read_token_dataset
from filingwake.plans.lengths import LengthStudy
from filingwake.plans.prices import FORMS
from filingwake.plans.words import (
    CLASS_COLUMNS,
    bigram_counts,
    one_sided_words,
    top_bigrams,
    top_buckets,
    top_words,
    word_counts,
)
from filingwake.scratch import new_scratch_path
from filingwake.session import run_concurrently
from filingwake.sources.catalog import read_table
from filingwake.sources.files import write_parquet_atomically


def exploratory_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    token_dataset: str | None = None,
) -> DataFrame:
    """Write all analysis tables under `exploration` and return summary statistics per class.

    `token_dataset` is the path to a table written by `build_token_dataset`. If omitted, the table is built first.
    """
    output_dir = output_dir or new_scratch_path(spark, "exploration")
    if not token_dataset:
        build_token_dataset(spark, data_dir, output_dir)
    dataset = read_token_dataset(spark, token_dataset or f"{output_dir}/token_dataset")
    filings = dataset.where(col("report_type").isin(*FORMS))
    length_study = LengthStudy(filings)
    corpus = Corpus.from_tokens(filings, "tokens")
    write_tables = partial(_write_tables, spark, f"{output_dir}/exploration")

    tables = write_tables(
        bigram_rankings=partial(_rank_bigrams, corpus),
        word_counts=partial(word_counts, corpus),
        length_normality_test=length_study.normality_test,
        length_moment_test=length_study.moment_test,
        length_rank_test=length_study.rank_test,
        length_summary=length_study.summary,
        length_histogram=length_study.histogram,
        length_box_stats=length_study.box_statistics,
        long_report_share=length_study.long_share,
        long_report_date_summary=length_study.long_dates,
        long_report_top_tickers=partial(
            length_study.long_tickers,
            read_table(spark, data_dir, "companies", optional=True),
        ),
        long_report_top_periods=length_study.long_annual_periods,
        target_balance=length_study.target_balance,
    )

    def select_ranking(item_column: str) -> DataFrame:
        return (
            tables["bigram_rankings"]
            .where(isnotnull(item_column))
            .select(*CLASS_COLUMNS, item_column, "occurrences", f"{item_column}_rank")
        )

    return write_tables(
        top_bigrams_by_class=partial(select_ranking, "bigram"),
        hashed_bigram_buckets=partial(select_ranking, "bucket"),
        top_words_by_class=partial(top_words, tables["word_counts"]),
        class_only_words=partial(one_sided_words, tables["word_counts"]),
        headline=partial(_build_class_summary, length_study, tables),
    )["headline"]


def _write_tables(
    spark: SparkSession, folder: str, **builders: Callable[[], DataFrame]
) -> dict[str, DataFrame]:
    def write_table(name: str) -> DataFrame:
        return write_parquet_atomically(builders[name](), f"{folder}/{name}")

    return dict(
        zip(
            builders,
            run_concurrently(spark, [partial(write_table, name) for name in builders]),
        )
    )


def _rank_bigrams(corpus: Corpus) -> DataFrame:
    """Union the top bigrams and top hash buckets. Both reuse the full bigram counts, which are never written."""
    counts = bigram_counts(corpus)
    return top_bigrams(counts).unionByName(
        top_buckets(counts), allowMissingColumns=True
    )


def _build_class_summary(
    length_study: LengthStudy, tables: dict[str, DataFrame]
) -> DataFrame:
    class_metrics = [
        length_study.summary(CLASS_COLUMNS).select(
            *CLASS_COLUMNS, "filings", "mean_length", "median_length"
        ),
        length_study.long_share(CLASS_COLUMNS).select(*CLASS_COLUMNS, "long_filings"),
        top_k_by_frequency(tables["word_counts"], CLASS_COLUMNS, "word", 1).selectExpr(
            *CLASS_COLUMNS, "word AS top_word"
        ),
        tables["bigram_rankings"]
        .where("bigram_rank = 1")
        .selectExpr(*CLASS_COLUMNS, "bigram AS top_bigram"),
    ]
    p_values = tables["length_rank_test"].select(
        "report_type", col("p_value").alias("length_p_value")
    )
    summary = reduce(
        lambda left, right: left.join(right, list(CLASS_COLUMNS), "left"), class_metrics
    )
    return summary.join(p_values, "report_type", "left")
