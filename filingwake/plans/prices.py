"""Close prices around each filing's publication date, and the labels derived from them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    forall,
    isnotnull,
    isnull,
)

from filingwake.functions.targets import banded_direction, direction, price_return
from filingwake.operators.asof import Lookup
from filingwake.operators.event_study import (
    AFTER_LOOKUPS,
    BEFORE_LOOKUP,
    CLOSE_COLUMNS,
    HORIZONS,
    TARGET_COLUMNS,
    price_filings,
    price_filings_packed,
    unpivot_horizons,
    with_closes,
    with_closes_by_date,
    with_quote_matches,
)
from filingwake.operators.market_index import (
    with_excess_returns,
    build_equal_weight_index,
    get_published_index,
)
from filingwake.sources.catalog import open_table, read_table

QUARTERLY = "10-Q"
ANNUAL = "10-K"
FORMS = (QUARTERLY, ANNUAL)

WHOLE_MARKET = "ALLBOARD"

FILING_COLUMNS = (
    "report_id",
    "ticker",
    "publication_date",
    "report_date",
    "report_type",
)


def read_filings(
    spark: SparkSession, data_dir: str, forms: Sequence[str] | None = None
) -> DataFrame:
    """Read the reports table, optionally filtered to the given forms."""
    reports = read_table(spark, data_dir, "reports")
    return reports.where(reports["report_type"].isin(*forms)) if forms else reports


def with_stored_prices(
    filings: DataFrame, data_dir: str, in_place: bool = True
) -> DataFrame:
    """Add closes and targets to the filings, dropping those with no close before publication.

    `read_filings` output from a loaded table keeps its bucketing; from plain files it is shuffled once if the
    prices are too large to broadcast. With `in_place=False` the filings are always shuffled, which suits narrow rows.
    """
    return price_filings(
        filings, read_table(filings.sparkSession, data_dir, "daily_quotes"), in_place
    )


def read_priced_filings(
    spark: SparkSession, data_dir: str, forms: Sequence[str] | None = None
) -> DataFrame:
    """Read the filings that have a close before publication, with their closes and targets."""
    return with_stored_prices(read_filings(spark, data_dir, forms), data_dir)


def read_priced_texts(
    spark: SparkSession, data_dir: str, forms: Sequence[str] | None = None
) -> DataFrame:
    """Like `read_priced_filings`, for jobs that read every text. Texts are batched and compressed if shuffled."""
    if open_table(spark, data_dir, "reports").buckets:
        return read_priced_filings(spark, data_dir, forms)
    return price_filings_packed(
        read_filings(spark, data_dir, forms),
        read_table(spark, data_dir, "daily_quotes"),
    )


def event_study_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all filings, oldest first, with the last close before publication and the first after each horizon."""
    filings = with_closes_by_date(*_read_reports_and_quotes(spark, data_dir))
    sorted_filings = filings.sortWithinPartitions("publication_date", "report_id")
    return sorted_filings.select(*FILING_COLUMNS, "full_content", *CLOSE_COLUMNS)


def close_before_publication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each filing's last quote strictly before publication, and its age in calendar days."""
    return with_quote_matches(
        *_read_reports_and_quotes(spark, data_dir), [BEFORE_LOOKUP]
    ).select(
        "report_id",
        "before.quote_id",
        "before.quote_date",
        "before.close_price",
        datediff("publication_date", "before.quote_date").alias("age_days"),
    )


def closes_after_publication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each filing's first quote strictly after each horizon, with the matched quote date."""
    matches = with_quote_matches(
        *_read_reports_and_quotes(spark, data_dir), list(AFTER_LOOKUPS.values())
    )
    return unpivot_horizons(matches, quote="after_{}").select(
        "report_id",
        "horizon",
        "quote.quote_id",
        "quote.quote_date",
        "quote.close_price",
        datediff("quote.quote_date", "publication_date").alias("days_after"),
    )


def closes_on_or_after_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each filing's first quote on or after each horizon, flagging where the strict lookup differs."""
    inclusive_lookups = {
        horizon: Lookup(f"from_{horizon}", True, horizon, allow_exact=True)
        for horizon in HORIZONS
    }
    matches = with_quote_matches(
        *_read_reports_and_quotes(spark, data_dir),
        [*inclusive_lookups.values(), *AFTER_LOOKUPS.values()],
    )
    horizon_quotes = unpivot_horizons(
        matches, quote="from_{}", strict_date="after_{}.quote_date"
    )
    differs = ~col("quote.quote_date").eqNullSafe(col("strict_date"))
    return horizon_quotes.select(
        "report_id",
        "horizon",
        "quote.quote_date",
        "quote.close_price",
        differs.alias("differs_from_strict"),
    )


def direction_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the binary and three-class price direction targets of every priced filing at four horizons."""
    return read_priced_filings(spark, data_dir).select(
        "report_id", "report_type", *TARGET_COLUMNS
    )


def horizon_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each priced filing's return per horizon. Unlike the targets, labels are null if a price is missing."""
    close_cols = ("close_day_before", "later_close")
    return unpivot_horizons(
        read_priced_filings(spark, data_dir), later_close="close_day_after_{}"
    ).select(
        "report_id",
        "horizon",
        price_return(*close_cols).alias("price_return"),
        direction(*close_cols).alias("direction"),
        banded_direction(*close_cols).alias("banded_direction"),
    )


def price_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per ticker, the filings dropped for having no prior close and those whose targets use missing prices."""
    prior_close = col("close_day_before")
    missing_counts = [
        count_if(prior_close.isNotNull() & isnull(f"close_day_after_{horizon}")).alias(
            f"missing_after_{horizon}"
        )
        for horizon in HORIZONS
    ]
    return (
        with_closes(*_read_reports_and_quotes(spark, data_dir))
        .groupBy("ticker")
        .agg(
            count("*").alias("filings"),
            count_if(prior_close.isNull()).alias("dropped"),
            count_if(prior_close == 0).alias("zero_before"),
            *missing_counts,
            count_if(forall(array(*CLOSE_COLUMNS), isnotnull)).alias("complete"),
        )
    )


def index_relative_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label whether each filing's stock outperformed an equal-weight index of all tickers after one and ten days.

    The result can be used as the `index_labels` table if none is supplied.
    """
    reports, quotes = _read_reports_and_quotes(spark, data_dir)
    return _compute_index_labels(reports, quotes, build_equal_weight_index(quotes))


def published_index_targets(
    spark: SparkSession, data_dir: str, index_name: str = WHOLE_MARKET
) -> DataFrame:
    """Like `index_relative_targets`, but benchmarked against an index from the index_quotes table.

    A label is null if the index is missing a close on either of the stock's two quote dates.
    """
    index = get_published_index(read_table(spark, data_dir, "index_quotes"), index_name)
    return _compute_index_labels(*_read_reports_and_quotes(spark, data_dir), index)


def _compute_index_labels(
    reports: DataFrame, quotes: DataFrame, index: DataFrame
) -> DataFrame:
    return with_excess_returns(reports, quotes, index, horizons=(1, 10)).select(
        "report_id",
        "report_type",
        "excess_return_1",
        "excess_return_10",
        "target_1_index",
        "target_10_index",
    )


def _read_reports_and_quotes(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "reports"), read_table(
        spark, data_dir, "daily_quotes"
    )
