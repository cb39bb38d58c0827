"""Filing length distributions, outliers, and tests of association between length and price direction."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    when,
    year,
)

from filingwake.functions.sections import SECTIONS, find_sections
from filingwake.operators import distributions
from filingwake.operators.event_study import TARGET_COLUMNS, unpivot_horizons
from filingwake.operators.ranking import top_n_per_group, lookup_value
from filingwake.operators.significance import (
    exact_mann_whitney,
    jarque_bera,
    mann_whitney,
    shapiro_wilk,
)
from filingwake.plans.prices import (
    ANNUAL,
    FILING_COLUMNS,
    FORMS,
    QUARTERLY,
    read_filings,
    with_stored_prices,
)
from filingwake.plans.text import unpivot_sections, build_word_corpus
from filingwake.sources.catalog import read_table

LENGTH_COLUMN = "full_content_length"

# Per form: the cleaned word count above which a filing is considered long, and the number of histogram bins.
LONG_REPORT_THRESHOLDS = {QUARTERLY: 50_000, ANNUAL: 110_000}
HISTOGRAM_BINS = {QUARTERLY: 35, ANNUAL: 20}

QUARTILE_RANK_ERROR = 0.001

_FORM_KEY = ("report_type",)
_LENGTH_STAT_ALIASES = {
    "count": "filings",
    **{name: f"{name}_length" for name in ("mean", "std", "min", "median", "max")},
}


def is_long() -> Column:
    """Return a boolean column indicating whether a filing exceeds the length threshold for its form."""
    return col(LENGTH_COLUMN) > lookup_value("report_type", LONG_REPORT_THRESHOLDS)


@dataclass(frozen=True)
class LengthStudy:
    """Length statistics for 10-Q and 10-K `filings` with target columns and a cleaned word count in `LENGTH_COLUMN`."""

    filings: DataFrame

    @classmethod
    def of_stored_filings(
        cls, spark: SparkSession, data_dir: str, forms: tuple[str, ...] = FORMS
    ) -> "LengthStudy":
        """Build a study from the word counts of the priced filings in `data_dir`."""
        corpus = build_word_corpus(read_filings(spark, data_dir, forms), data_dir)
        filing_lengths = corpus.documents.select(
            *FILING_COLUMNS, corpus.length().alias(LENGTH_COLUMN)
        )
        return cls(with_stored_prices(filing_lengths, data_dir, in_place=False))

    def summary(self, group_cols: tuple[str, ...] = _FORM_KEY) -> DataFrame:
        """Return the count, mean, standard deviation, min, max and exact quartiles per group."""
        return distributions.describe(
            self.filings, group_cols, LENGTH_COLUMN
        ).withColumnsRenamed(_LENGTH_STAT_ALIASES)

    def yearly_quartiles(self) -> DataFrame:
        """Return the count, min, max and approximate quartiles per form and publication year."""
        filings_with_year = self.filings.withColumn(
            "publication_year", year("publication_date")
        )
        group_cols = [*_FORM_KEY, "publication_year"]
        estimates = distributions.describe_approximately(
            filings_with_year, group_cols, LENGTH_COLUMN, QUARTILE_RANK_ERROR
        )
        return estimates.withColumnsRenamed(_LENGTH_STAT_ALIASES)

    def histogram(self) -> DataFrame:
        """Count filings per length bin, using each form's bin count from `HISTOGRAM_BINS`."""
        bins = lookup_value("report_type", HISTOGRAM_BINS)
        return distributions.histogram(
            self.filings, _FORM_KEY, LENGTH_COLUMN, bins
        ).withColumnsRenamed(_LENGTH_STAT_ALIASES)

    def box_statistics(self) -> DataFrame:
        """Return box plot statistics per form for the subgroups 'all', 'up' and 'not_up'."""
        direction = when(col("target_3") == 1, "up").otherwise("not_up")
        grouped = self.filings.withColumn(
            "subgroup", explode(array(lit("all"), direction))
        )
        return distributions.box_statistics(
            grouped, [*_FORM_KEY, "subgroup"], LENGTH_COLUMN
        ).withColumnsRenamed(_LENGTH_STAT_ALIASES)

    def long_share(self, group_cols: tuple[str, ...] = _FORM_KEY) -> DataFrame:
        """Return the count and percentage of long filings per group."""
        counts = self.filings.groupBy(
            *group_cols,
            lookup_value("report_type", LONG_REPORT_THRESHOLDS).alias("threshold"),
        ).agg(count("*").alias("filings"), count_if(is_long()).alias("long_filings"))
        return counts.withColumn(
            "long_percent", 100 * col("long_filings") / col("filings")
        )

    def long_dates(self) -> DataFrame:
        """Return the mean, min, max and quartiles of the long filings' publication dates per form."""
        date_stats = distributions.describe_dates(
            self.filings.where(is_long()), _FORM_KEY, "publication_date"
        )
        return date_stats.toDF(
            *_FORM_KEY,
            "long_filings",
            "mean_date",
            "first_date",
            "q1_date",
            "median_date",
            "q3_date",
            "last_date",
        )

    def long_tickers(self, companies: DataFrame, limit: int = 10) -> DataFrame:
        """Return the tickers with the most long filings per form, with company name and sector where available."""
        top_tickers = self._most_long_filings("ticker", limit, "ticker_rank")
        return top_tickers.join(companies, "ticker", "left").select(
            *top_tickers.columns, "company_name", "sector"
        )

    def long_annual_periods(self, limit: int = 10) -> DataFrame:
        """Return the reporting periods with the most long 10-K filings."""
        top_periods = self._most_long_filings("report_date", limit, "period_rank")
        return top_periods.where(col("report_type") == ANNUAL).drop(*_FORM_KEY)

    def target_balance(self) -> DataFrame:
        """Return the class distribution of each target, grouped by form and `is_long`."""
        group_cols = [*_FORM_KEY, "is_long"]
        targets = self.filings.withColumn("is_long", is_long()).unpivot(
            group_cols, list(TARGET_COLUMNS), "target", "target_value"
        )
        counts = targets.groupBy(*group_cols, "target", "target_value").agg(
            count("*").alias("filings")
        )
        total = F.sum("filings").over(Window.partitionBy(*group_cols, "target"))
        return counts.withColumn("share", col("filings") / total)

    def normality_test(self) -> DataFrame:
        """Run the Shapiro-Wilk test per form and three-day direction."""
        return shapiro_wilk(
            self.filings, [*_FORM_KEY, "target_3"], LENGTH_COLUMN
        ).withColumnsRenamed(_LENGTH_STAT_ALIASES)

    def moment_test(self) -> DataFrame:
        """Run the Jarque-Bera test per form and three-day direction."""
        return jarque_bera(
            self.filings, [*_FORM_KEY, "target_3"], LENGTH_COLUMN
        ).withColumnsRenamed(_LENGTH_STAT_ALIASES)

    def company_rank_tests(self) -> DataFrame:
        """Run the Mann-Whitney test between three-day directions per ticker and form (exact for small samples)."""
        return exact_mann_whitney(
            self.filings, ["ticker", *_FORM_KEY], LENGTH_COLUMN, "target_3"
        ).drop("mean0", "mean1")

    def rank_test(self) -> DataFrame:
        """Run the Mann-Whitney test between three-day directions per form."""
        return mann_whitney(self.filings, _FORM_KEY, LENGTH_COLUMN, "target_3")

    def _most_long_filings(self, item_col: str, limit: int, rank_col: str) -> DataFrame:
        counts = (
            self.filings.where(is_long())
            .groupBy(*_FORM_KEY, item_col)
            .agg(count("*").alias("long_filings"))
        )
        return top_n_per_group(
            counts, _FORM_KEY, [desc("long_filings"), item_col], limit, rank_col
        )


def length_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, standard deviation, min, max and exact quartiles of filing length per form."""
    return LengthStudy.of_stored_filings(spark, data_dir).summary()


def approx_length_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate filing length quartiles per form and publication year in bounded memory."""
    return LengthStudy.of_stored_filings(spark, data_dir).yearly_quartiles()


def length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count filings per form in equal-width length bins."""
    return LengthStudy.of_stored_filings(spark, data_dir).histogram()


def length_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics of filing length per form, overall and by three-day price direction."""
    return LengthStudy.of_stored_filings(spark, data_dir).box_statistics()


def long_report_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of long filings per form."""
    return LengthStudy.of_stored_filings(spark, data_dir).long_share()


def long_report_date_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the publication dates of long filings per form, to show whether they cluster in time."""
    return LengthStudy.of_stored_filings(spark, data_dir).long_dates()


def long_report_top_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten companies with the most long filings per form."""
    return LengthStudy.of_stored_filings(spark, data_dir).long_tickers(
        read_table(spark, data_dir, "companies")
    )


def long_report_top_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten reporting periods with the most long annual filings."""
    return LengthStudy.of_stored_filings(
        spark, data_dir, (ANNUAL,)
    ).long_annual_periods()


def target_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class distribution of all eight targets for the long and regular filings of each form."""
    return LengthStudy.of_stored_filings(spark, data_dir).target_balance()


def length_normality_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Shapiro-Wilk test on filing length per form and three-day price direction."""
    return LengthStudy.of_stored_filings(spark, data_dir).normality_test()


def length_rank_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Mann-Whitney test on length per form, comparing filings followed by a three-day rise with the rest."""
    return LengthStudy.of_stored_filings(spark, data_dir).rank_test()


def length_moment_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Jarque-Bera test on filing length per form and price direction; gives a p-value for any sample size."""
    return LengthStudy.of_stored_filings(spark, data_dir).moment_test()


def company_exact_rank_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Mann-Whitney test per company and form, to control for length differences between companies."""
    return LengthStudy.of_stored_filings(spark, data_dir).company_rank_tests()


def section_length_rank_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Mann-Whitney test on section length by price direction for every form, section and horizon."""
    sections = find_sections(col("full_content"), SECTIONS, ["words"])
    filings_with_sections = read_filings(spark, data_dir, FORMS).withColumn(
        "found", sections
    )
    filings = with_stored_prices(filings_with_sections, data_dir, in_place=False)
    observations = unpivot_horizons(
        unpivot_sections(filings, SECTIONS, "words"), target="target_{}"
    )
    return mann_whitney(
        observations, [*_FORM_KEY, "section_name", "horizon"], "words", "target"
    )
