"""Walk-forward backtest of trading on filing text, with each year's model trained on the preceding years."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, collect_set, count, lit, when

from filingwake.functions.targets import price_return
from filingwake.operators.event_study import AFTER_LOOKUPS, with_quote_matches
from filingwake.operators.logistic import chance_of
from filingwake.operators.text_classifier import TextClassifier
from filingwake.plans.features import load_complete_annual_filings
from filingwake.plans.models import TFIDF_UNIGRAMS
from filingwake.scratch import checkpoint, checkpoint_to_parquet, new_scratch_path
from filingwake.session import run_concurrently
from filingwake.sources.catalog import read_stop_words, read_table
from filingwake.sources.files import write_parquet_atomically


def walk_forward_backtest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Simulate a three-day long or short trade on each annual filing, using that year's TF-IDF unigram classifier.

    Each year's vocabulary and model are fitted only on filings whose three-day price was known before that year
    began. Transaction costs are ignored. The yearly summary is written to `backtest_years`.
    """
    slices = load_complete_annual_filings(
        spark, data_dir, text=TFIDF_UNIGRAMS.text()
    ).where("text != ''")
    slices_with_quotes = with_quote_matches(
        checkpoint_to_parquet(slices),
        read_table(spark, data_dir, "daily_quotes"),
        [AFTER_LOOKUPS[3]],
    )
    filings = checkpoint(
        slices_with_quotes.select(
            "report_id",
            F.year("publication_date").alias("test_year"),
            F.year("after_3.quote_date").alias("known_in"),
            col("target_3").alias("label"),
            price_return("close_day_before", "close_day_after_3").alias("price_return"),
            "text",
        )
    )
    # For empty input, a placeholder year yields an empty result with the correct schema.
    years = filings.agg(collect_set("test_year")).first()[0] or [0]
    stop_words = read_stop_words(spark, data_dir, "model")
    yearly_predictions = run_concurrently(
        spark, [partial(_predict_year, filings, stop_words, year) for year in years]
    )

    position = when(col("probability") > 0.5, 1).when(col("probability") <= 0.5, -1)
    returns = filings.select("report_id", "price_return")
    trades = (
        reduce(DataFrame.union, yearly_predictions)
        .withColumn("position", position)
        .join(returns, "report_id")
    )
    trades = checkpoint(
        trades.withColumn("strategy_return", col("position") * col("price_return"))
    )
    write_parquet_atomically(
        summarize_trades_by_year(trades),
        f"{output_dir or new_scratch_path(spark, 'models')}/backtest_years",
    )
    return trades


def summarize_trades_by_year(trades: DataFrame) -> DataFrame:
    """Compute each year's directional accuracy and the mean returns of the strategy and an always-long baseline."""
    is_correct = (col("position") == 1) == (col("label") == 1)
    return trades.groupBy("test_year").agg(
        count("*").alias("filings"),
        avg(is_correct.cast("int")).alias("correct_share"),
        avg("strategy_return").alias("mean_strategy_return"),
        avg("price_return").alias("mean_price_return"),
    )


def _predict_year(filings: DataFrame, stop_words: DataFrame, year: int) -> DataFrame:
    split = (
        when(col("known_in") < year, "train")
        .when(col("test_year") == year, "test")
        .alias("split")
    )
    documents = filings.select("report_id", split, "label", "text").dropna(
        subset=["split"]
    )
    model = TFIDF_UNIGRAMS
    classifier, predictions = TextClassifier.train(
        documents, stop_words, model.features, model.objective, model.max_fit_rows
    )
    return predictions.where("split = 'test'").select(
        "report_id",
        lit(year).alias("test_year"),
        lit(classifier.vocabulary.train_documents)
        .cast("bigint")
        .alias("train_filings"),
        lit(classifier.vocabulary.size).cast("bigint").alias("vocabulary_size"),
        "label",
        chance_of(1).alias("probability"),
    )
