"""Word and bigram frequencies in filings that precede a price increase versus all other filings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, least, when

from filingwake.functions.hashing import hash_bucket
from filingwake.functions.sections import MDA, RISK_FACTORS, find_sections
from filingwake.functions.text import is_alphabetic
from filingwake.operators.corpus import Corpus
from filingwake.operators.event_study import label_filings
from filingwake.operators.frequencies import (
    frequency_order,
    estimate_distinct_ngrams,
    estimate_frequent_ngrams,
    filter_group_exclusive_items,
    top_k_by_frequency,
)
from filingwake.operators.joins import attach
from filingwake.operators.ranking import rank_in_groups, top_n_per_group, lookup_value
from filingwake.operators.significance import benjamini_hochberg, chi_square_proportions
from filingwake.plans.prices import (
    ANNUAL,
    FORMS,
    QUARTERLY,
    read_priced_filings,
    read_filings,
)
from filingwake.plans.text import build_lemma_corpus, unpivot_sections
from filingwake.scratch import checkpoint
from filingwake.sources.catalog import read_table

# Filings are compared by form and three-day price direction.
CLASS_COLUMNS = ("report_type", "target_3")

# Top-k limits per form: a small one for reporting top words and a larger one for comparing classes.
TOP_WORD_LIMITS = {QUARTERLY: 30, ANNUAL: 25}
COMMON_WORD_LIMITS = {QUARTERLY: 500, ANNUAL: 400}
TOP_BIGRAM_LIMIT = 20

# Minimum document frequency within a form for a word to be tested against price direction.
MIN_TESTED_FILINGS = 5

# Minimum share of its class's bigrams for a bigram to be frequent. Estimates may undercount by up to the error bound.
FREQUENT_ITEM_MIN_SUPPORT = 0.001
FREQUENT_ITEM_ERROR_BOUND = 0.00025


def build_study_corpus(spark: SparkSession, data_dir: str) -> Corpus:
    """Build a noun lemma corpus of the 10-Q and 10-K filings that have prices, labeled by class."""
    filings = label_filings(
        read_filings(spark, data_dir, FORMS),
        read_table(spark, data_dir, "daily_quotes"),
        "target_3",
    )
    return build_lemma_corpus(filings, data_dir)


def word_counts(corpus: Corpus, by: Sequence[str] = CLASS_COLUMNS) -> DataFrame:
    """Count the occurrences of each purely alphabetic `word` per group."""
    return (
        corpus.ngram_counts(by, 1)
        .withColumnRenamed("ngram", "word")
        .where(is_alphabetic(col("word")))
    )


def bigram_counts(corpus: Corpus) -> DataFrame:
    """Count the occurrences of each `bigram` per class."""
    return corpus.ngram_counts(CLASS_COLUMNS, 2).withColumnRenamed("ngram", "bigram")


def top_words(words: DataFrame) -> DataFrame:
    """Return the most frequent words per class from the output of `word_counts`."""
    return top_k_by_frequency(words, CLASS_COLUMNS, "word", TOP_WORD_LIMITS)


def one_sided_words(words: DataFrame) -> DataFrame:
    """Filter `word_counts` output to words ranked within `COMMON_WORD_LIMITS` for only one price direction of a form."""
    return filter_group_exclusive_items(
        top_k_by_frequency(words, CLASS_COLUMNS, "word", COMMON_WORD_LIMITS),
        ["report_type"],
        "word",
    )


def top_bigrams(bigrams: DataFrame) -> DataFrame:
    """Return the most frequent bigrams per class from the output of `bigram_counts`."""
    return top_k_by_frequency(bigrams, CLASS_COLUMNS, "bigram", TOP_BIGRAM_LIMIT)


def top_buckets(bigrams: DataFrame) -> DataFrame:
    """Return the most frequent hash buckets per class from fully or partially aggregated `bigram` counts."""
    buckets = bigrams.groupBy(
        *CLASS_COLUMNS, hash_bucket(col("bigram")).alias("bucket")
    )
    return top_k_by_frequency(
        buckets.agg(F.sum("occurrences").alias("occurrences")),
        CLASS_COLUMNS,
        "bucket",
        TOP_BIGRAM_LIMIT,
    )


def top_words_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent words per form and price direction."""
    return top_words(word_counts(build_study_corpus(spark, data_dir)))


def class_only_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return words that are among the most frequent for one price direction of a form but not for the other."""
    return one_sided_words(word_counts(build_study_corpus(spark, data_dir)))


def word_rank_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare counts and ranks across both price directions for each word that is common in at least one."""
    words = checkpoint(word_counts(build_study_corpus(spark, data_dir)))
    agg_exprs = []
    for direction, target in (("up", 1), ("not_up", 0)):
        matches_target = col("target_3") == target
        agg_exprs += [
            F.sum(when(matches_target, col("occurrences")).otherwise(0)).alias(
                f"occurrences_{direction}"
            ),
            F.max(when(matches_target, col("rank"))).alias(f"rank_{direction}"),
        ]
    pivoted = (
        rank_in_groups(words, CLASS_COLUMNS, frequency_order("word"), "rank")
        .groupBy("report_type", "word")
        .agg(*agg_exprs)
    )
    common_words = pivoted.where(
        least("rank_up", "rank_not_up")
        <= lookup_value("report_type", COMMON_WORD_LIMITS)
    )
    return common_words.withColumn("rank_shift", col("rank_not_up") - col("rank_up"))


def word_direction_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chi-square test of each word's document frequency against price direction, per form.

    `q_value` applies the Benjamini-Hochberg correction: a cutoff of 0.05 gives a false discovery rate of about 5%.
    Forms with filings in only one direction produce no rows.
    """

    def sum_by_direction(count_expr: str) -> list[Column]:
        return [
            expr(f"sum(if(target_3 = {target}, {count_expr}, 0))") for target in (1, 0)
        ]

    corpus = build_study_corpus(spark, data_dir)
    count_columns = ("filings_up", "filings_not_up")
    class_sizes = (
        corpus.documents.groupBy("report_type")
        .agg(*sum_by_direction("1"))
        .toDF("report_type", "n1", "n0")
    )
    grouped = (
        corpus.ngram_statistics(CLASS_COLUMNS, [1])
        .where(is_alphabetic(col("ngram")))
        .groupBy("report_type", "ngram")
    )
    counts = grouped.agg(*sum_by_direction("documents")).toDF(
        "report_type", "word", *count_columns
    )
    eligible_words = counts.where(
        f"filings_up + filings_not_up >= {MIN_TESTED_FILINGS}"
    )
    test_inputs = attach(
        eligible_words,
        checkpoint(class_sizes.where("n1 > 0 AND n0 > 0")),
        ["report_type"],
        spread=["word"],
    )
    test_results = chi_square_proportions(test_inputs, *count_columns, "n1", "n0").drop(
        "n1", "n0"
    )
    return benjamini_hochberg(checkpoint(test_results), ["report_type"])


def section_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent words in the MD&A and risk factor sections per form and price direction."""
    sections = (MDA, RISK_FACTORS)
    extracted_sections = find_sections(col("full_content"), sections, ["text"])
    filings = read_priced_filings(spark, data_dir, FORMS).withColumn(
        "found", extracted_sections
    )
    documents = unpivot_sections(filings, sections, "text")
    group_columns = ("report_type", "section_name", "target_3")
    corpus = build_lemma_corpus(
        documents, data_dir, "text", key=("report_id", "section_name")
    )
    return top_k_by_frequency(
        word_counts(corpus, group_columns), group_columns, "word", TOP_WORD_LIMITS
    )


def top_bigrams_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent bigrams per form and price direction, with exact counts."""
    return top_bigrams(bigram_counts(build_study_corpus(spark, data_dir)))


def hashed_bigram_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent bigram hash buckets per form and price direction, shuffling bucket IDs, not text."""
    partial_counts = build_study_corpus(spark, data_dir).partial_ngram_counts(
        CLASS_COLUMNS, [2]
    )
    return top_buckets(partial_counts.withColumnRenamed("ngram", "bigram"))


def hashed_bigram_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each filing's full text as a signed, L2-normalized vector of hashed bigrams."""
    return build_study_corpus(spark, data_dir).hashed_vectors(["report_id"], 2)


def signed_bigram_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the hashed bigram vectors per form and price direction and return the top buckets.

    Filings are weighted equally regardless of length. A bucket's sign is arbitrary, so sums are
    ranked by absolute value.
    """
    vectors = build_study_corpus(spark, data_dir).hashed_vectors(
        ["report_id", *CLASS_COLUMNS], 2
    )
    sums = vectors.groupBy(*CLASS_COLUMNS, "bucket").agg(
        F.sum("weight").alias("weight_sum")
    )
    # Round so that floating-point summation order doesn't affect tie-breaking.
    magnitude = F.round(F.abs("weight_sum"), 9)
    return top_n_per_group(
        sums,
        CLASS_COLUMNS,
        [magnitude.desc(), "bucket"],
        TOP_BIGRAM_LIMIT,
        "bucket_rank",
    )


def approx_ngram_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct unigram, bigram and trigram counts per form, for sizing vocabularies and hash spaces."""
    return estimate_distinct_ngrams(
        build_study_corpus(spark, data_dir), ["report_type"], (1, 2, 3)
    )


def approx_frequent_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the frequent bigrams per form and price direction in bounded memory, retaining their text."""
    frequent = estimate_frequent_ngrams(
        build_study_corpus(spark, data_dir),
        CLASS_COLUMNS,
        2,
        FREQUENT_ITEM_MIN_SUPPORT,
        FREQUENT_ITEM_ERROR_BOUND,
    )
    return frequent.withColumnsRenamed(
        {
            "ngram": "bigram",
            "occurrences": "estimated_occurrences",
            "total": "total_bigrams",
        }
    )
