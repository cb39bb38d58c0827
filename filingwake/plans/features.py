"""Select the classifiers' input filings and extract their features."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, length, lit, struct

from filingwake.functions.hashing import stable_train_test_split
from filingwake.operators.embeddings import (
    Encoder,
    TokenVectorEncoder,
    explode_embeddings,
    with_batch_number,
)
from filingwake.operators.event_study import CLOSE_COLUMNS
from filingwake.operators.ranking import with_train_test_split
from filingwake.operators.terms import Vocabulary, build_term_corpus
from filingwake.plans import models
from filingwake.plans.datasets import read_mda_dataset, with_mda
from filingwake.plans.models import ModelSpec
from filingwake.plans.prices import ANNUAL, read_filings, with_stored_prices
from filingwake.scratch import checkpoint, checkpoint_to_parquet, new_scratch_path
from filingwake.sources.catalog import read_stop_words, read_table
from filingwake.sources.files import write_parquet_atomically


def load_complete_annual_filings(
    spark: SparkSession, data_dir: str, dataset: str | None = None, **slices: Column
) -> DataFrame:
    """Load 10-K filings with all five closing prices and a non-empty MD&A, and add a train/test `split` column.

    The `mda` column is replaced by its length, `mda_chars`, and the given `slices` of it. `dataset` is the
    path to a built or imported MD&A dataset. If omitted, the rows are derived from the source tables.
    """

    def slice_mda(mda_df: DataFrame) -> DataFrame:
        return mda_df.withColumns({"mda_chars": length("mda"), **slices}).drop("mda")

    if dataset:
        filings = slice_mda(
            read_mda_dataset(spark, dataset).where(col("report_type") == ANNUAL)
        )
    else:
        filings = with_stored_prices(
            slice_mda(with_mda(read_filings(spark, data_dir, [ANNUAL]))),
            data_dir,
            in_place=False,
        )
    return (
        filings.dropna(subset=CLOSE_COLUMNS)
        .where("mda_chars > 0")
        .withColumn("split", stable_train_test_split(col("report_id")))
    )


def load_token_vector_encoder(
    spark: SparkSession, data_dir: str, model_specs: Sequence[ModelSpec]
) -> TokenVectorEncoder:
    """Load an encoder for the given embedding models from the `token_vectors` table."""
    max_tokens = {
        model.features.encoder: model.features.max_tokens for model in model_specs
    }
    return TokenVectorEncoder(
        read_table(spark, data_dir, "token_vectors"),
        models.EMBEDDING_DIMENSIONS,
        max_tokens,
    )


def model_input_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complete annual filings, each with a stable train/test assignment independent of other rows."""
    return load_complete_annual_filings(spark, data_dir).select(
        "report_id", "split", "target_3", "mda_chars"
    )


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the complete annual filings, holding out a seeded sample of exactly 25% as the test set."""
    filings = checkpoint(
        load_complete_annual_filings(spark, data_dir).select("report_id", "target_3")
    )
    return with_train_test_split(filings, "report_id").select(
        "report_id", "split", "target_3"
    )


def mda_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each filing's MD&A input slice for each of the nine classifiers."""
    slices = [
        struct(
            lit(model.name).alias("model_name"),
            model.text().alias("slice_text"),
            lit(model.uses_embeddings).alias("keeps_empty"),
        )
        for model in models.MODELS
    ]
    slices_df = load_complete_annual_filings(
        spark, data_dir, slices=array(slices)
    ).select("report_id", inline("slices"))
    return slices_df.where(col("keeps_empty") | (col("slice_text") != "")).drop(
        "keeps_empty"
    )


def build_term_matrix(
    spark: SparkSession, data_dir: str, model: ModelSpec
) -> DataFrame:
    """Build a document-term matrix, one row per filing and term. The vocabulary is fit on the training split only."""
    slices_df = load_complete_annual_filings(spark, data_dir, text=model.text()).select(
        "report_id", "split", "text"
    )
    corpus = build_term_corpus(
        checkpoint_to_parquet(slices_df.where("text != ''")),
        read_stop_words(spark, data_dir, "model"),
    )
    return Vocabulary.learn(
        corpus.where(col("split") == "train"), model.features
    ).matrix(corpus)


def bow_unigram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unigram count matrix."""
    return build_term_matrix(spark, data_dir, models.BOW_UNIGRAMS)


def bow_bigram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bigram count matrix."""
    return build_term_matrix(spark, data_dir, models.BOW_BIGRAMS)


def bow_trigram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trigram count matrix."""
    return build_term_matrix(spark, data_dir, models.BOW_TRIGRAMS)


def tfidf_unigram_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return L2-normalized TF-IDF weights for unigrams."""
    return build_term_matrix(spark, data_dir, models.TFIDF_UNIGRAMS)


def tfidf_up_to_bigram_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return L2-normalized TF-IDF weights for unigrams and bigrams."""
    return build_term_matrix(spark, data_dir, models.TFIDF_UP_TO_BIGRAMS)


def tfidf_up_to_trigram_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return L2-normalized TF-IDF weights for unigrams, bigrams and trigrams."""
    return build_term_matrix(spark, data_dir, models.TFIDF_UP_TO_TRIGRAMS)


def mean_pooled_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean-pool the token vectors of each MD&A slice, returning one row per filing, encoder and component."""
    encoder = load_token_vector_encoder(spark, data_dir, models.EMBEDDING_MODELS)
    embeddings = encoder.embed(
        _load_embedding_slices(spark, data_dir).select("report_id", inline("slices"))
    )
    return explode_embeddings(embeddings).select(
        "report_id", "encoder", "component", "token_count", "mean_value"
    )


def padded_batch_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute legacy embeddings, mean-pooled with padding included, in batches of 80 filings in publication order."""
    encoder = load_token_vector_encoder(spark, data_dir, models.EMBEDDING_MODELS)
    filings = with_batch_number(
        checkpoint(_load_embedding_slices(spark, data_dir)),
        ["publication_date", "report_id"],
    )
    embeddings = encoder.embed_padded(
        filings.select("report_id", "batch_number", inline("slices")), "batch_number"
    )
    return explode_embeddings(embeddings).select(
        "report_id",
        "encoder",
        "component",
        "batch_number",
        "padded_length",
        "mean_value",
    )


def embed_discussions(
    spark: SparkSession,
    data_dir: str,
    encoder: Encoder,
    model: ModelSpec = models.GENERAL_EMBEDDINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Embed the model's MD&A slice of each complete annual filing with `encoder` and write the result to Parquet."""
    slices_df = load_complete_annual_filings(spark, data_dir, text=model.text()).select(
        "report_id", "split", "text"
    )
    path = f"{output_dir or new_scratch_path(spark, 'embeddings')}/{model.name}_vectors"
    return write_parquet_atomically(encoder.embed(slices_df), path)


def _load_embedding_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    slices = [
        struct(lit(model.features.encoder).alias("encoder"), model.text().alias("text"))
        for model in models.EMBEDDING_MODELS
    ]
    filings = load_complete_annual_filings(spark, data_dir, slices=array(slices))
    return filings.select("report_id", "publication_date", "slices")
