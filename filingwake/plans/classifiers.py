"""Train, compare and apply classifiers on the management discussion (MD&A) section of annual filings."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    first,
    forall,
    lit,
    when,
)

from filingwake.operators.embeddings import Encoder
from filingwake.operators.joins import attach
from filingwake.operators.logistic import Classifier, chance_of
from filingwake.operators.metrics import (
    ACCURACY,
    MACRO_AVERAGE,
    build_classification_report,
)
from filingwake.operators.text_classifier import TextClassifier
from filingwake.plans import models
from filingwake.plans.datasets import INDEX_LABELS, with_mda
from filingwake.plans.features import (
    load_complete_annual_filings,
    load_token_vector_encoder,
)
from filingwake.plans.ingest import read_landed_filings
from filingwake.plans.models import ModelSpec
from filingwake.plans.prices import ANNUAL, FORMS, read_priced_filings
from filingwake.scratch import checkpoint, checkpoint_to_parquet, new_scratch_path
from filingwake.session import run_concurrently
from filingwake.sources.catalog import read_stop_words, read_table
from filingwake.sources.files import write_atomically, write_parquet_atomically


@dataclass(frozen=True)
class TrainingSet:
    """Complete annual filings with their split, targets and one text slice column per model.

    The data is checkpointed so that the filing text is scanned only once, regardless of the number of models.
    """

    filings: DataFrame
    data_dir: str

    @classmethod
    def prepare(
        cls,
        spark: SparkSession,
        data_dir: str,
        model_specs: Sequence[ModelSpec],
        dataset: str | None = None,
    ) -> "TrainingSet":
        """Extract the text slice for each of `model_specs`. See `load_complete_annual_filings` for `dataset`."""
        labels = sorted({model.label for model in model_specs} - set(INDEX_LABELS))
        slices = {model.name: model.text() for model in model_specs}
        filings = load_complete_annual_filings(spark, data_dir, dataset, **slices)
        existing_index_labels = [
            name for name in INDEX_LABELS if name in filings.columns
        ]
        filings = filings.select(
            "report_id", "split", *labels, *existing_index_labels, *slices
        )
        return cls(checkpoint_to_parquet(filings), data_dir)

    def documents(self, model: ModelSpec) -> DataFrame:
        """Return report_id, split, label and text for the filings used by `model`.

        Index labels are joined from the index_labels table, unless imported filings already include them.
        """
        filings = self.filings
        if model.label in INDEX_LABELS:
            if model.label not in filings.columns:
                index_labels_df = read_table(
                    filings.sparkSession, self.data_dir, "index_labels"
                )
                filings = attach(filings, index_labels_df, ["report_id"])
            filings = filings.where(
                forall(array(*INDEX_LABELS), lambda label: label.isin(0, 1))
            )
        documents = filings.select(
            "report_id",
            "split",
            col(model.label).alias("label"),
            col(model.name).alias("text"),
        )
        return (
            documents if model.uses_embeddings else documents.where(col("text") != "")
        )

    def train_on_terms(self, model: ModelSpec) -> tuple[TextClassifier, DataFrame]:
        """Train a classifier on term features and return it with its predictions for both splits."""
        stop_words = read_stop_words(self.filings.sparkSession, self.data_dir, "model")
        documents = self.documents(model)
        return TextClassifier.train(
            documents, stop_words, model.features, model.objective, model.max_fit_rows
        )

    def predictions(
        self, model: ModelSpec, encoder: Encoder | None = None
    ) -> DataFrame:
        """Fit on the train split and return report_id, split, label, chances and prediction for both splits."""
        if not model.uses_embeddings:
            return self.train_on_terms(model)[1].drop("known_terms")
        encoder = encoder or load_token_vector_encoder(
            self.filings.sparkSession, self.data_dir, [model]
        )
        embeddings = encoder.embed(self.documents(model)).withColumn(
            "features", array_to_vector("embedding")
        )
        vectors = checkpoint(
            embeddings.select("report_id", "split", "label", "features")
        )
        return Classifier.fit(
            vectors.where(col("split") == "train"), model.objective
        ).predict(vectors)


def classify(
    spark: SparkSession,
    data_dir: str,
    model: ModelSpec,
    output_dir: str | None = None,
    dataset: str | None = None,
    encoder: Encoder | None = None,
) -> DataFrame:
    """Train a model, write its per-class train and test metrics to `<name>_report`, and return its predictions.

    `encoder` overrides an embedding model's default token vector encoder, for example with an `NetworkEncoder`.
    """
    predictions = TrainingSet.prepare(spark, data_dir, [model], dataset).predictions(
        model, encoder
    )
    write_parquet_atomically(
        build_classification_report(predictions, ["split"]),
        f"{output_dir or new_scratch_path(spark, 'models')}/{model.name}_report",
    )
    names_by_label = (
        {-1: "p_down", 0: "p_flat", 1: "p_up"}
        if model.objective.multinomial
        else {1: "probability"}
    )
    probability_columns = [
        chance_of(label).alias(name) for label, name in names_by_label.items()
    ]
    return predictions.select(
        "report_id", "split", "label", *probability_columns, "prediction"
    )


def classify_bow_unigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the three-day price direction from unigram counts."""
    return classify(spark, data_dir, models.BOW_UNIGRAMS)


def classify_bow_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the three-day price direction from bigram counts."""
    return classify(spark, data_dir, models.BOW_BIGRAMS)


def classify_bow_trigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the three-day price direction from trigram counts."""
    return classify(spark, data_dir, models.BOW_TRIGRAMS)


def classify_tfidf_unigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the three-day price direction from TF-IDF-weighted unigrams."""
    return classify(spark, data_dir, models.TFIDF_UNIGRAMS)


def classify_tfidf_up_to_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the three-day price direction from TF-IDF-weighted unigrams and bigrams."""
    return classify(spark, data_dir, models.TFIDF_UP_TO_BIGRAMS)


def classify_tfidf_up_to_trigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the three-day price direction from TF-IDF-weighted unigrams, bigrams and trigrams."""
    return classify(spark, data_dir, models.TFIDF_UP_TO_TRIGRAMS)


def classify_general_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the supplied ten-day label from general-purpose embeddings."""
    return classify(spark, data_dir, models.GENERAL_EMBEDDINGS)


def classify_generative_embeddings_l1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the supplied one-day label from generative-model embeddings, using L1 regularization."""
    return classify(spark, data_dir, models.GENERATIVE_EMBEDDINGS_L1)


def classify_finance_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the supplied ten-day label from finance-domain embeddings."""
    return classify(spark, data_dir, models.FINANCE_EMBEDDINGS)


def classify_three_way_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the three-day price direction as down, flat (within 0.5%) or up from TF-IDF-weighted unigrams."""
    return classify(spark, data_dir, models.THREE_WAY_DIRECTION)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a text-free baseline per form type: predict the 30-day three-way direction from the one-day one."""
    return build_classification_report(
        read_priced_filings(spark, data_dir, FORMS),
        ["report_type"],
        "target_30_p",
        "target_1_p",
    )


def term_weights_l2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the TF-IDF unigram classifier's term weights. Positive weights indicate a price increase."""
    return _train_word_classifier(spark, data_dir).term_weights()


def model_comparison(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dataset: str | None = None,
) -> DataFrame:
    """Train all nine models, write their per-class metrics to `model_reports`, and compare them with a baseline.

    The baseline always predicts the majority class of the model's train split.
    """
    training_set = TrainingSet.prepare(spark, data_dir, models.MODELS, dataset)

    def predict(model: ModelSpec) -> DataFrame:
        model_predictions = training_set.predictions(model)
        return model_predictions.select(
            lit(model.name).alias("model_name"), "split", "label", "prediction"
        )

    group_keys = ["model_name", "split"]
    prediction_dfs = run_concurrently(
        spark, [partial(predict, model) for model in models.MODELS]
    )
    predictions = checkpoint(reduce(DataFrame.union, prediction_dfs).hint("rebalance"))
    report = write_parquet_atomically(
        build_classification_report(predictions, group_keys),
        f"{output_dir or new_scratch_path(spark, 'models')}/model_reports",
    )
    scores = (
        report.groupBy(*group_keys)
        .pivot("line_name", [ACCURACY, MACRO_AVERAGE])
        .agg(first("f1_score"))
    )

    filing_count = col("filings")
    positive_count = col("positives")
    counts_df = predictions.groupBy(*group_keys).agg(
        count("*").alias("filings"), count_if(col("label") == 1).alias("positives")
    )
    is_majority_positive = bool_or(
        (col("split") == "train") & (2 * positive_count > filing_count)
    )
    correct_count = when(
        is_majority_positive.over(Window.partitionBy("model_name")), positive_count
    ).otherwise(filing_count - positive_count)
    baselines = counts_df.withColumn("baseline_accuracy", correct_count / filing_count)
    return baselines.join(
        scores.toDF(*group_keys, "accuracy", "macro_f1"), group_keys, "left"
    )


def slice_position_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the TF-IDF unigram classifier at each slice offset used by the models, to compare accuracy."""
    base_model = models.TFIDF_UNIGRAMS
    candidates = [
        replace(
            base_model,
            name=f"from_{start}",
            start=start,
            stop=start + base_model.stop - base_model.start,
        )
        for start in sorted({model.start for model in models.MODELS})
    ]
    training_set = TrainingSet.prepare(spark, data_dir, candidates)

    def restrict_to_split(split: str, value: Column) -> Column:
        return when(col("split") == split, value)

    def evaluate(model: ModelSpec) -> DataFrame:
        classifier, predictions = training_set.train_on_terms(model)
        is_correct = (col("prediction") == col("label")).cast("int")
        return predictions.agg(
            lit(model.start).alias("slice_start"),
            *[
                count(restrict_to_split(split, lit(1))).alias(f"{split}_filings")
                for split in ("train", "test")
            ],
            lit(classifier.vocabulary.size).cast("bigint").alias("vocabulary_size"),
            *[
                avg(restrict_to_split(split, is_correct)).alias(f"{split}_accuracy")
                for split in ("train", "test")
            ],
        )

    return reduce(
        DataFrame.union,
        run_concurrently(spark, [partial(evaluate, model) for model in candidates]),
    )


def save_word_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> str:
    """Train the TF-IDF unigram classifier on the stored filings, save it, and return its path."""
    path = f"{output_dir or new_scratch_path(spark, 'models')}/word_classifier"
    write_atomically(spark, path, _train_word_classifier(spark, data_dir).save)
    return path


def score_new_filings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_path: str | None = None,
    files_dir: str | None = None,
) -> DataFrame:
    """Predict the probability of a three-day price increase for each newly landed annual filing.

    The probability is null for filings with no text slice. `model_path` is a path returned by
    `save_word_classifier`; if omitted, a classifier is trained and saved first.
    """

    def load_classifier() -> TextClassifier:
        return TextClassifier.load(
            spark, model_path or save_word_classifier(spark, data_dir, output_dir)
        )

    def extract_slices() -> DataFrame:
        annual_filings = read_landed_filings(spark, data_dir, files_dir).where(
            col("report_type") == ANNUAL
        )
        slices = with_mda(annual_filings).select(
            "file_path",
            "ticker",
            coalesce(models.TFIDF_UNIGRAMS.text(), lit("")).alias("text"),
        )
        return checkpoint(slices.withColumn("has_slice", col("text") != ""))

    classifier, documents = run_concurrently(spark, [load_classifier, extract_slices])
    return classifier.predict(documents).select(
        "file_path",
        "ticker",
        "known_terms",
        when(col("has_slice"), chance_of(1)).alias("probability"),
        when(col("has_slice"), col("prediction")).alias("prediction"),
    )


def _train_word_classifier(spark: SparkSession, data_dir: str) -> TextClassifier:
    return TrainingSet.prepare(spark, data_dir, [models.TFIDF_UNIGRAMS]).train_on_terms(
        models.TFIDF_UNIGRAMS
    )[0]
