"""Train, save, load and apply a text classifier based on term features."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from filingwake.operators.logistic import Classifier, Objective
from filingwake.operators.terms import (
    VOCABULARY_SCHEMA,
    TermFeatures,
    Vocabulary,
    build_term_corpus,
)
from filingwake.session import run_concurrently

INTERCEPT = "(intercept)"

# Cap the sample size: the solver keeps a weight for every term in the sample in a single process.
MAX_FIT_ROWS = 200_000

_SETTINGS_SCHEMA = "sizes array<int>, tfidf boolean, classes array<int>, vocabulary_size bigint, train_documents bigint"


def in_fit_sample(documents: DataFrame, n_train: int, max_fit_rows: int) -> Column:
    """Build a predicate that samples about `max_fit_rows` of `n_train` documents by hashing all columns but `text`."""
    return pmod(xxhash64(*documents.drop("text").columns), lit(n_train)) < max_fit_rows


@dataclass(frozen=True)
class TextClassifier:
    """A fitted classifier with the stop words and vocabulary needed for inference."""

    stop_words: DataFrame
    vocabulary: Vocabulary
    classifier: Classifier

    @classmethod
    def train(
        cls,
        documents: DataFrame,
        stop_words: DataFrame,
        features: TermFeatures,
        objective: Objective,
        max_fit_rows: int = MAX_FIT_ROWS,
    ) -> tuple["TextClassifier", DataFrame]:
        """Fit on the 'train' split and return the classifier with its predictions for all documents.

        `documents` must have `text`, `split`, `label` and key columns, and is scanned several times.
        The predictions have the same schema as the output of `predict`.

        The vocabulary and IDF always use all training documents. If there are more than `max_fit_rows`,
        the weights are fitted on a sample of about that size, selected by hashing the document key.
        """
        is_train = col("split") == "train"
        corpus = build_term_corpus(documents, stop_words)
        vocabulary = Vocabulary.learn(corpus.where(is_train), features)
        is_fit_row = is_train
        if vocabulary.train_documents > max_fit_rows:
            is_fit_row = is_train & in_fit_sample(
                documents, vocabulary.train_documents, max_fit_rows
            )
            vocabulary = vocabulary.narrowed_to(corpus.where(is_fit_row))
        vectors = vocabulary.vectors(corpus)
        classifier = Classifier.fit(vectors.where(is_fit_row), objective)
        return cls(stop_words, vocabulary, classifier), classifier.predict(vectors)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TextClassifier":
        """Load a classifier written by `save`."""
        settings = spark.read.schema(_SETTINGS_SCHEMA).json(f"{path}/settings").first()
        model = (
            LogisticRegressionModel.load(f"{path}/model")
            if len(settings.classes) > 1
            else None
        )
        features = TermFeatures(tuple(settings.sizes), settings.tfidf)
        terms = spark.read.schema(VOCABULARY_SCHEMA).parquet(f"{path}/vocabulary")
        n_features = model.numFeatures if model else settings.vocabulary_size
        return cls(
            spark.read.schema("word string").parquet(f"{path}/stop_words"),
            Vocabulary(
                features,
                terms,
                settings.vocabulary_size,
                settings.train_documents,
                n_features,
            ),
            Classifier(tuple(settings.classes), model),
        )

    def save(self, path: str) -> None:
        """Write the settings, stop words, vocabulary with IDF, and model to a new directory at `path`."""
        spark = self.stop_words.sparkSession
        settings = spark.range(1, numPartitions=1).select(
            lit(list(self.vocabulary.features.sizes)).alias("sizes"),
            lit(self.vocabulary.features.tfidf).alias("tfidf"),
            lit(list(self.classifier.classes)).cast("array<int>").alias("classes"),
            lit(self.vocabulary.size).alias("vocabulary_size"),
            lit(self.vocabulary.train_documents).alias("train_documents"),
        )
        write_jobs = [
            lambda: settings.write.json(f"{path}/settings"),
            lambda: self.stop_words.write.parquet(f"{path}/stop_words"),
            lambda: self.vocabulary.terms.write.parquet(f"{path}/vocabulary"),
        ]
        if self.classifier.model is not None:
            write_jobs.append(lambda: self.classifier.model.save(f"{path}/model"))
        run_concurrently(spark, write_jobs)

    def predict(self, documents: DataFrame) -> DataFrame:
        """Score the documents, replacing `text` with the `known_terms`, `chances` and `prediction` columns."""
        corpus = build_term_corpus(documents, self.stop_words)
        return self.classifier.predict(self.vocabulary.vectors(corpus))

    def term_weights(self) -> DataFrame:
        """Return term, train_filings and weight for a binary model's terms and intercept; empty without a model."""
        terms = self.vocabulary.terms
        model = self.classifier.model
        if model is None:
            return terms.select(
                "term", "train_filings", lit(0.0).alias("weight")
            ).limit(0)
        spark = terms.sparkSession
        coefficients = model.coefficients.toArray()
        weights = spark.createDataFrame(
            pa.table({"position": np.arange(len(coefficients)), "weight": coefficients})
        )
        intercept = spark.range(1, numPartitions=1).select(
            lit(INTERCEPT), lit(self.vocabulary.train_documents), lit(model.intercept)
        )
        weighted_terms = terms.join(weights, "position", "left").fillna({"weight": 0.0})
        return weighted_terms.select("term", "train_filings", "weight").union(intercept)
