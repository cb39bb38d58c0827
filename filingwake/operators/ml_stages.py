"""Text classification stages for `pyspark.ml.Pipeline` that Spark can tune, save and load.

Spark's built-in `CountVectorizer` and `IDF` keep the vocabulary on the driver and use a different IDF formula,
and its `LogisticRegression` averages the loss. These stages reproduce the results of `TextClassifier` instead.
"""

from collections.abc import Callable
from typing import Any, Self

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasFeaturesCol,
    HasInputCol,
    HasLabelCol,
    HasMaxIter,
    HasOutputCol,
)
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, monotonically_increasing_id

from filingwake.functions.text import slice_text
from filingwake.operators.corpus import Corpus
from filingwake.operators.embeddings import TokenVectorEncoder
from filingwake.operators.logistic import Classifier, Objective
from filingwake.operators.terms import (
    VOCABULARY_SCHEMA,
    TermFeatures,
    Vocabulary,
    build_term_corpus,
)
from filingwake.scratch import checkpoint_to_parquet

_ROW_ID_COLUMN = "vectorized_row"


def _make_param(name: str, doc: str, converter: Callable[[Any], Any]) -> Param:
    return Param(Params._dummy(), name, doc, converter)


class _PersistableModel(Model, MLReadable, MLWritable):
    """Base class for models that persist their fitted state alongside their parameters."""

    def save_state(self, path: str) -> dict:
        """Write large artifacts to the new directory `path` and return the remaining state as metadata."""
        raise NotImplementedError

    def load_state(self, spark: SparkSession, path: str, state: dict) -> None:
        """Restore the state saved by `save_state`."""
        raise NotImplementedError

    def write(self) -> MLWriter:
        return _StateWriter(self)

    @classmethod
    def read(cls) -> MLReader[Self]:
        return _StateReader(cls)


class _StateWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        state = self.instance.save_state(f"{path}/data")
        self.saveMetadata(self.instance, path, self.sparkSession, {"state": state})


class _StateReader(DefaultParamsReader):
    def load(self, path: str) -> _PersistableModel:
        metadata = self.loadMetadata(path, self.sparkSession)
        model = self.cls()._resetUid(metadata["uid"])
        self.getAndSetParams(model, metadata)
        model.load_state(self.sparkSession, f"{path}/data", metadata["state"])
        return model


class TextSlicer(
    Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Extracts code points from `start` (inclusive) to `stop` (exclusive). The output may overwrite the input."""

    start = _make_param("start", "the first code point, from 0", TypeConverters.toInt)
    stop = _make_param("stop", "the code point after the last", TypeConverters.toInt)

    def __init__(self, **params: Any):
        super().__init__()
        self._setDefault(inputCol="text", outputCol="text", start=0)._set(**params)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        sliced_text = slice_text(
            col(self.getInputCol()),
            self.getOrDefault("start"),
            self.getOrDefault("stop"),
        )
        return dataset.withColumn(self.getOutputCol(), sliced_text)


class _HasSampleCol(Params):
    sampleCol = _make_param(
        "sampleCol",
        "marks the rows that weights are fitted on; all if unset",
        TypeConverters.toString,
    )


class _TermParams(HasInputCol, HasOutputCol, _HasSampleCol):
    sizes = _make_param(
        "sizes", "the numbers of words that a term may have", TypeConverters.toListInt
    )
    tfidf = _make_param(
        "tfidf",
        "unit-length TF-IDF weights instead of counts",
        TypeConverters.toBoolean,
    )
    minDocuments = _make_param(
        "minDocuments", "the training rows that must hold a term", TypeConverters.toInt
    )
    stopWords = _make_param(
        "stopWords",
        "words that are dropped before terms are formed",
        TypeConverters.toListString,
    )

    def __init__(self, **params: Any):
        super().__init__()
        self._setDefault(
            inputCol="text", outputCol="features", sizes=[1], tfidf=True, stopWords=[]
        )
        self._setDefault(minDocuments=TermFeatures.min_documents)._set(**params)

    def _features(self) -> TermFeatures:
        return TermFeatures(
            tuple(self.getOrDefault("sizes")),
            *map(self.getOrDefault, ("tfidf", "minDocuments")),
        )

    def _corpus(self, df: DataFrame, *extra_cols: str) -> Corpus:
        stop_word_array = lit(self.getOrDefault("stopWords")).cast("array<string>")
        stop_words = df.sparkSession.range(1, numPartitions=1).select(
            explode(stop_word_array).alias("word")
        )
        return build_term_corpus(
            df.select(
                _ROW_ID_COLUMN, *extra_cols, col(self.getInputCol()).alias("text")
            ),
            stop_words,
        )


class TermVectorizer(
    _TermParams, Estimator, DefaultParamsReadable, DefaultParamsWritable
):
    """Learns a `Vocabulary` and IDF weights from all rows. `sampleCol` restricts vectors to the sample's terms."""

    def _fit(self, dataset: DataFrame) -> "TermVectorizerModel":
        sample_cols = (
            [self.getOrDefault("sampleCol")] if self.isDefined("sampleCol") else []
        )
        corpus = self._corpus(
            _with_row_ids(dataset.select(self.getInputCol(), *sample_cols)),
            *sample_cols,
        )
        model = self._copyValues(TermVectorizerModel())
        model.vocabulary = Vocabulary.learn(corpus, self._features())
        if sample_cols:
            model.vocabulary = model.vocabulary.narrowed_to(
                corpus.where(col(sample_cols[0]))
            )
        return model


class TermVectorizerModel(_TermParams, _PersistableModel):
    """Adds a sparse term vector to each row (empty for null text). The vocabulary is kept and saved as a table."""

    vocabulary: Vocabulary

    def _transform(self, dataset: DataFrame) -> DataFrame:
        indexed = _with_row_ids(dataset)
        return _with_features(
            indexed, self.vocabulary.vectors(self._corpus(indexed)), self.getOutputCol()
        )

    def save_state(self, path: str) -> dict:
        self.vocabulary.terms.write.parquet(path)
        return {
            name: getattr(self.vocabulary, name)
            for name in ("size", "train_documents", "width")
        }

    def load_state(self, spark: SparkSession, path: str, state: dict) -> None:
        self.vocabulary = Vocabulary(
            self._features(),
            spark.read.schema(VOCABULARY_SCHEMA).parquet(path),
            **state,
        )


class TokenVectorPooler(HasInputCol, HasOutputCol, _PersistableModel):
    """Mean-pools each row's token vectors. `encoder` must have a single name; its vectors are saved with the stage."""

    def __init__(self, encoder: TokenVectorEncoder | None = None, **params: Any):
        super().__init__()
        self._setDefault(inputCol="text", outputCol="features")._set(**params)
        self.encoder = encoder

    def _transform(self, dataset: DataFrame) -> DataFrame:
        indexed = _with_row_ids(dataset)
        embedded = self.encoder.embed(
            indexed.select(_ROW_ID_COLUMN, col(self.getInputCol()).alias("text"))
        )
        vectors = checkpoint_to_parquet(
            embedded.select(
                _ROW_ID_COLUMN, array_to_vector("embedding").alias("features")
            )
        )
        return _with_features(indexed, vectors, self.getOutputCol())

    def save_state(self, path: str) -> dict:
        self.encoder.vectors.where(
            col("encoder").isin(*self.encoder.max_tokens)
        ).write.parquet(path)
        return {
            "dimensions": self.encoder.dimensions,
            "max_tokens": dict(self.encoder.max_tokens),
        }

    def load_state(self, spark: SparkSession, path: str, state: dict) -> None:
        self.encoder = TokenVectorEncoder(spark.read.parquet(path), **state)


class _LogisticParams(HasFeaturesCol, HasLabelCol, HasMaxIter, _HasSampleCol):
    lossWeight = _make_param(
        "lossWeight",
        "the weight of the summed loss against the penalty",
        TypeConverters.toFloat,
    )
    l1 = _make_param(
        "l1", "penalise absolute instead of squared weights", TypeConverters.toBoolean
    )
    multinomial = _make_param(
        "multinomial", "fit one weight vector per class", TypeConverters.toBoolean
    )

    def __init__(self, **params: Any):
        super().__init__()
        self._setDefault(
            lossWeight=Objective.loss_weight,
            l1=Objective.l1,
            multinomial=Objective.multinomial,
        )
        self._setDefault(maxIter=Objective.max_iterations)._set(**params)


class PenalisedLogistic(
    _LogisticParams, Estimator, DefaultParamsReadable, DefaultParamsWritable
):
    """Fits a `Classifier` on arbitrary integer labels. Its parameters mirror those of `Objective`."""

    def _fit(self, dataset: DataFrame) -> "PenalisedLogisticModel":
        train = (
            dataset.where(col(self.getOrDefault("sampleCol")))
            if self.isDefined("sampleCol")
            else dataset
        )
        examples = train.select(self.getLabelCol(), self.getFeaturesCol()).toDF(
            "label", "features"
        )
        objective = Objective(
            *map(self.getOrDefault, ("lossWeight", "l1", "multinomial", "maxIter"))
        )
        model = self._copyValues(PenalisedLogisticModel())
        model.classifier = Classifier.fit(examples, objective)
        return model


class PenalisedLogisticModel(_LogisticParams, _PersistableModel):
    """Replaces the features column with `chances` and `prediction`, which is cast to double for Spark's evaluators."""

    classifier: Classifier

    def _transform(self, dataset: DataFrame) -> DataFrame:
        predictions = self.classifier.predict(
            dataset.withColumnRenamed(self.getFeaturesCol(), "features")
        )
        return predictions.withColumn("prediction", col("prediction").cast("double"))

    def save_state(self, path: str) -> dict:
        if self.classifier.model is not None:
            self.classifier.model.save(path)
        return {"classes": self.classifier.classes}

    def load_state(self, spark: SparkSession, path: str, state: dict) -> None:
        classes = tuple(state["classes"])
        self.classifier = Classifier(
            classes, LogisticRegressionModel.load(path) if len(classes) > 1 else None
        )


def _with_row_ids(dataset: DataFrame) -> DataFrame:
    """Add a unique row ID and checkpoint the result, since a stage doesn't know the input's key columns."""
    return checkpoint_to_parquet(
        dataset.withColumn(_ROW_ID_COLUMN, monotonically_increasing_id())
    )


def _with_features(df: DataFrame, vectors: DataFrame, output_col: str) -> DataFrame:
    features = vectors.select(_ROW_ID_COLUMN, col("features").alias(output_col))
    return (
        df.drop(output_col)
        .join(features.hint("merge"), _ROW_ID_COLUMN)
        .drop(_ROW_ID_COLUMN)
    )
