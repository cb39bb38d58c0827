"""Tests that Spark ML stages match their equivalent classifiers and can be saved and loaded."""

import math
from dataclasses import replace

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit

from filingwake.operators.ml_stages import (
    PenalisedLogistic,
    TermVectorizer,
    TermVectorizerModel,
)
from filingwake.plans import classifiers, models, pipelines
from tests.support import assert_rows_equal, append_table_files

SAMPLED_COUNTS = replace(models.BOW_BIGRAMS, start=500, stop=1500, max_fit_rows=25)


@pytest.mark.parametrize(
    "model",
    [
        models.TFIDF_UNIGRAMS,
        SAMPLED_COUNTS,
        replace(models.GENERAL_EMBEDDINGS, start=2000, stop=7000),
    ],
    ids=["words", "pairs, fitted on a sample", "embeddings"],
)
def test_reloaded_pipeline_matches_classifier(spark, data_dir, model):
    result_df = pipelines.classify_with_saved_pipeline(spark, data_dir, model=model)
    expected_df = classifiers.classify(spark, data_dir, model)
    assert (
        result_df.dtypes == expected_df.dtypes
        and expected_df.select("probability").distinct().count() > 10
    )
    assert_rows_equal(result_df, expected_df, tolerance=1e-3)


def test_vectorizer_computes_tfidf_weights_and_preserves_other_columns(
    spark, tmp_path, nothing_fits
):
    train_df = spark.createDataFrame(
        [("the net gain",), ("net loss",), ("net gain rare",)], "body string"
    )
    vectorizer = TermVectorizer(
        inputCol="body", outputCol="weights", minDocuments=2, stopWords=["the"]
    )
    vectorizer.fit(train_df).save(f"{tmp_path}/model")
    model = TermVectorizerModel.load(f"{tmp_path}/model")

    rows = [("Gain, the NET gain", {"a": 1})] * 2 + [(None, None), ("unseen", {})]
    transformed = model.transform(
        spark.createDataFrame(rows, "body string, text map<string, int>")
    ).collect()
    gain_tfidf = 2 * (math.log(4 / 3) + 1)
    expected_weights = pytest.approx(
        [1 / math.hypot(1, gain_tfidf), gain_tfidf / math.hypot(1, gain_tfidf)]
    )
    assert_rows_equal([row[:2] for row in transformed], rows)
    assert all(
        sorted(row.weights.values) == (expected_weights if row.text else [])
        for row in transformed
    )


def test_unfitted_pipeline_preserves_params_after_reload(spark, tmp_path):
    input_dir = append_table_files(
        tmp_path,
        stop_words=[("of", "model"), ("a", "model"), ("of", "model"), ("net", "prose")],
    )
    pipelines.build_pipeline(spark, input_dir, models.BOW_TRIGRAMS).save(
        f"{tmp_path}/pipeline"
    )
    slicer, vectorizer, classifier = Pipeline.load(f"{tmp_path}/pipeline").getStages()
    assert (slicer.getOrDefault("start"), classifier.getMaxIter()) == (
        models.BOW_TRIGRAMS.start,
        1000,
    )
    assert list(map(vectorizer.getOrDefault, ("sizes", "tfidf", "stopWords"))) == [
        [3],
        False,
        ["a", "of"],
    ]


def test_train_validation_split_favors_bigrams_when_word_order_matters(spark):
    examples = [("gain not loss", 1), ("loss not gain", 0)]
    df = spark.createDataFrame(examples * 20, "text string, label int").coalesce(1)
    vectorizer = TermVectorizer()
    tuner = TrainValidationSplit(
        estimator=Pipeline(stages=[vectorizer, PenalisedLogistic()]),
        estimatorParamMaps=ParamGridBuilder()
        .addGrid(vectorizer.sizes, [[1], [2]])
        .build(),
        evaluator=MulticlassClassificationEvaluator(metricName="accuracy"),
        seed=1,
    )
    unigram_accuracy, bigram_accuracy = tuner.fit(df).validationMetrics
    assert unigram_accuracy <= 0.5 and bigram_accuracy == 1


def test_pipeline_trained_on_single_class_predicts_null(spark, tmp_path):
    df = spark.createDataFrame([("gain", 1)] * 5, "text string, label int")
    Pipeline(stages=[TermVectorizer(), PenalisedLogistic()]).fit(df).save(
        f"{tmp_path}/model"
    )
    assert_rows_equal(
        PipelineModel.load(f"{tmp_path}/model").transform(df),
        [("gain", 1, None, None)] * 5,
    )
