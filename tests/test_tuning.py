"""Test walk-forward tuning against an independent fit per candidate, using short synthetic texts."""

import math
from statistics import fmean

import pytest
from pyspark.ml import Pipeline, PipelineModel

from filingwake.operators.ml_stages import PenalisedLogistic, TermVectorizer
from filingwake.operators.tuning import WalkForward, select_best_candidate
from filingwake.plans import pipelines
from tests.support import assert_rows_equal

SCHEMA = "text string, label int, year int, known int"
SCORE_COLUMNS = (
    "candidate",
    "period",
    "train_rows",
    "test_rows",
    "log_loss",
    "accuracy",
)


def test_scores_match_independent_fits_on_past_data_and_vectorizer_fits_once_per_fold(
    spark, monkeypatch
):
    train_rows = [("gain", 1, 2019, 2019), ("loss", 0, 2019, 2019)] * 6
    # Labels flip in the test period. A fold could only learn this through leakage from rows excluded from training.
    excluded_rows = [
        ("gain", 0, year, known)
        for year, known in [(2019, 2021), (2019, None), (None, 2019)]
    ] * 9
    test_rows = [("gain", 0, 2021, 2021), ("loss", 1, 2021, 2020)] * 2
    df = spark.createDataFrame(train_rows + excluded_rows + test_rows, SCHEMA).coalesce(
        1
    )
    pipeline = Pipeline(stages=[TermVectorizer(), classifier := PenalisedLogistic()])
    grid = [{classifier.lossWeight: weight} for weight in (10.0, 0.1)]

    expected = []
    for index, candidate in enumerate(grid):
        predictions = (
            pipeline.fit(df.where("year = 2019 AND known = 2019"), candidate)
            .transform(df)
            .collect()
        )
        loss = fmean(
            -math.log(row.chances[row.label]) for row in predictions if row.year == 2021
        )
        expected += [(index, 2021, 12, 4, loss, 0.0), (index, 2019, 0, 30, None, None)]

    fit_calls, original_fit = [], TermVectorizer._fit
    monkeypatch.setattr(
        TermVectorizer,
        "_fit",
        lambda stage, train: fit_calls.append(stage) or original_fit(stage, train),
    )
    scores = WalkForward("year", "known").scores(pipeline, grid, df)
    assert_rows_equal(scores.select(*SCORE_COLUMNS), expected, tolerance=1e-4)
    assert (len(fit_calls), select_best_candidate(scores)) == (2, 1)


def test_best_candidate_minimises_row_weighted_loss_and_breaks_ties_by_index(spark):
    def select_best(*rows):
        return select_best_candidate(
            spark.createDataFrame(
                rows, "candidate int, test_rows long, log_loss double"
            )
        )

    assert (
        select_best(
            (0, 1, 0.25),
            (0, 9, 1.0),
            (1, 1, 2.0),
            (1, 9, 0.5),
            (2, 1, 2.0),
            (2, 9, 0.5),
        )
        == 1
    )
    assert select_best((0, 5, None), (1, 5, None)) == select_best() == 0


def test_rejects_param_from_another_pipeline(spark):
    pipeline = Pipeline(stages=[PenalisedLogistic()])
    grid = [{PenalisedLogistic().lossWeight: 2.0}]
    with pytest.raises(ValueError, match="none of the pipeline's stages"):
        WalkForward("year", "known").scores(
            pipeline, grid, spark.createDataFrame([], SCHEMA)
        )


def test_job_saves_pipeline_with_weight_that_minimises_log_loss(
    spark, data_dir, tmp_path
):
    rows = pipelines.tune_pipeline_by_year(spark, data_dir, str(tmp_path)).collect()
    losses = {
        weight: sum(
            row.log_loss * row.test_filings
            for row in rows
            if row.loss_weight == weight and row.log_loss
        )
        for weight in pipelines.LOSS_WEIGHTS
    }
    saved_weight = (
        PipelineModel.load(f"{tmp_path}/tfidf_unigrams_tuned_pipeline")
        .stages[-1]
        .getOrDefault("lossWeight")
    )
    assert len(rows) == 9 and len(set(losses.values())) == 3
    assert (
        {row.loss_weight for row in rows if row.chosen}
        == {saved_weight}
        == {min(losses, key=losses.get)}
    )
