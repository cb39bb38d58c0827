"""Hyperparameter tuning without look-ahead bias.

Spark's tuners assign rows to folds at random, which leaks future price moves into the training data, and they
refit every stage for every candidate. Here folds are chronological, and candidates reuse a fitted stage as long
as their parameters match for that stage and all earlier ones.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import Any

from pyspark.ml import Estimator, Pipeline, Transformer
from pyspark.ml.param import Param
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count_if,
    explode,
    greatest,
    isnotnull,
    lit,
    ln,
    try_element_at,
    when,
)

from filingwake.scratch import checkpoint_to_parquet
from filingwake.session import run_concurrently

# Predicted probabilities are clipped to this minimum so that a single row can't make the log loss infinite.
MIN_PROBABILITY = 1e-15

Candidate = Mapping[Param, Any]

_IS_TRAIN_COLUMN = "is_fold_train"


@dataclass(frozen=True)
class WalkForward:
    """Walk-forward validation: each fold tests on one `period` and trains on rows whose label was `known` earlier.

    `period` and `known` name integer columns, such as years. Each of the last `n_folds` non-empty periods gets
    a fold. Rows with a null `period` are excluded from all folds; rows with a null `known` are never trained on.
    """

    period: str
    known: str
    n_folds: int = 3

    def scores(
        self, pipeline: Pipeline, grid: Sequence[Candidate], df: DataFrame
    ) -> DataFrame:
        """Return train_rows, test_rows, log_loss and accuracy per `candidate` (its index in `grid`) and `period`.

        `df` must have a `label` column and is scanned several times. The pipeline must end in a `PenalisedLogistic`.
        Both metrics are null for folds with fewer than two classes in the training data.
        """
        stages = pipeline.getStages()
        period = col(self.period)
        if not grid or self.n_folds < 1:
            raise ValueError("Tuning takes at least one candidate and one fold.")
        if {param.parent for candidate in grid for param in candidate} - {
            stage.uid for stage in stages
        }:
            raise ValueError(
                "The grid has a parameter that belongs to none of the pipeline's stages."
            )

        def score_fold(test_period: int) -> DataFrame:
            is_train = when(period == test_period, False).when(
                (period < test_period) & (col(self.known) < test_period), True
            )
            fold_df = df.withColumn(_IS_TRAIN_COLUMN, is_train).dropna(
                subset=[_IS_TRAIN_COLUMN]
            )
            return _score_candidates(stages, dict(enumerate(grid)), fold_df).withColumn(
                "period", lit(test_period)
            )

        latest_periods = (
            df.select(period)
            .dropna()
            .distinct()
            .orderBy(period.desc())
            .take(self.n_folds)
        )
        # For empty input, a placeholder period yields an empty result with the correct schema.
        fold_jobs = [
            partial(score_fold, test_period)
            for (test_period,) in latest_periods or [(0,)]
        ]
        return checkpoint_to_parquet(
            reduce(DataFrame.union, run_concurrently(df.sparkSession, fold_jobs))
        )


def select_best_candidate(scores: DataFrame) -> int:
    """Return the index of the candidate with the lowest log loss over all folds' test rows. Ties go to the first."""
    totals = scores.groupBy("candidate").agg(
        F.sum(col("log_loss") * col("test_rows")).alias("loss")
    )
    best = totals.orderBy(asc_nulls_last("loss"), "candidate").first()
    return best.candidate if best else 0


def _score_candidates(
    stages: Sequence[Estimator | Transformer],
    grid: Mapping[int, Candidate],
    df: DataFrame,
) -> DataFrame:
    """Recursively score candidates whose parameters match for all stages upstream of `stages`."""
    if not stages:
        return _compute_fold_scores(df).select(
            explode(lit(list(grid))).alias("candidate"), "*"
        )
    stage, *remaining_stages = stages
    branches = defaultdict(dict)
    for index, candidate in grid.items():
        stage_params = {
            param.name: value
            for param, value in candidate.items()
            if param.parent == stage.uid
        }
        branches[repr(sorted(stage_params.items()))][index] = candidate
    shared_df = checkpoint_to_parquet(df) if len(branches) > 1 else df

    def score_branch(branch: Mapping[int, Candidate]) -> DataFrame:
        configured_stage = stage.copy(dict(branch[min(branch)]))
        fitted_stage = (
            configured_stage.fit(shared_df.where(_IS_TRAIN_COLUMN))
            if isinstance(configured_stage, Estimator)
            else configured_stage
        )
        return _score_candidates(
            remaining_stages, branch, fitted_stage.transform(shared_df)
        )

    jobs = [partial(score_branch, branch) for branch in branches.values()]
    return reduce(DataFrame.union, run_concurrently(df.sparkSession, jobs))


def _compute_fold_scores(predictions: DataFrame) -> DataFrame:
    is_test = ~col(_IS_TRAIN_COLUMN)
    label_probability = greatest(
        try_element_at("chances", col("label").cast("int")), lit(MIN_PROBABILITY)
    )
    return predictions.agg(
        count_if(_IS_TRAIN_COLUMN).alias("train_rows"),
        count_if(is_test).alias("test_rows"),
        avg(when(is_test & isnotnull("chances"), -ln(label_probability))).alias(
            "log_loss"
        ),
        avg(when(is_test, (col("prediction") == col("label")).cast("int"))).alias(
            "accuracy"
        ),
    ).where("test_rows > 0")
