"""L2-regularised logistic regression for datasets with fewer examples than features.

The optimal weights are a linear combination of the examples, so the solver optimises its dual coefficients instead.
The data is partitioned by feature. Each iteration sends the tasks one number per example and gets one back, so no
feature-length vector is collected to the driver until the final weights.
"""

import json
import math
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.linalg import DenseMatrix, MatrixUDT, Vectors, VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_list, lit, unwrap_udt
from pyspark.sql.types import StructType

from filingwake.operators.ranking import assign_row_numbers
from filingwake.scratch import checkpoint, new_scratch_path

# With the L2 penalty, the gradient norm bounds the distance to the optimal weights.
GRADIENT_TOLERANCE = 1e-4

LBFGS_HISTORY_SIZE = 20
MAX_NEWTON_STEPS = 100


def fit_in_row_span(
    train_df: DataFrame,
    width: int,
    loss_weight: float,
    max_iterations: int,
    num_partitions: int,
) -> LogisticRegressionModel:
    """Fit a model on a 0/1 `label` and `features` of size `width`, split by feature into `num_partitions`."""
    unwrapped_df = train_df.select("label", unwrap_udt("features").alias("vector"))
    examples, _ = assign_row_numbers(unwrapped_df, "example")
    labels = (
        examples.select("example", "label")
        .toArrow()
        .sort_by("example")["label"]
        .to_numpy()
    )
    entries = examples.selectExpr(
        "int(example)", "vector.indices", "posexplode(vector.values) AS (place, value)"
    )
    entries = entries.selectExpr(
        "nvl(indices[place], place) AS feature", "struct(example, value) AS cell"
    )
    features_df = entries.groupBy("feature").agg(collect_list("cell").alias("cells"))
    features_df = checkpoint(
        features_df.select("feature", "cells.example", "cells.value").repartition(
            num_partitions
        )
    )

    def compute_margins(dual_coeffs: np.ndarray) -> np.ndarray:
        margins_df = features_df.mapInArrow(
            partial(_compute_partial_margins, dual_coeffs), "margins binary"
        )
        if num_partitions > 1:
            margins_df = margins_df.repartition(1).mapInArrow(
                _sum_margins, margins_df.schema
            )
        return np.frombuffer(margins_df.collect()[0].margins)

    dual_coeffs, intercept = _minimise_lbfgs(
        compute_margins, labels, loss_weight, max_iterations
    )
    weight_table = features_df.mapInArrow(
        partial(_compute_weights, dual_coeffs), "feature int, weight double"
    ).toArrow()
    weights = np.zeros(width)
    weights[weight_table["feature"].to_numpy()] = weight_table["weight"].to_numpy()
    return _build_spark_model(train_df.sparkSession, weights, intercept)


def _compute_batch_weights(
    dual_coeffs: np.ndarray, batch: pa.RecordBatch
) -> tuple[np.ndarray, ...]:
    """Return the weights for a batch of features, plus its matrix entries as feature, example and value arrays."""
    feature_idx = np.repeat(
        np.arange(len(batch)), batch["example"].value_lengths().to_numpy()
    )
    example_idx, values = (
        batch[name].flatten().to_numpy() for name in ("example", "value")
    )
    return (
        np.bincount(feature_idx, values * dual_coeffs[example_idx], len(batch)),
        feature_idx,
        example_idx,
        values,
    )


def _compute_weights(
    dual_coeffs: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch(
            {
                "feature": batch["feature"],
                "weight": _compute_batch_weights(dual_coeffs, batch)[0],
            }
        )


def _compute_partial_margins(
    dual_coeffs: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    margins = np.zeros(len(dual_coeffs))
    for batch in batches:
        weights, feature_idx, example_idx, values = _compute_batch_weights(
            dual_coeffs, batch
        )
        margins += np.bincount(
            example_idx, values * weights[feature_idx], len(dual_coeffs)
        )
    yield pa.record_batch({"margins": [margins.tobytes()]})


def _sum_margins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    margins = sum(
        np.frombuffer(partial_sum.as_py())
        for batch in batches
        for partial_sum in batch["margins"]
    )
    yield pa.record_batch({"margins": [margins.tobytes()]})


def _minimise_lbfgs(
    compute_margins: Callable[[np.ndarray], np.ndarray],
    labels: np.ndarray,
    loss_weight: float,
    max_iterations: int,
) -> tuple[np.ndarray, float]:
    """Solve for the dual coefficients and the intercept using L-BFGS.

    A weight vector is represented as two rows: its dual coefficients and its per-example margins. That is enough
    for sums, inner products and line searches, so only a new gradient requires a pass over the features.
    """
    point = np.zeros((2, len(labels)))
    intercept = math.log(labels.mean() / (1 - labels.mean()))
    history = deque(maxlen=LBFGS_HISTORY_SIZE)
    step = None
    prev_gradient = None
    for _ in range(max_iterations):
        gradient_coeffs = point[0] + loss_weight * (
            _sigmoid(point[1] + intercept) - labels
        )
        gradient = np.stack([gradient_coeffs, compute_margins(gradient_coeffs)])
        if _inner_product(gradient, gradient) <= GRADIENT_TOLERANCE**2:
            break
        if step is not None and _inner_product(step, gradient - prev_gradient) > 0:
            history.append((step, gradient - prev_gradient))
        direction = _compute_search_direction(gradient, history)
        step_size, intercept = _line_search(
            point, intercept, direction, labels, loss_weight
        )
        step = step_size * direction
        prev_gradient = gradient
        point += step
    return point[0], intercept


def _compute_search_direction(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    direction, alphas = -gradient, []
    for step, gradient_diff in reversed(history):
        alphas.append(
            _inner_product(step, direction) / _inner_product(step, gradient_diff)
        )
        direction -= alphas[-1] * gradient_diff
    if history:
        step, gradient_diff = history[-1]
        direction *= _inner_product(step, gradient_diff) / _inner_product(
            gradient_diff, gradient_diff
        )
    for (step, gradient_diff), alpha in zip(history, reversed(alphas)):
        direction += (
            alpha
            - _inner_product(gradient_diff, direction)
            / _inner_product(step, gradient_diff)
        ) * step
    return direction


def _line_search(
    point: np.ndarray,
    intercept: float,
    direction: np.ndarray,
    labels: np.ndarray,
    loss_weight: float,
) -> np.ndarray:
    """Jointly optimise the step size along `direction` and the intercept using Newton's method."""
    basis = np.stack([direction[1], np.ones(len(labels))])
    slope = np.array([_inner_product(point, direction), 0])
    curvature = np.diag([_inner_product(direction, direction), 0])

    def objective(params: np.ndarray) -> float:
        loss = np.logaddexp(0, (1 - 2 * labels) * (point[1] + params @ basis)).sum()
        return loss_weight * loss + params @ (slope + curvature @ params / 2)

    params = np.array([0, intercept])
    for _ in range(MAX_NEWTON_STEPS):
        probs = _sigmoid(point[1] + params @ basis)
        gradient = loss_weight * basis @ (probs - labels) + slope + curvature @ params
        newton_step = np.linalg.solve(
            loss_weight * (basis * probs * (1 - probs)) @ basis.T + curvature, gradient
        )
        # Near the minimum, take the full Newton step: rounding error would mask the decrease in the objective.
        if newton_step @ gradient < 1e-8:
            return params - newton_step
        current_objective = objective(params)
        while objective(params - newton_step) > current_objective:
            newton_step /= 2
        params = params - newton_step
    return params


def _inner_product(left: np.ndarray, right: np.ndarray) -> float:
    return left[0] @ right[1]


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def _build_spark_model(
    spark: SparkSession, weights: np.ndarray, intercept: float
) -> LogisticRegressionModel:
    """Write a model in Spark ML's persistence format and load it back, since no constructor accepts weights."""
    path = new_scratch_path(spark, "model")
    metadata = {
        "class": "org.apache.spark.ml.classification.LogisticRegressionModel",
        "timestamp": 0,
        "sparkVersion": spark.version,
        "uid": f"LogisticRegression_{uuid4().hex[:12]}",
        "paramMap": {},
        "defaultParamMap": {},
    }
    spark.range(1, numPartitions=1).select(lit(json.dumps(metadata))).write.text(
        f"{path}/metadata"
    )
    schema = StructType.fromDDL(
        "numClasses int, numFeatures int, isMultinomial boolean"
    )
    schema = schema.add("interceptVector", VectorUDT()).add(
        "coefficientMatrix", MatrixUDT()
    )
    row = (
        2,
        len(weights),
        False,
        Vectors.dense(intercept),
        DenseMatrix(1, len(weights), weights, isTransposed=True),
    )
    spark.createDataFrame(
        spark.sparkContext.parallelize([row], 1), schema
    ).write.parquet(f"{path}/data")
    return LogisticRegressionModel.load(path)
