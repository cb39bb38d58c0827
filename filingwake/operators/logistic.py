"""Regularised logistic regression on Spark ML, supporting arbitrary integer labels."""

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    array_repeat,
    coalesce,
    col,
    get,
    isnotnull,
    lit,
    map_from_arrays,
    try_element_at,
    unwrap_udt,
    when,
)

from filingwake.operators.row_span import fit_in_row_span
from filingwake.scratch import checkpoint

# Every iteration is a Spark job, so coalesce the training set into tasks large enough to justify their overhead.
MIN_VALUES_PER_TASK = 1_000_000
MAX_VALUES_PER_TASK = 10_000_000

# Each task also returns a dense gradient per iteration, which only pays off with many values per feature.
MIN_VALUES_PER_FEATURE = 100

# Approximate fan-in for tree aggregation of gradients on the executors. At most five gradients reach the driver.
GRADIENTS_PER_MERGE = 3

# With at least this many features, sending the driver a gradient per iteration is too costly, so fit in the
# row span if one value per example is less data.
MIN_ROW_SPAN_WIDTH = 20_000

TOLERANCE = 1e-7

VARIANCE_FLOOR_WEIGHT = 1e-18
VARIANCE_FLOOR_VALUE = 1e10


@dataclass(frozen=True)
class Objective:
    """Training objective: `loss_weight` times the summed log loss, plus a regularisation penalty.

    The penalty is half the squared L2 norm of the weights, or their L1 norm if `l1` is set.
    Features aren't rescaled and intercepts aren't penalised.
    """

    loss_weight: float = 1.0
    l1: bool = False
    multinomial: bool = False
    max_iterations: int = 1000


@dataclass(frozen=True)
class Classifier:
    """The sorted class labels seen in training and the fitted model, which is None for fewer than two classes."""

    classes: tuple[int, ...]
    model: LogisticRegressionModel | None

    @classmethod
    def fit(cls, train: DataFrame, objective: Objective) -> "Classifier":
        """Fit on rows with an integer `label` and a `features` vector. The input is read several times."""
        unwrapped = train.select("label", unwrap_udt("features").alias("vector"))
        classes, num_rows, num_values, width = unwrapped.selectExpr(
            "sort_array(collect_set(label))",
            "count(*)",
            "sum(size(vector.values) + 1)",
            "max(nvl(vector.size, size(vector.values)))",
        ).first()
        if len(classes) < 2:
            return cls(tuple(classes), None)
        label_index = array_position(lit(classes), col("label")) - 1
        examples = train.select(
            label_index.alias("label"), lit(1.0).alias("weight"), "features"
        )
        num_cores = train.sparkSession.sparkContext.defaultParallelism
        is_wide = width >= max(MIN_ROW_SPAN_WIDTH, num_rows) and num_values > num_rows
        if (
            is_wide
            and len(classes) == 2
            and not (objective.l1 or objective.multinomial)
        ):
            num_tasks = _fitting_tasks(num_values, num_rows, num_cores)
            model = fit_in_row_span(
                examples,
                width,
                objective.loss_weight,
                objective.max_iterations,
                num_tasks,
            )
            return cls(tuple(classes), model)
        # Spark averages the loss over the rows instead of summing it.
        reg_param = 1 / (objective.loss_weight * num_rows)
        num_tasks = _fitting_tasks(num_values, width, num_cores)
        estimator = LogisticRegression(
            family="multinomial" if objective.multinomial else "binomial",
            regParam=reg_param,
            elasticNetParam=float(objective.l1),
            standardization=False,
            maxIter=objective.max_iterations,
            tol=TOLERANCE,
            weightCol="weight",
            aggregationDepth=max(
                math.ceil(math.log(num_tasks, GRADIENTS_PER_MERGE)), 2
            ),
        )
        if not objective.multinomial:
            examples = examples.union(
                _build_variance_floor_row(train.sparkSession, width)
            )
        return cls(
            tuple(classes), estimator.fit(checkpoint(examples.coalesce(num_tasks)))
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Replace `features` with `chances`, a map from class to probability, and `prediction`, the most
        likely class. Ties go to the smallest class. Both columns are null if there is no model.
        """
        passthrough_cols = [name for name in df.columns if name != "features"]
        if self.model is None:
            probabilities = lit(None).cast("map<int, double>")
            prediction = lit(None).cast("int")
        else:
            df, classes = self.model.transform(df), lit(list(self.classes))
            probabilities = map_from_arrays(
                classes, vector_to_array(col("probability"))
            )
            prediction = get(classes, col("prediction").cast("int"))
        return df.select(
            *passthrough_cols,
            probabilities.alias("chances"),
            prediction.alias("prediction"),
        )


def chance_of(label: int) -> Column:
    """Return the probability of `label` from `Classifier.predict` output, or 0 for a class unseen in training."""
    return when(
        isnotnull("chances"), coalesce(try_element_at("chances", lit(label)), lit(0.0))
    )


def _fitting_tasks(values: int, width: int, num_cores: int) -> int:
    """Choose a task count from the value and feature counts: enough to fit in memory, and more if efficient."""
    max_useful_tasks = math.ceil(
        values / max(MIN_VALUES_PER_TASK, MIN_VALUES_PER_FEATURE * width)
    )
    return max(
        min(max_useful_tasks, num_cores), math.ceil(values / MAX_VALUES_PER_TASK)
    )


def _build_variance_floor_row(spark: SparkSession, width: int) -> DataFrame:
    """Build one synthetic example with near-zero weight that gives every feature a minimum variance.

    Regardless of `standardization`, Spark's solver divides each feature by its standard deviation,
    which is tiny for rare terms and makes the penalty ill-conditioned. This example changes the
    weights by less than the tolerance and reduces the iteration count by a factor of two to four.
    Use it only with the binomial loss: the multinomial loss overflows on such a large value.
    """
    features = array_to_vector(array_repeat(col("id") + VARIANCE_FLOOR_VALUE, width))
    return spark.range(1, numPartitions=1).select(
        "id", lit(VARIANCE_FLOOR_WEIGHT), features
    )
