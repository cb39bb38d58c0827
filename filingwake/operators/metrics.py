"""Classification metrics for evaluating predictions against true labels."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

SCORE_COLUMNS = ("precision_score", "recall_score", "f1_score")
ACCURACY = "accuracy"
MACRO_AVERAGE = "macro avg"
WEIGHTED_AVERAGE = "weighted avg"


def build_classification_report(
    df: DataFrame,
    by: Sequence[str],
    label: str = "label",
    prediction: str = "prediction",
) -> DataFrame:
    """Compute the three `SCORE_COLUMNS` and `support` per group and `line_name`.

    The report has one row per class seen as a label or prediction, plus rows for accuracy and the macro
    and support-weighted averages. Division by zero yields 0. Rows with a null label or prediction are ignored.
    """
    confusion_matrix = (
        df.dropna(subset=[label, prediction]).groupBy(*by, label, prediction).count()
    )
    is_actual = col(label) == col("class")
    is_predicted = col(prediction) == col("class")
    class_counts = (
        confusion_matrix.withColumn(
            "class", explode(array_distinct(array(label, prediction)))
        )
        .groupBy(*by, "class")
        .agg(
            _sum_counts_where(is_actual).alias("support"),
            _sum_counts_where(is_predicted).alias("predicted"),
            _sum_counts_where(is_actual & is_predicted).alias("correct"),
        )
    )
    support = col("support")
    predicted = col("predicted")
    correct = col("correct")
    recall = _safe_divide(correct, support)
    scores = (
        _safe_divide(correct, predicted),
        recall,
        _safe_divide(2 * correct, support + predicted),
    )

    # Every report row is a weighted mean over classes; accuracy equals support-weighted recall.
    report_rows = array(
        _build_report_row(col("class").cast("string"), lit(1), scores),
        _build_report_row(lit(MACRO_AVERAGE), lit(1), scores),
        _build_report_row(lit(WEIGHTED_AVERAGE), support, scores),
        _build_report_row(lit(ACCURACY), support, [recall] * len(SCORE_COLUMNS)),
    )
    means = [
        (F.sum(col(score) * col("weight")) / F.sum("weight")).alias(score)
        for score in SCORE_COLUMNS
    ]
    contributions = class_counts.select(*by, "support", inline(report_rows))
    return contributions.groupBy(*by, "line_name").agg(
        *means, F.sum("support").alias("support")
    )


def _sum_counts_where(condition: Column) -> Column:
    return F.sum(when(condition, col("count")).otherwise(0))


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def _build_report_row(name: Column, weight: Column, scores: Sequence[Column]) -> Column:
    score_cols = [
        score.alias(score_name) for score, score_name in zip(scores, SCORE_COLUMNS)
    ]
    return struct(
        name.alias("line_name"), weight.cast("bigint").alias("weight"), *score_cols
    )
