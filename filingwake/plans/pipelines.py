"""Spark ML pipelines that classify filings from their management discussion text."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, length, lit

from filingwake.operators.event_study import (
    AFTER_LOOKUPS,
    EVENT_KEY,
    with_quote_matches,
)
from filingwake.operators.joins import collect_if_small
from filingwake.operators.logistic import chance_of
from filingwake.operators.ml_stages import (
    PenalisedLogistic,
    TermVectorizer,
    TextSlicer,
    TokenVectorPooler,
)
from filingwake.operators.text_classifier import in_fit_sample
from filingwake.operators.tuning import WalkForward, select_best_candidate
from filingwake.plans import models
from filingwake.plans.classifiers import TrainingSet
from filingwake.plans.features import load_token_vector_encoder
from filingwake.plans.models import ModelSpec
from filingwake.scratch import checkpoint_to_parquet, new_scratch_path
from filingwake.sources.catalog import read_stop_words, read_table
from filingwake.sources.files import write_atomically

# The default weight comes first so that it wins ties.
LOSS_WEIGHTS = (1.0, 0.1, 10.0)


def build_pipeline(
    spark: SparkSession, data_dir: str, model: ModelSpec, sample_col: str | None = None
) -> Pipeline:
    """Build a model's slicing, feature and classifier stages. Input rows need the discussion `text` and a `label`."""
    sample_params = {"sampleCol": sample_col} if sample_col else {}
    if model.uses_embeddings:
        feature_stage = TokenVectorPooler(
            load_token_vector_encoder(spark, data_dir, [model])
        )
    else:
        if (
            stop_words := collect_if_small(read_stop_words(spark, data_dir, "model"))
        ) is None:
            raise ValueError(
                "The stop list is too large to be a parameter of a pipeline."
            )
        feature_stage = TermVectorizer(
            sizes=model.features.sizes,
            tfidf=model.features.tfidf,
            minDocuments=model.features.min_documents,
            stopWords=sorted(set(stop_words["word"].to_pylist())),
            **sample_params,
        )
    classifier = PenalisedLogistic(
        lossWeight=model.objective.loss_weight,
        l1=model.objective.l1,
        multinomial=model.objective.multinomial,
        maxIter=model.objective.max_iterations,
        **sample_params,
    )
    return Pipeline(
        stages=[
            TextSlicer(start=model.start, stop=model.stop),
            feature_stage,
            classifier,
        ]
    )


def load_labelled_discussions(
    spark: SparkSession, data_dir: str, model: ModelSpec, dataset: str | None = None
) -> DataFrame:
    """Load report_id, split, label and `text` (the discussion up to `model.stop`) for the filings a model uses."""
    prefix_spec = replace(model, start=0)
    documents = TrainingSet.prepare(spark, data_dir, [prefix_spec], dataset).documents(
        prefix_spec
    )
    return (
        documents
        if model.uses_embeddings
        else documents.where(length("text") > model.start)
    )


def fit_pipeline(
    discussions: DataFrame, data_dir: str, model: ModelSpec
) -> PipelineModel:
    """Fit a model's pipeline on the train split of `load_labelled_discussions`, subject to its `max_fit_rows`."""
    pipeline, train = _prepare_pipeline_and_train_data(discussions, data_dir, model)
    return pipeline.fit(train)


def classify_with_saved_pipeline(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: ModelSpec = models.TFIDF_UNIGRAMS,
    dataset: str | None = None,
) -> DataFrame:
    """Fit a model's pipeline, save it as `<name>_pipeline`, then reload it and score all of the model's filings.

    `probability` is the predicted probability of label 1. Other jobs can load the same model with
    `PipelineModel.load`; it does not depend on any table in `data_dir`.
    """
    discussions = load_labelled_discussions(spark, data_dir, model, dataset)
    path = f"{output_dir or new_scratch_path(spark, 'models')}/{model.name}_pipeline"
    write_atomically(spark, path, fit_pipeline(discussions, data_dir, model).save)
    predictions = (
        PipelineModel.load(path)
        .transform(discussions)
        .withColumn("probability", chance_of(1))
    )
    return predictions.select(
        "report_id", "split", "label", "probability", col("prediction").cast("int")
    )


def tune_pipeline_by_year(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: ModelSpec = models.TFIDF_UNIGRAMS,
    loss_weights: Sequence[float] = LOSS_WEIGHTS,
    n_years: int = WalkForward.n_folds,
) -> DataFrame:
    """Tune regularisation strength by walk-forward validation and save the best model as `<name>_tuned_pipeline`.

    Each of the train split's last `n_years` is scored by a model trained on filings whose label was known before
    that year began. Returns metrics per `loss_weight` and `test_year`. The weight with the lowest overall log loss
    is flagged as `chosen` and used to refit on the full train split; the test split is not used.
    """
    pipeline, train = _prepare_pipeline_and_train_data(
        load_labelled_discussions(spark, data_dir, model), data_dir, model
    )
    reports, quotes = (
        read_table(spark, data_dir, name) for name in ("reports", "daily_quotes")
    )
    horizon_lookup = AFTER_LOOKUPS[model.horizon]
    years = with_quote_matches(
        reports.select("report_id", *EVENT_KEY), quotes, [horizon_lookup]
    ).selectExpr(
        "report_id",
        "year(publication_date) AS published_in",
        f"year({horizon_lookup.name}.quote_date) AS known_in",
    )
    train_with_years = checkpoint_to_parquet(
        train.join(years.hint("merge"), "report_id")
    )

    weights = [float(weight) for weight in loss_weights]
    param_grid = [{pipeline.getStages()[-1].lossWeight: weight} for weight in weights]
    scores = WalkForward("published_in", "known_in", n_years).scores(
        pipeline, param_grid, train_with_years
    )
    best_index = select_best_candidate(scores)
    path = (
        f"{output_dir or new_scratch_path(spark, 'models')}/{model.name}_tuned_pipeline"
    )
    write_atomically(spark, path, pipeline.fit(train, param_grid[best_index]).save)
    return scores.select(
        get(lit(weights), "candidate").alias("loss_weight"),
        col("period").alias("test_year"),
        col("train_rows").alias("train_filings"),
        col("test_rows").alias("test_filings"),
        "log_loss",
        "accuracy",
        (col("candidate") == best_index).alias("chosen"),
    )


def _prepare_pipeline_and_train_data(
    discussions: DataFrame, data_dir: str, model: ModelSpec
) -> tuple[Pipeline, DataFrame]:
    spark = discussions.sparkSession
    train = discussions.where("split = 'train'")
    if model.uses_embeddings or (n_train := train.count()) <= model.max_fit_rows:
        return build_pipeline(spark, data_dir, model), train
    train_with_sample_flag = train.withColumn(
        "is_fitted", in_fit_sample(train, n_train, model.max_fit_rows)
    )
    return build_pipeline(spark, data_dir, model, "is_fitted"), train_with_sample_flag
