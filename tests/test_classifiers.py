"""Check models against reference solutions that minimize the same objective in NumPy on features from DuckDB."""

import re
from collections import Counter
from functools import cache

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vectors
from pyspark.sql.functions import array_repeat, col, lit

from filingwake.operators import logistic
from filingwake.operators.logistic import Classifier, Objective, chance_of
from filingwake.operators.terms import TermFeatures
from filingwake.operators.text_classifier import TextClassifier
from filingwake.plans import (
    backtest,
    classifiers,
    datasets,
    features,
    features_sql,
    ingest_sql,
    models,
    prices_sql,
)
from filingwake.sources.catalog import read_table
from tests.feeds import company_row
from tests.solvers import fit_l1, fit_l2, fit_multinomial, sigmoid, softmax
from tests.support import assert_rows_equal, append_table_files

TOLERANCE = 0.002

TERM_FEATURES = {
    models.BOW_UNIGRAMS: (features_sql.BOW_UNIGRAM_COUNTS, "term_count"),
    models.BOW_BIGRAMS: (features_sql.BOW_BIGRAM_COUNTS, "term_count"),
    models.BOW_TRIGRAMS: (features_sql.BOW_TRIGRAM_COUNTS, "term_count"),
    models.TFIDF_UNIGRAMS: (features_sql.TFIDF_UNIGRAM_WEIGHTS, "weight"),
    models.TFIDF_UP_TO_BIGRAMS: (features_sql.TFIDF_UP_TO_BIGRAM_WEIGHTS, "weight"),
    models.TFIDF_UP_TO_TRIGRAMS: (features_sql.TFIDF_UP_TO_TRIGRAM_WEIGHTS, "weight"),
}


def build_term_dataset(duck, slice_start, sql, value_col, label_col="target_3"):
    filings_sql = (
        f"({features_sql.COMPLETE_ANNUAL_FILINGS}) WHERE length(mda) > {slice_start}"
    )
    df = (
        duck.sql(
            f"SELECT report_id, split, {label_col} AS label FROM {filings_sql} ORDER BY 1"
        )
        .df()
        .set_index("report_id")
    )
    return df, duck.sql(sql).df().pivot(
        index="report_id", columns="term", values=value_col
    ).reindex(df.index).fillna(0)


def build_embedding_dataset(duck, model):
    df = (
        duck.sql(f"""SELECT report_id, split, {model.label} AS label
            FROM ({features_sql.MODEL_INPUT_ROWS}) JOIN index_labels USING (report_id)
            WHERE target_1_index IN (0, 1) AND target_10_index IN (0, 1) ORDER BY 1""")
        .df()
        .set_index("report_id")
    )
    embeddings = duck.sql(
        f"FROM ({features_sql.MEAN_POOLED_EMBEDDINGS}) WHERE encoder = '{model.features.encoder}'"
    ).df()
    return df, embeddings.pivot(
        index="report_id", columns="component", values="mean_value"
    ).reindex(df.index)


def fit_and_predict(df, matrix, objective=Objective()):
    is_train = df["split"] == "train"
    train_data = matrix[is_train].to_numpy(float), df["label"][is_train].to_numpy(float)
    weights, intercept = (
        fit_l1(*train_data, objective.loss_weight)
        if objective.l1
        else fit_l2(*train_data)
    )
    return df.assign(probability=sigmoid(matrix.to_numpy(float) @ weights + intercept))


@cache
def best_predictions(duck, model):
    if model.uses_embeddings:
        return fit_and_predict(*build_embedding_dataset(duck, model), model.objective)
    return fit_and_predict(
        *build_term_dataset(duck, model.start, *TERM_FEATURES[model])
    )


def accuracy_range(df):
    """Return lower and upper accuracy bounds, allowing either prediction for probabilities within TOLERANCE of 0.5."""
    true_class_prob = np.where(
        df["label"] == 1, df["probability"], 1 - df["probability"]
    )
    return (
        np.mean(true_class_prob > 0.5 + TOLERANCE) - 1e-12,
        np.mean(true_class_prob > 0.5 - TOLERANCE) + 1e-12,
    )


@pytest.mark.parametrize("model", models.MODELS, ids=lambda model: model.name)
def test_predictions_match_reference(spark, data_dir, duck, model):
    expected = best_predictions(duck, model)
    job = getattr(classifiers, f"classify_{model.name}")
    result = (
        job(spark, data_dir).toArrow().to_pandas().set_index("report_id").sort_index()
    )
    assert list(result[["split", "label"]].itertuples()) == list(
        expected[["split", "label"]].itertuples()
    )
    assert list(result["probability"]) == pytest.approx(
        list(expected["probability"]), abs=TOLERANCE
    )
    assert list(result["prediction"]) == list(result["probability"] > 0.5)


def test_multinomial_model_from_saved_dataset_matches_reference(
    spark, data_dir, duck, tmp_path
):
    df, matrix = build_term_dataset(
        duck, 500, features_sql.TFIDF_UNIGRAM_WEIGHTS, "weight", "target_3_p"
    )
    is_train = df["split"] == "train"
    weights, intercepts = fit_multinomial(
        matrix[is_train].to_numpy(), np.eye(3)[df["label"][is_train] + 1]
    )

    datasets.build_mda_dataset(spark, data_dir, str(tmp_path))
    result = classifiers.classify(
        spark,
        data_dir,
        models.THREE_WAY_DIRECTION,
        str(tmp_path),
        f"{tmp_path}/mda_dataset",
    )
    result = result.toArrow().to_pandas().sort_values("report_id")
    probabilities = result[["p_down", "p_flat", "p_up"]].to_numpy()
    assert probabilities == pytest.approx(
        softmax(matrix.to_numpy() @ weights + intercepts), abs=TOLERANCE
    )
    assert list(result["prediction"]) == list(probabilities.argmax(axis=1) - 1)

    accuracies = (
        (result["prediction"] == result["label"]).groupby(result["split"]).mean()
    )
    report = spark.read.parquet(f"{tmp_path}/three_way_direction_report").where(
        "line_name = 'accuracy'"
    )
    assert_rows_equal(report.select("split", "f1_score"), accuracies.items())


def test_term_weights_match_reference(spark, data_dir, duck):
    df, matrix = build_term_dataset(
        duck, 500, features_sql.TFIDF_UNIGRAM_WEIGHTS, "weight"
    )
    is_train = df["split"] == "train"
    weights, intercept = fit_l2(
        matrix[is_train].to_numpy(), df["label"][is_train].to_numpy()
    )
    expected = zip(
        [*matrix.columns, "(intercept)"],
        [*(matrix[is_train] > 0).sum(), is_train.sum()],
        [*weights, intercept],
    )
    assert {
        term: values
        for term, *values in classifiers.term_weights_l2(spark, data_dir).collect()
    } == {
        term: [doc_freq, pytest.approx(weight, abs=TOLERANCE)]
        for term, doc_freq, weight in expected
    }


def test_model_comparison_metrics_match_reference(spark, data_dir, duck, tmp_path):
    metrics = {
        row[:2]: row
        for row in classifiers.model_comparison(
            spark, data_dir, str(tmp_path)
        ).collect()
    }
    assert len(metrics) == 18
    for model in models.MODELS:
        reference_df = best_predictions(duck, model)
        majority_class = (
            reference_df["label"][reference_df["split"] == "train"].mean() > 0.5
        )
        for split, split_df in reference_df.groupby("split"):
            row, (lower, upper) = metrics[model.name, split], accuracy_range(split_df)
            assert (row.filings, row.positives) == (
                len(split_df),
                split_df["label"].sum(),
            )
            assert row.baseline_accuracy == pytest.approx(
                np.mean(split_df["label"] == majority_class)
            )
            assert lower <= row.accuracy <= upper
    report_df = spark.read.parquet(f"{tmp_path}/model_reports").where(
        "line_name = 'macro avg'"
    )
    expected = [(*key, row.macro_f1) for key, row in metrics.items()]
    assert_rows_equal(report_df.select("model_name", "split", "f1_score"), expected)


def test_slice_search_retrains_at_each_position(spark, data_dir, duck):
    results = classifiers.slice_position_search(spark, data_dir).collect()
    assert sorted(row.slice_start for row in results) == [
        500,
        7500,
        22500,
        42080,
        45500,
        46000,
        56500,
        60500,
    ]
    for row in results:
        sql = features_sql.tfidf_weights_sql(
            row.slice_start, row.slice_start + 3000, [1]
        )
        filings, matrix = build_term_dataset(duck, row.slice_start, sql, "weight")
        assert row.vocabulary_size == matrix.shape[1]
        for split, split_df in fit_and_predict(filings, matrix).groupby("split"):
            lower, upper = accuracy_range(split_df)
            assert (
                row[f"{split}_filings"] == len(split_df)
                and lower <= row[f"{split}_accuracy"] <= upper
            )


def test_holdout_split_covers_all_complete_filings(spark, data_dir, duck):
    splits_df = features.holdout_split(spark, data_dir)
    complete_filings = duck.sql(
        f"SELECT report_id, target_3 FROM ({features_sql.MODEL_INPUT_ROWS})"
    ).fetchall()
    assert_rows_equal(splits_df.drop("split"), complete_filings)
    assert splits_df.where("split = 'test'").count() == -(-splits_df.count() // 4)


def test_saved_model_scores_raw_files_same_as_stored_filings(
    spark, data_dir, duck, tmp_path
):
    scored_df = classifiers.score_new_filings(spark, data_dir, str(tmp_path))
    annual_sql = f"SELECT file_path, ticker FROM ({ingest_sql.LANDED_FILINGS}) WHERE report_type = '10-K'"
    assert_rows_equal(
        scored_df.select("file_path", "ticker"), duck.sql(annual_sql).fetchall()
    )

    expected = best_predictions(duck, models.TFIDF_UNIGRAMS)["probability"]
    texts = dict(
        read_table(spark, data_dir, "reports")
        .select("report_id", "full_content")
        .collect()
    )
    header = "\nCONFORMED SUBMISSION TYPE: 10-K"
    files = [
        (f"{report_id}/cik.txt", None, texts[report_id] + header)
        for report_id in expected.index
    ]
    new_data_dir = append_table_files(
        tmp_path / "new",
        filing_files=[*files, ("short/cik.txt", None, header)],
        companies=[company_row("A", "cik")],
        watchlist=[("A", "main")],
    )
    scored_rows = classifiers.score_new_filings(
        spark, new_data_dir, model_path=f"{tmp_path}/word_classifier"
    ).collect()
    scores = {row.file_path: row for row in scored_rows}
    assert scores["short/cik.txt"][2:] == (0, None, None)
    assert [scores[path].probability for path, _, _ in files] == pytest.approx(
        list(expected), abs=TOLERANCE
    )


def train(spark, rows, objective=Objective(), **options):
    indexed_rows = [(i, *row) for i, row in enumerate(rows)]
    documents = spark.createDataFrame(
        indexed_rows, "id int, split string, label int, text string"
    )
    stop_words = spark.createDataFrame([("the",)], "word string")
    return TextClassifier.train(
        documents, stop_words, TermFeatures((1, 2), tfidf=False), objective, **options
    )


@pytest.mark.parametrize("by_join", [False, True])
def test_holdout_texts_are_scored_without_leaking_into_training(
    spark, request, by_join
):
    if by_join:
        request.getfixturevalue("nothing_fits")
    rows = [("train", 1, "The sales, the GAIN"), ("train", 0, "the sales loss")] * 5 + [
        ("train", 0, "rare")
    ] * 4
    model, predictions = train(
        spark, rows + [("test", 1, "gain gain novel"), ("test", 0, "rare loss")] * 6
    )
    terms = {row.term for row in model.vocabulary.terms.collect()}
    assert terms == {"sales", "gain", "loss", "sales gain", "sales loss"}
    assert (
        predictions.count() == 26 and predictions.where("prediction != label").isEmpty()
    )


def test_max_fit_rows_keeps_full_vocabulary_and_scores_all_rows(spark, tmp_path):
    rows = [
        ("train", i % 2, f"{('loss', 'gain')[i % 2]} firm{i % 100}") for i in range(500)
    ]
    model, predictions = train(spark, rows, max_fit_rows=40)
    assert model.vocabulary.size == model.vocabulary.terms.count() == 202
    assert (
        model.classifier.model.numFeatures < 120 and model.term_weights().count() == 203
    )
    assert predictions.where("prediction = label AND known_terms = 3").count() == 500

    model.save(str(tmp_path / "model"))
    texts = spark.createDataFrame(
        [(i, text) for i, (_, _, text) in enumerate(rows)], "id int, text string"
    )
    reloaded_predictions = TextClassifier.load(spark, str(tmp_path / "model")).predict(
        texts
    )
    assert_rows_equal(
        reloaded_predictions.select("id", chance_of(1)),
        predictions.select("id", chance_of(1)),
    )


def test_walk_forward_backtest_has_no_lookahead_bias(spark, data_dir, duck, tmp_path):
    filings = duck.sql(
        f"""SELECT report_id, year(publication_date) AS year, year(quote_date) AS known, target_3 AS label,
                   mda[501:3500] AS text, close_day_after_3 / nullif(close_day_before, 0) - 1 AS price_return
            FROM ({features_sql.COMPLETE_ANNUAL_FILINGS}) JOIN ({prices_sql.CLOSES_AFTER_PUBLICATION}) USING (report_id)
            WHERE horizon = 3 AND length(mda) > 500 ORDER BY 1"""
    ).df()
    stop_words = set(
        duck.sql("SELECT word FROM stop_words WHERE list_name = 'model'").df()["word"]
    )
    counts = pd.DataFrame(
        [Counter(re.findall(r"\w\w+", text.lower())) for text in filings["text"]]
    ).fillna(0)
    counts = counts.drop(columns=list(stop_words), errors="ignore")

    trades = (
        backtest.walk_forward_backtest(spark, data_dir, str(tmp_path))
        .orderBy("report_id")
        .toArrow()
        .to_pandas()
    )
    yearly_metrics = (
        spark.read.parquet(f"{tmp_path}/backtest_years")
        .toArrow()
        .to_pandas()
        .set_index("test_year")
    )
    assert (
        list(trades["report_id"]) == list(filings["report_id"])
        and trades["position"].notna().any()
    )
    for year, year_df in trades.groupby("test_year"):
        is_train = filings["known"] < year
        doc_freqs = (counts[is_train] > 0).sum().loc[lambda freq: freq >= 5]
        assert set(zip(year_df["train_filings"], year_df["vocabulary_size"])) == {
            (is_train.sum(), len(doc_freqs))
        }
        if filings["label"][is_train].nunique() < 2:
            assert (
                year_df[["probability", "position", "strategy_return"]]
                .isna()
                .all(axis=None)
            )
            continue
        matrix = counts[doc_freqs.index] * (
            np.log((1 + is_train.sum()) / (1 + doc_freqs)) + 1
        )
        matrix = matrix.div(np.linalg.norm(matrix, axis=1), axis=0).fillna(0)
        reference_df = fit_and_predict(
            filings.assign(split=np.where(is_train, "train", "")), matrix
        )[filings["year"] == year]
        assert list(year_df["probability"]) == pytest.approx(
            list(reference_df["probability"]), abs=TOLERANCE
        )
        returns = (
            np.where(year_df["probability"] > 0.5, 1, -1) * reference_df["price_return"]
        )
        assert list(year_df["strategy_return"]) == pytest.approx(
            list(returns), nan_ok=True
        )
        accuracy = np.mean((year_df["position"] == 1) == reference_df["label"])
        expected = (
            len(year_df),
            accuracy,
            returns.mean(),
            reference_df["price_return"].mean(),
        )
        assert tuple(yearly_metrics.loc[year]) == pytest.approx(expected)


def test_empty_vocabulary_fits_intercept_only(spark):
    model, predictions = train(
        spark,
        [("train", label, "the") for label in (1, 1, 1, 0)] + [("test", 0, "new")],
    )
    assert_rows_equal(
        predictions.select(chance_of(1), "prediction"), [(0.75, 1)] * 5, tolerance=1e-6
    )
    assert_rows_equal(
        model.term_weights(), [("(intercept)", 4, np.log(3))], tolerance=1e-6
    )


@pytest.mark.parametrize("wordy_class", [-1, 0, 1])
def test_multinomial_fit_converges_when_only_one_class_has_terms(spark, wordy_class):
    labels = [-1, 0, 1] * 6
    rows = [
        ("train", label, "gain" if label == wordy_class else "") for label in labels
    ]
    counts = np.array([[label == wordy_class] for label in labels], float)
    weights, intercepts = fit_multinomial(counts, np.eye(3)[np.add(labels, 1)])
    _, predictions = train(spark, rows, Objective(multinomial=True))
    probabilities = np.array(
        predictions.orderBy("id").select(*map(chance_of, (-1, 0, 1))).collect()
    )
    assert probabilities == pytest.approx(
        softmax(counts @ weights + intercepts), abs=TOLERANCE
    )


def test_class_absent_from_training_has_zero_probability(spark):
    rows = [("train", -1, "a"), ("train", 1, "a"), ("test", 0, "a")]
    _, predictions = train(spark, rows, Objective(multinomial=True))
    assert_rows_equal(
        predictions.select(*map(chance_of, (-1, 0, 1)), "prediction"),
        [(0.5, 0.0, 0.5, -1)] * 3,
    )


def test_single_training_class_predicts_null_before_and_after_reload(spark, tmp_path):
    model, predictions = train(
        spark, [("train", 1, "net gain")] * 5 + [("test", 0, "net loss")]
    )
    assert_rows_equal(
        predictions.select(chance_of(1), "prediction"), [(None, None)] * 6
    )
    assert model.term_weights().isEmpty()
    model.save(str(tmp_path / "model"))
    loaded_model = TextClassifier.load(spark, str(tmp_path / "model"))
    assert_rows_equal(
        loaded_model.predict(spark.range(1).withColumn("text", lit("net"))),
        [(0, 1, None, None)],
    )


@pytest.mark.parametrize("n_rows, width, tasks", [(40, 50, 1), (800, 2, 8)])
def test_fit_uses_more_partitions_only_when_data_size_exceeds_gradient_size(
    spark, monkeypatch, n_rows, width, tasks
):
    fit_inputs = []
    monkeypatch.setattr(logistic, "MIN_VALUES_PER_TASK", 100)
    monkeypatch.setattr(
        logistic.LogisticRegression, "fit", lambda _, df: fit_inputs.append(df)
    )
    features = array_to_vector(array_repeat(col("id") / n_rows, width)).alias(
        "features"
    )
    Classifier.fit(
        spark.range(n_rows, numPartitions=8).select(
            (col("id") % 2).alias("label"), features
        ),
        Objective(),
    )
    assert fit_inputs[0].rdd.getNumPartitions() == tasks


@pytest.mark.parametrize("tasks", [1, 3])
def test_high_dimensional_model_matches_reference_without_gradient_aggregation(
    spark, monkeypatch, tasks
):
    monkeypatch.setattr(logistic, "_fitting_tasks", lambda *_: tasks)
    monkeypatch.setattr(
        logistic.LogisticRegression,
        "fit",
        lambda *_: pytest.fail("This solver sends gradients."),
    )
    rng = np.random.default_rng(5)
    counts = rng.poisson(3 / np.arange(1, 30_001), (12, 30_000)).astype(float)
    counts[1], counts[2] = counts[0], 0
    labels = np.arange(12) % 3 == 0
    vectors = [
        Vectors.sparse(len(row), np.flatnonzero(row), row[row > 0])
        for row in counts[:-1]
    ]
    examples = zip(
        np.where(labels, 4, -1).tolist(), [*vectors, Vectors.dense(counts[-1])]
    )
    train_df = spark.createDataFrame(examples, ["label", "features"])
    classifier = Classifier.fit(train_df, Objective())
    weights, intercept = fit_l2(counts, labels.astype(float))
    assert classifier.model.coefficients.toArray() == pytest.approx(weights, abs=1e-4)
    probabilities = [
        prob for (prob,) in classifier.predict(train_df).select(chance_of(4)).collect()
    ]
    assert probabilities == pytest.approx(
        sigmoid(counts @ weights + intercept), abs=1e-4
    )


def test_trigram_model_trains_without_gradient_aggregation_and_reloads(
    spark, data_dir, duck, tmp_path, monkeypatch
):
    monkeypatch.setattr(logistic, "MIN_ROW_SPAN_WIDTH", 1, raising=False)
    monkeypatch.setattr(
        logistic.LogisticRegression,
        "fit",
        lambda *_: pytest.fail("This solver sends gradients."),
    )
    model = models.BOW_TRIGRAMS
    training_set = classifiers.TrainingSet.prepare(spark, data_dir, [model])
    training_set.train_on_terms(model)[0].save(str(tmp_path / "model"))
    scored_df = TextClassifier.load(spark, str(tmp_path / "model")).predict(
        training_set.documents(model)
    )
    probabilities = [
        prob
        for (prob,) in scored_df.orderBy("report_id").select(chance_of(1)).collect()
    ]
    assert probabilities == pytest.approx(
        list(best_predictions(duck, model)["probability"]), abs=TOLERANCE
    )
