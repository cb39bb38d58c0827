"""Tests for importing legacy datasets written by pandas without filing IDs. All test filings are synthetic."""

from datetime import date

import pandas as pd
import pyarrow.parquet as pq
import pytest

from filingwake import cli
from filingwake.operators.event_study import CLOSE_COLUMNS, TARGET_COLUMNS
from filingwake.plans import (
    classifiers,
    datasets_sql,
    exploration,
    legacy,
    models,
    words_sql,
)
from filingwake.sources.csv import group_files_by_header, with_row_index, write_csv
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    append_table_files,
    open_duckdb,
)

FILING = {
    "ticker": "NA",
    "publication_date": "2024-02-01",
    "report_date": "2023-12-31",
    "report_type": "10-K",
}
PRICES = {
    **dict.fromkeys(CLOSE_COLUMNS, 0.1 + 0.2),
    **dict.fromkeys(TARGET_COLUMNS, 1.0),
}


def write_legacy_csv(path, rows, index=None):
    pd.DataFrame(rows, index=index).to_csv(path)
    return str(path)


def test_import_casts_types_and_assigns_unique_ids_to_duplicate_indexes(
    spark, tmp_path
):
    text = ' NA, "quoted" \\ \n\xe9 '
    full_text_paths = [
        write_legacy_csv(
            tmp_path / f"{i}.csv", [{**FILING, "full_content": content, **PRICES}], [7]
        )
        for i, content in enumerate([text, "NA", ""])
    ]
    empty_tokens_row = {
        **FILING,
        "full_content": [],
        "full_content_length": 0,
        "notes": "x",
        **PRICES,
    }
    tokens_path = write_legacy_csv(tmp_path / "tokens.csv", [empty_tokens_row])
    imported_df = legacy.import_datasets(
        spark, str(tmp_path / "out"), full_text_paths, tokens=[tokens_path]
    )
    assert_rows_equal(
        imported_df.select("dataset", "row_index", "content", "tokens"),
        [
            *(("full_text", 7, content, None) for content in (text, "NA", None)),
            ("tokens", 0, None, []),
        ],
    )
    common_values_df = imported_df.select(
        "ticker", "report_date", "close_day_before", "target_3"
    ).distinct()
    assert_rows_equal(
        common_values_df, [("NA", date(2023, 12, 31), 0.1 + 0.2, 1)], tolerance=0
    )
    assert (
        spark.read.parquet(f"{tmp_path}/out/full_text_dataset")
        .select("report_id")
        .distinct()
        .count()
        == 3
    )


def test_rejects_file_missing_required_columns(spark, tmp_path):
    with pytest.raises(ValueError, match="lacks the columns mda"):
        legacy.import_datasets(
            spark,
            mda=[
                write_legacy_csv(
                    tmp_path / "a.csv", [{**FILING, "full_content": "x", **PRICES}]
                )
            ],
        )


def test_parses_each_file_using_its_own_header(spark, tmp_path):
    folder = tmp_path / "old"
    filing = {**FILING, **PRICES, "MDA": "text"}
    (folder / "50% [a+b]").mkdir(parents=True)
    write_legacy_csv(
        folder / "10-K.csv",
        [{**filing, "target_1_index": 1, "target_10_index": 0}],
        [0],
    )
    write_legacy_csv(
        folder / "50% [a+b]" / "10-K {2}.csv",
        [{**filing, "target_10_index": 0, "target_1_index": 1}],
        [1],
    )
    write_legacy_csv(folder / "10-Q.csv", [filing], [2])
    write_legacy_csv(
        folder / "10-Q.csv.gz",
        [{"notes, v1.0": "x", "target_10_index": 1, **filing}],
        [3],
    )
    pd.DataFrame([filing], index=[4]).to_csv(
        folder / "excel.csv", encoding="utf-8-sig", lineterminator="\r\n"
    )
    (folder / "empty.csv").touch()
    assert sorted(map(len, group_files_by_header(spark, str(folder)).values())) == [
        1,
        1,
        1,
        2,
    ]

    legacy.import_datasets(spark, str(tmp_path), mda=[str(folder)])
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/mda_dataset").select(
            "report_id", "mda", "target_1_index", "target_10_index"
        ),
        [
            (i, "text", *labels)
            for i, labels in enumerate(
                [(1, 0), (1, 0), (None, None), (None, 1), (None, None)]
            )
        ],
    )


def test_duplicate_column_error_includes_file_name(spark, tmp_path):
    write_legacy_csv(tmp_path / "good.csv", [{**FILING, **PRICES, "MDA": "text"}])
    write_legacy_csv(
        tmp_path / "twice.csv", [{**FILING, **PRICES, "MDA": "text", "mda": "other"}]
    )
    with pytest.raises(ValueError, match="twice.csv has two columns"):
        legacy.read_legacy_mda(spark, str(tmp_path))


def test_exploratory_report_runs_on_imported_token_file(
    spark, small_data_dir, tmp_path
):
    duck = open_duckdb(small_data_dir)
    token_table = (
        duck.sql(datasets_sql.TOKEN_DATASET).to_arrow_table().drop("report_id")
    )
    path = write_legacy_csv(
        tmp_path / "tokens.csv",
        token_table.rename_columns({"tokens": "full_content"}).to_pylist(),
    )
    cli.main(
        ["import-datasets", "--tokens", path, "--output", str(tmp_path), "--show", "0"]
    )
    summary_df = exploration.exploratory_report(
        spark, str(tmp_path), token_dataset=f"{tmp_path}/token_dataset"
    )
    assert_matches_sql(summary_df, duck, words_sql.HEADLINE_FIGURES)


@pytest.mark.parametrize(
    "model",
    [models.TFIDF_UNIGRAMS, models.GENERATIVE_EMBEDDINGS_L1],
    ids=["terms", "vectors"],
)
def test_classifiers_train_on_imported_mda_file(spark, tmp_path, model):
    rows = [
        {
            **FILING,
            **PRICES,
            "target_3": label,
            "MDA": f"{word} " * 2000,
            "target_10_index": label,
            "target_1_index": 1 - label,
        }
        for label, word in [(1, "gain"), (0, "loss")] * 15
    ]
    legacy.import_datasets(
        spark, str(tmp_path), mda=[write_legacy_csv(tmp_path / "10-K.csv", rows)]
    )
    vectors = [("gain", "generative", [1.0]), ("loss", "generative", [-1.0])]
    data_dir = append_table_files(
        tmp_path / "data", stop_words=[], token_vectors=vectors
    )
    predictions = classifiers.classify(
        spark, data_dir, model, dataset=f"{tmp_path}/mda_dataset"
    )
    labels = [int(row[model.label]) for row in rows]
    assert_rows_equal(
        predictions.select("report_id", "label", "prediction"),
        zip(range(30), labels, labels),
    )


def test_imports_gzipped_csv_losslessly_into_zstd_parquet(spark, tmp_path):
    texts = [f'filing {i}, "quoted"\n' + "net sales rose " * 500 for i in range(6)]
    df = spark.createDataFrame(
        pd.DataFrame([{**FILING, "full_content": text, **PRICES} for text in texts])
    )
    write_csv(with_row_index(df.coalesce(1)), str(tmp_path / "files"), gzip=True)
    (csv_path,) = (tmp_path / "files").glob("part-*.csv.gz")
    assert (
        list(pd.read_csv(csv_path)["full_content"]) == texts
        and csv_path.stat().st_size < sum(map(len, texts)) / 10
    )

    imported_df = legacy.import_datasets(
        spark, str(tmp_path / "out"), [str(tmp_path / "files")]
    )
    assert_rows_equal(
        imported_df.select("row_index", "content"), list(enumerate(texts))
    )
    (parquet_path,) = (tmp_path / "out" / "full_text_dataset").glob("part-*.parquet")
    assert pq.read_metadata(parquet_path).row_group(0).column(0).compression == "ZSTD"
