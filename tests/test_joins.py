"""Tests that joins above the broadcast limit spill to disk, salt skewed keys, and shuffle long text at most once."""

import subprocess
import sys
from pathlib import Path

import pytest
from pyspark.sql.functions import col, count_if, spark_partition_id

from filingwake.operators.event_study import with_closes
from filingwake.operators.joins import attach
from filingwake.operators.skew import ROWS_PER_SALT_SETTING, salted_join
from filingwake.plans import datasets, prices, words
from tests.feeds import january, quote_row
from tests.support import (
    assert_rows_equal,
    make_df,
    physical_plan,
    plan_nodes,
    settings,
    count_text_shuffles,
)

LARGE_JOIN_SCRIPT = """
from filingwake.operators.joins import attach
from filingwake.session import build_session

small = {"spark.driver.memory": "600m", "spark.sql.shuffle.partitions": "1", "spark.ui.enabled": "false"}
spark = build_session("local[1]", small)
narrow = spark.range(3_000_000).selectExpr("id", "id % 7 AS part", "id AS a", "id AS b", "id AS c", "id AS d")
print(attach(narrow.select("id", "part"), narrow, ["id", "part"]).selectExpr("count_if(a + b = c + d)").first()[0])
"""


def test_join_succeeds_when_input_exceeds_task_memory():
    command = [sys.executable, "-c", LARGE_JOIN_SCRIPT]
    result = subprocess.run(
        command, cwd=Path(__file__).parents[1], capture_output=True, timeout=300
    )
    assert result.stdout.split() == [b"3000000"], result.stderr[-2000:]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, keys_are_hot, how):
    left_df = spark.range(900).selectExpr(
        "id", "case when id < 600 then 1 when id < 800 then id end as key"
    )
    right_df = spark.createDataFrame(
        [(1, "a"), (1, "b"), (700, "c"), (None, "d")], "key long, value string"
    )
    joined_df = salted_join(left_df, right_df, ["key"], "id", how)
    assert "salt" in physical_plan(joined_df)
    assert_rows_equal(joined_df, left_df.join(right_df, "key", how))


def test_skewed_key_is_spread_across_partitions(spark, nothing_fits):
    skewed_df = spark.range(30_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    with settings(spark, {ROWS_PER_SALT_SETTING: "200"}):
        joined_df = attach(
            skewed_df, spark.range(30_000).toDF("key"), ["key"], spread=["id"]
        )
    partition_counts = (
        joined_df.groupBy(spark_partition_id())
        .agg(count_if(col("key") == 0).alias("hot"))
        .collect()
    )
    assert (
        sum(row.hot for row in partition_counts) == 10_000
        and max(row.hot for row in partition_counts) < 3_000
    )


@pytest.mark.parametrize(
    "job",
    [words.top_words_by_class, words.hashed_bigram_vectors, prices.event_study_prices],
)
def test_text_from_unbucketed_files_is_shuffled_once(spark, data_dir, job):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = job(spark, data_dir)
        assert count_text_shuffles(result) == 1 and "EvalPython" not in physical_plan(
            result
        )
        without_broadcast = result.toArrow()
    assert_rows_equal(without_broadcast, job(spark, data_dir))


def test_price_join_does_not_fan_out_revisions_with_same_id(spark, nothing_fits):
    filings = make_df(
        spark,
        "reports",
        [(1, "A", "10-K", january(3), None, text) for text in ("first", "revised")],
    )
    closes = with_closes(
        filings, make_df(spark, "daily_quotes", [quote_row(1, "A", 2, 5.0)])
    )
    assert_rows_equal(
        closes.select("full_content", "close_day_before"),
        [("first", 5.0), ("revised", 5.0)],
    )


def test_price_join_without_broadcast_is_sorted_by_publication_date(
    spark, data_dir, nothing_fits
):
    dates = (
        prices.event_study_prices(spark, data_dir)
        .toArrow()["publication_date"]
        .to_pylist()
    )
    assert dates == sorted(dates)


@pytest.mark.parametrize(
    "build", [datasets.build_full_text_dataset, datasets.build_mda_dataset]
)
def test_datasets_shuffle_text_once_and_are_not_recomputed(
    spark, data_dir, monkeypatch, build
):
    written_dfs, write_csv = [], datasets.write_csv
    monkeypatch.setattr(
        datasets,
        "write_csv",
        lambda df, *args: (written_dfs.append(df), write_csv(df, *args)),
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = build(spark, data_dir)
        shuffle_columns = [
            node.schema().fieldNames()
            for node in plan_nodes(written_dfs[0])
            if node.nodeName() == "Exchange"
        ]
        assert sum("pack" in names for names in shuffle_columns) == 1
        assert count_text_shuffles(
            written_dfs[0]
        ) == 0 and "ExistingRDD" not in physical_plan(written_dfs[0])
        assert physical_plan(written_dfs[0]).count(
            "EvalPython"
        ) <= 1 and "parquet" not in physical_plan(result)
