"""Tests for shuffling rows in packed batches. All text is synthetic."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, spark_partition_id

from filingwake.operators import packing
from filingwake.operators.event_study import price_filings, price_filings_by_date
from filingwake.operators.packing import dealt_in_packs
from filingwake.plans import datasets
from filingwake.plans.prices import read_priced_filings
from filingwake.sources import buckets
from filingwake.sources.buckets import Buckets
from tests.feeds import january, quote_row
from tests.support import (
    assert_rows_equal,
    make_df,
    append_table_files,
    plan_nodes,
    count_text_shuffles,
)


@pytest.fixture
def rows(spark):
    return spark.range(300, numPartitions=2).selectExpr(
        "nullif(id % 250, 7) AS id",
        "if(id % 5 = 0, NULL, repeat('net sales \xe9\\n', int(id % 11))) AS full_content",
        "if(id % 7 = 0, NULL, array_repeat(nullif(string(id), '3'), int(id % 4))) AS tokens",
        "if(id % 3 = 0, NULL, struct(date'0001-01-01' + int(id) AS day, id / 7 AS close)) AS quote",
        "timestamp_micros(id * 1234567891) AS landed_at",
    )


@pytest.mark.parametrize("limit", [2_000, 2**20])
def test_packed_shuffle_preserves_rows_and_assigns_target_partitions(
    rows, monkeypatch, limit
):
    monkeypatch.setattr(packing, "HELD_BYTES", limit)
    monkeypatch.setattr(packing, "PACK_BYTES", limit // 4)
    partition_id = pmod(F.hash("id"), lit(5))
    shuffled_df = dealt_in_packs(rows, 5, partition_id)
    assert shuffled_df.dtypes == rows.dtypes
    assert_rows_equal(
        shuffled_df.select("*", spark_partition_id()).collect(),
        rows.select("*", partition_id).collect(),
        tolerance=0,
    )
    assert dealt_in_packs(rows.limit(0), 5, partition_id).isEmpty()


def test_bucketed_write_uses_single_packed_shuffle(spark, rows, tmp_path, monkeypatch):
    shuffled_dfs = []
    monkeypatch.setattr(
        buckets,
        "dealt_in_packs",
        lambda *args: shuffled_dfs.append(dealt_in_packs(*args)) or shuffled_dfs[0],
    )
    texts_df = rows.select("id", "full_content")
    Buckets("id", 3).write(texts_df, str(tmp_path / "table"))
    assert (
        count_text_shuffles(shuffled_dfs[0]) == 0
        and sum(node.nodeName() == "Exchange" for node in plan_nodes(shuffled_dfs[0]))
        == 1
    )
    assert len(list(tmp_path.glob("table/part-*"))) == 3
    assert_rows_equal(
        Buckets("id", 3).read(
            spark, str(tmp_path / "table"), "id bigint, full_content string"
        ),
        texts_df,
    )


@pytest.mark.parametrize("by_join", [False, True])
def test_priced_filings_are_range_partitioned_by_date_without_shuffling_unpacked_text(
    spark, request, by_join
):
    if by_join:
        request.getfixturevalue("nothing_fits")
    texts = [None, "", "net sales \xe9\n" * 50]
    rows = [
        (key, "AB"[key % 2], "10-K", january(1 + key * 7 % 28), None, texts[key % 3])
        for key in range(60)
    ]
    filings_df = make_df(spark, "reports", rows)
    quotes_df = make_df(
        spark,
        "daily_quotes",
        [quote_row(day, "AB"[day % 2], day, float(day)) for day in range(3, 30)],
    )
    priced_df = price_filings_by_date(filings_df, quotes_df)
    expected_df = price_filings(filings_df, quotes_df)
    assert count_text_shuffles(priced_df) == 0
    actual = (
        priced_df.sortWithinPartitions("publication_date")
        .select(expected_df.columns)
        .collect()
    )
    assert_rows_equal(actual, expected_df.collect())
    assert [row.publication_date for row in actual] == sorted(
        row.publication_date for row in actual
    )


@pytest.mark.parametrize("crowded", [False, True])
def test_quotes_are_shuffled_twice_only_for_skewed_tickers(spark, request, crowded):
    if crowded:
        request.getfixturevalue("keys_are_hot")
    filings_df = make_df(
        spark,
        "reports",
        [(key, "AB"[key], "10-K", january(10), None, "text") for key in (0, 1)],
    )
    duplicate_quotes = [
        quote_row(key, "A", (5, 25)[key % 2], key + 1.0) for key in reversed(range(20))
    ]
    priced_df = price_filings_by_date(
        filings_df,
        make_df(spark, "daily_quotes", [*duplicate_quotes, quote_row(20, "B", 5, 7.0)]),
    )
    exchange_columns = [
        node.schema().fieldNames()
        for node in plan_nodes(priced_df)
        if node.nodeName() == "Exchange"
    ]
    assert (
        sum(
            {"day", "salt"} <= set(names) and len(names) > 3
            for names in exchange_columns
        )
        == 1
    )
    assert sum("undated_id" in names for names in exchange_columns) == crowded
    assert_rows_equal(
        priced_df.select("close_day_before", "close_day_after_1"),
        [(1.0, 2.0), (7.0, None)],
    )


@pytest.mark.parametrize("by_join", [False, True])
def test_unbucketed_filings_are_priced_without_shuffling_unpacked_text(
    spark, request, tmp_path, by_join
):
    if by_join:
        request.getfixturevalue("nothing_fits")
    template = "Item 7. Management Discussion and Analysis of Financial {} Item 7A. Quantitative"
    reports = [
        (
            key,
            "ABC"[key % 3],
            "10-K",
            january(1 + key * 5 % 28),
            None,
            template.format(key),
        )
        for key in range(60)
    ]
    quotes = [
        quote_row(key, "AB"[key % 2], 3 + key % 26, float(key)) for key in range(40)
    ]
    data_dir = append_table_files(tmp_path, reports=reports, daily_quotes=quotes)
    mda_df = datasets.mda_dataset(spark, data_dir)
    exchange_columns = [
        node.schema().fieldNames()
        for node in plan_nodes(mda_df)
        if node.nodeName() == "Exchange"
    ]
    assert (
        count_text_shuffles(mda_df) == 0
        and sum("pack" in names for names in exchange_columns) == by_join
    )
    expected = (
        datasets.with_mda(read_priced_filings(spark, data_dir))
        .select(mda_df.columns)
        .collect()
    )
    assert expected and all(row.mda == f" {row.report_id} " for row in expected)
    assert_rows_equal(mda_df, expected)


def test_small_arrow_tables_are_coalesced(monkeypatch):
    arrow_table = pa.table({"id": range(10)})
    monkeypatch.setattr(packing, "PACK_BYTES", 3 * arrow_table.nbytes)
    assert [
        len(table) for table in packing._coalesce_tables(iter([arrow_table] * 7))
    ] == [30, 30, 10]
