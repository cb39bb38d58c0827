"""Test that bucketing avoids shuffling filing text and that clustering enables data skipping during loads."""

from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import isnotnull

from filingwake.operators.quote_history import deduplicate_quotes
from filingwake.plans import (
    ingest,
    priced_store,
    priced_store_sql,
    prices,
    prices_sql,
    words,
    words_sql,
)
from filingwake.plans.warehouse import Warehouse
from filingwake.sources import buckets as buckets_module
from filingwake.sources import table as table_module
from filingwake.sources.buckets import NUM_BUCKETS_CONFIG_KEY
from filingwake.sources.catalog import open_table
from filingwake.sources.table import Table
from tests.feeds import candle_response, january, quote_row
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    make_df,
    append_table_files,
    open_duckdb,
    physical_plan,
    plan_nodes,
    settings,
    count_text_shuffles,
)


@pytest.fixture(scope="module")
def loaded_dir(spark, small_data_dir, tmp_path_factory):
    """Load the source tables into a warehouse with fewer buckets than the session has shuffle partitions."""
    warehouse_dir = tmp_path_factory.mktemp("loaded")
    with settings(spark, {NUM_BUCKETS_CONFIG_KEY: "3"}):
        for name in ("reports", "daily_quotes"):
            Warehouse(spark, small_data_dir, str(warehouse_dir)).table(name)
    lookup_tables = {
        name: pq.read_table(f"{small_data_dir}/{name}.parquet")
        for name in ("stop_words", "noun_lexicon")
    }
    return append_table_files(warehouse_dir, **lookup_tables)


@pytest.mark.parametrize(
    "job, sql, shuffles",
    [
        (words.top_words_by_class, words_sql.TOP_WORDS, 0),
        (words.class_only_words, words_sql.CLASS_ONLY_WORDS, 0),
        (words.top_bigrams_by_class, words_sql.TOP_BIGRAMS, 0),
        (words.hashed_bigram_vectors, words_sql.HASHED_BIGRAM_VECTORS, 0),
        (prices.event_study_prices, prices_sql.EVENT_STUDY_PRICES, 1),
    ],
    ids=["words", "one-sided words", "pairs", "vectors", "sorted filings"],
)
def test_bucketed_text_is_shuffled_only_for_sorting(
    spark, loaded_dir, small_data_dir, job, sql, shuffles
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = job(spark, loaded_dir)
        assert count_text_shuffles(
            result_df
        ) == shuffles and "EvalPython" not in physical_plan(result_df)
        assert_matches_sql(result_df, open_duckdb(small_data_dir), sql)


def test_stored_close_prices_join_filings_without_exchange(
    spark, loaded_dir, small_data_dir
):
    result_df = priced_store.bucketed_event_study(spark, loaded_dir, loaded_dir)
    assert "Exchange" not in physical_plan(result_df) and "Window" not in physical_plan(
        result_df
    )
    assert_matches_sql(
        result_df, open_duckdb(small_data_dir), priced_store_sql.FILINGS_WITH_TARGETS
    )
    assert (
        count_text_shuffles(
            priced_store.bucketed_word_study(spark, loaded_dir, loaded_dir)
        )
        == 0
    )
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_stored_close_prices_are_reused_until_invalidated_by_load(spark, tmp_path):
    tables = {
        "daily_quotes": [quote_row(1, "A", 2, 2.0)],
        "reports": [(1, "A", "10-K", january(3), january(1))],
    }
    input_dir = append_table_files(
        tmp_path / "data",
        **tables,
        candle_responses=[candle_response(1, "A", {5: 5.0})],
    )
    for _ in range(2):
        assert (
            priced_store.bucketed_event_study(spark, input_dir, str(tmp_path))
            .first()
            .close_day_after_1
            is None
        )
    ingest.load_quotes_to_table(spark, input_dir, str(tmp_path))
    assert (
        priced_store.bucketed_event_study(spark, input_dir, str(tmp_path))
        .first()
        .close_day_after_1
        == 5.0
    )
    assert len(list(tmp_path.glob("filing_closes/reports-*"))) == 2


def texts(spark, ids, text):
    return spark.createDataFrame(
        [(key, text) for key in ids], "id bigint, full_content string"
    )


def assert_join_without_shuffle(spark, table, expected):
    joined_df = table.read().join(spark.range(100).repartition(2).hint("merge"), "id")
    assert count_text_shuffles(joined_df) == 0
    assert_rows_equal(joined_df, expected.items())


def test_bucketing_is_preserved_across_updates_snapshots_and_rebucketing(
    spark, tmp_path, monkeypatch
):
    table = Table(
        spark,
        f"{tmp_path}/the firm's table",
        "id bigint, full_content string",
        ["id"],
        bucketed_by="id",
    )
    table.create_if_absent(lambda: texts(spark, range(40), "first"))
    table.update(texts(spark, [1, 2, 3], "second"))
    table.insert(texts(spark, range(40, 60), "later"))
    table.update(texts(spark, [3, 41], None))
    expected = dict(enumerate(["first"] * 40 + ["later"] * 20)) | {
        1: "second",
        2: "second",
        3: None,
        41: None,
    }
    assert_join_without_shuffle(spark, table, expected)

    initial_bucket_count = table.buckets.count
    monkeypatch.setattr(buckets_module, "BUCKET_BYTES", 800)
    table.compact()
    assert table.buckets.count > initial_bucket_count
    with settings(spark, {NUM_BUCKETS_CONFIG_KEY: "2"}):
        table.compact()
    table.insert(texts(spark, [60], "last"))
    assert table.buckets.count == 2
    assert_join_without_shuffle(spark, table, expected | {60: "last"})
    assert_join_without_shuffle(
        spark, table.before(1), dict.fromkeys(range(40), "first")
    )


def test_bucket_count_increases_as_table_grows(spark, tmp_path, monkeypatch):
    table = Table(
        spark, str(tmp_path), "id bigint, full_content string", ["id"], bucketed_by="id"
    )
    with settings(spark, {NUM_BUCKETS_CONFIG_KEY: "1"}):
        table.create_if_absent(lambda: texts(spark, range(10), "text"))
    monkeypatch.setattr(
        buckets_module,
        "BUCKET_BYTES",
        table.stored_bytes * 2.5 / buckets_module.MAX_GROWTH_FACTOR,
    )
    table.insert(texts(spark, range(10, 20), "text"))
    with settings(spark, {NUM_BUCKETS_CONFIG_KEY: "1"}):
        table.insert(texts(spark, range(20, 30), "text"))
    assert table.buckets.count == 1 and not (tmp_path / "_snapshots").exists()

    table.insert(texts(spark, range(30, 40), "text"))
    assert table.buckets.count > 1
    assert_join_without_shuffle(spark, table, dict.fromkeys(range(40), "text"))
    assert_rows_equal(table.changes(since=3), texts(spark, range(30, 40), "text"))


def test_unbucketed_table_is_readable_and_bucketed_on_compaction(spark, tmp_path):
    unbucketed_table = Table(
        spark, str(tmp_path), "id bigint, full_content string", ["id"]
    )
    table = replace(
        unbucketed_table.create_if_absent(lambda: texts(spark, range(9), "old")),
        bucketed_by="id",
    )
    table.insert(texts(spark, [9], "old"))
    assert table.buckets is None and table.read().count() == 10
    table.compact()
    assert_join_without_shuffle(spark, table, dict.fromkeys(range(10), "old"))


def count_scanned_rows(df):
    """Run the query and return the number of rows decoded by its Parquet scans. The plan must have no shuffles."""
    df.collect()
    scans = [
        node for node in plan_nodes(df) if node.nodeName().startswith("Scan parquet")
    ]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


@pytest.mark.parametrize(
    "numbers",
    [[1234], [3, 1000, 1998], range(500, 800)],
    ids=["one", "far apart", "a range"],
)
def test_loading_few_tickers_skips_most_row_groups(
    spark, tmp_path, monkeypatch, numbers
):
    monkeypatch.setattr(table_module, "ROW_GROUP_BYTES", 30_000)
    existing_df = spark.range(60_000).selectExpr(
        "id AS quote_id",
        "printf('T%04d', id % 2000) AS ticker",
        "date'2024-01-01' + int(id div 2000) AS quote_date",
    )
    existing_df.write.parquet(f"{tmp_path}/data/daily_quotes.parquet")
    tickers = [f"T{number:04}" for number in numbers]
    responses = [
        candle_response(key, ticker, {30: 1.0, 31: 2.0})
        for key, ticker in enumerate(tickers)
    ]
    loaded_df = ingest.load_quotes_to_table(
        spark,
        append_table_files(tmp_path / "data", candle_responses=responses),
        str(tmp_path),
    )
    added_df = loaded_df.where(isnotnull("response_id")).select("ticker", "quote_date")
    assert_rows_equal(added_df, [(ticker, january(31)) for ticker in tickers])

    batch_df = make_df(
        spark, "daily_quotes", [quote_row(1, ticker, 30, 1.0) for ticker in tickers]
    )
    scanned_count = count_scanned_rows(
        open_table(spark, str(tmp_path), "daily_quotes").around(batch_df).read()
    )
    assert 31 * len(tickers) <= scanned_count <= 31 * len(tickers) + 8_000


def test_bloom_filters_skip_buckets_without_matching_ticker(spark, tmp_path):
    filings_df = make_df(
        spark, "reports", [(key, f"{key:X}", "10-K", january(2)) for key in range(8000)]
    )
    with settings(spark, {NUM_BUCKETS_CONFIG_KEY: "16"}):
        table = open_table(spark, str(tmp_path), "reports").create_if_absent(
            lambda: filings_df
        )
    assert (
        1
        <= count_scanned_rows(table.around(filings_df.where("ticker = 'ABC'")).read())
        <= 8000 / 8
    )


def test_key_lookup_reads_only_matching_files(spark, tmp_path):
    table = Table(
        spark,
        f"{tmp_path}/100% full",
        "id bigint, full_content string",
        ["id"],
        bucketed_by="id",
    )
    with settings(spark, {NUM_BUCKETS_CONFIG_KEY: "10"}):
        table.create_if_absent(lambda: texts(spark, range(1000), "first"))
    table.insert(texts(spark, range(1000, 2000), "later"))
    table.update(texts(spark, [7, 8], "revised"))
    keys_df = texts(spark, [7, 1500, 9999], None).select("id")
    assert_rows_equal(
        table.holding(keys_df).read().join(keys_df, "id"),
        [(7, "revised"), (1500, "later")],
    )
    assert 2 <= count_scanned_rows(table.before(2).holding(keys_df).read()) <= 300
    assert table.holding(keys_df.limit(0)).read().isEmpty()


@pytest.mark.parametrize("crowded", [False, True])
def test_quotes_are_deduplicated_and_clustered_in_same_shuffle(
    spark, tmp_path, monkeypatch, request, crowded
):
    request.getfixturevalue("keys_are_hot" if crowded else "nothing_fits")
    spark.range(900).selectExpr(
        "899 - id AS quote_id",
        "if(id % 4 = 0, 'HOT', printf('T%02d', id % 37)) AS ticker",
        "if(id % 50 = 0, NULL, date'2023-12-29' + int(id % 7)) AS quote_date",
        "double(id) AS close_price",
    ).write.parquet(f"{tmp_path}/data/daily_quotes.parquet")
    written_dfs = []
    original_parquet = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda self, path: written_dfs.append(self._df) or original_parquet(self, path),
    )
    stored_df = (
        Warehouse(spark, f"{tmp_path}/data", str(tmp_path)).table("daily_quotes").read()
    )
    assert physical_plan(written_dfs[0]).count("Exchange rangepartitioning") == 1
    assert physical_plan(written_dfs[0]).count("Exchange hashpartitioning") == crowded
    expected_df = deduplicate_quotes(
        open_table(spark, f"{tmp_path}/data", "daily_quotes").read()
    )
    assert_rows_equal(stored_df.select(expected_df.columns), expected_df.collect())
    files = sorted(tmp_path.glob("daily_quotes.parquet/batch=0/year=2024/part-*"))
    tickers = [
        ticker
        for path in files
        for ticker in pq.ParquetFile(path).read()["ticker"].to_pylist()
    ]
    assert len(files) > 1 and tickers == sorted(tickers)
