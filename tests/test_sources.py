import csv
import os
import random
from datetime import date

import pytest
from pyspark.sql.functions import lit, nullif

from filingwake.plans import datasets, ingest
from filingwake.sources import folder as folder_module
from filingwake.sources import table as table_module
from filingwake.sources.catalog import read_folder_feed, read_table
from filingwake.sources.csv import export_dated_csv, read_indexed_csv
from filingwake.sources.files import write_parquet_atomically
from filingwake.sources.table import Table
from tests.support import assert_rows_equal, append_table_files, physical_plan, settings


def csv_edge_case_texts():
    """Return synthetic strings that cover common CSV quoting and parsing edge cases."""
    rng = random.Random(4)
    fragments = [
        '"',
        '""',
        ",",
        "\\",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "#",
        "a",
        "\0",
        "\ufeff",
        "\u2028",
        "\U0001f4c8",
    ]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(1, 7))) for _ in range(2000)
    ]
    return [None, "", "null", "\\N", "x" * 3_000_000, *fragments, *random_texts]


def read_with_python(csv_dir):
    csv.field_size_limit(2**30)
    tables = []
    for path in sorted(csv_dir.glob("part-*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            tables.append(list(csv.reader(file)))
    return tables[0][0], [row for table in tables for row in table[1:]]


def test_csv_export_round_trips_exactly(spark, tmp_path):
    rows = [(text, i, i / 7, text) for i, text in enumerate(csv_edge_case_texts())]
    df = spark.createDataFrame(
        rows, "first string, id bigint, value double, last string"
    )
    assert_rows_equal(
        export_dated_csv(df, str(tmp_path), "texts", date(2024, 3, 9)),
        rows,
        tolerance=0,
    )

    header, written_rows = read_with_python(tmp_path / "texts_09-03-2024")
    assert header == df.columns
    assert_rows_equal(
        [(row[0], int(row[1]), row[3]) for row in written_rows],
        [(a or "", i, b or "") for a, i, _, b in rows],
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_reads_legacy_csv_from_non_spark_writer(spark, tmp_path, line_end):
    texts = [' a, "b" \\', "two\nlines", "lone\rreturn", "\xe9\u2028", ""]
    with (tmp_path / "legacy.csv").open("w", newline="", encoding="utf-8") as file:
        rows = [
            ["", "day", "target", "name", "text"],
            *[[7, "2024-01-31", "-1.0", text, text] for text in texts],
        ]
        csv.writer(file, lineterminator=line_end).writerows(rows)
    assert_rows_equal(
        read_indexed_csv(
            spark,
            str(tmp_path),
            "day date, target int, name string NOT NULL, text string",
        ),
        [(date(2024, 1, 31), -1, text, text or None) for text in texts],
    )


@pytest.mark.parametrize(
    "line_feed, is_split", [(" ", True), ("\n", False)], ids=["one line", "many lines"]
)
def test_large_legacy_csv_is_split_only_without_multiline_records(
    spark, tmp_path, line_feed, is_split
):
    texts = [text.replace("\n", line_feed) for text in csv_edge_case_texts() if text]
    with (tmp_path / "legacy.csv").open("w", newline="", encoding="utf-8") as file:
        writer = csv.writer(file, lineterminator="\n", quoting=csv.QUOTE_NONNUMERIC)
        writer.writerows([["", "text"], *enumerate(texts)])
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "200k"}):
        df = read_indexed_csv(spark, str(tmp_path), "text string")
        assert (df.rdd.getNumPartitions() > 1) == is_split
        assert_rows_equal(df, [(text,) for text in texts])


def test_token_literals_are_parsed_without_executing_code(spark, tmp_path):
    marker = tmp_path / "ran"
    # The last value simulates a code injection attempt.
    literals = ["['net', 'long-term', '10', 'net']", "[]", f"open('{marker}', 'w')"]
    with (tmp_path / "tokens.csv").open("w", newline="") as file:
        rows = [
            ["", "report_id", "report_type", "tokens"],
            *[[0, i, "10-K", text] for i, text in enumerate(literals)],
        ]
        csv.writer(file).writerows(rows)
    tokens_df = datasets.read_token_csv(spark, str(tmp_path)).select(
        "report_id", "tokens", "token_count"
    )
    assert_rows_equal(
        tokens_df,
        [(0, ["net", "long-term", "10", "net"], 4), (1, [], 0), (2, None, None)],
    )
    assert not marker.exists()


@pytest.mark.parametrize(
    "build, read, name, text",
    [
        (datasets.build_mda_dataset, datasets.read_mda_csv, "mda_dataset", "mda"),
        (
            datasets.build_full_text_dataset,
            datasets.read_full_text_csv,
            "full_text_dataset",
            "full_content",
        ),
    ],
)
def test_datasets_are_partitioned_by_form_sorted_and_overwritten(
    spark, data_dir, small_data_dir, tmp_path, build, read, name, text
):
    build(spark, small_data_dir, str(tmp_path))
    df = build(spark, data_dir, str(tmp_path))
    assert_rows_equal(
        read(spark, str(tmp_path / name)),
        df.withColumn(text, nullif(text, lit(""))),
        tolerance=0,
    )
    for form in ("10-K", "10-Q"):
        header, rows = read_with_python(tmp_path / name / f"form={form}")
        assert header == ["", *df.columns]
        assert {row[header.index("report_type")] for row in rows} == {form}
        indexes = [int(row[0]) for row in rows]
        dates = [row[header.index("publication_date")] for row in rows]
        assert indexes == sorted(set(indexes)) and dates == sorted(dates)


def test_directory_scan_preserves_file_names_and_full_text(spark, tmp_path):
    root = tmp_path / "new files+1"
    files = {
        "top.txt": "a\r\nb\r",
        "2024/late filers/x+y 100%.txt": "\xe9\n\n",
        "k=v/deep/er/top.txt": "a\r\nb\r",
    }
    for path, text in {**files, "upper.TXT": "x", "old.txt.bak": "x"}.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(text.encode())
    assert_rows_equal(
        ingest.scan_filings(spark, f"{root}/"),
        [
            ("top.txt", "top.txt", "a\nb\n"),
            ("2024/late filers/x+y 100%.txt", "x+y 100%.txt", "\xe9\n\n"),
            ("k=v/deep/er/top.txt", "top.txt", "a\nb\n"),
        ],
    )


def test_distributed_directory_scan_reads_hidden_and_empty_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(folder_module, "ENTRIES_PER_WALK", 2)
    files = {
        "_a.txt": "a",
        ".b.txt": "b",
        "_old/c.txt": "c",
        ".w/x/y/z/d.txt": "d",
        "e/e.txt": "",
        "f.txt/g.txt": "g",
    }
    for path, text in files.items():
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_text(text)
    assert_rows_equal(
        ingest.scan_filings(spark, str(tmp_path)).drop("file_name"), files.items()
    )


def test_responses_with_same_mtime_get_unique_ids_in_path_order(spark, tmp_path):
    tickers = [f"T{i:04}" for i in range(5000)]
    for ticker, mtime in [*((ticker, 2000) for ticker in tickers), ("Z", 1000)]:
        (tmp_path / f"{ticker}.json").write_text("{}")
        os.utime(tmp_path / f"{ticker}.json", (mtime, mtime))
    ticker_by_id = dict(
        read_folder_feed(spark, str(tmp_path), "overview_responses")
        .select("response_id", "ticker")
        .collect()
    )
    assert [ticker_by_id[response_id] for response_id in sorted(ticker_by_id)] == [
        "Z",
        *tickers,
    ]


def make_failing_df(spark):
    return spark.range(100, 200, numPartitions=4).selectExpr(
        "id", "if(id = 199, raise_error('stop'), id) AS value"
    )


def test_failed_write_preserves_previous_output(spark, tmp_path):
    path = str(tmp_path / "result")
    write_parquet_atomically(spark.range(3), path)
    with pytest.raises(Exception, match="stop"):
        write_parquet_atomically(make_failing_df(spark), path)
    assert spark.read.parquet(path).count() == 3


def test_table_reads_only_committed_batches_and_latest_updates(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(table_module, "UPDATES_PER_SNAPSHOT", 3)
    table = Table(spark, str(tmp_path / "table"), "id bigint, value bigint", ["id"])
    assert table.read_or_empty().isEmpty()
    table.create_if_absent(lambda: spark.range(6)).create_if_absent(
        lambda: spark.range(9)
    )
    with pytest.raises(Exception, match="stop"):
        table.insert(make_failing_df(spark))

    expected = dict.fromkeys(range(6))
    for step, updated_id in enumerate([0, 1, 1, 2, 0, 3, 2, 2]):
        table.update(
            spark.range(updated_id, updated_id + 1).withColumn("value", lit(step))
        )
        expected[updated_id] = step
        assert_rows_equal(table.read(), expected.items())
    assert_rows_equal(table.changes(since=6), [(3, 5), (2, 7)])
    assert_rows_equal(table.before(3).read().dropna(), [(0, 0), (1, 1)])
    assert (tmp_path / "table/_snapshots/batch=6").exists()

    table.compact()
    table.insert(spark.range(6, 7))
    assert_rows_equal(table.read(), [*expected.items(), (6, None)])
    assert "Join" not in physical_plan(table.read())


def test_concurrent_writer_fails_instead_of_overwriting_batch(
    spark, tmp_path, monkeypatch
):
    table = Table(spark, str(tmp_path), "id bigint", ["id"]).create_if_absent(
        lambda: spark.range(3)
    )
    monkeypatch.setattr(Table, "version", 0)
    with pytest.raises(FileExistsError):
        table.insert(spark.range(5, 9))
    assert table.read().count() == 3


def test_load_refuses_to_overwrite_plain_parquet_directory(spark, tmp_path):
    append_table_files(tmp_path, companies=[], overview_responses=[])
    with pytest.raises(FileExistsError):
        ingest.load_companies_to_table(spark, str(tmp_path), str(tmp_path))
