"""Test streaming jobs with out-of-order micro-batches and restarts after a post-write failure."""

import os
from dataclasses import dataclass

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, substring

from filingwake.plans import prices_sql, words_sql
from filingwake.sources.catalog import read_table
from filingwake.streaming import loads, studies
from filingwake.streaming.runner import Schedule
from tests.feeds import candle_response, company_row, filing_file, january, quote_row
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    append_table_files,
    open_duckdb,
)

ONE_FILE_PER_BATCH = Schedule(files_per_batch=1)


@dataclass(frozen=True)
class FailAfterFirstBatch(Schedule):
    """Fail after writing a batch but before committing its checkpoint, so the next run replays it."""

    def run(self, stream_df, process_batch, checkpoint_dir):
        def process_and_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise RuntimeError("stopped")

        super().run(stream_df, process_and_fail, checkpoint_dir)


def run_with_restart(spark, job, base_dir, table_name, batches):
    """Process the first batch, append the rest, fail after one more batch, then restart the job."""
    input_dir = append_table_files(base_dir / "data", **{table_name: batches[0]})
    output_dir = str(base_dir / "output")
    job(spark, input_dir, output_dir, ONE_FILE_PER_BATCH)
    for batch in batches[1:]:
        append_table_files(input_dir, **{table_name: batch})
    with pytest.raises(StreamingQueryException, match="stopped"):
        job(spark, input_dir, output_dir, FailAfterFirstBatch(files_per_batch=1))
    return job(spark, input_dir, output_dir, ONE_FILE_PER_BATCH)


def copy_tables(source_dir, base_dir, *table_names):
    append_table_files(
        base_dir / "data",
        **{name: pq.read_table(f"{source_dir}/{name}.parquet") for name in table_names},
    )


def split_round_robin(source_dir, table_name, num_batches):
    table = pq.read_table(f"{source_dir}/{table_name}.parquet")
    return [table[start::num_batches] for start in reversed(range(num_batches))]


def test_quote_load_keeps_lowest_response_id_regardless_of_batch_order(spark, tmp_path):
    append_table_files(tmp_path / "data", daily_quotes=[quote_row(1, "A", 2, 9.0)])
    batches = [
        [
            candle_response(5, "A", {2: 5.0, 3: 5.0, 4: 5.0}),
            (6, "A", None, "cut off {"),
        ],
        [candle_response(2, "A", {3: "None", 5: 2.0})],
        [candle_response(3, "A", {2: 3.0, 3: 3.0, 4: 3.0, 5: 3.0})],
    ]
    added_df = run_with_restart(
        spark, loads.stream_quote_load, tmp_path, "candle_responses", batches
    )
    assert_rows_equal(
        added_df.select("quote_date", "close_price", "response_id"),
        [(january(3), None, 2), (january(4), 3.0, 3), (january(5), 2.0, 2)],
    )
    quotes_df = read_table(spark, str(tmp_path / "output"), "daily_quotes")
    assert quotes_df.count() == quotes_df.select("quote_id").distinct().count() == 4
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/output/rejected/daily_quotes/*").select(
            "reason"
        ),
        [("not_json",)],
    )


def test_report_load_keeps_earliest_landed_file_regardless_of_batch_order(
    spark, tmp_path
):
    existing_reports = [(1, "A", "10-K", january(9), january(1), "stored")]
    append_table_files(
        tmp_path / "data",
        companies=[company_row("A", "11")],
        watchlist=[("A", "main")],
        reports=existing_reports,
    )
    batches = [
        [
            filing_file("a11.txt", 20, 5),
            filing_file("d11.txt", 10, 6),
            filing_file("e11.txt", 1, 9),
        ],
        [
            filing_file("b11.txt", 10, 5),
            filing_file("f11.txt", 1, 5, form="much too long"),
        ],
        [filing_file("c11.txt", 10, 6), filing_file("g11.txt", 15, 5)],
    ]
    added_df = run_with_restart(
        spark, loads.stream_report_load, tmp_path, "filing_files", batches
    )
    assert_rows_equal(
        added_df.select(
            "publication_date", "file_path", substring("full_content", -9, 9)
        ),
        [(january(5), "b11.txt", "1\nb11.txt"), (january(6), "c11.txt", "1\nc11.txt")],
    )


def test_directory_stream_ingests_files_of_any_age(spark, tmp_path):
    input_dir = append_table_files(
        tmp_path / "data", companies=[company_row("A", "11")], watchlist=[("A", "main")]
    )
    files_dir = tmp_path / "tree"
    files_dir.mkdir()
    for filing_day, mtime in ((5, 1_700_000_000), (6, 1_000_000_000)):
        path, _, text = filing_file(f"11-{filing_day}.txt", 1, filing_day)
        (files_dir / path).write_bytes(text.encode())
        os.utime(files_dir / path, (mtime, mtime))
        added_df = loads.stream_report_load(
            spark, input_dir, str(tmp_path / "output"), files_dir=str(files_dir)
        )
    assert_rows_equal(added_df.select("file_path"), [("11-5.txt",), ("11-6.txt",)])


def test_running_directory_stream_loads_hidden_files_and_rejects_empty_files(
    spark, tmp_path
):
    input_dir = append_table_files(
        tmp_path / "data", companies=[company_row("A", "11")], watchlist=[("A", "main")]
    )
    files_dir = tmp_path / "tree"
    output_dir = str(tmp_path / "output")
    (files_dir / "_old").mkdir(parents=True)
    for path, _, text in (
        filing_file("_old/11.txt", 1, 5),
        filing_file(".11.txt", 1, 6),
        ("11.txt", None, ""),
    ):
        (files_dir / path).write_bytes(text.encode())
    with pytest.raises(StreamingQueryException, match="stopped"):
        loads.stream_report_load(
            spark,
            input_dir,
            output_dir,
            FailAfterFirstBatch(2, "1 second"),
            str(files_dir),
        )
    added_df = loads.stream_report_load(
        spark, input_dir, output_dir, files_dir=str(files_dir)
    )
    assert_rows_equal(added_df.select("file_path"), [("_old/11.txt",), (".11.txt",)])
    assert_rows_equal(
        spark.read.parquet(f"{output_dir}/rejected/reports/*").select("file_path"),
        [("11.txt",)],
    )


def run_studies_with_revisions(
    spark, base_dir, load_job, study_job, feed_name, versions
):
    """Return the results of a study run after every load and of a backfill started after all revisions."""
    for version in versions:
        load_job(
            spark, append_table_files(base_dir, **{feed_name: [version]}), str(base_dir)
        )
        incremental_df = study_job(spark, str(base_dir), str(base_dir / "following"))
    return incremental_df, study_job(
        spark, str(base_dir), str(base_dir / "late"), ONE_FILE_PER_BATCH
    )


def test_close_prices_reflect_revised_quote(spark, tmp_path):
    append_table_files(tmp_path, reports=[(1, "A", "10-K", january(3), january(1))])
    versions = [
        candle_response(9, "A", {2: 10}),
        candle_response(5, "A", {4: 5}),
        candle_response(2, "A", {4: 20}),
    ]
    jobs = loads.stream_quote_load, studies.stream_event_study
    for result_df in run_studies_with_revisions(
        spark, tmp_path, *jobs, "candle_responses", versions
    ):
        assert_rows_equal(
            result_df.select("close_day_before", "close_day_after_1", "target_1"),
            [(10.0, 20.0, 1)],
        )


def test_word_counts_reflect_filing_revised_twice(spark, tmp_path):
    tables = {
        "companies": [company_row("A", "11")],
        "watchlist": [("A", "main")],
        "daily_quotes": [quote_row(1, "A", 2, 1.0)],
    }
    append_table_files(tmp_path, **tables, stop_words=[], noun_lexicon=[])
    versions = [
        filing_file(f"{word} 11.txt", landed_at, 5)
        for word, landed_at in dict(third=3, second=2, first=1).items()
    ]
    jobs = loads.stream_report_load, studies.stream_class_word_counts
    for result_df in run_studies_with_revisions(
        spark, tmp_path, *jobs, "filing_files", versions
    ):
        counts_df = result_df.where(
            col("word").isin("first", "second", "third", "conformed")
        )
        assert_rows_equal(
            counts_df, [("10-K", 0, "first", 1, 1), ("10-K", 0, "conformed", 2, 1)]
        )


def test_streaming_close_prices_match_batch_results(spark, data_dir, duck, tmp_path):
    copy_tables(data_dir, tmp_path, "reports")
    batches = split_round_robin(data_dir, "daily_quotes", 3)
    result_df = run_with_restart(
        spark, studies.stream_event_study, tmp_path, "daily_quotes", batches
    )
    assert_matches_sql(result_df, duck, prices_sql.CLOSES_AND_TARGETS)


def test_streamed_filings_are_counted_exactly_once(spark, small_data_dir, tmp_path):
    copy_tables(small_data_dir, tmp_path, "daily_quotes", "stop_words", "noun_lexicon")
    batches = split_round_robin(small_data_dir, "reports", 3)
    result_df = run_with_restart(
        spark, studies.stream_class_word_counts, tmp_path, "reports", batches
    )
    assert_matches_sql(
        result_df, open_duckdb(small_data_dir), words_sql.CLASS_WORD_COUNTS
    )
