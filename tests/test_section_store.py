"""Tests that incrementally maintained sections match a fresh extraction. All filings are synthetic."""

import hashlib
from dataclasses import replace

import pytest

from filingwake.functions.sections import Section
from filingwake.plans import section_store
from filingwake.sources import buckets, derived
from filingwake.sources.buckets import NUM_BUCKETS_CONFIG_KEY
from filingwake.sources.catalog import open_table
from tests.feeds import january
from tests.support import (
    assert_rows_equal,
    make_df,
    append_table_files,
    physical_plan,
    settings,
    corrupt_parquet_files,
    inject_write_failure,
)

OUTLOOK = Section("outlook", "OUTLOOK:", "END")
MDA_TEMPLATE = (
    "Item 7. Management's discussion and analysis of financial{}Item 7A. Quantitative"
)


def filing_row(report_id, text):
    return report_id, "A", f"form {report_id}", january(10), january(1), text


def make_outlook_reports_df(spark, texts):
    return make_df(
        spark,
        "reports",
        [filing_row(key, text and f"Outlook:{text}End") for key, text in texts.items()],
    )


def expected_section_rows(texts):
    return [
        (key, text or None, len(text.split()) if text else None)
        for key, text in texts.items()
    ]


def get_scanned_segments(df):
    return sorted({path.split("/")[-2] for path in df.inputFiles()})


@pytest.fixture
def start(spark, tmp_path):
    def create_store(texts):
        reports = open_table(spark, str(tmp_path), "reports").create_if_absent(
            lambda: make_outlook_reports_df(spark, texts)
        )
        store = section_store.open_section_store(
            reports, f"{tmp_path}/sections", [OUTLOOK]
        )
        store.read()
        return store

    with settings(spark, {NUM_BUCKETS_CONFIG_KEY: "2"}):
        yield create_store


def test_store_reflects_inserts_updates_and_rebucketing(spark, start, nothing_fits):
    initial = {1: "up", 2: "down", 3: None, 4: "", 5: "word " * 50_000}
    inserted = {6: "flat", 7: "up"}
    updated = {1: None, 3: "now there", 6: "far up"}
    store = start(initial)
    store.source.insert(make_outlook_reports_df(spark, inserted))
    store.source.update(make_outlook_reports_df(spark, updated))

    def assert_up_to_date(texts):
        joined_df = (
            store.source.read()
            .select("report_id")
            .join(store.read().hint("merge"), "report_id")
        )
        assert "Exchange" not in physical_plan(joined_df)
        assert_rows_equal(joined_df, expected_section_rows(texts))

    assert_up_to_date(initial | inserted | updated)
    store.source.update(make_outlook_reports_df(spark, {6: "last word"}))
    with settings(spark, {NUM_BUCKETS_CONFIG_KEY: "3"}):
        store.source.compact()
    assert_up_to_date(initial | inserted | updated | {6: "last word"})
    assert get_scanned_segments(store.read()) == ["from-0-to-4-buckets-3"]


def test_source_text_is_not_reread_after_write_failure_or_rebucketing(
    spark, start, tmp_path, monkeypatch
):
    store = start({1: "up"})
    store.source.insert(make_outlook_reports_df(spark, {2: "down"}))
    with settings(spark, {NUM_BUCKETS_CONFIG_KEY: "3"}):
        store.source.compact()
    for folder in ("batch=0", "_snapshots"):
        corrupt_parquet_files(tmp_path / "reports.parquet" / folder)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        inject_write_failure(patch, "from-0-to-2-buckets-3")
        store.read()
    corrupt_parquet_files(tmp_path / "reports.parquet/batch=1")
    assert_rows_equal(store.read(), expected_section_rows({1: "up", 2: "down"}))


def test_compaction_merges_only_small_segments(spark, start, monkeypatch):
    monkeypatch.setattr(derived, "MAX_PARTS", 2)
    texts = {key: hashlib.shake_128(bytes([key])).hexdigest(5000) for key in range(8)}
    store = start(texts)
    store.source.insert(make_outlook_reports_df(spark, {8: "up"}))
    store.read()
    store.source.update(make_outlook_reports_df(spark, {0: "down", 8: "flat"}))
    store.read()
    assert get_scanned_segments(store.read()) == [
        "from-0-to-1-buckets-2",
        "from-1-to-3-buckets-2",
    ]
    assert_rows_equal(
        store.read(), expected_section_rows(texts | {0: "down", 8: "flat"})
    )
    assert_rows_equal(
        replace(store, source=store.source.before(2)).read(),
        expected_section_rows(texts | {8: "up"}),
    )


def test_store_handles_initially_empty_source_and_changed_headings(
    spark, start, tmp_path
):
    store = start({})
    assert_rows_equal(store.read(), [])
    store.source.insert(make_outlook_reports_df(spark, {1: "up but slowly"}))
    assert_rows_equal(store.read(), [(1, "up but slowly", 3)])
    other_store = section_store.open_section_store(
        store.source, f"{tmp_path}/sections", [OUTLOOK._replace(closing=" BUT")]
    )
    assert_rows_equal(other_store.read(), [(1, "up", 1)])


def test_store_rejects_unbucketed_source(spark, tmp_path):
    reports = open_table(
        spark, append_table_files(tmp_path, reports=[filing_row(1, "text")]), "reports"
    )
    with pytest.raises(ValueError, match="isn't stored in buckets"):
        section_store.open_section_store(reports, f"{tmp_path}/sections").read()


def test_sections_from_bucketed_table_are_written_without_shuffle(
    spark, start, tmp_path, monkeypatch
):
    texts = {key: f"up {key}" for key in range(20)}
    reports = start(texts).source
    monkeypatch.setattr(
        buckets, "dealt_in_packs", lambda *_: pytest.fail("The sections were shuffled.")
    )
    sections_df = section_store.open_section_store(
        reports, f"{tmp_path}/other", [OUTLOOK]
    ).read()
    joined_df = (
        reports.read().select("report_id").join(sections_df.hint("merge"), "report_id")
    )
    assert "Exchange" not in physical_plan(joined_df)
    assert_rows_equal(joined_df, expected_section_rows(texts))
