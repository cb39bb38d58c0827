"""Tests for importing legacy files with malformed records. All records, valid and malformed, are synthetic."""

import pytest

from filingwake.operators.event_study import CLOSE_COLUMNS, TARGET_COLUMNS
from filingwake.plans.legacy import import_datasets
from tests.support import assert_rows_equal

HEADER = ",".join(
    [
        "",
        "ticker",
        "publication_date",
        "report_date",
        "report_type",
        *CLOSE_COLUMNS,
        *TARGET_COLUMNS,
        "mda",
    ]
)


def record(index, text, day="2020-01-10", close="1.5"):
    return ",".join(
        [
            str(index),
            "A",
            day,
            "2019-12-31",
            "10-K",
            *[close] * len(CLOSE_COLUMNS),
            *"1" * len(TARGET_COLUMNS),
            text,
        ]
    )


def test_import_fails_on_malformed_records_unless_reject_malformed_is_set(
    spark, tmp_path
):
    malformed_records = {
        "plain.csv": [
            record(1, "no day", day="soon"),
            record(2, "no price", close="dear"),
            "3,A,2020-01-10",
        ],
        "noted.csv": [record(6, "no note"), record(7, "too,many,fields")],
    }
    lines_by_file = {
        "plain.csv": [
            HEADER,
            record(0, '"two\nlines"'),
            *malformed_records["plain.csv"],
            record(4, ""),
        ],
        "noted.csv": [
            f"{HEADER},note",
            record(5, "kept,a note"),
            *malformed_records["noted.csv"],
        ],
    }
    (legacy_dir := tmp_path / "old").mkdir()
    for name, lines in lines_by_file.items():
        (legacy_dir / name).write_text("\n".join(lines) + "\n")

    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED"):
        import_datasets(spark, f"{tmp_path}/new", mda=[str(legacy_dir)])
    assert not (tmp_path / "new/mda_dataset").exists()

    (empty_dir := tmp_path / "empty").mkdir()
    imported_df = import_datasets(
        spark,
        f"{tmp_path}/new",
        mda=[str(legacy_dir), str(empty_dir)],
        reject_malformed=True,
    )
    assert_rows_equal(
        imported_df.select("row_index", "content"),
        [(0, "two\nlines"), (4, None), (5, "kept")],
    )
    rejected_rows = spark.read.parquet(f"{tmp_path}/new/rejected/mda_dataset").collect()
    assert_rows_equal(
        [(row.file_path.rpartition("/")[2], row.record) for row in rejected_rows],
        [(name, line) for name, lines in malformed_records.items() for line in lines],
    )
