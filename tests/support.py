"""Helpers for building small tables and comparing results."""

import json
import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from filingwake.sources import files
from filingwake.sources.schemas import SCHEMAS


def open_duckdb(data_dir):
    """Open an in-process DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for table_name in SCHEMAS:
        path = Path(data_dir, f"{table_name}.parquet")
        if path.exists():
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table_name} AS SELECT * FROM '{file_pattern}'"
            )
    return connection


def make_arrow_table(table_name, rows):
    """Build an Arrow table from tuples using the named table's schema. Omitted trailing columns are null."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_df(spark, table_name, rows):
    """Build a DataFrame from rows in the format accepted by `make_arrow_table`."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def append_table_files(data_dir, **tables):
    """Append one Parquet file to each named table in `data_dir` and return the directory path."""
    for table_name, rows in tables.items():
        table_dir = Path(data_dir, f"{table_name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        table = (
            rows if isinstance(rows, pa.Table) else make_arrow_table(table_name, rows)
        )
        pq.write_table(
            table, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
        )
    return str(data_dir)


def to_sorted_rows(result):
    """Convert a DataFrame, Arrow table or list to tuples, sorted by a key that ignores floating-point noise."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))

    def sort_key(row):
        exact_values = [value for value in row if not isinstance(value, float)]
        return repr(exact_values), [
            f"{value:.6g}" for value in row if isinstance(value, float)
        ]

    return sorted(map(tuple, result), key=sort_key)


def _values_match(actual, expected, tolerance):
    if isinstance(actual, float) and isinstance(expected, float | int):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance / 1000
        )
    return actual == expected


def assert_rows_equal(actual, expected, tolerance=1e-9):
    """Assert that both inputs contain the same rows, ignoring order."""
    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        matches = len(actual_row) == len(expected_row) and all(
            _values_match(a, b, tolerance) for a, b in zip(actual_row, expected_row)
        )
        assert matches, f"{actual_row!r:.600} instead of {expected_row!r:.600}"


def assert_matches_sql(df, connection, sql):
    """Assert that the DataFrame has the same columns, types and rows as the DuckDB query result."""
    actual = df.toArrow()
    expected = connection.sql(sql).to_arrow_table()
    assert actual.column_names == expected.column_names, (
        actual.column_names,
        expected.column_names,
    )
    assert actual.schema.types == expected.schema.types, (
        actual.schema.types,
        expected.schema.types,
    )
    assert_rows_equal(actual, expected)


@contextmanager
def settings(spark, overrides):
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def plan_nodes(df):
    """Yield the operators in a DataFrame's initial physical plan, before adaptive execution changes it."""
    plan = df._jdf.queryExecution().executedPlan()
    stack = [plan.initialPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan]
    while stack:
        yield (node := stack.pop())
        stack += [node.children().apply(i) for i in range(node.children().size())]


def count_text_shuffles(df):
    """Count the shuffles in the physical plan that include a filing text column."""
    schemas = [
        json.loads(node.schema().json())
        for node in plan_nodes(df)
        if node.nodeName() == "Exchange"
    ]
    return sum(
        any(
            field["name"] in ("full_content", "mda", "tokens")
            for field in schema["fields"]
        )
        for schema in schemas
    )


def inject_write_failure(monkeypatch, path_suffix):
    """Make the run fail just before an output is renamed to a path ending in `path_suffix`."""
    original_rename = files._rename

    def failing_rename(spark, source, target):
        if target.endswith(path_suffix):
            raise OSError("stopped")
        original_rename(spark, source, target)

    monkeypatch.setattr(files, "_rename", failing_rename)


def corrupt_parquet_files(directory):
    """Overwrite the Parquet files under `directory` with invalid bytes so that any read of them fails."""
    paths = list(directory.rglob("part-*.parquet"))
    assert paths
    for path in paths:
        path.write_bytes(b"not to be read")
