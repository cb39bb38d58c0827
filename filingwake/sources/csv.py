"""CSV I/O that round-trips any text: commas, quotes, backslashes, line breaks and surrounding whitespace."""

import csv
import io
import re
from collections.abc import Sequence
from datetime import date
from functools import reduce
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    from_json,
    isnotnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    replace,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from filingwake.sources.files import resolve_arrow_path, write_atomically

# Quotes are doubled rather than backslash-escaped; null is an empty field and an empty string is "".
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# The default compression level is several times slower and yields only slightly smaller files.
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "THREE"}

# Empty fields are read as null for any nullValue. A non-empty sentinel prevents "" from being read as null too.
_NULL_SENTINEL = "\0no value\0"

MALFORMED_COLUMN = "_malformed"

_ROW_INDEX_COLUMN = "row_index"
_GLOB_CHARACTERS = re.compile(r"[\\*?\[\]{}]")


def write_csv(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), gzip: bool = False
) -> None:
    """Atomically write a directory of CSV files with headers, partitioned by `partition_by`.

    With `gzip`, the output is .csv.gz files, which all readers in this module decompress transparently.
    """
    writer = rows.write.options(**_CSV_OPTIONS, **(_GZIP_OPTIONS if gzip else {}))
    write_atomically(rows.sparkSession, path, writer.partitionBy(*partition_by).csv)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the output of `write_csv` losslessly. Fields may span lines, so each file is read by a single task."""
    return (
        _build_reader(spark, schema)
        .options(nullValue=_NULL_SENTINEL, lineSep="\n")
        .csv(path)
    )


def export_dated_csv(
    rows: DataFrame, output_dir: str, name: str, export_date: date | None = None
) -> DataFrame:
    """Write `<name>_DD-MM-YYYY` for `export_date` (today by default) and read the written rows back."""
    path = f"{output_dir}/{name}_{export_date or date.today():%d-%m-%Y}"
    write_csv(rows, path)
    return read_csv(rows.sparkSession, path, rows.schema)


def with_row_index(rows: DataFrame) -> DataFrame:
    """Prepend an unnamed, pandas-style index column. It increases monotonically, with gaps between files."""
    return rows.select(monotonically_increasing_id().alias(""), "*")


def group_files_by_header(
    spark: SparkSession, path: str
) -> dict[tuple[str, ...], list[str]]:
    """List files recursively and group them by lowercased header, skipping empty files.

    Executors read each file's first line with PyArrow; the driver only holds the paths, as it does for any scan.
    """

    @arrow_udf("array<string>")
    def read_headers(paths: pa.Array) -> pa.Array:
        return pa.array(map(_read_header, paths.to_pylist()), pa.list_(pa.string()))

    file_paths = sorted(
        map(unquote, spark.read.text(path, recursiveFileLookup=True).inputFiles())
    )
    paths_df = spark.createDataFrame(
        pa.table({"path": pa.array(file_paths, pa.string())})
    )
    groups = paths_df.groupBy(read_headers("path").alias("header")).agg(
        sort_array(collect_list("path"))
    )
    return {
        tuple(header): paths for header, paths in sorted(groups.collect()) if header
    }


def read_indexed_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Recursively read CSV files that have a leading index column, returning the columns in `schema`.

    Integers written as "1.0" by legacy exports are accepted. Those exports also wrote empty strings and nulls
    identically, so an empty field is read as null unless its column is a string declared NOT NULL.
    """
    return read_csv_with_index(spark, path, schema).drop(_ROW_INDEX_COLUMN)


def read_csv_with_index(
    spark: SparkSession,
    path: str,
    schema: str,
    optional: Sequence[str] = (),
    lenient: bool = False,
) -> DataFrame:
    """Read like `read_indexed_csv`, but keep the index as `row_index`.

    Columns are resolved from each file's header, regardless of order and case. Extra columns are dropped
    and missing `optional` columns are null. Files with the same header are read in a single scan.

    A record with the wrong field count or a type mismatch fails the read. With `lenient`, an extra column,
    `MALFORMED_COLUMN`, holds the `file_path` and `record` of each malformed row instead, and is null for valid rows.
    Spark only converts referenced columns, so materialize all columns before filtering on it.
    """
    target_schema = StructType.fromDDL(schema)
    scans = [
        _read_file_group(spark, *group, target_schema, optional, lenient)
        for group in group_files_by_header(spark, path).items()
    ]
    if scans:
        return reduce(DataFrame.union, scans)
    malformed_fields = (
        [f"{MALFORMED_COLUMN} struct<file_path string, record string>"]
        if lenient
        else []
    )
    return spark.createDataFrame(
        [], ", ".join([f"{_ROW_INDEX_COLUMN} bigint", schema, *malformed_fields])
    )


def _read_header(path: str) -> list[str]:
    filesystem, resolved_path = resolve_arrow_path(path)
    with filesystem.open_input_stream(resolved_path) as stream:
        lines = io.TextIOWrapper(stream, "utf-8-sig", errors="replace", newline="")
        return [name.lower() for name in next(filter(None, csv.reader(lines)), [])]


def _read_file_group(
    spark: SparkSession,
    header: Sequence[str],
    paths: Sequence[str],
    target_schema: StructType,
    optional: Sequence[str],
    lenient: bool,
) -> DataFrame:
    index_column, *columns = header
    if missing := [
        name for name in target_schema.names if name not in (*columns, *optional)
    ]:
        raise ValueError(f"{paths[0]} lacks the columns {', '.join(missing)}.")
    if len(set(header)) < len(header):
        raise ValueError(f"{paths[0]} has two columns of one name.")
    read_types = {
        field.name: DoubleType() if field.dataType == IntegerType() else field.dataType
        for field in target_schema
    }
    read_fields = [
        StructField(index_column, LongType()),
        *(StructField(name, read_types.get(name, StringType())) for name in columns),
    ]
    malformed_columns = [MALFORMED_COLUMN] if lenient else []
    read_fields += [StructField(name, StringType()) for name in malformed_columns]
    # Have Spark validate each header against the schema, so a file modified since grouping can't be misread.
    reader = _build_reader(spark, StructType(read_fields)).option(
        "enforceSchema", False
    )
    escaped_paths = [_GLOB_CHARACTERS.sub(r"\\\g<0>", path) for path in paths]
    if _should_split(spark, escaped_paths):
        reader = reader.options(multiLine=False, lineSep="\n")
    df = (
        _read_permissive(reader, escaped_paths)
        if lenient
        else reader.csv(escaped_paths)
    )
    df = df.toDF(
        _ROW_INDEX_COLUMN,
        *(name if name in read_types else "other" for name in columns),
        *malformed_columns,
    )
    df = df.withColumns({name: lit(None) for name in optional if name not in columns})
    df = df.fillna("", [field.name for field in target_schema if not field.nullable])
    return df.select(
        _ROW_INDEX_COLUMN,
        *[col(field.name).cast(field.dataType) for field in target_schema],
        *malformed_columns,
    )


def _read_permissive(reader: DataFrameReader, paths: list[str]) -> DataFrame:
    # Disable column pruning so that the parser detects records with the wrong field count.
    df = reader.options(
        mode="PERMISSIVE",
        columnNameOfCorruptRecord=MALFORMED_COLUMN,
        columnPruning=False,
    ).csv(paths)
    error_details = struct("_metadata.file_path", col(MALFORMED_COLUMN).alias("record"))
    return df.withColumn(
        MALFORMED_COLUMN, when(isnotnull(MALFORMED_COLUMN), error_details)
    )


def parse_list_literal(literal: Column) -> Column:
    """Parse a list literal such as ['net', 'long-term'] into an array without evaluating it as code."""
    return from_json(literal, "array<string>", {"allowSingleQuotes": "true"})


def _should_split(spark: SparkSession, paths: list[str]) -> bool:
    """Return whether a few large files would leave cores idle and can safely be split at line feeds.

    Splitting is unsafe if a quoted field spans lines (detected as a line with an odd number of quotes) or
    if lines end in CRLF.
    """
    lines = spark.read.text(paths, lineSep="\n")
    if 2 * len(lines.inputFiles()) > min(
        lines.rdd.getNumPartitions(), spark.sparkContext.defaultParallelism
    ):
        return False
    quote_count = octet_length("value") - octet_length(replace("value", lit('"')))
    return (
        lines.where((quote_count % 2 == 1) | col("value").endswith("\r")).count() == 0
    )


def _build_reader(spark: SparkSession, schema: StructType | str) -> DataFrameReader:
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, multiLine=True, mode="FAILFAST"
    )
    # This option defaults to NUL, which makes the parser drop NUL characters from fields with quotes.
    return reader.option("charToEscapeQuoteEscaping", '"')
