"""Import legacy datasets that predate this library: CSV files with a row index and no filing IDs."""

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
)
from pyspark.sql.types import StructType

from filingwake.plans.datasets import FILING_FIELDS, INDEX_LABELS, PRICE_FIELDS
from filingwake.plans.warehouse import write_rejected_rows
from filingwake.scratch import checkpoint_to_parquet, new_scratch_path
from filingwake.session import apply_defaults, run_concurrently
from filingwake.sources.csv import (
    MALFORMED_COLUMN,
    parse_list_literal,
    read_csv_with_index,
)
from filingwake.sources.files import write_parquet_atomically

_LISTING_SCHEMA = (
    "dataset string, row_index bigint, ticker string, publication_date date, report_date date, report_type string, "
    f"content string, tokens array<string>, full_content_length int, {PRICE_FIELDS}"
)


def read_legacy_full_text(
    spark: SparkSession, path: str, lenient: bool = False
) -> DataFrame:
    """Read a legacy full-text CSV file or directory. See `read_csv_with_index` for `lenient`."""
    return read_csv_with_index(
        spark,
        path,
        f"{FILING_FIELDS}, full_content string, {PRICE_FIELDS}",
        lenient=lenient,
    )


def read_legacy_mda(spark: SparkSession, path: str, lenient: bool = False) -> DataFrame:
    """Read a legacy MD&A CSV file. The index label columns are null if the file omits them."""
    schema = ", ".join(
        [
            FILING_FIELDS,
            PRICE_FIELDS,
            "mda string",
            *(f"{name} int" for name in INDEX_LABELS),
        ]
    )
    return read_csv_with_index(
        spark, path, schema, optional=INDEX_LABELS, lenient=lenient
    )


def read_legacy_tokens(
    spark: SparkSession, path: str, lenient: bool = False
) -> DataFrame:
    """Read a legacy token CSV file, parsing the list literal in `full_content` into a `tokens` array."""
    schema = (
        f"{FILING_FIELDS}, full_content string, full_content_length int, {PRICE_FIELDS}"
    )
    df = read_csv_with_index(spark, path, schema, lenient=lenient).withColumnRenamed(
        "full_content", "tokens"
    )
    return df.withColumn("tokens", parse_list_literal(col("tokens")))


def import_datasets(
    spark: SparkSession,
    output_dir: str | None = None,
    full_text: Sequence[str] = (),
    mda: Sequence[str] = (),
    tokens: Sequence[str] = (),
    reject_malformed: bool = False,
) -> DataFrame:
    """Convert legacy files to typed Parquet datasets and return all imported rows. No source tables are required.

    `token_dataset` can be passed to `exploratory_report`, and `mda_dataset` to the classifiers. The row index is
    used as `report_id`, unless a dataset has duplicate indexes, in which case all of its rows get new IDs.

    By default, a malformed record fails the import. With `reject_malformed`, the raw record and its file path
    are quarantined in `rejected/<dataset>` instead, and all other records are imported.
    """
    apply_defaults(spark)
    target_dir = output_dir or new_scratch_path(spark, "imported")
    dataset_specs = [
        ("full_text", "full_text_dataset", read_legacy_full_text, full_text),
        ("mda", "mda_dataset", read_legacy_mda, mda),
        ("tokens", "token_dataset", read_legacy_tokens, tokens),
    ]

    def import_dataset(
        dataset_type: str,
        name: str,
        reader: Callable[..., DataFrame],
        paths: Sequence[str],
    ) -> DataFrame:
        df = reduce(
            DataFrame.union, [reader(spark, path, reject_malformed) for path in paths]
        )
        if reject_malformed:
            df = _quarantine_malformed(df, f"{target_dir}/rejected/{name}")
        imported_df = write_parquet_atomically(
            df.select(col("row_index").alias("report_id"), "*"), f"{target_dir}/{name}"
        )
        if imported_df.selectExpr("count(DISTINCT report_id) < count(*)").first()[0]:
            rekeyed_df = imported_df.withColumn(
                "report_id", monotonically_increasing_id()
            )
            imported_df = write_parquet_atomically(rekeyed_df, f"{target_dir}/{name}")
        listing_df = imported_df.withColumnsRenamed(
            {"full_content": "content", "mda": "content"}
        )
        return listing_df.withColumn("dataset", lit(dataset_type)).to(
            StructType.fromDDL(_LISTING_SCHEMA)
        )

    if not (
        jobs := [partial(import_dataset, *spec) for spec in dataset_specs if spec[-1]]
    ):
        raise ValueError("Name at least one file to import.")
    return reduce(DataFrame.union, run_concurrently(spark, jobs))


def _quarantine_malformed(df: DataFrame, rejected_path: str) -> DataFrame:
    checkpointed_df = checkpoint_to_parquet(df)
    write_rejected_rows(
        checkpointed_df.where(isnotnull(MALFORMED_COLUMN)).select(
            f"{MALFORMED_COLUMN}.*"
        ),
        rejected_path,
    )
    return checkpointed_df.where(isnull(MALFORMED_COLUMN)).drop(MALFORMED_COLUMN)
