"""Build training and analysis datasets of priced filings, each with targets and one text representation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from filingwake.functions.sections import (
    MDA,
    SECTIONS,
    find_sections,
    extract_section_text,
)
from filingwake.functions.text import one_line
from filingwake.operators.event_study import (
    CLOSE_COLUMNS,
    TARGET_COLUMNS,
    price_filings_by_date,
)
from filingwake.plans.prices import (
    FILING_COLUMNS,
    FORMS,
    read_priced_texts,
    read_filings,
)
from filingwake.plans.text import build_lemma_corpus
from filingwake.scratch import new_scratch_path
from filingwake.sources.catalog import read_table
from filingwake.sources.csv import (
    parse_list_literal,
    read_csv,
    read_indexed_csv,
    with_row_index,
    write_csv,
)
from filingwake.sources.files import list_names, write_parquet_atomically
from filingwake.sources.table import Table

FILING_FIELDS = "ticker string NOT NULL, publication_date date, report_date date, report_type string NOT NULL"
PRICE_FIELDS = ", ".join(
    [
        *(f"{name} double" for name in CLOSE_COLUMNS),
        *(f"{name} int" for name in TARGET_COLUMNS),
    ]
)

INDEX_LABELS = ("target_1_index", "target_10_index")
MDA_COLUMNS = (*FILING_COLUMNS, *CLOSE_COLUMNS, *TARGET_COLUMNS, "mda")

FULL_TEXT_SCHEMA = (
    f"report_id bigint, {FILING_FIELDS}, full_content string, {PRICE_FIELDS}"
)
MDA_SCHEMA = f"report_id bigint, {FILING_FIELDS}, {PRICE_FIELDS}, mda string"
TOKEN_SCHEMA = f"report_id bigint, {FILING_FIELDS}, tokens array<string>, full_content_length int, {PRICE_FIELDS}"
TOKEN_CSV_SCHEMA = "report_id bigint, report_type string NOT NULL, tokens string"


def build_full_text_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the 10-Q and 10-K training datasets with each filing's full text on a single line."""
    filings = price_filings_by_date(
        read_filings(spark, data_dir, FORMS),
        read_table(spark, data_dir, "daily_quotes"),
    )
    dataset = filings.select(
        *FILING_COLUMNS,
        one_line(col("full_content")).alias("full_content"),
        *CLOSE_COLUMNS,
        *TARGET_COLUMNS,
    )
    return write_form_csv(
        dataset,
        f"{output_dir or new_scratch_path(spark, 'datasets')}/full_text_dataset",
    )


def build_mda_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the 10-Q and 10-K training datasets with only the management discussion (MD&A) of each filing."""
    reports, quotes = (
        read_table(spark, data_dir, name) for name in ("reports", "daily_quotes")
    )
    return write_mda_dataset(
        reports, quotes, output_dir or new_scratch_path(spark, "datasets")
    )


def build_token_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each priced filing as an array of noun lemmas so downstream analyses can skip text preprocessing."""
    dataset = tokenised(read_priced_texts(spark, data_dir), data_dir)
    return write_parquet_atomically(
        dataset, f"{output_dir or new_scratch_path(spark, 'datasets')}/token_dataset"
    )


def build_section_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the three `SECTIONS` of each priced filing, with their word counts and the filing's targets."""
    filings = read_priced_texts(spark, data_dir).withColumn(
        "found", find_sections(col("full_content"), SECTIONS)
    )
    section_exprs = []
    for name, _, _ in SECTIONS:
        section_exprs += [
            f"found.{name}.text AS {name}",
            f"found.{name}.words AS {name}_length",
        ]
    dataset = filings.selectExpr(*FILING_COLUMNS, *section_exprs, *TARGET_COLUMNS)
    return write_parquet_atomically(
        dataset, f"{output_dir or new_scratch_path(spark, 'datasets')}/section_dataset"
    )


def tokenised(filings: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize priced filings and select the token dataset columns."""
    corpus = build_lemma_corpus(filings, data_dir)
    return corpus.documents.withColumn("tokens", corpus.tokens()).select(
        *FILING_COLUMNS,
        "tokens",
        size("tokens").alias("full_content_length"),
        *CLOSE_COLUMNS,
        *TARGET_COLUMNS,
    )


def with_mda(filings: DataFrame) -> DataFrame:
    """Replace `full_content` with an `mda` column holding the MD&A section, or null if it is missing."""
    return filings.withColumn(
        "mda", extract_section_text(col("full_content"), MDA)
    ).drop("full_content")


def mda_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the same rows as `build_mda_dataset` without writing the dataset."""
    return with_mda(read_priced_texts(spark, data_dir, FORMS)).select(*MDA_COLUMNS)


def write_mda_dataset(
    reports: DataFrame, quotes: DataFrame, output_dir: str
) -> DataFrame:
    """Write `mda_dataset` under `output_dir`. Each text is scanned once, and only the MD&A section is shuffled."""
    dataset = price_filings_by_date(
        with_mda(reports.where(col("report_type").isin(*FORMS))), quotes
    )
    return write_form_csv(dataset.select(*MDA_COLUMNS), f"{output_dir}/mda_dataset")


def write_form_csv(priced_filings: DataFrame, path: str) -> DataFrame:
    """Write `price_filings_by_date` output as indexed CSV, oldest first, partitioned by form (e.g. `form=10-K`).

    Returns the rows read back from the written files to avoid recomputing them downstream.
    """
    df = priced_filings.withColumn("form", col("report_type"))
    indexed_df = with_row_index(
        df.sortWithinPartitions("form", "publication_date", "report_id")
    )
    write_csv(indexed_df, path, ["form"])
    return read_csv(priced_filings.sparkSession, path, indexed_df.schema).select(
        priced_filings.columns
    )


def read_full_text_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a full-text dataset from indexed CSV files."""
    return read_indexed_csv(spark, path, FULL_TEXT_SCHEMA)


def read_mda_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an MD&A dataset from indexed CSV files that include filing IDs."""
    return read_indexed_csv(spark, path, MDA_SCHEMA)


def read_mda_dataset(spark: SparkSession, path: str) -> DataFrame:
    """Read the MD&A dataset written by `build_mda_dataset` or `legacy.import_datasets`; the latter has index labels."""
    if any(name.endswith(".parquet") for name in list_names(spark, path)):
        return spark.read.schema(
            ", ".join([MDA_SCHEMA, *(f"{name} int" for name in INDEX_LABELS)])
        ).parquet(path)
    return read_mda_csv(spark, path)


def token_table(spark: SparkSession, path: str) -> Table:
    """Open a token dataset as a `Table`, which is bucketed by `report_id` once it receives updates."""
    return Table(
        spark,
        path,
        TOKEN_SCHEMA.replace(" NOT NULL", ""),
        ["report_id"],
        bucketed_by="report_id",
    )


def read_token_dataset(spark: SparkSession, path: str) -> DataFrame:
    """Read the table written by `build_token_dataset`, `update_token_dataset` or `legacy.import_datasets`."""
    table = token_table(spark, path)
    return (
        table.read().where("close_day_before IS NOT NULL")
        if table.has_batches()
        else table.read()
    )


def read_token_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a legacy token CSV, parsing its list literals and adding the token count and literal length."""
    df = read_indexed_csv(spark, path, TOKEN_CSV_SCHEMA).withColumns(
        {"literal_chars": length("tokens"), "tokens": parse_list_literal(col("tokens"))}
    )
    return df.selectExpr(
        "report_id",
        "report_type",
        "tokens",
        "array_size(tokens) AS token_count",
        "literal_chars",
    )
