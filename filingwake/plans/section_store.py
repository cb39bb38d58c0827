"""Training tables built from materialized sections, co-bucketed with their filings and close prices.

Sections are extracted once per filing, after it is loaded. A training table is then a join of three
bucketed scans, with no full-text reads, Python execution, shuffles or broadcasts.
New quotes update the labels without rewriting any sections.
"""

import hashlib
import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from filingwake.functions.sections import SECTIONS, Section, find_sections
from filingwake.operators.event_study import CLOSE_COLUMNS, TARGET_COLUMNS, with_targets
from filingwake.plans.datasets import MDA_COLUMNS
from filingwake.plans.priced_store import load_feeds, open_close_price_store
from filingwake.plans.prices import FORMS
from filingwake.plans.warehouse import Warehouse
from filingwake.scratch import new_scratch_path
from filingwake.session import run_concurrently
from filingwake.sources.catalog import TABLE_KEYS
from filingwake.sources.derived import DerivedTable
from filingwake.sources.table import Table

MATERIALIZED_VIEWS = ("filing_closes", "filing_sections")
SECTION_COLUMNS = tuple(
    f"{section.name}{suffix}" for section in SECTIONS for suffix in ("", "_length")
)


def open_section_store(
    reports: Table, folder: str, sections: Sequence[Section] = SECTIONS
) -> DerivedTable:
    """Open the table of section text (`<name>`) and word counts (`<name>_length`) per report_id, null if not found.

    Each set of section names and headings gets its own subfolder, so changing headings never returns stale results.
    """
    names = [section.name for section in sections]

    def extract_sections(filings: DataFrame) -> DataFrame:
        matches = find_sections(col("full_content"), sections, ["text", "words"]).alias(
            "found"
        )
        pairs = [
            (f"found.{name}.text AS {name}", f"found.{name}.words AS {name}_length")
            for name in names
        ]
        return filings.select("report_id", matches).selectExpr(
            "report_id", *(expr for pair in pairs for expr in pair)
        )

    schema = ", ".join(
        ["report_id bigint", *(f"{name} string, {name}_length int" for name in names)]
    )
    headings_hash = hashlib.sha256(json.dumps(list(sections)).encode()).hexdigest()[:16]
    return DerivedTable(
        reports, f"{folder}/headings-{headings_hash}", schema, extract_sections
    )


def refresh_materialized_views(
    warehouse: Warehouse, names: Sequence[str] = MATERIALIZED_VIEWS
) -> dict[str, DataFrame]:
    """Refresh the named `MATERIALIZED_VIEWS` and return them along with `reports`. All share the same bucketing.

    `filing_closes` has the close prices and targets per report_id; `filing_sections` comes from `open_section_store`.
    """
    closes = open_close_price_store(warehouse)
    sections = open_section_store(closes.reports, f"{warehouse.folder}/filing_sections")
    readers = {
        "reports": closes.reports.read,
        "filing_closes": lambda: with_targets(closes.read()).hint("merge"),
        "filing_sections": lambda: sections.read().hint("merge"),
    }
    requested = ["reports", *names]
    return dict(
        zip(
            requested,
            run_concurrently(warehouse.spark, [readers[name] for name in requested]),
            strict=True,
        )
    )


def read_priced_sections(warehouse: Warehouse) -> DataFrame:
    """Return warehouse filings that have a pre-publication close, with their close prices, targets and sections."""
    reports, closes, sections = refresh_materialized_views(warehouse).values()
    priced = (
        reports.drop("full_content")
        .join(closes, "report_id")
        .where("close_day_before IS NOT NULL")
    )
    return priced.join(sections, "report_id")


def bucketed_mda_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the same rows as `build_mda_dataset` from the warehouse in `output_dir`, creating it if needed."""
    filings = read_priced_sections(
        Warehouse(spark, data_dir, output_dir or new_scratch_path(spark, "warehouse"))
    )
    return filings.where(col("report_type").isin(*FORMS)).select(*MDA_COLUMNS)


def update_section_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_dir: str | None = None,
) -> DataFrame:
    """Load new candles and filings, extract sections incrementally, and return every priced filing with its sections.

    `file_path` is null for the filings that seeded the warehouse.
    """
    warehouse = Warehouse(
        spark, data_dir, output_dir or new_scratch_path(spark, "warehouse")
    )
    refresh_materialized_views(warehouse)
    load_feeds(warehouse, files_dir)
    return read_priced_sections(warehouse).select(
        *TABLE_KEYS["reports"],
        "file_path",
        *SECTION_COLUMNS,
        *CLOSE_COLUMNS,
        *TARGET_COLUMNS,
    )
