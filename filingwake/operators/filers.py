"""Match filing files to companies by the filer key (CIK) in the file name."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    concat,
    count,
    explode,
    lit,
    regexp_extract_all,
    split,
)

from filingwake.functions.headers import filing_header
from filingwake.functions.text import file_name, unix_line_ends
from filingwake.operators.joins import attach
from filingwake.scratch import checkpoint

log = logging.getLogger(__name__)

FILING_SUFFIX = ".txt"


def get_watched_ciks(companies: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Return one row per watched CIK, with the maximum and the count of its watched tickers."""
    watched = companies.select("cik", "ticker").join(
        watchlist.select("ticker").distinct(), "ticker", "left_semi"
    )
    ciks = watched.groupBy("cik").agg(
        F.max("ticker").alias("ticker"), count("*").alias("watched_tickers")
    )
    ciks = checkpoint(ciks)
    if ciks.isEmpty():
        log.warning("No watched ticker has a company row, so no filing can be matched.")
    return ciks.where(col("cik") != "")


def match_files(
    files: DataFrame, filers: DataFrame, keep_unmatched: bool = False
) -> DataFrame:
    """Return file_path, cik and ticker for each .txt file and each filer whose CIK appears in the file name.

    Rather than testing every CIK against every name, extract the few candidate CIK substrings from
    each name and equi-join on them.
    """
    filers = filers.select("cik", "ticker").where(col("cik") != "")
    paths = files.select("file_path").where(col("file_path").endswith(FILING_SUFFIX))
    candidates = paths.withColumn(
        "cik", explode(_extract_cik_candidates(file_name(col("file_path")), filers))
    )
    matches = attach(candidates, filers, ["cik"], spread=["file_path"]).select(
        "file_path", "cik", "ticker"
    )
    return paths.join(matches, "file_path", "left") if keep_unmatched else matches


def parse_watched_filings(files: DataFrame, ciks: DataFrame) -> DataFrame:
    """Return the header fields and text, with one row per file and matching row of `get_watched_ciks`."""
    matched = attach(
        files, checkpoint(match_files(files, ciks).drop("cik")), ["file_path"]
    )
    return matched.withColumn("header", filing_header(col("file_text"))).select(
        "file_path",
        "ticker",
        "header.*",
        unix_line_ends(col("file_text")).alias("full_content"),
        "landed_at",
    )


def _extract_cik_candidates(name: Column, filers: DataFrame) -> Column:
    """Extract the distinct, possibly overlapping substrings that match the length and character set of known CIKs."""
    characters = filers.select(
        F.length("cik").alias("length"), explode(split("cik", "")).alias("character")
    )
    candidates = [array().cast("array<string>")]
    for length, alphabet in (
        characters.groupBy("length").agg(collect_set("character")).collect()
    ):
        char_class = "".join(
            rf"\x{{{ord(character):x}}}" for character in sorted(alphabet)
        )
        candidates.append(
            regexp_extract_all(name, lit(f"(?=([{char_class}]{{{length}}}))"), 1)
        )
    return array_distinct(concat(*candidates))
