"""Text cleaning, noun lemmatization and section extraction for stored filings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from filingwake.functions.sections import (
    MARKET_RISK,
    MDA,
    RISK_FACTORS,
    Section,
    find_sections,
)
from filingwake.functions.text import count_words
from filingwake.operators.corpus import Corpus
from filingwake.operators.lemmas import (
    learn_lexicon,
    build_lemma_table,
    build_word_replacements,
)
from filingwake.scratch import checkpoint_to_parquet, new_scratch_path
from filingwake.sources import files
from filingwake.sources.catalog import read_stop_words, read_table, table_path


def build_word_corpus(filings: DataFrame, data_dir: str) -> Corpus:
    """Tokenize filings into lowercase words, removing punctuation and stop words."""
    replacements = build_word_replacements(
        read_stop_words(filings.sparkSession, data_dir, "prose")
    )
    return Corpus.from_text(filings, "full_content").replacing(
        replacements, ["report_id"]
    )


def materialize_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize each cleaned `word` in the stored filings with its `occurrences` and `documents` counts."""
    words = build_word_corpus(
        read_table(spark, data_dir, "reports"), data_dir
    ).ngram_statistics([], [1])
    return checkpoint_to_parquet(words.withColumnRenamed("ngram", "word"))


def read_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the noun_lexicon table. If `data_dir` has none, learn one, which requires a full scan of the filings."""
    if files.exists(spark, table_path(data_dir, "noun_lexicon")):
        return read_table(spark, data_dir, "noun_lexicon")
    return learn_lexicon(materialize_vocabulary(spark, data_dir))


def build_lemma_corpus(
    documents: DataFrame,
    data_dir: str,
    column: str = "full_content",
    key: Sequence[str] = ("report_id",),
) -> Corpus:
    """Tokenize documents as in `build_word_corpus`, reducing each remaining word to its noun lemma."""
    spark = documents.sparkSession
    stop_words = read_stop_words(spark, data_dir, "prose")
    lexicon = read_lexicon(spark, data_dir)
    return Corpus.from_text(documents, column).replacing(
        build_word_replacements(stop_words, lexicon), key
    )


def unpivot_sections(
    filings: DataFrame, sections: Sequence[Section], field: str
) -> DataFrame:
    """Unpivot the `find_sections` result in column `found` to one row per `section_name`, with its `field` value."""
    stack_args = ", ".join(
        f"'{section.name}', found.{section.name}.{field}" for section in sections
    )
    return filings.selectExpr(
        "*", f"stack({len(sections)}, {stack_args}) AS (section_name, {field})"
    ).drop("found")


def clean_filing_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each filing's cleaned text, with word counts before and after cleaning."""
    corpus = build_word_corpus(read_table(spark, data_dir, "reports"), data_dir)
    cleaned = corpus.documents.select(
        "report_id",
        corpus.text().alias("clean"),
        count_words(col("full_content")).alias("raw_word_count"),
    )
    return cleaned.selectExpr(
        "report_id",
        "clean.text AS clean_text",
        "clean.length AS word_count",
        "raw_word_count",
    )


def noun_lemma_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct cleaned word in the filings with its lemma and occurrence count."""
    words = build_word_corpus(
        read_table(spark, data_dir, "reports"), data_dir
    ).ngram_counts([], 1)
    lemmas = build_lemma_table(read_lexicon(spark, data_dir))
    mapped = words.withColumnRenamed("ngram", "word").join(lemmas, "word", "left")
    return mapped.select(
        "word", coalesce("lemma", "word").alias("lemma"), "occurrences"
    )


def build_learned_lemma_map(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_documents: int = 1,
) -> DataFrame:
    """Build `noun_lemma_map` without a dictionary, mapping each word to its shortest singular form in the filings.

    The learned lexicon is written to the noun_lexicon table in `output_dir`. Writing it to a data directory lets
    other jobs reuse it. Increase `min_documents` to stop a rare token like "los" from becoming the lemma of "loss".
    """
    words = materialize_vocabulary(spark, data_dir)
    path = table_path(output_dir or new_scratch_path(spark, "lexicon"), "noun_lexicon")
    lemmas = build_lemma_table(
        files.write_parquet_atomically(learn_lexicon(words, min_documents), path)
    )
    mapped = words.join(lemmas.hint("merge"), "word", "left")
    return mapped.select(
        "word", coalesce("lemma", "word").alias("lemma"), "occurrences"
    )


def extract_mda_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each filing's management discussion and analysis (MD&A), with match and word counts."""
    return _extract_section(spark, data_dir, MDA)


def extract_market_risk_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each filing's market risk disclosures, with match and word counts."""
    return _extract_section(spark, data_dir, MARKET_RISK)


def extract_risk_factors_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each filing's risk factors, with match and word counts."""
    return _extract_section(spark, data_dir, RISK_FACTORS)


def _extract_section(spark: SparkSession, data_dir: str, section: Section) -> DataFrame:
    section_struct = find_sections(col("full_content"), [section])[section.name]
    extracted = read_table(spark, data_dir, "reports").select(
        "report_id", section_struct.alias("found")
    )
    return extracted.select("report_id", "found.*").toDF(
        "report_id", section.name, "match_count", "word_count"
    )
