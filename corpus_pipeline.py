"""Corpus pipeline from raw documents to token ids: filter, deduplicate, mix and encode.

Each stage takes the session, the previous stage's output, and the data directory. All but the last
preserve the `documents` schema; the last returns one row of token ids per document, with its position in the mix.

The first stage drops null and empty texts; the others pass them through. Rows with a null or duplicate
id, rows with a null source, and extra columns are passed through. Empty input produces empty output.
No stage truncates long texts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from filingwake.llm.byte_bpe import encode_documents
from filingwake.llm.jobs import RANKS_FILE, read_corpus_table, load_vocabulary_from_dir
from filingwake.llm.minhash import drop_near_duplicates
from filingwake.llm.mixing import Weights, mixed_documents
from filingwake.llm.quality_rules import filter_documents
from filingwake.llm.staging import stage, with_stored_position, workspace
from filingwake.llm.suffix_dedup import remove_repeated_bytes


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove per-source boilerplate lines and drop documents that are short, repetitive or mostly boilerplate."""
    return _update_char_counts(filter_documents(docs))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (80 percent similarity on five-word shingles), keeping the smallest id in each group."""
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 50-byte substring that occurs in an earlier document. Documents left empty are kept."""
    return _update_char_counts(remove_repeated_bytes(docs))


def mix_to_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str, weights: Weights | None = None
) -> DataFrame:
    """Interleave sources to match `weights`. By default, keep all documents and spread each source evenly."""
    return mixed_documents(docs, weights)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's byte-level BPE `ids`, token count, final character offset (`n_chars`), and the
    SHA-256 digest of the decoded bytes.

    `position` is the document's index in the write order of `docs`; train in that order to preserve the mix.
    """
    positioned_docs = with_stored_position(docs, "doc_id", "text")
    vocabulary = load_vocabulary_from_dir(None, RANKS_FILE)
    return encode_documents(
        positioned_docs, vocabulary, offsets=True, decoded=True, carried=["position"]
    ).selectExpr(
        "doc_id",
        "ids",
        "bigint(size(ids)) AS n_tokens",
        "bigint(nvl(try_element_at(offsets, -1).end, 0)) AS n_chars",
        "sha2(decoded, 256) AS decoded_sha256",
        "position",
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("minhash_near_dedup", keep_one_per_group),
    ("suffix_array_dedup", remove_repeated_passages),
    ("mix_sources", mix_to_weights),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, weights: Weights | None = None) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet for the next stage to read."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage_fn) = STAGES
    with workspace(spark) as staging_area:
        for _, stage_fn in upstream_stages:
            stage_kwargs = {"weights": weights} if stage_fn is mix_to_weights else {}
            docs = staging_area.stage(stage_fn(spark, docs, sf_dir, **stage_kwargs))
        return stage(final_stage_fn(spark, docs, sf_dir))


def _update_char_counts(docs: DataFrame) -> DataFrame:
    return (
        docs.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )
