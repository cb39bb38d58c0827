"""Jobs that run the corpus operators on a data directory, each returning a compact report."""

import hashlib
import os
from collections.abc import Iterator
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    col,
    crc32,
    lit,
    sha2,
    size,
    try_element_at,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from filingwake.llm.byte_bpe import encode_documents, load_vocabulary
from filingwake.llm.chat import (
    DEFAULT_TEMPLATE,
    ChatTemplate,
    format_renumbered_turns,
    split_by_length,
    renumber_skewed_turns,
)
from filingwake.llm.decontamination import find_contamination
from filingwake.llm.divergence import audit_sources
from filingwake.llm.embedding_dedup import find_near_duplicate_vectors
from filingwake.llm.filter_audit import audit_standard_filters
from filingwake.llm.language_model import score_documents
from filingwake.llm.minhash import MinHashSettings, find_near_duplicate_groups
from filingwake.llm.mixing import Weights, mix_sources
from filingwake.llm.quality_rules import judge_documents
from filingwake.llm.staging import compact_partitions
from filingwake.llm.substring_dedup import cut_repeated_words
from filingwake.llm.suffix_dedup import cut_repeated_bytes
from filingwake.llm.token_store import read_token_store, write_token_store
from filingwake.scratch import new_scratch_path
from filingwake.session import apply_defaults, ensure_min_partitions
from filingwake.sources.catalog import table_path

TOKENIZER_FILE = "byte_bpe_50k.json"
RANKS_FILE = "byte_bpe_50k.tiktoken"
END_ID = 2


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the `documents`, `embeddings`, `conversations`, `benchmark` or `labels` table from a data directory."""
    apply_defaults(spark)
    return spark.read.parquet(table_path(data_dir, table_name))


def load_vocabulary_from_dir(tokenizer_dir: str | None, filename: str) -> str:
    """Load a vocabulary file from `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable."""
    if not (directory := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(
            "Name the folder of the vocabulary files, or set TOKENIZER_DIR."
        )
    return load_vocabulary(os.path.join(directory, filename))


def _documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return ensure_min_partitions(
        read_corpus_table(spark, data_dir, "documents").select(
            "doc_id", "text", *columns
        )
    )


def source_mix(
    spark: SparkSession, data_dir: str, weights: Weights | None = None
) -> DataFrame:
    """Return the training order. Without target `weights`, include all documents and interleave sources evenly."""
    mixed_df = mix_sources(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "source"),
        weights,
    )
    return mixed_df.select("document.doc_id", "*").drop("document", "epoch")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a recurrent model trained on the corpus, with 20% held out."""
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 1
    return score_documents(_documents(spark, data_dir), is_held_out)


def repeated_bytes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report removed and retained content per document after dropping 50-byte substrings seen in earlier documents."""
    n_removed = aggregate(
        "spans", lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    report = cut_repeated_bytes(_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
    return compact_partitions(report)


def repeated_words_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report removed and retained content per document after dropping 13-word sequences seen in earlier documents."""
    deduped_df = cut_repeated_words(_documents(spark, data_dir))
    return compact_partitions(
        deduped_df.select(
            "doc_id", "n_words", "n_removed", sha2("kept", 256).alias("kept_sha256")
        )
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality signals and filter decision, using its source as the host."""
    quality_df = judge_documents(_documents(spark, data_dir, "source"))
    return quality_df.withColumn(
        "n_boilerplate_lines", size("boilerplate").cast("long")
    ).drop("boilerplate")


def token_store_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to a token store, then read back each one's offset, token count and token id checksum."""
    path = output_dir or new_scratch_path(spark, "tokens")
    docs = read_corpus_table(spark, data_dir, "documents")
    write_token_store(
        docs, load_vocabulary_from_dir(tokenizer_dir, TOKENIZER_FILE), path, END_ID
    )
    n_tokens = size("ids").cast("long").alias("n_tokens")
    return compact_partitions(
        read_token_store(spark, path).select("doc_id", "start", n_tokens, "ids_crc32")
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate vectors within each label, using a cosine similarity threshold of 0.93."""
    return find_near_duplicate_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def round_trip_report(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning digests that show whether the text round-trips.

    Two columns are derived from the token offsets: `n_chars` is the end offset of the last token, and
    `n_split_tokens` counts tokens that end in the same character as the previous token.
    """
    vocabulary = load_vocabulary_from_dir(tokenizer_dir, RANKS_FILE)
    encoded_df = encode_documents(
        _documents(spark, data_dir), vocabulary, offsets=True, decoded=True
    )
    report = encoded_df.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        zeroifnull(try_element_at("offsets", lit(-1))["end"])
        .cast("long")
        .alias("n_chars"),
        (size("ids") - size(array_distinct("offsets.end")))
        .cast("long")
        .alias("n_split_tokens"),
    )
    return compact_partitions(report)


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, using four-word shingles and a Jaccard similarity threshold of 80%."""
    return find_near_duplicate_groups(
        _documents(spark, data_dir), MinHashSettings(shingle_words=4)
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with ten-word benchmark windows and the number of benchmark items matched."""
    contamination_df = find_contamination(
        _documents(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
        "n_near",
    )


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per language and source, report the divergence from every other source and the top 200 overrepresented terms."""
    return audit_sources(_documents(spark, data_dir, "lang", "source"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source, report what the five standard filters remove at each step of all 120 filter orderings."""
    return audit_standard_filters(
        _documents(spark, data_dir, "source"),
        read_corpus_table(spark, data_dir, "labels"),
    )


def chat_report(
    turns: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Format conversations, then parse the output to summarize each one's turns and the text under its loss mask.

    Digests are order-dependent, so a conversation's pieces are streamed through a single task in sequence.
    Only conversations long enough to be formatted by multiple tasks need a second shuffle for this.
    """
    schema = StructType.fromDDL(
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
    arrow_schema = to_arrow_schema(schema)

    def summarize_conversation(conv_id: int | None, pieces: Iterator[dict]) -> tuple:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for piece in pieces:
            parsed_turns = template.parse(piece["text"])
            loss_text = "".join(
                template.unescape(piece["text"][span["start"] : span["end"]])
                for span in piece["loss"]
            )
            turns_hash.update(
                "".join(f"{role}\n{text}\n" for role, text in parsed_turns).encode()
            )
            loss_hash.update(loss_text.encode())
            n_turns += len(parsed_turns)
            loss_chars += len(loss_text)
            formatted_chars += len(piece["text"])
        return (
            conv_id,
            n_turns,
            turns_hash.hexdigest(),
            loss_chars,
            loss_hash.hexdigest(),
            formatted_chars,
        )

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        conversations = groupby(
            chain.from_iterable(batch.to_pylist() for batch in batches),
            itemgetter("conv_id"),
        )
        for rows in batched(
            (summarize_conversation(*conversation) for conversation in conversations),
            4096,
        ):
            yield pa.record_batch(
                [list(column) for column in zip(*rows, strict=True)],
                schema=arrow_schema,
            )

    short_df, long_df = (
        format_renumbered_turns(df, template)
        for df in split_by_length(renumber_skewed_turns(turns))
    )
    sorted_long_df = long_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part", "piece"
    )
    return short_df.mapInArrow(summarize_partition, schema).union(
        sorted_long_df.mapInArrow(summarize_partition, schema)
    )
