"""Apply one corpus operator, with its default settings, to a Parquet table and write the result."""

import argparse
from collections.abc import Sequence

from pyspark.sql.functions import lit

from filingwake.llm.byte_bpe import decode_documents, encode_documents, load_vocabulary
from filingwake.llm.chat import format_conversations
from filingwake.llm.decontamination import (
    contamination_in,
    drop_contaminated,
    find_contamination,
    find_leaked_items,
    leaked_items,
    remove_contaminated_passages,
)
from filingwake.llm.divergence import audit_sources
from filingwake.llm.embedding_dedup import drop_near_duplicate_vectors
from filingwake.llm.filter_audit import audit_standard_filters
from filingwake.llm.language_model import score_documents
from filingwake.llm.minhash import drop_near_duplicates
from filingwake.llm.mixing import mixed_documents
from filingwake.llm.phrase_index import PhraseIndex
from filingwake.llm.quality_rules import filter_documents
from filingwake.llm.substring_dedup import remove_repeated_words
from filingwake.llm.suffix_dedup import remove_repeated_bytes
from filingwake.llm.token_store import write_token_store
from filingwake.session import build_session

OPERATORS = {
    "quality": filter_documents,
    "near-duplicates": drop_near_duplicates,
    "near-vectors": drop_near_duplicate_vectors,
    "repeated-bytes": remove_repeated_bytes,
    "repeated-words": remove_repeated_words,
    "score": lambda docs: score_documents(docs, lit(False)),
    "mix": mixed_documents,
    "chat": format_conversations,
    "contamination": find_contamination,
    "decontaminate": drop_contaminated,
    "cut-contamination": remove_contaminated_passages,
    "leaked-items": find_leaked_items,
    "divergence": audit_sources,
    "filter-audit": audit_standard_filters,
}
# These commands read an index directory written by the `index` command instead of the documents.
INDEX_SEARCHES = {
    "indexed-contamination": contamination_in,
    "indexed-leaks": leaked_items,
}
# CLI option name for each operator's secondary input table. Only `weights` is optional.
SECONDARY_TABLES = {
    "mix": "weights",
    "filter-audit": "labels",
    **dict.fromkeys(
        ["contamination", "decontaminate", "cut-contamination", "leaked-items"],
        "benchmark",
    ),
    **dict.fromkeys(INDEX_SEARCHES, "benchmark"),
}
CODEC_OPERATORS = {"encode": encode_documents, "decode": decode_documents}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    parser = argparse.ArgumentParser(prog="filingwake.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="name", required=True)
    for name in (*OPERATORS, *CODEC_OPERATORS, "store", "index", *INDEX_SEARCHES):
        command = subparsers.add_parser(name)
        command.add_argument("input", help="Parquet file or folder")
        command.add_argument(
            "output", help="folder of the index" if name == "index" else "new folder"
        )
        command.add_argument(
            "--master", help="Spark master, unless spark-submit gives one"
        )
        if name in (*CODEC_OPERATORS, "store"):
            command.add_argument(
                "--vocabulary", required=True, help="tokenizer .json or .tiktoken file"
            )
        if table := SECONDARY_TABLES.get(name):
            command.add_argument(
                f"--{table}",
                dest="second",
                required=name != "mix",
                help="Parquet file or folder",
            )
        if name == "store":
            command.add_argument(
                "--end-id", type=int, required=True, help="id that closes each document"
            )
        if name in ("index", *INDEX_SEARCHES):
            command.add_argument(
                "--batch",
                required=name == "index",
                help="name of one batch of indexed documents",
            )
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    secondary_dfs = (
        [spark.read.parquet(args.second)] if getattr(args, "second", None) else []
    )
    if args.name in INDEX_SEARCHES:
        INDEX_SEARCHES[args.name](
            PhraseIndex.load(spark, args.input, args.batch), *secondary_dfs
        ).write.parquet(args.output)
        return
    input_df = spark.read.parquet(args.input)
    if args.name in OPERATORS:
        OPERATORS[args.name](input_df, *secondary_dfs).write.parquet(args.output)
    elif args.name == "index":
        PhraseIndex.add(input_df, args.output, args.batch)
    elif args.name in CODEC_OPERATORS:
        CODEC_OPERATORS[args.name](
            input_df, load_vocabulary(args.vocabulary)
        ).write.parquet(args.output)
    else:
        write_token_store(
            input_df, load_vocabulary(args.vocabulary), args.output, args.end_id
        )


if __name__ == "__main__":
    main()
