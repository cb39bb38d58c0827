"""Benchmark contamination detection for training documents, using a positional inverted index.

Each benchmark item is split into sliding windows of words (n-grams); an item shorter than the window size is a
single window. Matching ignores ASCII case, punctuation and whitespace. Only exact matches flag a document as
contaminated. Proximity matches may skip a few document words, which reveals passages with small insertions.

Null or wordless texts and items match nothing, and texts are never truncated. Each document row is evaluated
independently, regardless of its id. Items that share an id are treated as one item; an item with a null id still
matches but is not listed. An empty benchmark leaves all documents clean, and an empty corpus returns no rows.
"""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_distinct,
    explode,
    expr,
    flatten,
    greatest,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from filingwake.llm import arrays
from filingwake.llm.phrase_index import SEGMENT_BYTES, PhraseIndex
from filingwake.llm.spans import SPAN_LIST_TYPE, rewrite_texts, without_bytes
from filingwake.llm.staging import stage, workspace
from filingwake.llm.terms import LETTERS_AND_DIGITS
from filingwake.operators.joins import attach, estimate_size_bytes

WINDOW_WORDS = 10
SLOP = 2


def build_benchmark_windows(
    benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return each distinct benchmark window as a `phrase`, with the sorted ids of the `items` that contain it."""
    windows = _windows(_tokenize_benchmark(benchmark), window_words)
    return windows.groupBy("phrase").agg(
        sort_array(collect_set("item_id")).alias("items")
    )


def contamination_in(
    index: PhraseIndex,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = SLOP,
) -> DataFrame:
    """Check the indexed documents against a benchmark with `item_id` and `text` columns.

    The index can be reused across benchmarks. Returns one row per indexed document:

    - `doc_id` and `n_words`;
    - `spans`: zero-based word ranges of the exact matches, and `n_hit`: the number of words they cover;
    - `items`: the ids of the items with an exact match, sorted as strings;
    - `contaminated`: whether there is any exact match;
    - `n_near`: the number of words covered by exact or proximity matches, including skipped words.
    """
    with workspace(benchmark.sparkSession) as work:
        windows = work.stage(build_benchmark_windows(benchmark, window_words))
        matches = index.find(windows, slop, f"{work.folder}/matches")
        is_exact = col("n_skipped") == 0
        span = struct("start", "end")
        hits = attach(matches, windows, ["phrase"], spread=["document"]).groupBy(
            "document"
        )
        hits = hits.agg(
            sort_array(collect_list(when(is_exact, span))).alias("spans"),
            sort_array(collect_set(span)).alias("near_spans"),
            sort_array(
                array_distinct(flatten(collect_set(when(is_exact, col("items")))))
            ).alias("items"),
        )
        docs_with_hits = index.documents().join(hits.hint("merge"), "document", "left")
        return stage(
            docs_with_hits.select(
                "doc_id",
                "n_words",
                coalesce("spans", array().cast(SPAN_LIST_TYPE)).alias("spans"),
                _count_covered_words("spans").alias("n_hit"),
                coalesce("items", array().cast("array<string>")).alias("items"),
                (_count_covered_words("spans") > 0).alias("contaminated"),
                _count_covered_words("near_spans").alias("n_near"),
            )
        )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = SLOP,
    segment_bytes: int = SEGMENT_BYTES,
) -> DataFrame:
    """Build a temporary index of `docs` and run `contamination_in` on it."""
    with workspace(docs.sparkSession) as work:
        index = PhraseIndex.build(docs, f"{work.folder}/index", segment_bytes)
        return contamination_in(index, benchmark, window_words, slop)


def leaked_items(
    index: PhraseIndex, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Report leakage per benchmark item, to show which items are still safe to use for evaluation.

    Returns one row per benchmark row, with `item_id` as a string, `n_words`, and:

    - `n_leaked`: the number of its words in windows that match the corpus exactly, and `leaked`: whether any do;
    - `most_documents`: the highest document frequency among its windows, which helps identify boilerplate;
    - `first_doc_id`: the smallest id of a document that contains any of its windows, or null.

    Matches are aggregated per window before the join to items, so document-item pairs are never materialized.
    """
    with workspace(benchmark.sparkSession) as work:
        items = work.stage(
            _tokenize_benchmark(benchmark).withColumn(
                "item", monotonically_increasing_id()
            )
        )
        windows = work.stage(
            _windows(items, window_words).select("item", "span", "phrase")
        )
        doc_aggs = [
            count_distinct("document").alias("n_documents"),
            F.min("doc_id").alias("first_doc_id"),
        ]
        phrase_stats = work.stage(
            index.find(windows, 0, f"{work.folder}/matches")
            .groupBy("phrase")
            .agg(*doc_aggs)
        )
        leaks = attach(
            windows, phrase_stats, ["phrase"], spread=["item", "span"]
        ).groupBy("item")
        leaks = leaks.agg(
            sort_array(collect_list("span")).alias("spans"),
            F.max("n_documents").alias("most_documents"),
            F.min("first_doc_id").alias("first_doc_id"),
        )
        item_lengths = items.select(
            "item", "item_id", size("words").cast("long").alias("n_words")
        )
        return stage(
            item_lengths.join(leaks.hint("merge"), "item", "left").select(
                "item_id",
                "n_words",
                _count_covered_words("spans").alias("n_leaked"),
                isnotnull("spans").alias("leaked"),
                zeroifnull("most_documents").alias("most_documents"),
                "first_doc_id",
            )
        )


def find_leaked_items(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Build a temporary index of `docs` and run `leaked_items` on it."""
    with workspace(docs.sparkSession) as work:
        return leaked_items(
            PhraseIndex.build(docs, f"{work.folder}/index"), benchmark, window_words
        )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return the rows of `docs` whose text contains no benchmark window, preserving all columns."""
    return (
        _with_contaminated_spans(docs, benchmark, window_words)
        .where("spans IS NULL")
        .select("document.*")
    )


def remove_contaminated_passages(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove every matching benchmark window from `text`, preserving all rows and columns of `docs`.

    Each removal runs from the window's first word through its last; all other bytes are unchanged. Matching runs
    on the original text and is not repeated after removal. Use this to retain long documents that quote one item.
    """

    @arrow_udf(SPAN_LIST_TYPE)
    def to_byte_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        data, offsets = arrays.flatten(texts)
        words = LETTERS_AND_DIGITS.locate(data, offsets)
        row_idx = pc.list_parent_indices(spans).to_numpy()
        start, stop = (
            words.offsets[row_idx] + field.to_numpy()
            for field in spans.flatten().flatten()
        )
        bounds = [
            words.starts[start] - offsets[row_idx],
            words.ends[stop - 1] - offsets[row_idx],
        ]
        lengths = spans.value_lengths().fill_null(0).to_numpy()
        return arrays.list_array(
            pa.StructArray.from_arrays(bounds, ["start", "end"]),
            arrays.lengths_to_offsets(lengths),
        )

    def remove_spans(text: Column, spans: Column) -> Column:
        return without_bytes(text, to_byte_spans(text.cast("binary"), spans))

    return rewrite_texts(
        _with_contaminated_spans(docs, benchmark, window_words), remove_spans
    )


def _tokenize_benchmark(benchmark: DataFrame) -> DataFrame:
    return benchmark.select(
        col("item_id").cast("string"),
        LETTERS_AND_DIGITS.split(col("text")).alias("words"),
    )


def _windows(items: DataFrame, window_words: int) -> DataFrame:
    """Explode `items` into one row per sliding window over `words`, adding the window's `span` and `phrase`."""
    if window_words < 1:
        raise ValueError("A window must hold at least one word.")
    starts = sequence(lit(0), greatest(size("words") - window_words, lit(0)))
    windows = items.where(size("words") > 0).withColumn("start", explode(starts))
    span = struct(
        "start", least(col("start") + window_words, size("words")).alias("end")
    )
    phrase = array_join(F.slice("words", col("start") + 1, window_words), " ")
    return windows.withColumns({"span": span, "phrase": phrase})


def _with_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window_words: int
) -> DataFrame:
    """Return each row as a `document` struct with its contaminated `spans`, which are null for clean rows.

    Contaminated rows are usually rare, so texts are shuffled only if the spans are too large to broadcast.
    """
    keyed_docs = docs.select(
        xxhash64("doc_id", "text").alias("doc_id"), struct("*").alias("document")
    )
    contamination = find_contamination(
        keyed_docs.select("doc_id", "document.text"), benchmark, window_words, slop=0
    )
    hits = stage(
        contamination.where("contaminated")
        .select("doc_id", "spans")
        .dropDuplicates(["doc_id"])
    )
    # The size estimate counts each span as a single number, but a span takes four times that space.
    return attach(
        keyed_docs, hits, ["doc_id"], "left", narrow_bytes=4 * estimate_size_bytes(hits)
    )


def _count_covered_words(spans_col: str) -> Column:
    """Count the words covered by the union of the spans. The span array must be sorted or null."""

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc.reached, span.end)
        new_words = max_end - greatest(acc.reached, span.start)
        return struct((acc.words + new_words).alias("words"), max_end.alias("reached"))

    return zeroifnull(
        aggregate(
            spans_col, expr("struct(0L AS words, 0L AS reached)"), merge_span
        ).words
    )
