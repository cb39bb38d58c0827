"""Merge document spans and remove them from text. A span is a (`doc_id`, `start`, `end`) row with an exclusive end."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from filingwake.llm import arrays

SPAN_LIST_TYPE = "array<struct<start long, end long>>"


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans and return one sorted `spans` array per document."""
    window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    flagged = spans.withColumn(
        "opens", coalesce(col("start") > prev_max_end, lit(True)).cast("int")
    )
    runs = flagged.withColumn("run", F.sum("opens").over(window)).groupBy(
        "doc_id", "run"
    )
    merged = runs.agg(
        struct(F.min("start").alias("start"), F.max("end").alias("end")).alias("span")
    )
    return merged.groupBy("doc_id").agg(sort_array(collect_list("span")).alias("spans"))


def with_spans(docs: DataFrame, span_lists: DataFrame) -> DataFrame:
    """Left-join `span_lists` to `docs`, returning `doc_id`, the row as a `document` struct, and `spans` (empty if none)."""
    keyed_docs = docs.select(col("doc_id").cast("long"), struct("*").alias("document"))
    joined = keyed_docs.join(span_lists.hint("merge"), "doc_id", "left")
    return joined.withColumn("spans", coalesce("spans", array().cast(SPAN_LIST_TYPE)))


def rewrite_texts(
    df: DataFrame, rewrite_fn: Callable[[Column, Column], Column]
) -> DataFrame:
    """Apply `rewrite_fn` to every text that has `spans` and return the fields of `document` as columns."""
    text = col("document.text")
    has_spans = size("spans") > 0
    # Pass null for texts without spans to avoid serializing them to the Python worker.
    rewritten = rewrite_fn(when(has_spans, text), col("spans")).cast("string")
    document = col("document").withField(
        "text", when(has_spans, rewritten).otherwise(text)
    )
    return df.select(document.alias("document")).select("document.*")


def span_mask(spans: pa.ListArray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the elements covered by a span of their own row, with rows delimited by `offsets`."""
    row = pc.list_parent_indices(spans).to_numpy()
    bounds = (
        np.minimum(offsets[row] + field.to_numpy(), offsets[row + 1])
        for field in spans.flatten().flatten()
    )
    return arrays.coverage_mask(offsets[-1], *bounds)


def without_bytes(
    text: Column, spans: Column, whole_characters: bool = False
) -> Column:
    """Return `text` as UTF-8 bytes with the byte `spans` removed.

    If `whole_characters` is set, a partially covered character is removed entirely.
    """

    @arrow_udf("binary")
    def remove_bytes(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        data, offsets = arrays.flatten(texts)
        is_removed = span_mask(span_lists, offsets)
        if whole_characters:
            continuations = np.flatnonzero(~arrays.utf8_start_mask(data[1:])) + 1
            while len(
                split_points := continuations[
                    is_removed[continuations] != is_removed[continuations - 1]
                ]
            ):
                is_removed[split_points] = is_removed[split_points - 1] = True
        return _filter_bytes(data, offsets, ~is_removed)

    return remove_bytes(text.cast("binary"), spans)


def without_words(text: Column, spans: Column) -> Column:
    """Return `text` as UTF-8 bytes with the words in `spans` and their trailing whitespace removed."""

    @arrow_udf("binary")
    def remove_words(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        data, offsets = arrays.flatten(texts)
        words = arrays.split_words(data, offsets)
        is_removed = span_mask(span_lists, words.offsets)
        ends = np.minimum(
            np.append(words.starts, len(data))[1:],
            offsets[arrays.offsets_to_row_indices(words.offsets) + 1],
        )
        return _filter_bytes(
            data,
            offsets,
            ~arrays.coverage_mask(
                len(data), words.starts[is_removed], ends[is_removed]
            ),
        )

    return remove_words(text.cast("binary"), spans)


def _filter_bytes(
    data: np.ndarray, offsets: np.ndarray, keep_mask: np.ndarray
) -> pa.BinaryArray:
    return arrays.binary_array(
        data[keep_mask], arrays.lengths_to_offsets(arrays.row_sums(keep_mask, offsets))
    ).cast(pa.binary())
