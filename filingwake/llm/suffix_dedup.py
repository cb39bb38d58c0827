"""Exact substring deduplication across documents, using a depth-limited suffix sort.

Suffixes are sorted by their first `min_bytes` bytes only, with a most-significant-digit radix sort.
Groups that are still equal at that depth are exactly the duplicate windows; matching never relies on a hash.

Null text is treated as empty. Texts shorter than the window and rows with a null id are left unchanged and
never match other rows. Rows that share an id count as one document: they don't match each other, and the union
of their spans is removed from each. Texts of any length are searched in full, and empty input gives empty output.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, octet_length

from filingwake.llm import arrays
from filingwake.llm.fragments import BUCKET_BYTES, Fragments, WindowSpec, find_repeats
from filingwake.llm.spans import merge_spans, rewrite_texts, with_spans, without_bytes
from filingwake.llm.staging import stage, workspace

MIN_BYTES = 50


def find_repeated_byte_spans(
    docs: DataFrame, min_bytes: int = MIN_BYTES, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Return (`doc_id`, `spans`) for each document that shares a `min_bytes`-byte window with a lower `doc_id`.

    `spans` lists the maximal UTF-8 byte ranges covered by those windows.
    """
    find_in_fragments = partial(_find_fragment_repeats, width=min_bytes)
    with workspace(docs.sparkSession) as staging:
        schema = "doc_id long, start long, end long"
        return stage(
            merge_spans(
                find_repeats(
                    docs,
                    WindowSpec(min_bytes, False),
                    find_in_fragments,
                    schema,
                    staging,
                    bucket_bytes,
                )
            )
        )


def cut_repeated_bytes(
    docs: DataFrame, min_bytes: int = MIN_BYTES, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Return each row's `doc_id`, `n_bytes`, removed `spans` and `kept` bytes, which may contain partial characters."""
    text = col("document.text")
    return with_spans(
        docs.select("doc_id", "text"),
        find_repeated_byte_spans(docs, min_bytes, bucket_bytes),
    ).select(
        "doc_id",
        coalesce(octet_length(text), lit(0)).cast("long").alias("n_bytes"),
        "spans",
        without_bytes(text, col("spans")).alias("kept"),
    )


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = MIN_BYTES, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Remove every character of `text` that overlaps a duplicate span, preserving all rows and columns of `docs`."""
    docs_with_spans = with_spans(
        docs, find_repeated_byte_spans(docs, min_bytes, bucket_bytes)
    )
    return rewrite_texts(docs_with_spans, partial(without_bytes, whole_characters=True))


def group_equal_suffixes(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at `starts` by their first `depth` bytes, dropping each as soon as its prefix is unique.

    Returns the remaining suffixes as sorted indexes into `starts`, and the offsets that delimit equal groups.
    Each pass sorts 64-bit keys: the rank of the suffix's group, followed by as many further bytes as fit.
    """
    uint64_windows = arrays.sliding_uint64(data, ">")
    suffixes = np.arange(len(starts))
    rank = np.zeros(len(starts), np.uint64)
    sorted_depth = 0
    while sorted_depth < depth and len(suffixes):
        n_bytes = min((64 - int(rank[-1]).bit_length()) // 8, depth - sorted_depth)
        keys = (
            rank << 8 * n_bytes
            | uint64_windows[sorted_depth:][starts] >> 64 - 8 * n_bytes
        )
        sorted_depth += n_bytes
        # Keys are nearly sorted in later passes, which a merge sort exploits.
        order = np.argsort(keys, kind="stable" if sorted_depth > 16 else None)
        keys = keys[order]
        is_group_start = np.append(True, keys[1:] != keys[:-1])
        has_duplicate = ~(is_group_start & np.append(is_group_start[1:], True))
        order = order[has_duplicate]
        suffixes = suffixes[order]
        starts = starts[order]
        rank = np.cumsum(is_group_start[has_duplicate], dtype=np.uint64)
    return suffixes, arrays.run_offsets(rank)


def _find_fragment_repeats(
    fragments: Fragments, width: int
) -> tuple[pa.RecordBatch, np.ndarray]:
    data, offsets = arrays.flatten(fragments.text)
    starts, window_rows = arrays.window_starts(offsets, width)
    suffixes, group_offsets = group_equal_suffixes(data, starts, width)
    doc_id = fragments.doc_id[window_rows[suffixes]]
    is_repeated = np.zeros(len(starts), bool)
    is_repeated[suffixes] = doc_id > np.repeat(
        np.minimum.reduceat(doc_id, group_offsets[:-1]), np.diff(group_offsets)
    )

    starts = starts[is_repeated]
    window_rows = window_rows[is_repeated]
    run_offsets = arrays.run_offsets(window_rows, starts - np.arange(len(starts)))
    span_rows = window_rows[run_offsets[:-1]]
    span_starts = (
        fragments.start[span_rows] + starts[run_offsets[:-1]] - offsets[span_rows]
    )
    spans = {
        "doc_id": fragments.doc_id[span_rows],
        "start": span_starts,
        "end": span_starts + np.diff(run_offsets) + width - 1,
    }
    return pa.record_batch(spans), is_repeated
