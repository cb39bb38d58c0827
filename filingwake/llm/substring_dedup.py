"""Exact substring deduplication on a compacted De Bruijn graph: remove word sequences seen in an earlier document.

Every window of k words is an edge from the node of its first k-1 words to the node of its last k-1, so a
document is a walk through the graph. An edge is identified by its source coordinates, the document and
position of its first occurrence, and is repeated if a later document also traverses it.

1. Within each bucket of edges, compare every occurrence with its source word by word, and chain the repeated
   edges into arcs that end wherever a walk joins or leaves.
2. Join on the nodes to compact the arcs of all buckets into maximal nonbranching paths. Two arcs are
   merged only if the coordinates of their walks prove that the same documents traverse both.
3. Emit one repeated span for each walk along a path.

A null text has no words. Texts shorter than the window and rows with a null ID are left unchanged and never
cause removals. Rows that share an ID are treated as one document: they don't match each other, and the union
of their spans is removed from each. Texts are never truncated, and empty input produces empty output.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    inline,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from filingwake.llm import arrays
from filingwake.llm.fragments import BUCKET_BYTES, Fragments, WindowSpec, find_repeats
from filingwake.llm.spans import (
    SPAN_LIST_TYPE,
    span_mask,
    merge_spans,
    rewrite_texts,
    with_spans,
    without_words,
)
from filingwake.llm.staging import Workspace, stage, workspace

WINDOW_WORDS = 13

# An arc with more walks than this is split across multiple rows.
WALKS_PER_ROW = 1024

# `head` and `tail` are word positions in the source document; add `shift` to get the positions in a walk's document.
_ARC_SCHEMA = (
    "source_id long, head long, tail long, walks array<struct<doc_id long, shift long>>"
)


def find_repeated_word_spans(
    docs: DataFrame, k: int = WINDOW_WORDS, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Return (`doc_id`, `spans`) for each document that shares `k` consecutive words with a lower `doc_id`.

    `spans` lists the maximal runs of words covered by such windows, as zero-based word offsets.
    """
    with workspace(docs.sparkSession) as work:
        arcs = find_repeats(
            docs,
            WindowSpec(k, True),
            partial(_find_repeated_arcs, k=k),
            _ARC_SCHEMA,
            work,
            bucket_bytes,
        )
        walks = compact_paths(arcs, work).select("head", "tail", inline("walks"))
        return stage(
            merge_spans(
                walks.selectExpr(
                    "doc_id", "head + shift as start", f"tail + shift + {k - 1} as end"
                )
            )
        )


def compact_paths(arcs: DataFrame, work: Workspace) -> DataFrame:
    """Merge arcs into maximal nonbranching paths with the same schema.

    Each distinct (`source_id`, `walks`) pair gets a surrogate key, `strand`, which replaces it until the final
    join. A node is internal to a path if one arc enters it and another of the same strand leaves it. The full
    join is filtered to the remaining nodes, so in source order each path's head is followed by its tail.
    """
    strands = arcs.groupBy("source_id", "walks").agg(
        collect_list(struct("head", "tail")).alias("arcs")
    )
    strands = work.stage(strands.withColumn("strand", monotonically_increasing_id()))
    keyed_arcs = strands.select("strand", inline("arcs"))
    outgoing = keyed_arcs.select(
        "strand", col("head").alias("node"), lit(True).alias("leaves")
    )
    incoming = keyed_arcs.select(
        "strand", col("tail").alias("node"), lit(True).alias("enters")
    )
    endpoints = outgoing.join(incoming, ["strand", "node"], "full").where(
        "leaves is null or enters is null"
    )
    desc_window = Window.partitionBy("strand").orderBy(desc("node"))
    paths = endpoints.withColumn(
        "tail", F.min(when(col("enters"), col("node"))).over(desc_window)
    ).where("leaves")
    return paths.join(strands.hint("merge"), "strand").select(
        "source_id", col("node").alias("head"), "tail", "walks"
    )


def cut_repeated_words(
    docs: DataFrame, k: int = WINDOW_WORDS, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Return each row's `doc_id`, `n_words`, `n_removed`, removed `spans`, and `kept` words joined by single spaces."""

    def remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_size(batches, "text"):
            words = arrays.split_words(*arrays.flatten(batch["text"]))
            is_removed = span_mask(batch["spans"], words.offsets)
            n_words = np.diff(words.offsets)
            n_removed = arrays.row_sums(is_removed, words.offsets)
            kept_words = arrays.slices(
                words.data, words.starts[~is_removed], words.ends[~is_removed]
            ).cast(pa.binary())
            text = pc.binary_join(
                arrays.list_array(
                    kept_words, arrays.lengths_to_offsets(n_words - n_removed)
                ),
                b" ",
            )
            columns = [batch["doc_id"], n_words, n_removed, batch["spans"], text]
            yield pa.record_batch(
                columns, ["doc_id", "n_words", "n_removed", "spans", "kept"]
            )

    df = with_spans(
        docs.select("doc_id", "text"), find_repeated_word_spans(docs, k, bucket_bytes)
    )
    df = df.select("doc_id", col("document.text").cast("binary").alias("text"), "spans")
    result = df.mapInArrow(
        remove_spans,
        f"doc_id long, n_words long, n_removed long, spans {SPAN_LIST_TYPE}, kept binary",
    )
    return result.withColumn("kept", col("kept").cast("string"))


def remove_repeated_words(
    docs: DataFrame, k: int = WINDOW_WORDS, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Remove repeated word spans from `text`, preserving all rows, all columns and the remaining whitespace."""
    return rewrite_texts(
        with_spans(docs, find_repeated_word_spans(docs, k, bucket_bytes)), without_words
    )


def _find_repeated_arcs(
    fragments: Fragments, k: int
) -> tuple[pa.RecordBatch, np.ndarray]:
    words = arrays.split_words(*arrays.flatten(fragments.text))
    starts, rows = arrays.window_starts(words.offsets, k)
    doc_id = fragments.doc_id[rows]
    position = (fragments.start - words.offsets[:-1])[rows] + starts
    sources = arrays.find_first_equal_windows(words.codes(), starts, k)
    is_repeated = doc_id > doc_id[sources]

    # The graph branches at the nodes where a later document starts or stops matching the source.
    repeats = np.flatnonzero(is_repeated)
    edges = sources[is_repeated]
    indices = np.arange(len(repeats))
    run_bounds = arrays.run_offsets(
        rows[repeats], repeats - indices, rows[edges], edges - indices
    )
    is_branch = np.zeros(len(starts) + 1, bool)
    is_branch[edges[run_bounds[:-1]]] = is_branch[edges[run_bounds[1:] - 1] + 1] = True

    arc_starts = np.flatnonzero(is_branch[edges])
    lengths = np.diff(arc_starts, append=len(edges))
    arc_order = np.argsort(edges[arc_starts], kind="stable")
    repeats = repeats[arc_starts][arc_order]
    edges = edges[arc_starts][arc_order]
    lengths = lengths[arc_order]
    n_walks = np.diff(arrays.run_offsets(edges))
    bounds = arrays.run_offsets(
        edges, arrays.concat_ranges(np.zeros_like(n_walks), n_walks) // WALKS_PER_ROW
    )
    walks = pa.StructArray.from_arrays(
        [doc_id[repeats], position[repeats] - position[edges]], ["doc_id", "shift"]
    )
    first_edges = edges[bounds[:-1]]
    arcs = {
        "source_id": doc_id[first_edges],
        "head": position[first_edges],
        "tail": position[first_edges] + lengths[bounds[:-1]],
        "walks": arrays.list_array(walks, bounds),
    }
    return pa.record_batch(arcs), is_repeated
