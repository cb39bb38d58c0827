"""Phrase search over a positional inverted index stored as a Parquet table.

Documents are indexed in segments of bounded size. The index has one row per segment and term, holding the
term's positions in that segment, so no posting list is longer than a segment, even for the most frequent word.

A phrase is routed only to the segments that contain its rarest term. There, each of its posting lists is
shifted back by the term's offset in the phrase, and the lists are intersected from shortest to longest.

Text is tokenized with `LETTERS_AND_DIGITS`, and terms are compared as strings rather than by hash.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from math import ceil
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    split,
    struct,
    xxhash64,
    zeroifnull,
)

from filingwake.llm import arrays
from filingwake.llm.staging import (
    compact_partitions,
    get_shuffle_partitions,
    stage,
    workspace,
)
from filingwake.llm.terms import LETTERS_AND_DIGITS, to_valid_text
from filingwake.operators.joins import attach, estimate_size_bytes
from filingwake.session import apply_defaults
from filingwake.sources import files

SEGMENT_BYTES = 32 * 2**20
PHRASES_PER_BLOCK = 2**18
CANDIDATES_PER_STEP = 2**19

# Sentinel term (real words are never empty). Its positions are each document's start and the segment's end.
_BOUNDARY_TERM = ""
_POSTINGS_SCHEMA = "segment long, term string, frequency int, positions array<int>, doc_ids array<long>"
_MATCHES_SCHEMA = (
    "document long, doc_id long, phrase string, start long, end long, n_skipped long"
)
_POSITION_BITS = 32
_POSITION_MASK = 2**_POSITION_BITS - 1


@dataclass(frozen=True)
class PhraseIndex:
    """A positional index. Each row gets a unique surrogate key, `document`, even if its `doc_id` is null or duplicated."""

    postings: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES
    ) -> "PhraseIndex":
        """Index every word of the `text` column into the new directory `path`, without a shuffle."""
        _write_postings(docs, 0, segment_bytes, path)
        return cls.load(docs.sparkSession, path)

    @classmethod
    def add(
        cls, docs: DataFrame, path: str, batch: str, segment_bytes: int = SEGMENT_BYTES
    ) -> "PhraseIndex":
        """Append `docs` as the named `batch` to the index at `path`, creating it if needed, and return the full index.

        Segments are independent, so existing postings are never rewritten. The operation is idempotent: a batch
        is committed with an atomic rename and skipped if its name already exists, so an interrupted job can be
        rerun. Concurrent writers are not supported.
        """
        spark = docs.sparkSession
        batch_path = _batch_partition_path(path, batch)
        if not files.exists(spark, batch_path):
            first_document = 0
            if files.exists(spark, path):
                first_document = (
                    cls.load(spark, path)
                    .documents()
                    .agg(zeroifnull(F.max("document") + 1))
                    .first()[0]
                )
            files.write_atomically(
                spark,
                batch_path,
                partial(_write_postings, docs, first_document, segment_bytes),
                replace=False,
            )
        return cls.load(spark, path)

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, batch: str | None = None
    ) -> "PhraseIndex":
        """Load an index written by `build` or `add`, or a single `batch` of it. Queries don't need the source texts."""
        apply_defaults(spark)
        read_path = path if batch is None else _batch_partition_path(path, batch)
        return cls(
            spark.read.schema(_POSTINGS_SCHEMA).parquet(
                read_path, recursiveFileLookup=True
            )
        )

    def documents(self) -> DataFrame:
        """Return `document`, `doc_id` and `n_words` for every indexed row."""
        documents_expr = """transform(doc_ids, (id, number) -> struct(
            segment + number AS document, id AS doc_id,
            bigint(positions[number + 1] - positions[number]) AS n_words))"""
        return self.postings.where(col("term") == _BOUNDARY_TERM).select(
            inline(expr(documents_expr))
        )

    def find(
        self, phrases: DataFrame, slop: int = 0, path: str | None = None
    ) -> DataFrame:
        """Return all matches of each `phrase` as a staged table. Phrases must be lowercase and single-space separated.

        A match contains the phrase's words in order, within one document, with at most `slop` other words between
        them in total. The result has one row per match start: `document`, `doc_id`, `phrase`, the zero-based word
        offsets `start` and `end` of the shortest match from there, and `n_skipped`, which is 0 for an exact match.
        """
        if slop < 0:
            raise ValueError("The slop must not be negative.")
        spark = phrases.sparkSession
        with workspace(spark) as work:
            queries = work.stage(
                phrases.select("phrase").where("phrase != ''").distinct()
            )
            block = pmod(
                xxhash64("phrase"),
                lit(max(ceil(queries.count() / PHRASES_PER_BLOCK), 1)),
            )
            terms = queries.select(
                block.alias("block"),
                "phrase",
                explode(split("phrase", " ")).alias("term"),
            )
            lookup_terms = work.stage(
                terms.select("block", "term")
                .union(terms.select("block", lit(_BOUNDARY_TERM)))
                .distinct()
            )
            postings = attach(
                self.postings,
                lookup_terms,
                ["term"],
                narrow_bytes=estimate_size_bytes(lookup_terms),
                spread=["segment"],
            )

            agg_exprs = [
                F.sum("frequency").alias("total"),
                count("*").alias("n_segments"),
            ]
            term_stats = work.stage(postings.groupBy("block", "term").agg(*agg_exprs))
            terms_with_stats = attach(
                terms, term_stats, ["block", "term"], "left", spread=["phrase"]
            )
            rarest_term = F.min(struct(zeroifnull("total"), "term"))["term"].alias(
                "term"
            )
            anchor_terms = work.stage(
                terms_with_stats.groupBy("block", "phrase").agg(rarest_term)
            )

            group_keys = ["segment", "block"]
            # A group holds at most one segment's postings, so one task per group keeps task size independent of index size.
            n_groups = (
                term_stats.where(col("term") == _BOUNDARY_TERM)
                .agg(zeroifnull(F.sum("n_segments")))
                .first()[0]
            )
            partitioned = postings.repartition(
                max(n_groups, get_shuffle_partitions(spark)), *group_keys
            )
            routed = attach(
                partitioned.select(*group_keys, "term"),
                anchor_terms,
                ["block", "term"],
                spread=["segment"],
            )
            routed = routed.selectExpr(
                "segment AS to_segment", "block AS to_block", "phrase"
            )
            cogrouped = partitioned.groupBy(*group_keys).cogroup(
                routed.groupBy("to_segment", "to_block")
            )
            return stage(
                compact_partitions(
                    cogrouped.applyInArrow(
                        lambda left, right: search(left, right, slop), _MATCHES_SCHEMA
                    )
                ),
                path,
            )


def _batch_partition_path(path: str, batch: str) -> str:
    return f"{path}/batch={quote(batch, safe='')}"


def _write_postings(
    docs: DataFrame, first_document: int, segment_bytes: int, path: str
) -> None:
    apply_defaults(docs.sparkSession)
    document_key = monotonically_increasing_id() + first_document
    texts = docs.select(
        document_key, col("doc_id").cast("long"), to_valid_text(col("text"))
    )
    postings = texts.toDF("document", "doc_id", "text").mapInArrow(
        partial(_build_postings, size=segment_bytes), _POSTINGS_SCHEMA
    )
    # Parquet v2 delta-encodes the ascending positions and prefix-compresses the sorted terms.
    postings.write.option("parquet.writer.version", "v2").parquet(
        path, compression="zstd"
    )


def _build_postings(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Yield each segment's postings, sorted by term. A segment's ID is the `document` key of its first row."""
    for batch in arrays.rebatch_by_size(batches, "text", size):
        terms = LETTERS_AND_DIGITS.read(batch["text"])
        order = pc.sort_indices(terms.spellings).to_numpy()
        keys = np.argsort(order)[terms.codes] << _POSITION_BITS | np.arange(
            len(terms.codes)
        )
        keys.sort()
        positions = np.concatenate(
            [terms.offsets, keys & _POSITION_MASK], dtype=np.int32, casting="unsafe"
        )
        frequency = np.append(len(terms.offsets), np.bincount(terms.codes)[order])
        postings = {
            "segment": pa.repeat(batch["document"][0], len(frequency)),
            "term": pa.concat_arrays(
                [pa.array([_BOUNDARY_TERM]), terms.spellings.take(order)]
            ),
            "frequency": frequency.astype(np.int32),
            "positions": arrays.list_array(
                positions, arrays.lengths_to_offsets(frequency)
            ),
            "doc_ids": arrays.list_array(
                batch["doc_id"], np.append(0, np.full(len(frequency), len(batch)))
            ),
        }
        yield from arrays.rebatch_by_size(
            [pa.record_batch(postings)], "positions", measure=pc.list_value_length
        )


class _Segment:
    """One segment's posting lists, concatenated into a sorted array of packed (list ID, position) keys."""

    def __init__(self, postings: pa.Table):
        positions = postings["positions"].combine_chunks()
        self._terms = postings["term"].combine_chunks()
        # Terms missing from the segment map to a trailing empty list.
        self.sizes = np.append(positions.value_lengths().to_numpy(), 0)
        self._offsets = arrays.lengths_to_offsets(self.sizes)
        keys = (
            arrays.offsets_to_row_indices(self._offsets) << _POSITION_BITS
            | positions.flatten().to_numpy()
        )
        self._keys = np.append(keys, len(self.sizes) << _POSITION_BITS)
        boundary_row = self._terms.index(_BOUNDARY_TERM).as_py()
        self.bounds = positions[boundary_row].values.to_numpy()
        self.doc_ids = postings["doc_ids"][boundary_row].values

    def lists_of(self, terms: pa.Array) -> np.ndarray:
        """Return the posting list ID of each term."""
        return (
            pc.index_in(terms, self._terms)
            .fill_null(len(self._terms))
            .to_numpy()
            .astype(np.int64)
        )

    def positions(self, list_ids: np.ndarray) -> np.ndarray:
        """Return the concatenated positions of the given posting lists."""
        return (
            self._keys[
                arrays.concat_ranges(self._offsets[list_ids], self.sizes[list_ids])
            ]
            & _POSITION_MASK
        )

    def wait(self, list_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the distance in words from each position to its list's next entry at or after it; over 2**31 if none."""
        search_keys = list_ids << _POSITION_BITS | positions
        return self._keys[np.searchsorted(self._keys, search_keys)] - search_keys


def search(postings: pa.Table, phrases: pa.Table, slop: int) -> pa.Table:
    """Return the matches of `phrases` in a single segment's `postings`. See `PhraseIndex.find`."""
    segment = _Segment(postings)
    phrase_texts = phrases["phrase"].combine_chunks()
    words = pc.split_pattern(phrase_texts, " ")
    lengths = words.value_lengths().to_numpy()
    phrase_bounds = arrays.lengths_to_offsets(lengths)
    list_ids = segment.lists_of(words.flatten())
    offset = arrays.concat_ranges(np.zeros_like(lengths), lengths)
    by_rarity = np.lexsort(
        [segment.sizes[list_ids], arrays.offsets_to_row_indices(phrase_bounds)]
    )
    rarest = by_rarity[phrase_bounds[:-1]]

    def generate_candidates(phrase_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Generate candidate (phrase, start) pairs from each phrase's shortest posting list."""
        phrase = np.repeat(phrase_ids, segment.sizes[list_ids[rarest[phrase_ids]]])
        starts = (
            segment.positions(list_ids[rarest[phrase_ids]]) - offset[rarest[phrase]]
        )[:, None] - np.arange(slop + 1)
        keys = np.sort((phrase[:, None] << _POSITION_BITS | starts)[starts >= 0])
        keys = keys[arrays.run_offsets(keys)[:-1]]
        return keys >> _POSITION_BITS, keys & _POSITION_MASK

    def intersect_postings(
        phrase: np.ndarray, start: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Keep the candidates that also match every longer posting list within the slop."""
        for rank in range(1, lengths[phrase].max(initial=0)):
            word = by_rarity[
                phrase_bounds[phrase] + np.minimum(rank, lengths[phrase] - 1)
            ]
            within_slop = segment.wait(list_ids[word], start + offset[word]) <= slop
            phrase = phrase[within_slop]
            start = start[within_slop]
        return phrase, start

    def verify_word_order(phrase: np.ndarray, start: np.ndarray) -> np.ndarray:
        """Return the phrase, start and skipped word count of candidates whose words occur in order within the slop."""
        n_skipped = np.zeros_like(start)
        for step in range(lengths[phrase].max(initial=0)):
            active = np.flatnonzero(step < lengths[phrase])
            n_skipped[active] += segment.wait(
                list_ids[phrase_bounds[phrase[active]] + step],
                (start + n_skipped)[active] + step,
            )
            within_slop = n_skipped <= (slop if step else 0)
            phrase = phrase[within_slop]
            start = start[within_slop]
            n_skipped = n_skipped[within_slop]
        return np.stack([phrase, start, n_skipped])

    chunk_bounds = arrays.run_offsets(
        np.cumsum(segment.sizes[list_ids[rarest]]) * (slop + 1) // CANDIDATES_PER_STEP
    )
    results = [
        verify_word_order(*intersect_postings(*generate_candidates(np.arange(*chunk))))
        for chunk in pairwise([0, *chunk_bounds])
    ]
    phrase, start, n_skipped = np.hstack(results)
    doc_index = np.searchsorted(segment.bounds, start, "right") - 1
    end = start + lengths[phrase] + n_skipped
    matches = {
        "document": postings["segment"][0].as_py() + doc_index,
        "doc_id": segment.doc_ids.take(doc_index),
        "phrase": phrase_texts.take(phrase),
        "start": start - segment.bounds[doc_index],
        "end": end - segment.bounds[doc_index],
        "n_skipped": n_skipped,
    }
    return pa.table(matches).filter(end <= segment.bounds[doc_index + 1])
