"""Co-locate identical sliding windows of a corpus without shuffling each window individually.

A window's anchor (its minimizer) is its n-gram with the lowest hash, so identical windows have identical anchors.
Adjacent windows usually share an anchor and are shuffled to its bucket as a single compressed text fragment.

A skewed bucket that is too large for one task is salted by document. Each partition reports its local duplicates
and passes its first occurrence of every window to another round, where a longer anchor spreads out common phrases.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import count, pairwise
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit, octet_length
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from filingwake.llm import arrays
from filingwake.llm.parcels import N_LANES, ParcelCodec, RoutedSegments, shuffle_parcels
from filingwake.llm.staging import (
    Workspace,
    compact_partitions,
    get_shuffle_partitions,
    select_text_bytes,
)

BUCKET_BYTES = 24 * 2**20
MAX_SPLIT_BUCKETS = 2**20

_SAMPLED_BYTES_PER_BUCKET = 2**19
_WINDOWS_PER_STEP = 2**17
_SLICE_BYTES = 2**19

# `net_bytes` excludes a fragment's overlap with the next fragment.
_UNRESOLVED_SCHEMA = "doc_id long, text binary, start long, net_bytes double"


@dataclass(frozen=True)
class WindowSpec:
    """A sliding window of `width` bytes or words."""

    width: int
    of_words: bool

    def __post_init__(self):
        if self.width < 1:
            raise ValueError("A window must hold at least one byte or word.")

    def anchor(self, round_number: int) -> int:
        """Return the anchor length for a round: a quarter of the window, then two thirds, then the full width."""
        return ceil(self.width * (1 / 4, 2 / 3, 1)[min(round_number, 2)])

    def growth(self, round_number: int) -> float:
        """Estimate the ratio of total fragment size to input text size for a round."""
        return 1 + 2 * (self.width - 1) / (self.width - self.anchor(round_number) + 2)


class Fragments(NamedTuple):
    """Document segments sorted by `doc_id` and `start`, the byte or word offset within the document."""

    doc_id: np.ndarray
    start: np.ndarray
    text: pa.Array


class TextUnits:
    """The bytes or words of a batch of texts, indexed consecutively across the batch."""

    def __init__(self, texts: pa.Array, of_words: bool):
        self.data, self.offsets = arrays.flatten(texts)
        self.words = arrays.split_words(self.data, self.offsets) if of_words else None
        if self.words:
            self.offsets = self.words.offsets

    def symbols(self) -> np.ndarray:
        """Return a position-independent value for each unit: its word hash or byte value."""
        return self.words.hashes() if self.words else self.data

    def byte_spans(
        self, start: np.ndarray, end: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the byte offset and byte length of each range of units."""
        if self.words:
            start = self.words.starts[start]
            end = self.words.ends[end - 1]
        return start, end - start


# Takes fragments that contain every occurrence of their windows. Returns its result rows and a
# per-window mask that is true where the window also occurs in a fragment with a smaller doc_id.
RepeatFinder = Callable[[Fragments], tuple[pa.RecordBatch, np.ndarray]]


def find_repeats(
    docs: DataFrame,
    window_spec: WindowSpec,
    finder: RepeatFinder,
    schema: str,
    workspace: Workspace,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Apply `finder` to all windows of documents with a non-null id and return its results, which follow `schema`.

    A task needs about ten times `bucket_bytes` of memory. Larger buckets mean fewer tasks and better compression.
    """
    texts = (
        select_text_bytes(docs)
        .where("doc_id is not null")
        .withColumn("start", lit(0).cast("long"))
    )
    n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    codec, results = ParcelCodec(texts), []
    for round_number in count():
        n_buckets = max(
            ceil(n_bytes * window_spec.growth(round_number) / bucket_bytes),
            get_shuffle_partitions(docs.sparkSession),
        )
        # Occurrences of a window within one document can't be split, so later rounds keep raising the size limit.
        max_bytes = 2 * bucket_bytes << max(0, round_number - 3)
        search_round = _SearchRound(
            window_spec,
            round_number,
            n_buckets,
            ceil(
                max(bucket_bytes, BUCKET_BYTES) / 2 / window_spec.growth(round_number)
            ),
        )
        round_df = workspace.stage(
            compact_partitions(
                search_round.run(texts, finder, schema, max_bytes, codec)
            )
        )
        results.append(round_df.where("found is not null").select("found.*"))
        texts = round_df.where("undecided is not null").select("undecided.*")
        if not (n_bytes := texts.agg(F.sum("net_bytes")).first()[0]):
            return reduce(DataFrame.union, results)


class _BucketSplits(NamedTuple):
    """The sorted ids of buckets too large for one task, and the number of extra partitions each needs."""

    buckets: np.ndarray
    extra_parts: np.ndarray

    def spread(self, segments: RoutedSegments) -> RoutedSegments:
        """Map each segment's bucket to a partition, salting split buckets by `doc_id`."""
        shifts = arrays.lengths_to_offsets(self.extra_parts)
        shift, next_shift = (
            shifts[np.searchsorted(self.buckets, segments.part, side)]
            for side in ("left", "right")
        )
        salt = arrays.mix_bits(segments.doc_id.view(np.uint64)).view(np.int64) % (
            1 + next_shift - shift
        )
        return segments._replace(part=segments.part + shift + salt)

    def has_part(self, partition_id: int) -> bool:
        """Return whether the partition belongs to a split bucket."""
        first_ids = self.buckets + arrays.lengths_to_offsets(self.extra_parts)[:-1]
        return bool(
            (
                (first_ids <= partition_id)
                & (partition_id <= first_ids + self.extra_parts)
            ).any()
        )


@dataclass(frozen=True)
class _SearchRound:
    windows: WindowSpec
    number: int
    n_buckets: int
    batch_bytes: int

    def run(
        self,
        texts: DataFrame,
        finder: RepeatFinder,
        schema: str,
        max_bytes: int,
        codec: ParcelCodec,
    ) -> DataFrame:
        """Return rows holding either a result or a fragment whose windows may occur earlier in another partition."""
        splits = self._split_buckets(texts, max_bytes)
        broadcast_splits = texts.sparkSession.sparkContext.broadcast(tuple(splits))
        output_schema = StructType.fromDDL(
            f"found struct<{schema}>, undecided struct<{_UNRESOLVED_SCHEMA}>"
        )
        arrow_schema = to_arrow_schema(output_schema)

        def route_segments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[RoutedSegments]:
            return map(
                _BucketSplits(*broadcast_splits.value).spread, self._cut_all(batches)
            )

        def make_output_batch(name: str, values: pa.StructArray) -> pa.RecordBatch:
            columns = [
                values if field.name == name else pa.nulls(len(values), field.type)
                for field in arrow_schema
            ]
            return pa.record_batch(columns, schema=arrow_schema)

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if not (batches := list(batches)):
                return
            segments = codec.open(pa.Table.from_batches(batches))
            is_split = _BucketSplits(*broadcast_splits.value).has_part(segments.part[0])
            for fragments in _iter_fragment_slices(segments):
                found, is_repeated = finder(fragments)
                yield make_output_batch("found", found.to_struct_array())
                if is_split:
                    yield make_output_batch(
                        "undecided", self._select_windows(fragments, ~is_repeated)
                    )

        return shuffle_parcels(
            texts, route_segments, self.n_buckets + int(splits.extra_parts.sum()), codec
        ).mapInArrow(search_partition, output_schema)

    def _split_buckets(self, texts: DataFrame, max_bytes: int) -> _BucketSplits:
        """Estimate bucket sizes from a sample and return splits for those that exceed `max_bytes`."""

        def measure_buckets(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for segments in self._cut_all(batches):
                buckets, inverse = np.unique(segments.part, return_inverse=True)
                yield pa.record_batch(
                    {"bucket": buckets, "size": np.bincount(inverse, segments.n_bytes)}
                )

        fraction = min(1.0, _SAMPLED_BYTES_PER_BUCKET / max_bytes)
        sizes = texts.sample(fraction, seed=0).mapInArrow(
            measure_buckets, "bucket long, size double"
        )
        partition_counts = sizes.groupBy("bucket").agg(
            F.ceil(F.sum("size") / (fraction * max_bytes)).alias("n")
        )
        skewed = (
            partition_counts.where("n > 1")
            .orderBy(desc("n"))
            .limit(MAX_SPLIT_BUCKETS)
            .toArrow()
            .sort_by("bucket")
        )
        return _BucketSplits(skewed["bucket"].to_numpy(), skewed["n"].to_numpy() - 1)

    def _cut_all(self, batches: Iterator[pa.RecordBatch]) -> Iterator[RoutedSegments]:
        for batch in arrays.rebatch_by_size(batches, "text", self.batch_bytes):
            units = TextUnits(batch["text"], self.windows.of_words)
            if np.diff(units.offsets).max() >= self.windows.width:
                yield self._cut(
                    units, batch["doc_id"].to_numpy(), batch["start"].to_numpy()
                )

    def _cut(
        self, units: TextUnits, doc_id: np.ndarray, text_start: np.ndarray
    ) -> RoutedSegments:
        """Split the texts into runs of windows that share an anchor, and route each run to its anchor's bucket."""
        width = self.windows.width
        run_starts, anchors = self._anchor_runs(units.symbols())
        start = np.sort(np.concatenate([run_starts, units.offsets]))
        start, end = start[:-1], start[1:] + width - 1
        row = np.searchsorted(units.offsets[:-1], start, "right") - 1
        end = np.minimum(end, units.offsets[row + 1])
        has_full_window = end - start >= width
        start = start[has_full_window]
        end = end[has_full_window]
        row = row[has_full_window]
        anchor = anchors[np.searchsorted(run_starts, start, "right") - 1]
        key = (
            arrays.mix_bits(anchor.astype(np.uint64) + (self.number << 32)) >> 1
        ).view(np.int64)
        doc_offset = text_start[row] + start - units.offsets[row]
        return RoutedSegments(
            units.data,
            key // N_LANES % self.n_buckets,
            key % N_LANES,
            doc_id[row],
            doc_offset,
            *units.byte_spans(start, end),
        )

    def _anchor_runs(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and hash of each run of windows with the same minimum hash, using CPU-cache-sized chunks."""
        width = self.windows.width
        anchor_width = self.windows.anchor(self.number)
        starts, hashes = [], []
        for chunk_start in range(0, len(symbols) - width + 1, _WINDOWS_PER_STEP):
            chunk = symbols[chunk_start : chunk_start + _WINDOWS_PER_STEP + width - 1]
            min_hashes = arrays.window_hashes(chunk.astype(np.uint32), anchor_width)
            span = 1
            while step := min(span, width - anchor_width + 1 - span):
                min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
                span += step
            run_starts = arrays.run_offsets(min_hashes)[:-1]
            starts.append(run_starts + chunk_start)
            hashes.append(min_hashes[run_starts])
        return np.concatenate(starts), np.concatenate(hashes)

    def _select_windows(self, fragments: Fragments, mask: np.ndarray) -> pa.StructArray:
        """Trim the fragments to the windows selected by `mask`."""
        units = TextUnits(fragments.text, self.windows.of_words)
        starts, rows = (
            values[mask]
            for values in arrays.window_starts(units.offsets, self.windows.width)
        )
        runs = arrays.run_offsets(rows, starts - np.arange(len(starts)))
        first_unit = starts[runs[:-1]]
        row = rows[runs[:-1]]
        first_byte, n_bytes = units.byte_spans(
            first_unit, starts[runs[1:] - 1] + self.windows.width
        )
        text = arrays.binary_array(
            units.data[arrays.concat_ranges(first_byte, n_bytes)],
            arrays.lengths_to_offsets(n_bytes),
        )
        start = fragments.start[row] + first_unit - units.offsets[row]
        n_windows = np.diff(runs)
        net_bytes = n_bytes * n_windows / (n_windows + self.windows.width - 1)
        columns = [fragments.doc_id[row], text.cast(pa.binary()), start, net_bytes]
        return pa.StructArray.from_arrays(
            columns, ["doc_id", "text", "start", "net_bytes"]
        )


def _iter_fragment_slices(segments: RoutedSegments) -> Iterator[Fragments]:
    """Yield a partition's fragments in CPU-cache-sized slices. Equal anchors share a lane, and therefore a slice."""
    data, _, lane, doc_id, start, _, n_bytes = segments
    text = arrays.binary_array(data, arrays.lengths_to_offsets(n_bytes))
    slice_id = (lane % ceil(len(data) / _SLICE_BYTES)).astype(np.uint8)
    order = np.lexsort([start, doc_id, slice_id])
    for slice_start, slice_end in pairwise(arrays.run_offsets(slice_id[order])):
        indices = order[slice_start:slice_end]
        yield Fragments(doc_id[indices], start[indices], text.take(indices))
