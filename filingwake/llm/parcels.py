"""Shuffle short text segments to explicit partitions, packed many to a row and compressed.

A parcel is a row holding one batch's segments for one destination. More destinations mean smaller parcels
and worse compression. All parcels therefore share one compression dictionary, and a task writes to at most
`MAX_FAN_OUT` destinations: beyond that, parcels go through relay tasks that unpack and repartition them.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import count, pairwise
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, spark_partition_id, substring

from filingwake.llm import arrays

MAX_FAN_OUT = 2**14
N_LANES = 256

_PARTS_PER_RELAY = 8
_RELAY_BATCH_BYTES = 24 * 2**20
_DICTIONARY_SAMPLES = 2048
_DICTIONARY_SAMPLE_BYTES = 2048
_DICTIONARY_BYTES = 2**18
_COORDINATE_BYTES = 32
_PARCEL_SCHEMA = "destination int, header binary, body binary"


class RoutedSegments(NamedTuple):
    """Segments of `data`, each with its target partition (`part`), sub-partition (`lane`), source document and position."""

    data: np.ndarray
    part: np.ndarray
    lane: np.ndarray
    doc_id: np.ndarray
    start: np.ndarray
    first_byte: np.ndarray
    n_bytes: np.ndarray


class ParcelCodec:
    """Encodes and decodes parcels, each of which covers `reach` consecutive partitions."""

    def __init__(self, texts: DataFrame):
        self._shared = texts.sparkSession.sparkContext.broadcast(
            _train_compression_dictionary(texts)
        )

    def pack(self, segments: RoutedSegments, reach: int = 1) -> pa.RecordBatch:
        """Encode one row per destination: the segment coordinates as byte planes and the text, both compressed."""
        data, part, lane, doc_id, start, first_byte, n_bytes = segments
        destination = (part // reach).astype(np.int32)
        order = np.argsort(destination, kind="stable")
        bounds = arrays.run_offsets(destination[order])
        coordinates = np.column_stack(
            [doc_id, start, n_bytes, part % reach * N_LANES + lane]
        ).astype("<i8", copy=False)
        compress_header = zstandard.ZstdCompressor(level=3).compress
        compress_body = zstandard.ZstdCompressor(
            level=3, dict_data=self._dictionary(), write_dict_id=False
        ).compress
        headers, bodies = [], []
        for indices in np.split(order, bounds[1:-1]):
            headers.append(
                compress_header(coordinates[indices].view(np.uint8).T.tobytes())
            )
            bodies.append(
                compress_body(
                    data[arrays.concat_ranges(first_byte[indices], n_bytes[indices])]
                )
            )
        return pa.record_batch(
            {
                "destination": destination[order[bounds[:-1]]],
                "header": headers,
                "body": bodies,
            }
        )

    def open(
        self, parcels: pa.Table | pa.RecordBatch, reach: int = 1
    ) -> RoutedSegments:
        """Decode parcels produced by `pack`. The returned segments are contiguous in `data`."""
        decompress = zstandard.ZstdDecompressor().decompress
        headers = (
            np.frombuffer(decompress(header.as_buffer()), np.uint8)
            for header in parcels["header"]
        )
        planes = [header.reshape(_COORDINATE_BYTES, -1) for header in headers]
        doc_id, start, n_bytes, address = (
            np.ascontiguousarray(np.hstack(planes).T).view("<i8").T
        )
        destination = np.repeat(
            parcels["destination"].to_numpy(), [plane.shape[1] for plane in planes]
        )
        decompress = zstandard.ZstdDecompressor(self._dictionary()).decompress
        data = bytearray()
        for body in parcels["body"]:
            data += decompress(body.as_buffer())
        part = destination * reach + address // N_LANES
        first_byte = arrays.lengths_to_offsets(n_bytes)[:-1]
        return RoutedSegments(
            np.frombuffer(data, np.uint8),
            part,
            address % N_LANES,
            doc_id,
            start,
            first_byte,
            n_bytes,
        )

    def _dictionary(self) -> zstandard.ZstdCompressionDict | None:
        return (
            zstandard.ZstdCompressionDict(self._shared.value)
            if self._shared.value
            else None
        )


def shuffle_parcels(
    texts: DataFrame,
    split_fn: Callable[[Iterator[pa.RecordBatch]], Iterator[RoutedSegments]],
    n_partitions: int,
    codec: ParcelCodec,
) -> DataFrame:
    """Split `texts` into segments with `split_fn`, pack them into parcels and shuffle them to their target partitions."""
    reaches = plan_shuffle_hops(n_partitions, MAX_FAN_OUT)

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segments in split_fn(batches):
            yield codec.pack(segments, reaches[0])

    def repack_batches(
        batches: Iterator[pa.RecordBatch], reach: int, next_reach: int
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_size(
            batches, "body", _RELAY_BATCH_BYTES, _decompressed_sizes
        ):
            yield codec.pack(codec.open(batch, reach), next_reach)

    parcels = texts.mapInArrow(pack_batches, _PARCEL_SCHEMA)
    for reach, next_reach in pairwise(reaches):
        # Several relays share a destination. Choose one by source partition ID so task retries are deterministic.
        n_relays = ceil(reach / _PARTS_PER_RELAY)
        routed = parcels.withColumn(
            "relay", col("destination") * n_relays + spark_partition_id() % n_relays
        )
        shuffled = routed.repartitionById(
            ceil(n_partitions / reach) * n_relays, "relay"
        )
        parcels = shuffled.mapInArrow(
            partial(repack_batches, reach=reach, next_reach=next_reach), _PARCEL_SCHEMA
        )
    return parcels.repartitionById(n_partitions, "destination")


def plan_shuffle_hops(n_partitions: int, max_fan_out: int) -> list[int]:
    """Return the partitions per parcel at each hop, using the fewest shuffles within `max_fan_out`. The last is 1."""
    n_hops = next(n_hops for n_hops in count(1) if max_fan_out**n_hops >= n_partitions)
    fan_out = next(fan_out for fan_out in count(1) if fan_out**n_hops >= n_partitions)
    return [fan_out**hop for hop in reversed(range(n_hops))]


def _decompressed_sizes(bodies: pa.Array) -> pa.Array:
    return pa.array(
        [zstandard.frame_content_size(body.as_buffer()) for body in bodies], pa.int64()
    )


def _train_compression_dictionary(texts: DataFrame) -> bytes:
    """Train a zstd dictionary on at most 4 MiB of `text`, or return empty bytes if there is too little data.

    The dictionary affects only the compressed size of the parcels.
    """
    rows = texts.select(substring("text", 1, _DICTIONARY_SAMPLE_BYTES)).take(
        _DICTIONARY_SAMPLES
    )
    samples = [bytes(text) for (text,) in rows if text]
    size = min(_DICTIONARY_BYTES, sum(map(len, samples)) // 8)
    try:
        return zstandard.train_dictionary(
            size, samples, k=200, d=6, split_point=1.0, level=3
        ).as_bytes()
    except zstandard.ZstdError:
        return b""
