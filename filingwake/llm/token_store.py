"""A binary store of token ids: fixed-size blocks, transposed into planes and compressed with zstandard.

The token ids of all documents, each terminated by an end id, form one stream ordered by `doc_id`. A store is a
directory of shard files, each holding a contiguous range of the stream, and a Parquet `manifest` with one row
per shard.

    shard       = planes of block 0, planes of block 1, ..., chunk index, document table, footer
    chunk index = int64 file offset of every plane, and of the end of the last
    documents   = int64 triples: doc_id, null flag, number of ids
    footer      = see `_FOOTER_FORMAT`; all numbers are little-endian

A plane holds one bit or one byte of every id in a block, least significant first. Only a shard's last block
may be partial.

Null or empty text is stored as just the end id. Rows with a null `doc_id` come first, and rows with a duplicate
`doc_id` are all stored, ordered by text. Empty input produces a store with no shards.
Texts are never truncated and may span any number of blocks.
"""

import struct
import zlib
from collections.abc import Iterator
from itertools import chain, pairwise
from math import ceil
from uuid import uuid4

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from filingwake.llm import arrays
from filingwake.llm.byte_bpe import BroadcastCodec, select_valid_text_bytes
from filingwake.llm.staging import compact_partitions, get_shuffle_partitions, workspace
from filingwake.sources import files

BLOCK_IDS = 2**16
SHARD_TEXT_BYTES = 128 * 2**20

_MAGIC = b"IDPLANE1"
# Fields: id count, document count, ids per block, bytes per id, bits per plane, magic bytes.
_FOOTER_FORMAT = "<qqqqq8s"
_FOOTER_BYTES = struct.calcsize(_FOOTER_FORMAT)
_SHARD_SCHEMA = "shard int, file string, n_documents long, n_ids long"
_IDS_PER_BATCH = 2**20


def to_planes(ids: np.ndarray, plane_bits: int) -> np.ndarray:
    """Transpose little-endian ids into byte planes (`plane_bits` 8) or bit planes (1), one per row."""
    planes = np.ascontiguousarray(ids.view(np.uint8).reshape(-1, ids.itemsize).T)
    if plane_bits == 8:
        return planes
    return np.stack(
        [np.packbits(plane & (1 << bit)) for plane in planes for bit in range(8)]
    )


def from_planes(planes: np.ndarray, plane_bits: int, n_ids: int) -> np.ndarray:
    """Reconstruct ids from their planes; the inverse of `to_planes`."""
    ids = np.zeros(n_ids, np.int32)
    for plane_index, plane in enumerate(planes):
        ids |= (plane if plane_bits == 8 else np.unpackbits(plane, count=n_ids)).astype(
            np.int32
        ) << plane_index * plane_bits
    return ids


class ShardWriter:
    """Streams documents into one shard, buffering at most one block of ids between calls."""

    def __init__(
        self, sink: pa.NativeFile, id_bytes: int, block_ids: int, plane_bits: int
    ):
        self._sink = sink
        self._block_ids = block_ids
        self._plane_bits = plane_bits
        self._waiting = np.empty(0, f"<u{id_bytes}")
        self._index = [0]
        self._documents: list[np.ndarray] = []
        self._compress = zstandard.ZstdCompressor(level=3, write_checksum=True).compress

    def add(self, doc_id: pa.Array, ids: np.ndarray, lengths: np.ndarray) -> None:
        """Append documents, given their concatenated token ids and the length of each."""
        self._documents.append(
            np.column_stack([doc_id.fill_null(0), doc_id.is_null(), lengths]).astype(
                "<i8"
            )
        )
        self._waiting = np.concatenate([self._waiting, ids.astype(self._waiting.dtype)])
        while len(self._waiting) >= self._block_ids:
            self._write_block()

    def finish(self) -> tuple[int, int]:
        """Flush the last block, write the indexes and footer, and return the document and id counts."""
        if len(self._waiting):
            self._write_block()
        documents = np.concatenate(self._documents)
        n_ids = int(documents[:, 2].sum())
        layout = self._block_ids, self._waiting.itemsize, self._plane_bits
        footer = struct.pack(_FOOTER_FORMAT, n_ids, len(documents), *layout, _MAGIC)
        self._sink.write(
            np.array(self._index, "<i8").tobytes() + documents.tobytes() + footer
        )
        return len(documents), n_ids

    def _write_block(self) -> None:
        block, self._waiting = np.split(self._waiting, [self._block_ids])
        for plane in to_planes(block, self._plane_bits):
            self._index.append(
                self._index[-1] + self._sink.write(self._compress(plane))
            )


class ShardReader:
    """Random-access reader for one shard. `doc_id` lists its documents and `offsets` delimits their token ids."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        footer_offset = source.size() - _FOOTER_BYTES
        footer = (
            source.read_at(_FOOTER_BYTES, footer_offset) if footer_offset >= 0 else b""
        )
        if not footer.endswith(_MAGIC):
            raise ValueError("This is not a complete shard of token ids.")
        self._n_ids, n_documents, self._block_ids, id_bytes, self._plane_bits, _ = (
            struct.unpack(_FOOTER_FORMAT, footer)
        )
        self._n_planes = 8 * id_bytes // self._plane_bits
        n_entries = ceil(self._n_ids / self._block_ids) * self._n_planes + 1
        n_bytes = 8 * (n_entries + 3 * n_documents)
        self._index, documents = np.split(
            np.frombuffer(source.read_at(n_bytes, footer_offset - n_bytes), "<i8"),
            [n_entries],
        )
        doc_id, is_null, lengths = documents.reshape(-1, 3).T.copy()
        self.doc_id = pa.array(doc_id, mask=is_null > 0)
        self.offsets = arrays.lengths_to_offsets(lengths)
        self._decompress = zstandard.ZstdDecompressor().decompress

    def read(self, start: int, end: int) -> np.ndarray:
        """Read the ids at positions [`start`, `end`), fetching only the blocks that contain them."""
        block_indices = range(start // self._block_ids, ceil(end / self._block_ids))
        base_offset = block_indices.start * self._block_ids
        return np.concatenate(
            [np.empty(0, np.int32), *map(self._block, block_indices)]
        )[start - base_offset : end - base_offset]

    def _block(self, block_index: int) -> np.ndarray:
        bounds = self._index[block_index * self._n_planes :][: self._n_planes + 1]
        chunk = np.frombuffer(
            self._source.read_at(bounds[-1] - bounds[0], bounds[0]), np.uint8
        )
        planes = [
            np.frombuffer(self._decompress(frame), np.uint8)
            for frame in np.split(chunk, bounds[1:-1] - bounds[0])
        ]
        return from_planes(
            planes,
            self._plane_bits,
            min(self._block_ids, self._n_ids - block_index * self._block_ids),
        )


def write_token_store(
    docs: DataFrame,
    vocabulary: str,
    path: str,
    end_id: int,
    plane_bits: int = 8,
    block_ids: int = BLOCK_IDS,
) -> None:
    """Encode every `text` and write a new store at `path`, which must be accessible to both Spark and PyArrow.

    Each task attempt writes a uniquely named file, and the manifest, written last, lists only the files of
    successful attempts. A lost executor can therefore leave an orphaned file but cannot corrupt the store.
    """
    if plane_bits not in (1, 8) or block_ids < 1 or not 0 <= end_id < 2**31:
        raise ValueError(
            "Planes hold 1 or 8 bits, blocks at least one id, and ids fit 31 bits."
        )
    spark = docs.sparkSession
    if files.exists(spark, f"{path}/manifest"):
        raise FileExistsError(f"There is a token store at {path} already.")
    store_uri = files.qualified_path(spark, path)
    broadcast_codec = BroadcastCodec(spark, vocabulary)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = arrays.rebatch_by_size(batches, "text")
        if (first_batch := next(batches, None)) is None:
            return
        codec = broadcast_codec.get()
        shard_id = TaskContext.get().partitionId()
        shard_file = f"shards/{shard_id:06d}-{uuid4().hex}.ids"
        filesystem, root = files.resolve_arrow_path(store_uri)
        filesystem.create_dir(f"{root}/shards")
        with filesystem.open_output_stream(f"{root}/{shard_file}") as sink:
            writer = ShardWriter(
                sink,
                2 if max(codec.n_ids - 1, end_id) < 2**16 else 4,
                block_ids,
                plane_bits,
            )
            for batch in chain([first_batch], batches):
                ids = codec.encode(batch["text"])
                offsets = ids.offsets.to_numpy()
                writer.add(
                    batch["doc_id"],
                    np.insert(ids.values.to_numpy(), offsets[1:], end_id),
                    np.diff(offsets) + 1,
                )
            n_documents, n_ids = writer.finish()
        row = {
            "shard": pa.array([shard_id], pa.int32()),
            "file": [shard_file],
            "n_documents": [n_documents],
            "n_ids": [n_ids],
        }
        yield pa.record_batch(row)

    n_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_shards = max(ceil(n_bytes / SHARD_TEXT_BYTES), get_shuffle_partitions(spark))
    sorted_docs = (
        select_valid_text_bytes(docs)
        .repartitionByRange(n_shards, "doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    with workspace(spark) as staging:
        shards = staging.stage(
            compact_partitions(sorted_docs.mapInArrow(write_shard, _SHARD_SCHEMA))
        )
        # An unpartitioned window is safe here: there is only one row per shard file.
        start = F.sum("n_ids").over(Window.orderBy("shard")) - col("n_ids")
        shards.withColumn("start", start).write.parquet(f"{store_uri}/manifest")


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per document: `doc_id`, its `start` offset in the token stream, and its `ids` including the end id.

    `ids_crc32` is the checksum of the ids as little-endian 32-bit integers, for comparing stores.
    """
    store_uri = files.qualified_path(spark, path)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = files.resolve_arrow_path(store_uri)
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            with filesystem.open_input_file(f"{root}/{shard['file']}") as source:
                reader = ShardReader(source)
                batch_bounds = arrays.run_offsets(reader.offsets[:-1] // _IDS_PER_BATCH)
                for start, end in pairwise(batch_bounds):
                    offsets = reader.offsets[start : end + 1]
                    ids, relative_offsets = (
                        reader.read(offsets[0], offsets[-1]),
                        offsets - offsets[0],
                    )
                    yield pa.record_batch(
                        {
                            "doc_id": reader.doc_id[start:end],
                            "start": shard["start"] + offsets[:-1],
                            "ids": arrays.list_array(ids, relative_offsets),
                            "ids_crc32": list(
                                map(
                                    zlib.crc32,
                                    np.split(ids.astype("<u4"), relative_offsets[1:-1]),
                                )
                            ),
                        }
                    )

    manifest = spark.read.schema(f"{_SHARD_SCHEMA}, start long").parquet(
        f"{store_uri}/manifest"
    )
    n_tasks = (manifest.agg(F.max("shard")).first()[0] or 0) + 1
    schema = "doc_id long, start long, ids array<int>, ids_crc32 long"
    return manifest.repartitionById(n_tasks, "shard").mapInArrow(read_shards, schema)
