"""Shuffle long text columns as compressed Parquet blobs ("packs").

Spark's shuffle codec is fixed at cluster startup, and the default leaves prose at over 40 percent of its original size.
Rows batched into Zstandard-compressed Parquet take well under half of that, and token lists compress even better.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Approximate bytes a task buffers before packing. A larger buffer produces larger packs, which compress better.
HELD_BYTES = 32 * 2**20

# Approximate limit on a pack's uncompressed size, since each pack is deserialized in full.
PACK_BYTES = 4 * 2**20

_TARGET, _PLACE = "_target", "_place"


def dealt_in_packs(df: DataFrame, count: int, target: Column) -> DataFrame:
    """Repartition into `count` partitions by the zero-based partition id `target`. All fields become nullable."""
    packs = _pack_rows(df, target).repartitionById(count, "target")
    return packs.select("pack").mapInArrow(_unpack_batches, df.schema.toNullable())


def packed_left_join(
    wide_df: DataFrame, narrow_df: DataFrame, on: Sequence[str], count: int, target: str
) -> DataFrame:
    """Shuffle both sides as packs by the partition id column `target`, and left-join them on `target` and `on`.

    Spark doesn't know the partitioning of unpacked rows, so a native join would shuffle them again. Instead, each task
    keeps its partition of `narrow_df` in memory and streams the packs of `wide_df`.
    """
    packs = _pack_rows(narrow_df, narrow_df[target]).withColumn("is_wide", lit(False))
    packs = packs.union(
        _pack_rows(wide_df, wide_df[target]).withColumn("is_wide", lit(True))
    )
    join_fn = partial(
        _unpack_and_join,
        schema=to_arrow_schema(narrow_df.schema.toNullable()),
        on=[target, *on],
    )
    schema = StructType(
        [*wide_df.schema, *narrow_df.drop(target, *on).schema]
    ).toNullable()
    return (
        packs.repartitionById(count, "target")
        .sortWithinPartitions("is_wide")
        .mapInArrow(join_fn, schema)
    )


def _pack_rows(df: DataFrame, target: Column) -> DataFrame:
    # PyArrow cannot write a null struct whose fields are declared NOT NULL.
    schema = df.schema.toNullable()
    columns = [
        df[field.name].cast(field.dataType).alias(field.name) for field in schema
    ]
    with_target_df = df.select(*columns, target.cast("int").alias(_TARGET))
    pack = partial(_pack_batches, held_bytes=HELD_BYTES, pack_bytes=PACK_BYTES)
    return with_target_df.mapInArrow(pack, "target int, pack binary")


def _pack_batches(
    batches: Iterator[pa.RecordBatch], held_bytes: int, pack_bytes: int
) -> Iterator[pa.RecordBatch]:
    buffers, buffered_bytes = {}, 0
    for batch in batches:
        batch = batch.sort_by(_TARGET)
        targets, offsets = np.unique(batch[_TARGET].to_numpy(), return_index=True)
        payload = batch.drop_columns(_TARGET)
        for target, (start, end) in zip(
            targets.tolist(), pairwise([*offsets, len(payload)])
        ):
            buffers.setdefault(target, []).append(payload.slice(start, end - start))
        if (buffered_bytes := buffered_bytes + batch.nbytes) >= held_bytes:
            yield from _serialize_packs(buffers, pack_bytes)
            buffers, buffered_bytes = {}, 0
    yield from _serialize_packs(buffers, pack_bytes)
    buffers.clear()
    # The Python worker is reused across tasks and would otherwise retain this memory while idle.
    pa.default_memory_pool().release_unused()


def _serialize_packs(
    buffers: dict[int, list[pa.RecordBatch]], pack_bytes: int
) -> Iterator[pa.RecordBatch]:
    for target, slices in buffers.items():
        pack_ids = np.cumsum([batch.nbytes for batch in slices]) // pack_bytes
        for start, end in pairwise(
            [*np.unique(pack_ids, return_index=True)[1], len(slices)]
        ):
            pack = pa.BufferOutputStream()
            table = pa.Table.from_batches(slices[start:end])
            pq.write_table(
                table,
                pack,
                compression="zstd",
                compression_level=3,
                write_statistics=False,
            )
            yield pa.record_batch(
                {
                    "target": pa.array([target], pa.int32()),
                    "pack": [pack.getvalue().to_pybytes()],
                }
            )


def _unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for pack in batch["pack"]:
            yield from _deserialize_pack(pack).to_batches()
    pa.default_memory_pool().release_unused()


def _unpack_and_join(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema, on: list[str]
) -> Iterator[pa.RecordBatch]:
    narrow = schema.empty_table()
    packs = (
        pair
        for batch in batches
        for pair in zip(batch["is_wide"].to_pylist(), batch["pack"])
    )
    for is_wide, group in groupby(packs, itemgetter(0)):
        tables = (_deserialize_pack(pack) for _, pack in group)
        if not is_wide:
            narrow = pa.concat_tables(tables).combine_chunks()
            continue
        for wide in _coalesce_tables(tables):
            join_keys = wide.select(on).append_column(
                _PLACE, pa.array(np.arange(len(wide)))
            )
            # Put the smaller table on the right, which is the build side of the hash join.
            joined = narrow.join(
                join_keys, on, join_type="right outer", use_threads=False
            )
            wide = wide.take(joined[_PLACE])
            added = joined.drop_columns([_PLACE, *on])
            yield from pa.table(
                [*wide.columns, *added.columns], wide.column_names + added.column_names
            ).to_batches()
    pa.default_memory_pool().release_unused()


def _coalesce_tables(tables: Iterator[pa.Table]) -> Iterator[pa.Table]:
    """Concatenate small tables to about `PACK_BYTES` each, since every join scans all of a task's narrow rows."""
    buffer, buffered_bytes = [], 0
    for table in tables:
        buffer.append(table)
        if (buffered_bytes := buffered_bytes + table.nbytes) >= PACK_BYTES:
            yield pa.concat_tables(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_tables(buffer)


def _deserialize_pack(pack: pa.BinaryScalar) -> pa.Table:
    return pq.ParquetFile(pa.BufferReader(pack.as_buffer())).read(use_threads=False)
