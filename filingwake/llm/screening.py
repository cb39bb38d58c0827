"""Prefilter candidate set pairs with small parity sketches before shuffling the full sets.

Each set element flips one bit of the sketch, so the Hamming distance between two sketches is a lower bound on the
size of the sets' symmetric difference. Distant sketches rule out similarity, so the filter has no false negatives.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, struct

from filingwake.llm import arrays
from filingwake.operators.ranking import top_n_per_group

BITS_PER_MEMBER = 4

# Each bucket is compared in tiles of roughly TILE_SIDE centres by TILE_SIDE members.
TILE_SIDE = 512


def compute_parity_sketches(hashes: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Return each set's sketch as a power-of-two number of 64-bit words. XORing its halves gives the half-size sketch."""
    min_words = np.maximum(np.diff(offsets) * BITS_PER_MEMBER / 64, 1)
    n_words = 2 ** np.ceil(np.log2(min_words)).astype(np.int64)
    bounds = arrays.lengths_to_offsets(n_words)
    row = arrays.offsets_to_row_indices(offsets)
    bit = hashes.view(np.int64) & 64 * n_words[row] - 1
    words = np.zeros(bounds[-1], np.int64)
    np.bitwise_xor.at(words, bounds[row] + (bit >> 6), 1 << (bit & 63))
    return arrays.list_array(words, bounds)


def select_candidate_pairs(
    members: DataFrame, min_percent: int, n_leaves: int
) -> DataFrame:
    """Return, per `centre`, the `n_leaves` nearest `doc_id`s from other groups that pass the sketch filter.

    `members` has `bucket`, `doc_id`, `group`, `n_shingles`, `parity` and `is_centre`, plus the per-bucket counts
    `n_members` and `n_centres`. Only documents that share a bucket are compared. `closeness` is the 1-based rank.
    """
    n_centre_tiles, n_leaf_tiles = (
        f"ceil({name} / {TILE_SIDE})" for name in ("n_centres", "n_members")
    )
    centre_expr = f"struct(pmod(xxhash64(doc_id), {n_centre_tiles}) AS across, tile AS down, true AS as_centre)"
    leaf_expr = f"struct(tile AS across, pmod(xxhash64(doc_id), {n_leaf_tiles}) AS down, false AS as_centre)"
    tiles_expr = f"""concat(if(is_centre, transform(sequence(0L, {n_leaf_tiles} - 1), tile -> {centre_expr}), array()),
                       transform(sequence(0L, {n_centre_tiles} - 1), tile -> {leaf_expr}))"""
    entry = struct("as_centre", "doc_id", "group", "n_shingles", "parity")
    exploded = members.selectExpr("*", f"inline({tiles_expr})")
    tiles = (
        exploded.groupBy("bucket", "across", "down")
        .agg(collect_list(entry).alias("entries"))
        .select("entries")
    )
    screen_fn = partial(_screen_tiles, min_percent=min_percent, n_leaves=n_leaves)
    candidates = tiles.mapInArrow(screen_fn, "centre long, doc_id long, distance long")
    pairs = candidates.groupBy("centre", "doc_id").agg(
        F.max("distance").alias("distance")
    )
    return top_n_per_group(
        pairs, ["centre"], ["distance", "doc_id"], n_leaves, "closeness"
    )


def _screen_tiles(
    batches: Iterator[pa.RecordBatch], min_percent: int, n_leaves: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if candidates := [
            pairs
            for tile in batch["entries"]
            for pairs in _iter_tile_candidates(tile.values, min_percent, n_leaves)
        ]:
            yield pa.record_batch(
                list(np.hstack(candidates)), ["centre", "doc_id", "distance"]
            )


def _iter_tile_candidates(
    entries: pa.StructArray, min_percent: int, n_leaves: int
) -> Iterator[np.ndarray]:
    *fields, parity = entries.flatten()
    is_centre, doc_id, group, n_shingles = (
        field.to_numpy(zero_copy_only=False) for field in fields
    )
    n_words = parity.value_lengths().to_numpy()
    chunks = parity.flatten().to_numpy().view(np.uint64).reshape(-1, n_words.min())
    sketches = np.bitwise_xor.reduceat(
        chunks, arrays.lengths_to_offsets(n_words)[:-1] // n_words.min()
    )
    leaves = np.flatnonzero(~is_centre)
    leaf_sketches = sketches[leaves]
    for centre in np.flatnonzero(is_centre):
        distance = np.bitwise_count(leaf_sketches ^ sketches[centre]).sum(
            axis=1, dtype=np.int64
        )
        is_close = (100 + min_percent) * distance <= (100 - min_percent) * (
            n_shingles[leaves] + n_shingles[centre]
        )
        if len(matches := np.flatnonzero(is_close & (group[leaves] != group[centre]))):
            matches = matches[
                np.lexsort([doc_id[leaves[matches]], distance[matches]])[:n_leaves]
            ]
            yield np.stack(
                [
                    np.full(len(matches), doc_id[centre]),
                    doc_id[leaves[matches]],
                    distance[matches],
                ]
            )
