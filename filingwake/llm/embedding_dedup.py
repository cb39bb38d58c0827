"""Embedding near-deduplication using spherical k-means cells and blocked cosine similarity within each cell.

Each vector is assigned to the cells of its nearest few centroids, and two vectors are compared if they share a
cell and a label. Similar pairs are linked, and one id is kept per connected component. The search is approximate:
a pair that shares no cell is missed, but a pair below the threshold is never linked.

A vector is never linked if it is null, empty or zero, contains a null or non-finite component, or has a null
label or id. Vectors of different dimensions are never linked. Rows that share an id form one node with all of
their links. The threshold is inclusive, and empty input returns no rows.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    exists,
    explode,
    first,
    forall,
    greatest,
    least,
    lit,
    mode,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
)

from filingwake.llm import arrays
from filingwake.llm.components import connected_components, local_connected_components
from filingwake.llm.staging import Workspace, stage, workspace
from filingwake.operators.joins import attach
from filingwake.operators.skew import salted_join
from filingwake.session import apply_defaults

# Cap the total number of elements in the centroid matrix, since it is broadcast.
MAX_CENTROID_VALUES = 2**23

_PRODUCTS_PER_STEP = 2**21


@dataclass(frozen=True)
class CellSettings:
    """Clustering and similarity settings for near-duplicate search.

    Vectors are linked at a cosine similarity of at least `min_cosine`, and each is assigned to `probes` cells.
    There is one centroid per `vectors_per_cell` vectors, or fewer if the nearest-centroid search would cost more
    than the comparisons. Centroids are fitted in `iterations` passes over a sample of about `sample_per_cell`
    vectors per cell. Cells with more than `block_size` vectors are split into blocks, which are compared
    pairwise across multiple tasks.
    """

    min_cosine: float = 0.93
    probes: int = 6
    vectors_per_cell: int = 128
    sample_per_cell: int = 32
    iterations: int = 4
    block_size: int = 1024


DEFAULT_SETTINGS = CellSettings()


def find_near_duplicate_vectors(
    vectors: DataFrame, settings: CellSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Group near-duplicates in a DataFrame with `vec_id`, `embedding` and `label` columns.

    Returns one row per input row: `vec_id`, `n_links` (the number of other rows directly linked to it),
    `component_id` (the smallest id in its connected component) and whether it is `kept`.
    """
    apply_defaults(vectors.sparkSession)
    rows = vectors.select(
        col("vec_id").cast("long"), "label", col("embedding").alias("vector")
    )
    is_finite = forall("vector", lambda value: F.abs(value) < float("inf"))
    is_nonzero = exists("vector", lambda value: value != 0)
    valid = rows.dropna(subset=["vec_id", "label"]).where(is_finite & is_nonzero)
    # Deduplicate identical vectors so each is compared once, then weight its links by the number of copies.
    digest = struct(
        *(
            xxhash64(lit(seed), "label", "vector").alias(f"half_{seed}")
            for seed in (1, 2)
        )
    )
    valid = valid.withColumn("digest", digest)
    with workspace(vectors.sparkSession) as work:
        distinct = work.stage(
            valid.groupBy("digest").agg(
                F.min("vec_id").alias("first_id"),
                count("*").alias("copies"),
                *(first(name).alias(name) for name in ("label", "vector")),
            )
        )
        centroids = fit_centroids(distinct.select("vector"), settings, work)
        assigned = work.stage(
            _with_cells(distinct.drop("digest"), centroids, settings.probes)
        )
        matches = work.stage(_compare_within_cells(assigned, settings, work))

        degrees = distinct.join(
            matches.groupBy("first_id").agg(F.sum("n_links").alias("n")),
            "first_id",
            "left",
        )
        degrees = degrees.selectExpr(
            "digest", "first_id", "nvl(n, 0) + copies - 1 as n_links"
        ).where("n_links > 0")
        linked = work.stage(
            salted_join(valid.select("vec_id", "digest"), degrees, ["digest"], "vec_id")
        )
        edges = matches.select("first_id", "root").union(
            linked.select("vec_id", "first_id")
        )
        components = connected_components(edges, work).toDF("vec_id", "root")

        result = rows.select("vec_id").join(components, "vec_id", "left")
        result = result.join(
            linked.groupBy("vec_id").agg(F.max("n_links").alias("n")), "vec_id", "left"
        )
        columns = [
            "nvl(n, 0) as n_links",
            "nvl(root, vec_id) as component_id",
            "root is null as kept",
        ]
        return stage(result.selectExpr("vec_id", *columns))


def drop_near_duplicate_vectors(
    vectors: DataFrame, settings: CellSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the rows of `vectors` with the smallest id in their connected component, preserving all columns."""
    duplicate_ids = (
        find_near_duplicate_vectors(vectors, settings)
        .where("not kept")
        .select("vec_id")
    )
    return vectors.join(
        duplicate_ids, vectors["vec_id"] == duplicate_ids["vec_id"], "left_anti"
    )


def fit_centroids(
    vectors: DataFrame, settings: CellSettings, work: Workspace
) -> np.ndarray:
    """Fit unit centroids to a hash-based sample of `vector` with Lloyd's algorithm, one Spark job per iteration."""
    n_vectors, width = vectors.agg(
        count("*"), coalesce(mode(size("vector"), True), lit(1))
    ).first()
    target_cells = min(
        ceil(n_vectors / settings.vectors_per_cell), settings.probes * isqrt(n_vectors)
    )
    n_cells = max(1, min(target_cells, MAX_CENTROID_VALUES // width))
    hashed = vectors.withColumn("draw", pmod(xxhash64("vector"), lit(2**53)) / 2**53)
    sample = work.stage(
        hashed.where(col("draw") * n_vectors < n_cells * settings.sample_per_cell)
    )
    seeds = sample.orderBy("draw").limit(n_cells).toArrow()["vector"].combine_chunks()
    if len(seeds) <= 1:
        return np.ones((1, width), np.float32)
    centroids = _normalize_vectors(seeds, width).astype(np.float32)
    for _ in range(settings.iterations):
        totals = _sum_vectors_by_cell(sample, centroids)
        norms = np.linalg.norm(totals, axis=1, keepdims=True)
        centroids = np.divide(totals, norms, out=centroids.copy(), where=norms > 0)
    return centroids


def _sum_vectors_by_cell(sample: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Sum the normalized sample vectors by nearest centroid."""
    centroids_bc = sample.sparkSession.sparkContext.broadcast(centroids)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(centroids_bc.value.shape)
        for batch in batches:
            unit_vectors = _normalize_vectors(batch["vector"], totals.shape[1])
            np.add.at(
                totals,
                _nearest_cells(unit_vectors, centroids_bc.value, 1)[:, 0],
                unit_vectors,
            )
        flat_idx = np.flatnonzero(totals)
        yield pa.record_batch({"place": flat_idx, "total": totals.ravel()[flat_idx]})

    partial_sums = sample.select("vector").mapInArrow(
        sum_partition, "place long, total double"
    )
    sums = partial_sums.groupBy("place").sum("total").toArrow()
    centroids_bc.unpersist()
    return np.bincount(sums[0].to_numpy(), sums[1].to_numpy(), centroids.size).reshape(
        centroids.shape
    )


def _normalize_vectors(vectors: pa.ListArray, width: int) -> np.ndarray:
    """L2-normalize in double precision, then zero-pad shorter vectors and wrap longer ones around to `width`."""
    sizes = vectors.value_lengths().to_numpy()
    offsets = arrays.lengths_to_offsets(sizes)
    values = vectors.flatten().to_numpy().astype(np.float64)
    # Scaling by a power of two is exact, and keeps the squares from overflowing.
    values = np.ldexp(
        values,
        -np.repeat(
            np.frexp(np.maximum.reduceat(np.abs(values), offsets[:-1]))[1], sizes
        ),
    )
    values /= np.repeat(
        np.sqrt(arrays.row_sums(values * values, offsets, np.float64)), sizes
    )
    if (sizes != width).any():
        flat_idx = (
            arrays.offsets_to_row_indices(offsets) * width
            + arrays.concat_ranges(np.zeros_like(sizes), sizes) % width
        )
        values = np.bincount(flat_idx, values, len(sizes) * width)
    return values.reshape(-1, width)


def _nearest_cells(
    unit_vectors: np.ndarray, centroids: np.ndarray, probes: int
) -> np.ndarray:
    probes = min(probes, len(centroids))
    chunks = np.array_split(
        unit_vectors.astype(np.float32),
        len(unit_vectors) * len(centroids) // _PRODUCTS_PER_STEP + 1,
    )
    return np.vstack(
        [
            np.argpartition(chunk @ centroids.T, -probes)[:, -probes:].astype(np.int32)
            for chunk in chunks
        ]
    )


def _with_cells(vectors: DataFrame, centroids: np.ndarray, probes: int) -> DataFrame:
    centroids_bc = vectors.sparkSession.sparkContext.broadcast(centroids)

    @arrow_udf("array<int>")
    def assign_cells(batch: pa.Array) -> pa.Array:
        cells = _nearest_cells(
            _normalize_vectors(batch, centroids_bc.value.shape[1]),
            centroids_bc.value,
            probes,
        )
        return arrays.list_array(
            cells.ravel(), np.arange(0, cells.size + 1, cells.shape[1])
        )

    return vectors.withColumn("cells", assign_cells("vector"))


def _compare_within_cells(
    assigned: DataFrame, settings: CellSettings, work: Workspace
) -> DataFrame:
    """Return each linked vector's link count and smallest connected id within each pair of blocks."""
    cell_key = ["label", "width", "cell"]
    entries = assigned.withColumn("width", size("vector")).withColumn(
        "cell", explode("cells")
    )
    block_counts = entries.groupBy(*cell_key).agg(
        F.ceil(count("*") / settings.block_size).alias("n_blocks")
    )
    large_cells = work.stage(block_counts.where("n_blocks > 1"))
    entries = attach(
        entries, large_cells, cell_key, "left", spread=["first_id"]
    ).fillna({"n_blocks": 1})
    entries = entries.withColumn("block", pmod(F.hash("first_id"), "n_blocks"))
    entries = entries.withColumn(
        "other", explode(sequence(lit(0).cast("long"), col("n_blocks") - 1))
    )
    tiles = entries.withColumns(
        {"low": least("block", "other"), "high": greatest("block", "other")}
    )

    def compare_tile(tile: pa.Table) -> pa.Table:
        return _compare_blocks(tile, settings.min_cosine)

    # Repartition explicitly, or Spark could reuse a partitioning by cell and run a skewed cell in a single task.
    tile_key = [*cell_key, "low", "high"]
    return (
        tiles.repartition(*tile_key)
        .groupBy(*tile_key)
        .applyInArrow(compare_tile, "first_id long, n_links long, root long")
    )


def _compare_blocks(tile: pa.Table, min_cosine: float) -> pa.Table:
    ids, copies, block = (
        tile[name].to_numpy() for name in ("first_id", "copies", "block")
    )
    width, cell, low, high = (
        tile[name][0].as_py() for name in ("width", "cell", "low", "high")
    )
    unit_vectors = _normalize_vectors(tile["vector"].combine_chunks(), width)
    left = np.flatnonzero(block == low)
    right = np.flatnonzero(block == high)
    is_link = unit_vectors[left] @ unit_vectors[right].T >= min_cosine
    if low == high:
        is_link = np.triu(is_link, 1)
    rows, columns = np.nonzero(is_link)
    left, right = left[rows], right[columns]

    # To avoid double counting, keep a pair that shares several cells only in the lowest-numbered one.
    cells = tile["cells"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    for probe in np.where(cells < cell, cells, -1).T:
        is_first = (probe[left][:, None] != cells[right]).all(1)
        left, right = left[is_first], right[is_first]

    nodes, roots = local_connected_components(ids[left], ids[right])
    degrees = np.bincount(left, copies[right], len(ids)) + np.bincount(
        right, copies[left], len(ids)
    )
    linked = np.flatnonzero(degrees)
    root = roots[np.searchsorted(nodes, ids[linked])]
    return pa.table(
        {
            "first_id": ids[linked],
            "n_links": degrees[linked].astype(np.int64),
            "root": root,
        }
    )
