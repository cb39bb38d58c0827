"""Interleave sources according to target weights using proportionate-fair (Pfair) scheduling.

Each source's documents are shuffled by a seeded hash and split into blocks; the mix has one block per
slot. With weight w, block j may not start before slot floor(j / w) and must finish by ceil((j + 1) / w).
Assigning each slot to the released block with the earliest deadline meets all deadlines, so after any t
slots every source is less than one block away from its share w * t.

Every source is scheduled by its exact weight, however small. Slots are computed on the executors (see
`deadlines`) from ids and sources alone; full documents are shuffled once to join to their slots and once to sort.

By default a source's weight is its block count, so the mix contains every document once. With custom weights the
mix ends when a source is exhausted; this logs a warning, and `source_usage` reports unused documents per source.

A null source is treated as a regular source named `None`. Every row is a document, regardless of text length or
null or duplicate ids. Deadline ties are broken by lower weight, then by source sort order.
"""

import logging
from collections.abc import Iterator, Mapping
from fractions import Fraction
from math import ceil, lcm

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    pmod,
    rank,
    rint,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from filingwake.llm.deadlines import assign_slots
from filingwake.llm.staging import get_shuffle_partitions, stage, workspace
from filingwake.operators.joins import attach
from filingwake.operators.ranking import rank_in_groups

log = logging.getLogger(__name__)

BLOCK_SIZE = 4

_RANGES_PER_TASK = 8
_BLOCKS_PER_CHUNK = 2**12
_NO_DEADLINE = 2**63 - 1
# Non-null join key with the same sort order as the source.
_SOURCE_KEY_EXPR = "nvl('+' || source, '') as key"
_SCHEDULE_COLUMNS = ("weight", "block", "release", "deadline", "epoch")

Source = str | None
Weights = Mapping[Source, float] | DataFrame


def count_documents_by_source(docs: DataFrame) -> DataFrame:
    """Return the number of documents in each `source` as `size`."""
    return docs.groupBy(col("source").cast("string").alias("source")).agg(
        count("*").alias("size")
    )


def tempered_weights(
    sizes: Mapping[Source, int] | DataFrame,
    temperature: float = 2.0,
    block_size: int = BLOCK_SIZE,
) -> Weights:
    """Return weights that downsample large sources: proportional to size up to the mean, temperature-scaled above it.

    The mix then ends when the small sources are exhausted, so the more tiny sources there are, the more of the
    large ones is left out. Returns a DataFrame given the output of `count_documents_by_source`, or a mapping given one.
    """
    if isinstance(sizes, DataFrame):
        block_counts = stage(
            sizes.selectExpr(
                "source", f"(size + {block_size - 1}) div {block_size} as n"
            )
        )
        mean_blocks = block_counts.agg(avg("n")).first()[0] or 1.0
        scaled_weight = rint(
            mean_blocks * (col("n") / mean_blocks) ** (1 / temperature)
        )
        return block_counts.select(
            "source", least("n", scaled_weight).cast("long").alias("weight")
        )
    blocks_by_source = {
        source: ceil(size / block_size) for source, size in sizes.items()
    }
    mean_blocks = sum(blocks_by_source.values()) / max(len(blocks_by_source), 1)
    return {
        source: min(n, round(mean_blocks * (n / mean_blocks) ** (1 / temperature)))
        for source, n in blocks_by_source.items()
    }


def to_integer_shares(weights: Mapping[Source, float]) -> dict[Source, int]:
    """Convert the weights to the smallest integers with the same ratios."""
    exact_weights = {
        source: _as_fraction(weight) for source, weight in weights.items() if weight
    }
    if any(weight < 0 for weight in exact_weights.values()):
        raise ValueError("Weights must not be negative.")
    total = sum(exact_weights.values())
    period = lcm(*((weight / total).denominator for weight in exact_weights.values()))
    return {
        source: weight * period // total for source, weight in exact_weights.items()
    }


def mix_sources(
    docs: DataFrame,
    weights: Weights | None = None,
    block_size: int = BLOCK_SIZE,
    max_epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Build the longest mix that respects the weights and uses no document more than `max_epochs` times.

    `weights` is a mapping or, to scale to any number of sources, a DataFrame with one integer `weight` per `source`.
    If omitted, every document is used `max_epochs` times.

    Returns one row per use of a document: `slot` and `place` (position within the slot) define the order, followed by
    `source`, its normalised `weight`, the source's `block` with its `release` and `deadline`, `epoch`, and the input
    row as the struct `document`. A source's last block may be partial. Sources without a weight are excluded,
    weights for sources without documents are ignored, and empty input produces an empty mix.
    """
    return _join_mix_positions(
        docs, _compute_mix_positions(docs, weights, block_size, max_epochs, seed), seed
    )


def mixed_documents(
    docs: DataFrame,
    weights: Weights | None = None,
    block_size: int = BLOCK_SIZE,
    max_epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Return the rows that `mix_sources` selects, in mix order and with the schema of `docs`."""
    positions = _compute_mix_positions(docs, weights, block_size, max_epochs, seed)
    n_partitions = get_shuffle_partitions(docs.sparkSession)
    n_slots = (positions.agg(F.max("slot")).first()[0] or 0) + 1
    # Slots are contiguous, so they can be range-partitioned evenly without a global sort's sampling pass over all texts.
    partitioned = _join_mix_positions(docs, positions, seed).repartitionById(
        n_partitions, expr(f"int(slot * {n_partitions} div {n_slots})")
    )
    return partitioned.sortWithinPartitions("slot", "place").select("document.*")


def source_usage(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """Return the `size` of each `source` in `docs` and its `used` and `unused` counts in a `mix_sources` result."""
    used_counts = count_documents_by_source(mix.where("epoch = 0")).selectExpr(
        _SOURCE_KEY_EXPR, "size as used"
    )
    usage = (
        count_documents_by_source(docs)
        .selectExpr(_SOURCE_KEY_EXPR, "*")
        .join(used_counts, "key", "left")
        .fillna({"used": 0})
    )
    return usage.selectExpr("source", "size", "used", "size - used as unused")


def _compute_mix_positions(
    docs: DataFrame,
    weights: Weights | None,
    block_size: int,
    max_epochs: int,
    seed: int,
) -> DataFrame:
    """Return a staged table of mix positions, with each document identified by `key`, `draw` and `tie`."""
    if block_size < 1 or max_epochs < 1:
        raise ValueError("A mix needs at least one document per block and one epoch.")
    sizes = count_documents_by_source(docs).selectExpr(
        _SOURCE_KEY_EXPR,
        "size",
        f"(size + {block_size - 1}) div {block_size} as n_blocks",
    )
    if weights is None:
        sources, period = _normalize_shares(sizes.withColumn("share", col("n_blocks")))
    elif isinstance(weights, DataFrame):
        sources, period = _with_table_shares(sizes, weights)
    else:
        sources, period = _with_mapping_shares(sizes, weights)
    schedule = _build_schedule(
        sources.withColumn("supply", col("n_blocks") * max_epochs), period
    )
    if weights is not None:
        _warn_unused_documents(sizes, schedule, block_size)

    ranked = _assign_shuffled_ranks(
        _with_shuffle_key(docs, seed).select("key", "draw"), sources.drop("share")
    )
    blocks = ranked.withColumn("epoch", explode(sequence(lit(0), lit(max_epochs - 1))))
    blocks = blocks.withColumn(
        "block", expr(f"epoch * n_blocks + rank div {block_size}")
    )
    scheduled = blocks.join(schedule.hint("merge"), ["key", "block"]).withColumn(
        "place", col("rank") % block_size
    )
    return stage(
        scheduled.select("key", "draw", "tie", "slot", "place", *_SCHEDULE_COLUMNS)
    )


def _with_shuffle_key(docs: DataFrame, seed: int) -> DataFrame:
    keyed_docs = docs.select(
        col("source").cast("string"), struct("*").alias("document")
    ).selectExpr(_SOURCE_KEY_EXPR, "*")
    return keyed_docs.withColumn("draw", xxhash64(lit(seed), "document.doc_id"))


def _join_mix_positions(docs: DataFrame, positions: DataFrame, seed: int) -> DataFrame:
    """Join documents to their `positions`. Both are co-partitioned so the join and tie-break window share one shuffle."""
    n_partitions = get_shuffle_partitions(docs.sparkSession)
    key_columns = ["task", "draw", "key"]
    keyed_docs, positions = (
        df.withColumn(
            "task", pmod("draw", lit(n_partitions)).cast("int")
        ).repartitionById(n_partitions, "task")
        for df in (_with_shuffle_key(docs, seed), positions)
    )
    tie_breaker = (
        F.row_number().over(
            Window.partitionBy(key_columns).orderBy(
                xxhash64(col("document").cast("string"))
            )
        )
        - 1
    )
    joined = keyed_docs.withColumn("tie", tie_breaker).join(
        positions.hint("merge"), [*key_columns, "tie"]
    )
    return joined.select("slot", "place", "source", *_SCHEDULE_COLUMNS, "document")


def _warn_unused_documents(
    sizes: DataFrame, schedule: DataFrame, block_size: int
) -> None:
    scheduled_counts = sizes.join(schedule.groupBy("key").count(), "key", "left")
    unused_counts = scheduled_counts.selectExpr(
        f"size - nvl(count, 0) * {block_size} as unused"
    ).where("unused > 0")
    n_documents, n_sources = unused_counts.selectExpr("sum(unused)", "count(*)").first()
    if n_sources:
        log.warning(
            "The weights leave %d documents of %d sources out of the mix.",
            n_documents,
            n_sources,
        )


def _as_fraction(weight: float) -> Fraction:
    """Convert a float such as 0.1 or 1 / 3 to the simple fraction it represents, falling back to its exact value."""
    approximation = Fraction(weight).limit_denominator()
    return approximation if float(approximation) == weight else Fraction(weight)


def _with_table_shares(sizes: DataFrame, weights: DataFrame) -> tuple[DataFrame, int]:
    """Return the weighted rows of `sizes` with their `share` and normalised `weight`, and the sum of the shares."""
    if not isinstance(weights.schema["weight"].dataType, IntegralType):
        raise ValueError("A table of weights must hold whole numbers.")
    shares = weights.where("weight != 0").selectExpr(
        _SOURCE_KEY_EXPR, "weight as share"
    )
    return _normalize_shares(sizes.join(shares.hint("merge"), "key"))


def _normalize_shares(sources: DataFrame) -> tuple[DataFrame, int]:
    sources = stage(sources)
    stats = sources.selectExpr(
        "sum(cast(share as decimal(38)))",
        "any(share < 0)",
        "count(*) > count(distinct key)",
    )
    total, has_negative, has_duplicates = stats.first()
    if has_negative or has_duplicates:
        raise ValueError(
            "Weights must not be negative, and a source can have only one."
        )
    period = int(total or 1)
    return sources.withColumn("weight", col("share") / float(period)), period


def _with_mapping_shares(
    sizes: DataFrame, weights: Mapping[Source, float]
) -> tuple[DataFrame, int]:
    """Like `_with_table_shares`, for a mapping. Only sources in the mapping are collected to the driver."""
    spark = sizes.sparkSession
    requested_sources = spark.createDataFrame(
        pa.table({"source": pa.array(list(weights), pa.string())})
    ).selectExpr(_SOURCE_KEY_EXPR, "source")
    rows_by_source = {
        row.source: row for row in sizes.join(requested_sources, "key").collect()
    }
    shares = to_integer_shares({source: weights[source] for source in rows_by_source})
    period = sum(shares.values())
    rows = [
        (*rows_by_source[source][:-1], str(share), share / period)
        for source, share in shares.items()
    ]
    schema = "key string, size long, n_blocks long, share string, weight double"
    return stage(spark.createDataFrame(rows, schema).coalesce(1)), period


def _build_schedule(sources: DataFrame, period: int) -> DataFrame:
    """Assign each block a slot. The mix ends at the first slot assigned to a block beyond its source's `supply`."""
    # Such a block is scheduled by the horizon. The margins cover rounding error in `weight`; the final cutoff is exact.
    exhaustion_deadline, n_tiers = sources.selectExpr(
        "min(try_divide(supply + 1, weight))", "count(distinct share)"
    ).first()
    horizon = ceil((exhaustion_deadline or 0) + 1)
    tiered = sources.selectExpr(
        "key",
        "supply",
        "weight",
        f"lpad(string(share), {len(str(period))}, '0') as tier",
    )
    members = rank_in_groups(tiered, ["tier"], ["key"], "member")
    tiers = tiered.groupBy("tier").agg(
        count("*").alias("count"), F.ceil(horizon * F.max("weight")).alias("last")
    )
    chunks = tiers.selectExpr(
        "*", f"explode(sequence(0L, last, {_BLOCKS_PER_CHUNK}L)) as start"
    )
    block_expr = f"explode(sequence(start, least(start + {_BLOCKS_PER_CHUNK - 1}, last))) as block"
    runs = _with_release_and_deadline(
        chunks.repartition("tier", "start").selectExpr(
            "tier", "1L as first", "count", block_expr
        ),
        period,
    )
    with workspace(sources.sparkSession) as work:
        slots = assign_slots(
            runs.where(col("release") < horizon), n_tiers, horizon, work
        )
        slots = work.stage(
            attach(slots, work.stage(members), ["tier", "member"], spread=["block"])
        )
        end_slot = slots.where("block = supply").agg(F.min("slot")).first()[0] or 0
        return stage(
            slots.where(col("slot") < end_slot).select(
                "key", "block", "release", "deadline", "slot"
            )
        )


def _with_release_and_deadline(runs: DataFrame, period: int) -> DataFrame:
    """Add the `release` and `deadline` of each `block`. `tier` holds the share as a zero-padded string."""
    if period <= _NO_DEADLINE:
        share_expr = "cast(tier as decimal(19))"
        period_expr = f"cast({period} as decimal(19))"
        numerators = {
            "release": f"block * {period_expr}",
            "deadline": f"(block + 1) * {period_expr} + {share_expr} - 1",
        }
        return runs.withColumns(
            {
                name: expr(f"({numerator}) div {share_expr}")
                for name, numerator in numerators.items()
            }
        )

    def add_time_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Use Python integers: the exact shares of fractional weights can overflow Spark's numeric types.
        for batch in batches:
            block = batch["block"].to_numpy().astype(object)
            share = np.array([int(tier) for tier in batch["tier"].to_pylist()], object)
            time_columns = {
                "release": block * period // share,
                "deadline": -((block + 1) * period // -share),
            }
            for name, values in time_columns.items():
                batch = batch.append_column(
                    name, pa.array(np.minimum(values, _NO_DEADLINE), pa.int64())
                )
            yield batch

    return runs.mapInArrow(
        add_time_columns, f"{runs.schema.toDDL()}, release long, deadline long"
    )


def _assign_shuffled_ranks(df: DataFrame, sources: DataFrame) -> DataFrame:
    """Add a zero-based shuffled `rank` within each source, a `tie` index for equal `draw` hashes, and the `sources` columns.

    The hash splits each source into equal-sized buckets (`stretch`), which are numbered independently and offset by
    the sizes of the preceding buckets. There is at most one bucket per source, plus a few per shuffle partition.
    """
    total_rows = sources.agg(F.sum("size")).first()[0] or 1
    bucket_size = ceil(
        total_rows / (_RANGES_PER_TASK * get_shuffle_partitions(df.sparkSession))
    )
    bucketed = attach(df, sources, ["key"], spread=["draw"])
    bucketed = bucketed.withColumn(
        "stretch", expr(f"pmod(draw, (size + {bucket_size - 1}) div {bucket_size})")
    )
    bucket_keys = ["key", "stretch"]
    offset = F.sum("count").over(Window.partitionBy("key").orderBy("stretch")) - col(
        "count"
    )
    bucket_offsets = stage(
        bucketed.groupBy(*bucket_keys)
        .count()
        .select(*bucket_keys, offset.alias("before"))
    )
    bucket_window = Window.partitionBy(*bucket_keys).orderBy("draw")
    row_number = F.row_number().over(bucket_window)
    numbered = bucketed.withColumns(
        {"number": row_number - 1, "tie": row_number - rank().over(bucket_window)}
    )
    return attach(numbered, bucket_offsets, bucket_keys).withColumn(
        "rank", col("before") + col("number")
    )
