"""Ranking and row numbering without moving a whole table or group into a single partition."""

import json
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    when,
    xxhash64,
)

from filingwake.functions.hashing import SEED
from filingwake.operators.joins import attach
from filingwake.scratch import checkpoint

# `monotonically_increasing_id` stores the position within a partition in this many low bits, below the partition id.
_POSITION_BITS = 33
_ID_BLOCK_BITS = _POSITION_BITS + 17


def lookup_value(key_col: str, mapping: Mapping[str, int]) -> Column:
    """Look up the value of `key_col` in `mapping`, returning null for a missing key."""
    return coalesce(
        *[when(col(key_col) == key, value) for key, value in mapping.items()]
    )


def top_n_per_group(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int | Mapping[str, int],
    rank_col: str,
) -> DataFrame:
    """Return the top `limit` rows of each group, ranked from 1 in `rank_col`.

    `limit` may be a mapping keyed by the first grouping column. Given a constant bound on the rank,
    Spark keeps only each task's top rows before the shuffle (for limits of up to 1000 by default).
    """
    ranked_df = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    )
    if isinstance(limit, int):
        return ranked_df.where(col(rank_col) <= limit)
    return ranked_df.where(
        (col(rank_col) <= max(limit.values()))
        & (col(rank_col) <= lookup_value(by[0], limit))
    )


def assign_row_numbers(
    df: DataFrame, output_col: str, order_by: Sequence[Column | str] = ()
) -> tuple[DataFrame, int]:
    """Add consecutive zero-based row numbers, following `order_by` if given, and return the result and its row count.

    Each partition numbers its own rows, offset by the total size of the preceding partitions. The positions
    are checkpointed first, so task retries can't change the numbering.
    """
    indexed_df = checkpoint(
        (df.orderBy(*order_by) if order_by else df).withColumn(
            output_col, monotonically_increasing_id()
        )
    )
    partition_id = shiftright(output_col, _POSITION_BITS).cast("int")
    sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (sizes.get(index, 0) for index in range(max(sizes, default=0) + 1)),
            initial=0,
        )
    )
    offset = get(from_json(lit(json.dumps(offsets)), "array<bigint>"), partition_id)
    return (
        indexed_df.withColumn(output_col, offset + col(output_col) % 2**_POSITION_BITS),
        offsets[-1],
    )


def with_new_ids(
    df: DataFrame, existing_df: DataFrame, id_col: str, max_id: int | None = None
) -> DataFrame:
    """Assign each row a surrogate id not used in `existing_df`. Ids have gaps, so tasks need no coordination.

    New ids start after `max_id`, which is read from `existing_df` if not given. If that risks overflow,
    they are allocated from an unused id block.
    """
    if max_id is None:
        max_id = existing_df.agg(F.max(id_col)).first()[0] or 0
    start_id = max_id + 1
    if start_id > 2**63 - 2**_ID_BLOCK_BITS:
        used_blocks = existing_df.agg(
            collect_set(shiftright(id_col, _ID_BLOCK_BITS))
        ).first()[0]
        block_limit = 2 ** (63 - _ID_BLOCK_BITS)
        start_id = (
            max(set(range(-block_limit, block_limit)) - set(used_blocks))
            << _ID_BLOCK_BITS
        )
    return df.withColumn(id_col, monotonically_increasing_id() + start_id)


def rank_in_groups(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str], rank_col: str
) -> DataFrame:
    """Number the rows of each group from 1, distributing large groups across multiple tasks."""
    numbered_df, _ = assign_row_numbers(df, rank_col, [*by, *order_by])
    group_starts = numbered_df.groupBy(*by).agg(F.min(rank_col).alias("group_start"))
    return (
        attach(numbered_df, group_starts, by)
        .withColumn(rank_col, col(rank_col) - col("group_start") + 1)
        .drop("group_start")
    )


def with_train_test_split(
    df: DataFrame, key_col: str, test_percent: int = 25, seed: int = SEED
) -> DataFrame:
    """Add `split`: 'test' for a seeded sample of exactly `test_percent` of the rows (rounded up), else 'train'."""
    shuffled_df, row_count = assign_row_numbers(
        df, "draw", [xxhash64(lit(seed), key_col), key_col]
    )
    is_test = col("draw") * 100 < row_count * test_percent
    return shuffled_df.withColumn(
        "split", when(is_test, "test").otherwise("train")
    ).drop("draw")
