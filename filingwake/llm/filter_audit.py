"""Audit what each document filter removes under every possible filter order.

A document's outcome in all orders is determined by one bitmask of the filters it fails and its marks (boolean
labels). Each mask maps to a big integer that packs a 64-bit counter for every outcome, step and order. Summing
these integers within a part (a group of documents) adds all counters at once, and the sum is then unpacked. As a
result, the documents are scanned once and only a count per part and mask is shuffled.

A null text or part is treated as an empty string. Texts are never truncated, and every row is counted, including
repeated rows. Rows with a null id are excluded from duplicate detection, and rows that share an id are not
duplicates of each other. Unlabeled documents have no marks. Empty input returns no rows.
"""

import hashlib
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    create_map,
    element_at,
    lit,
    raise_error,
    row_number,
    split,
    struct,
    when,
)

from filingwake.llm import arrays
from filingwake.llm.staging import stage, select_text_bytes, workspace
from filingwake.llm.terms import to_valid_text
from filingwake.operators.skew import salted_join

# The total number of steps grows as n * n!, which is already 4,320 for six filters.
MAX_FILTERS = 6

STANDARD_FILTERS = ("A", "B", "C", "D", "E")
STANDARD_MARKS = ("good", "toxic")

_COUNTER_DTYPE = np.dtype("<i8")
_SIGNALS = ("n_words", "n_distinct", "n_capitals", "n_characters", "n_symbols")


@dataclass(frozen=True)
class FilterThresholds:
    """Thresholds for the standard filters. A text fails:

    - A if it has fewer than `min_words` words;
    - B if less than `min_distinct_percent` of its words are distinct;
    - C if more than `max_capital_percent` of its code points are A-Z;
    - D if it contains any of the ASCII `symbols`.
    """

    min_words: int = 200
    min_distinct_percent: int = 50
    max_capital_percent: int = 2
    symbols: bytes = b"#$%&*|"


DEFAULT_THRESHOLDS = FilterThresholds()


@dataclass(frozen=True)
class PackedCounters:
    """Layout of the counters packed into a big integer.

    A mask has one bit per filter, starting at the least significant bit, followed by one bit per mark.
    """

    n_filters: int
    marks: Sequence[str]

    @property
    def outcomes(self) -> list[str]:
        """The names of the counters recorded for each step."""
        return [
            "kept",
            "removed",
            "redundant",
            "unique_fails",
            *(f"{mark}_lost" for mark in self.marks),
            "shapley",
        ]

    @property
    def orders(self) -> np.ndarray:
        """All permutations of the filter indices, one per row."""
        return np.array(list(permutations(range(self.n_filters))))

    def pack(self, mask: int) -> int:
        """Return the packed counter increments for one document with this mask."""
        bits = mask >> np.arange(self.n_filters + len(self.marks)) & 1
        orders = self.orders
        fails = bits[orders]
        cumulative_fails = fails.cumsum(axis=1)
        removed = fails * (cumulative_fails == 1)
        shapley = np.bincount(orders[removed == 1], minlength=self.n_filters)
        lost = [removed * has_mark for has_mark in bits[self.n_filters :]]
        fields = [
            cumulative_fails == 0,
            removed,
            fails - removed,
            fails * (fails[0].sum() == 1),
            *lost,
            shapley[orders],
        ]
        return int.from_bytes(
            np.stack(fields, axis=-1).astype(_COUNTER_DTYPE).tobytes(), "little"
        )

    def unpack(self, total: int, n_documents: int) -> np.ndarray:
        """Unpack the sum of `n_documents` packed integers into one row of outcomes per order and step."""
        n_orders = len(self.orders)
        n_outcomes = len(self.outcomes)
        # A document adds at most `n_orders` to a counter, so within this bound no counter overflows into the next.
        if n_documents * n_orders > np.iinfo(_COUNTER_DTYPE).max:
            raise OverflowError(f"The counters can't hold {n_documents} documents.")
        n_bytes = n_orders * self.n_filters * n_outcomes * _COUNTER_DTYPE.itemsize
        return np.frombuffer(total.to_bytes(n_bytes, "little"), _COUNTER_DTYPE).reshape(
            -1, n_outcomes
        )


def audit_filters(
    filter_results: DataFrame,
    filters: Sequence[str],
    part_col: str,
    marks: Sequence[str] = (),
) -> DataFrame:
    """Return document counts per `part`, `filter_order` and 1-based `step`, including zero counts.

    - `kept`: remaining after the step, and `removed`: removed by it;
    - `redundant`: failing the step's filter but already removed by an earlier step;
    - `unique_fails`: failing the step's filter and no other;
    - `<mark>_lost`: removed by the step and having the mark;
    - `shapley`: the filter's `removed` count, summed over all orders.

    `filters` names boolean columns that are true where a document fails, and `marks` names additional boolean
    columns to track; nulls count as false. `filter_order` joins the filter names with commas, or with no
    separator if all are single letters.
    """
    if not 0 < len(filters) <= MAX_FILTERS:
        raise ValueError(f"An audit takes 1 to {MAX_FILTERS} filters.")
    counters = PackedCounters(len(filters), tuple(marks))
    order_names = [
        _order_separator(filters).join(filters[i] for i in order)
        for order in counters.orders
    ]
    steps = {
        "filter_order": pa.array(np.repeat(order_names, len(filters))),
        "step": np.tile(
            np.arange(1, len(filters) + 1, dtype=np.int32), len(order_names)
        ),
    }

    def aggregate_outcomes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        cached_pack = cache(counters.pack)
        for row in (row for batch in batches for row in batch.to_pylist()):
            total = sum(
                entry["count"] * cached_pack(entry["mask"]) for entry in row["masks"]
            )
            fields = counters.unpack(
                total, sum(entry["count"] for entry in row["masks"])
            )
            outcomes = dict(
                zip(counters.outcomes, np.ascontiguousarray(fields.T), strict=True)
            )
            yield pa.record_batch(
                {"part": pa.repeat(row["part"], len(fields)), **steps, **outcomes}
            )

    mask = sum(
        when(col(name), 1 << bit).otherwise(0)
        for bit, name in enumerate([*filters, *marks])
    )
    counts = (
        filter_results.select(
            to_valid_text(col(part_col)).alias("part"), mask.alias("mask")
        )
        .groupBy("part", "mask")
        .count()
    )
    masks_by_part = counts.groupBy("part").agg(
        collect_list(struct("mask", "count")).alias("masks")
    )
    outcome_schema = ", ".join(f"{name} long" for name in counters.outcomes)
    return masks_by_part.mapInArrow(
        aggregate_outcomes,
        f"part string, filter_order string, step int, {outcome_schema}",
    )


def rank_orders_by_cost(audit: DataFrame, costs: Mapping[str, int]) -> DataFrame:
    """Return the `cost` and `rank` of each `filter_order` within each `part` of an audit, with 1 as the cheapest.

    All orders keep the same documents, but each filter only evaluates those that passed the earlier steps. `costs`
    must map every audited filter to its integer cost per document. Ties are broken by `filter_order`.
    """
    cost_map = create_map(*(lit(value) for entry in costs.items() for value in entry))
    filter_name = element_at(
        split("filter_order", _order_separator(list(costs))), col("step")
    )
    cost = coalesce(
        cost_map[filter_name],
        raise_error(concat(lit("No cost is given for the filter "), filter_name)),
    )
    totals = audit.groupBy("part", "filter_order").agg(
        F.sum(cost * (col("kept") + col("removed"))).alias("cost")
    )
    return totals.withColumn(
        "rank",
        row_number().over(Window.partitionBy("part").orderBy("cost", "filter_order")),
    )


def evaluate_standard_filters(
    docs: DataFrame,
    labels: DataFrame,
    thresholds: FilterThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return `doc_id`, `source`, the `STANDARD_FILTERS` failure flags and the `STANDARD_MARKS` for each row of `docs`.

    A to D are defined by `FilterThresholds`. A document fails E if one with a smaller `doc_id` has identical text.
    It is marked good or toxic if any of its rows in `labels` has `quality` or `toxic` equal to 1, respectively.
    Document text is never shuffled.
    """

    def extract_signals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_size(batches, "text"):
            passthrough_cols = {name: batch[name] for name in ("doc_id", "source")}
            yield pa.record_batch(
                passthrough_cols | _compute_signals(batch["text"], thresholds.symbols)
            )

    texts = select_text_bytes(
        docs.select("doc_id", "text", to_valid_text(col("source")).alias("source")),
        "source",
    )
    schema = f"doc_id long, source string, {', '.join(f'{name} long' for name in _SIGNALS)}, digest binary"
    marks = labels.groupBy(col("doc_id").cast("long").alias("labelled_id")).agg(
        bool_or(col("quality") == 1).alias("good"),
        bool_or(col("toxic") == 1).alias("toxic"),
    )
    with workspace(docs.sparkSession) as work:
        signals = work.stage(texts.mapInArrow(extract_signals, schema))
        docs_with_id = signals.where("doc_id IS NOT NULL")
        originals = docs_with_id.groupBy("digest").agg(
            F.min("doc_id").alias("original")
        )
        docs_with_id = salted_join(
            docs_with_id, originals.hint("merge"), ["digest"], "doc_id"
        )
        docs_with_id = docs_with_id.join(
            marks.hint("merge"), col("doc_id") == col("labelled_id"), "left"
        )
        all_docs = docs_with_id.unionByName(
            signals.where("doc_id IS NULL"), allowMissingColumns=True
        )
        return stage(
            all_docs.selectExpr(
                "doc_id",
                "source",
                f"n_words < {thresholds.min_words} AS A",
                f"100 * n_distinct < {thresholds.min_distinct_percent} * n_words AS B",
                f"100 * n_capitals > {thresholds.max_capital_percent} * n_characters AS C",
                "n_symbols > 0 AS D",
                "nvl(doc_id > original, false) AS E",
                *(f"nvl({mark}, false) AS {mark}" for mark in STANDARD_MARKS),
            )
        )


def audit_standard_filters(
    docs: DataFrame,
    labels: DataFrame,
    thresholds: FilterThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Run `audit_filters` on the output of `evaluate_standard_filters`, grouped by source."""
    return audit_filters(
        evaluate_standard_filters(docs, labels, thresholds),
        STANDARD_FILTERS,
        "source",
        STANDARD_MARKS,
    )


def _order_separator(filters: Sequence[str]) -> str:
    return "" if all(len(name) == 1 for name in filters) else ","


def _compute_signals(
    texts: pa.Array, symbols: bytes
) -> dict[str, np.ndarray | list[bytes]]:
    data, offsets = arrays.flatten(texts)
    words = arrays.split_words(data, offsets)
    doc_word_keys = np.sort(
        arrays.offsets_to_row_indices(words.offsets) << 32 | words.codes()
    )

    def count_per_text(byte_mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(byte_mask), offsets))

    symbol_lookup = bytes(byte in symbols for byte in range(256))
    return {
        "n_words": np.diff(words.offsets),
        "n_distinct": np.diff(
            np.searchsorted(arrays.run_offsets(doc_word_keys)[:-1], words.offsets)
        ),
        "n_capitals": count_per_text(data - np.uint8(ord("A")) < 26),
        "n_characters": np.diff(offsets)
        - count_per_text(~arrays.utf8_start_mask(data)),
        "n_symbols": count_per_text(
            np.frombuffer(data.tobytes().translate(symbol_lookup), bool)
        ),
        "digest": [
            hashlib.sha256(text).digest() for text in np.split(data, offsets[1:-1])
        ],
    }
