"""Term distribution divergence between the sources of a language, and between each source and its language.

A language's vocabulary is the V terms that meet a minimum document frequency. Each source, and the language as a
whole, assigns each term the smoothed, scaled probability p = 1 + floor(10^9 * (count + 1) / (N + V)), where N is
its total count of vocabulary terms. A term's chi-squared divergence from a reference probability q is
f = floor((p - q)^2 / q). All of this uses integer arithmetic.

f depends on a term only through two counts, so it is computed once per cell (a group of terms with equal counts).
Cells are ranked by the number of terms ahead of them, and only those in the top N are expanded back into terms.

A null text, language or source is treated as an empty string, and a source with no terms still has smoothed
probabilities. Every row counts as a document regardless of its id, and texts are never truncated. Ties are broken
in UTF-8 order. Empty input returns no rows.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    dense_rank,
    desc,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
    zeroifnull,
)

from filingwake.llm import arrays
from filingwake.llm.staging import Workspace, stage, workspace
from filingwake.llm.terms import LETTERS, to_valid_text
from filingwake.operators.joins import attach
from filingwake.operators.ranking import top_n_per_group
from filingwake.session import apply_defaults

SCALE = 10**9
MIN_DOCUMENTS = 3
TOP_TERMS = 200

# Bytes of text that a task pre-aggregates at a time before the shuffle.
CHUNK_BYTES = 32 * 2**20

# Sources are compared in tiles, each covering two blocks of sources and one slice of terms. Sizes are approximate.
SOURCES_PER_BLOCK = 32
COUNTS_PER_TILE = 2**18

_GROUP_KEY = ["lang", "source"]
_CELL_KEY = [*_GROUP_KEY, "count", "lang_count"]
_HALF_BITS = 32
_LOW_HALF_MASK = 2**_HALF_BITS - 1


def audit_sources(
    docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS
) -> DataFrame:
    """Return two rankings of `item` by descending `value` per `lang` and `source`, each with a 1-based `rank`.

    `part` 'pair' lists every other source of the language, with f against that source summed over the vocabulary.
    `part` 'term' lists up to `top_terms` terms overrepresented in the source relative to its language, with their f.
    """
    apply_defaults(docs.sparkSession)
    texts = docs.select(
        [to_valid_text(col(name)).alias(name) for name in (*_GROUP_KEY, "text")]
    )
    with workspace(docs.sparkSession) as work:
        counts = work.stage(count_frequent_terms(texts, min_documents))
        groups = _compute_group_totals(texts, counts, work)
        rankings = {
            "pair": _rank_source_pairs(counts, groups, work),
            "term": _rank_overused_terms(counts, groups, top_terms, work),
        }
        pairs, terms = (
            ranking.select(
                *_GROUP_KEY,
                lit(name).alias("part"),
                "item",
                "value",
                col("rank").cast("int"),
            )
            for name, ranking in rankings.items()
        )
        return stage(pairs.union(terms))


def count_frequent_terms(texts: DataFrame, min_documents: int) -> DataFrame:
    """Return the per-source `count` and language-wide `lang_count` of each vocabulary `term`.

    `is_first` is true for exactly one row per language and term.
    """
    schema = "lang string, source string, term string, count long, documents long"
    partial_counts = texts.mapInArrow(_count_terms, schema).repartition("lang", "term")
    counts = partial_counts.groupBy(*_GROUP_KEY, "term").agg(
        *(F.sum(name).alias(name) for name in ("count", "documents"))
    )
    term_window = Window.partitionBy("lang", "term")
    totals = {
        "lang_count": F.sum("count").over(term_window),
        "documents": F.sum("documents").over(term_window),
        "is_first": col("source") == F.min("source").over(term_window),
    }
    return (
        counts.withColumns(totals)
        .where(col("documents") >= min_documents)
        .drop("documents")
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.rebatch_by_size(batches, "text", CHUNK_BYTES):
        terms = LETTERS.read(batch["text"])
        lang, source = (
            batch[name].dictionary_encode().indices.to_numpy().astype(np.int64)
            for name in _GROUP_KEY
        )
        _, first_rows, group_ids = np.unique(
            lang << _HALF_BITS | source, return_index=True, return_inverse=True
        )
        doc_term_keys = np.sort(
            arrays.offsets_to_row_indices(terms.offsets) << _HALF_BITS | terms.codes
        )
        keys = (
            group_ids[doc_term_keys >> _HALF_BITS] << _HALF_BITS
            | doc_term_keys & _LOW_HALF_MASK
        )
        _, doc_freq = np.unique(
            keys[arrays.run_offsets(doc_term_keys)[:-1]], return_counts=True
        )
        keys, term_freq = np.unique(keys, return_counts=True)
        group_cols = {
            name: batch[name].take(first_rows[keys >> _HALF_BITS])
            for name in _GROUP_KEY
        }
        counts = {
            **group_cols,
            "term": terms.spellings.take(keys & _LOW_HALF_MASK),
            "count": term_freq,
            "documents": doc_freq,
        }
        yield from arrays.rebatch_by_size([pa.record_batch(counts)], "term")


def _compute_group_totals(
    texts: DataFrame, counts: DataFrame, work: Workspace
) -> DataFrame:
    """Return totals for each (`lang`, `source`) group in the input.

    These are the source's `n_terms`, the language's `n_sources` and `vocabulary` size V, and the denominator
    N + V for the source (`mass`) and for the language (`lang_mass`).
    """
    grouped = counts.unionByName(
        texts.select(_GROUP_KEY), allowMissingColumns=True
    ).groupBy(_GROUP_KEY)
    source_aggs = [zeroifnull(F.sum("count")), F.count("count"), count_if("is_first")]
    groups = work.stage(
        grouped.agg(*source_aggs).toDF(*_GROUP_KEY, "total", "n_terms", "n_firsts")
    )
    lang_totals = groups.groupBy("lang").agg(
        F.count("*"), F.sum("n_firsts"), F.sum("total")
    )
    joined = attach(
        groups,
        lang_totals.toDF("lang", "n_sources", "vocabulary", "lang_total"),
        ["lang"],
        spread=["source"],
    )
    mass_exprs = ["total + vocabulary AS mass", "lang_total + vocabulary AS lang_mass"]
    return work.stage(
        joined.selectExpr(
            *_GROUP_KEY, "n_terms", "n_sources", "vocabulary", *mass_exprs
        )
    )


def _scaled_probability(count: str, denominator: str) -> Column:
    """Compute p using decimals, because the product overflows 64 bits at ten billion occurrences."""
    return expr(
        f"1 + {SCALE} * (cast({count} AS decimal(19)) + 1) div greatest({denominator}, 1)"
    )


def _rank_overused_terms(
    counts: DataFrame, groups: DataFrame, top_terms: int, work: Workspace
) -> DataFrame:
    cells = work.stage(
        counts.groupBy(_CELL_KEY).agg(F.count("*").alias("multiplicity"))
    )
    probs = {
        "p": _scaled_probability("count", "mass"),
        "q": _scaled_probability("lang_count", "lang_mass"),
    }
    scored = (
        attach(cells, groups, _GROUP_KEY, spread=_CELL_KEY)
        .withColumns(probs)
        .where("p > q")
    )
    scored = scored.selectExpr(
        *_CELL_KEY, "multiplicity", "(p - q) * (p - q) div q AS value"
    )

    # Each distinct value occupies at least one rank, so tasks can prune to their top values before the shuffle.
    by_value_desc = Window.partitionBy(_GROUP_KEY).orderBy(desc("value"))
    candidates = scored.withColumn("level", dense_rank().over(by_value_desc)).where(
        col("level") <= top_terms
    )
    # A range frame treats tied cells as peers, so they all get the same rank offset.
    rank_offset = zeroifnull(
        F.sum("multiplicity").over(
            by_value_desc.rangeBetween(Window.unboundedPreceding, -1)
        )
    )
    top_cells = work.stage(
        candidates.select(*_CELL_KEY, "value", rank_offset.alias("before")).where(
            col("before") < top_terms
        )
    )

    terms = attach(counts, top_cells, _CELL_KEY, spread=["term"]).selectExpr(
        *_GROUP_KEY, "term AS item", "value", "before"
    )
    ranked = top_n_per_group(
        terms, [*_GROUP_KEY, "value"], ["item"], top_terms, "place"
    )
    return ranked.withColumn("rank", col("before") + col("place")).where(
        col("rank") <= top_terms
    )


def _rank_source_pairs(
    counts: DataFrame, groups: DataFrame, work: Workspace
) -> DataFrame:
    assignments = work.stage(_assign_tiles(groups))
    tile_key = ["lang", "low", "high", "slice"]
    observed = attach(counts, assignments, _GROUP_KEY, spread=["term"]).withColumn(
        "slice", pmod(xxhash64("term"), "n_slices")
    )
    # Give every slice one null-term row per source, carrying that source's probability for unseen terms.
    unseen = assignments.withColumn(
        "slice", explode(sequence(lit(0).cast("long"), col("n_slices") - 1))
    )
    probs = observed.select(
        *tile_key, "source", "term", _scaled_probability("count", "mass").alias("p")
    ).unionByName(
        unseen.select(
            *tile_key,
            "source",
            _scaled_probability("0", "mass").alias("p"),
            "block",
            "vocabulary",
        ),
        allowMissingColumns=True,
    )
    partial_sums = probs.groupBy(tile_key).applyInArrow(
        _compare_tile, "lang string, source string, item string, value long"
    )
    pairs = partial_sums.groupBy(*_GROUP_KEY, "item").agg(F.sum("value").alias("value"))
    return pairs.withColumn(
        "rank",
        row_number().over(
            Window.partitionBy(_GROUP_KEY).orderBy(desc("value"), "item")
        ),
    )


def _assign_tiles(groups: DataFrame) -> DataFrame:
    """Assign each source to every block pair (`low`, `high`) that includes its `block`, with the pair's `n_slices`."""
    block = pmod(xxhash64("source"), ceil(col("n_sources") / SOURCES_PER_BLOCK))
    sources = groups.where("n_sources > 1").withColumn("block", block)
    block_loads = sources.groupBy("lang", "block").agg(F.sum("n_terms").alias("load"))
    sources_with_load = attach(sources, block_loads, ["lang", "block"])
    assignments = attach(
        sources_with_load,
        block_loads.toDF("lang", "partner", "partner_load"),
        ["lang"],
        spread=["source"],
    )
    n_slices = f"1 + (load + if(block = partner, 0, partner_load)) div {COUNTS_PER_TILE} AS n_slices"
    block_pair_exprs = [
        "least(block, partner) AS low",
        "greatest(block, partner) AS high",
    ]
    return assignments.selectExpr(
        *_GROUP_KEY, "mass", "vocabulary", "block", *block_pair_exprs, n_slices
    )


def _compare_tile(rows: pa.Table) -> pa.Table:
    """Compute one slice's partial divergence for each pair of sources compared in a tile.

    The first slice adds a baseline that treats all V terms as unseen in both sources. Each slice then adds the
    corrections for its own terms, so the cost scales with the nonzero counts rather than the vocabulary size.
    """
    sources = rows.filter(rows["term"].is_null())
    observed = rows.filter(rows["term"].is_valid())
    tile = sources.slice(0, 1).to_pylist()[0]
    unseen_probs = sources["p"].to_numpy()
    block = sources["block"].to_numpy()
    pair_mask = (
        (block[:, None] != block)
        if tile["low"] != tile["high"]
        else ~np.eye(len(block), dtype=bool)
    )

    terms = observed["term"].combine_chunks().dictionary_encode()
    probs = np.repeat(
        unseen_probs.astype(np.int32)[:, None], len(terms.dictionary), axis=1
    )
    source_idx = pc.index_in(
        observed["source"], sources["source"].combine_chunks()
    ).to_numpy()
    probs[source_idx, terms.indices.to_numpy()] = observed["p"].to_numpy()

    baseline = _term_divergence(unseen_probs[:, None], unseen_probs)
    values = baseline * (tile["vocabulary"] if tile["slice"] == 0 else 0)
    for i, source_probs in enumerate(probs):
        partners = np.flatnonzero(pair_mask[i])
        seen_terms = np.flatnonzero(source_probs > unseen_probs[i])
        partner_idx, p, q, multiplicity = _count_probability_pairs(
            source_probs[seen_terms], probs[np.ix_(partners, seen_terms)]
        )
        j = partners[partner_idx]
        np.add.at(
            values[i], j, multiplicity * (_term_divergence(p, q) - baseline[i, j])
        )
        # Source j's own iteration skips its unseen terms, so add their reverse-direction contribution here.
        np.add.at(
            values[:, i],
            j,
            (q == unseen_probs[j])
            * multiplicity
            * (_term_divergence(q, p) - baseline[j, i]),
        )

    i, j = np.nonzero(pair_mask)
    group_cols = {name: sources[name].take(i) for name in _GROUP_KEY}
    return pa.table(
        {**group_cols, "item": sources["source"].take(j), "value": values[i, j]}
    )


def _count_probability_pairs(
    source_probs: np.ndarray, partner_probs: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, p, q and term count of each distinct (p, q) pair in each row of `partner_probs`."""
    keys = np.sort(source_probs.astype(np.int64) << _HALF_BITS | partner_probs, axis=1)
    run_starts = np.flatnonzero(np.diff(keys, axis=1, prepend=0))
    cells = keys.ravel()[run_starts]
    return (
        run_starts // max(len(source_probs), 1),
        cells >> _HALF_BITS,
        cells & _LOW_HALF_MASK,
        np.diff(run_starts, append=keys.size),
    )


def _term_divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Compute f. Scaled probabilities sum to about 10^9, so neither f nor its sum over terms overflows 64 bits."""
    return (p - q) ** 2 // q
