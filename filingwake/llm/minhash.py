"""Detect near-duplicate documents with one-permutation MinHash, verifying every link on the full shingle sets.

1. Each shingle is hashed once into a binned signature, and optimal densification fills the empty bins.
2. Documents with identical shingle sets are deduplicated, then assigned to one LSH bucket per signature band.
3. Each bucket pairs its most central member with every other (a star), giving n - 1 candidates instead of all pairs.
4. A star can miss a link between two of its leaves. In buckets that still span several groups, each member outside
   the largest group therefore becomes the centre of its own star, pruned by a sketch filter with no false negatives.
   No pair is verified twice.

Words are split on ASCII whitespace, ASCII letters are lowercased, and shingles are identified by a 64-bit hash.
A text shorter than one shingle yields a single shingle; a null or blank text has none and is never linked. Rows
with a null id are never linked and are kept. Rows that share an id form one node with the union of their links.
Texts are never truncated, and empty input produces empty output.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    first,
    greatest,
    inline,
    least,
    size,
    struct,
)

from filingwake.llm import arrays
from filingwake.llm.components import connected_components
from filingwake.llm.screening import compute_parity_sketches, select_candidate_pairs
from filingwake.llm.staging import (
    Workspace,
    compact_partitions,
    stage,
    select_text_bytes,
    workspace,
)
from filingwake.operators.skew import (
    join_with_salt_counts,
    get_rows_per_salt,
    salted_join,
)

# Maximum leaves per star in the first screening round, and the factor by which that limit grows each round.
_FIRST_LEAVES = 2
_LEAF_GROWTH_FACTOR = 16

_MEMBER_COLUMNS = ("bucket", "fan", "doc_id", "n_shingles")


@dataclass(frozen=True)
class MinHashSettings:
    """Documents are linked if their `shingle_words`-word shingles have a Jaccard similarity of at least `min_percent`.

    With the default bands, a pair at 80 percent similarity shares no bucket with a probability of about 5e-6.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 40
    bins_per_band: int = 6

    def reaches(self, overlap: Column, total: Column) -> Column:
        """Check whether two sets with `overlap` common shingles and combined size `total` meet the Jaccard threshold."""
        return (100 + self.min_percent) * overlap.cast(
            "long"
        ) >= self.min_percent * total.cast("long")


DEFAULT_SETTINGS = MinHashSettings()


def find_near_duplicate_groups(
    docs: DataFrame, settings: MinHashSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles`, `component_id` (smallest id in its connected component) and `kept` flag."""
    texts = select_text_bytes(docs)
    with workspace(docs.sparkSession) as work:
        schema = "doc_id long, n_shingles long, digest binary, buckets array<long>"
        sketches = work.stage(
            texts.mapInArrow(partial(_sketch_batches, settings=settings), schema)
        )
        # The largest tables store one hash per shingle, or one four-column membership row per band.
        n_values = sketches.agg(
            F.sum(col("n_shingles") + len(_MEMBER_COLUMNS) * settings.bands)
        ).first()[0]
        work.expect(8 * (n_values or 0))
        valid_sketches = sketches.where("doc_id is not null and n_shingles > 0")
        distinct_sketches = work.stage(
            valid_sketches.groupBy("digest").agg(
                F.min("doc_id").alias("doc_id"),
                *(first(name).alias(name) for name in ("n_shingles", "buckets")),
            )
        )
        canonical_ids = distinct_sketches.select(
            "digest", col("doc_id").alias("first_id")
        )
        exact_duplicates = salted_join(
            valid_sketches.select("digest", "doc_id"),
            canonical_ids,
            ["digest"],
            "doc_id",
        )
        exact_duplicates = exact_duplicates.where("doc_id > first_id").select(
            "doc_id", "first_id"
        )

        links = work.stage(
            exact_duplicates.union(
                _find_components(distinct_sketches, texts, settings, work)
            )
        )
        grouped = work.fitted(
            _with_group(
                sketches.select("doc_id", "n_shingles"),
                connected_components(links, work),
            )
        )
        is_kept = col("doc_id").eqNullSafe(col("group"))
        return stage(
            grouped.select(
                "doc_id",
                "n_shingles",
                col("group").alias("component_id"),
                is_kept.alias("kept"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Deduplicate `docs`, keeping the rows with the smallest id in each group and preserving all columns."""
    duplicate_ids = (
        find_near_duplicate_groups(docs, settings).where("not kept").select("doc_id")
    )
    return docs.join(
        duplicate_ids.hint("merge"),
        docs["doc_id"] == duplicate_ids["doc_id"],
        "left_anti",
    )


def compute_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, and the offsets that delimit the texts."""
    data, offsets = arrays.flatten(texts)
    words = arrays.split_words(arrays.lower_ascii(data), offsets)
    n_words = np.diff(words.offsets)
    # Pad short texts to one full shingle with a sentinel word hash.
    padding = np.where(n_words > 0, np.maximum(shingle_words - n_words, 0), 0)
    padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], padding), 0)
    starts, row_indices = arrays.window_starts(
        arrays.lengths_to_offsets(n_words + padding), shingle_words
    )
    hashes = arrays.window_hashes(padded, shingle_words)[starts]
    for start, end in pairwise(arrays.run_offsets(row_indices).tolist()):
        hashes[start:end].sort()
    unique_indices = arrays.run_offsets(row_indices, hashes)[:-1]
    return hashes[unique_indices], np.searchsorted(
        row_indices[unique_indices], np.arange(len(texts) + 1)
    )


def compute_minhash_signatures(
    hashes: np.ndarray, offsets: np.ndarray, n_bins: int
) -> np.ndarray:
    """Return one signature of `n_bins` values per set: the minimum hash in each equal-width hash range.

    An empty bin probes the other bins in its own fixed pseudorandom order and copies the first that contains
    a shingle. The probability that two sets agree in any given bin then equals their Jaccard similarity.
    """
    bin_indices = arrays.offsets_to_row_indices(offsets) * n_bins + (
        (hashes >> 32) * n_bins >> 32
    ).view(np.int64)
    min_indices = arrays.run_offsets(bin_indices)[:-1]
    signatures = np.zeros((len(offsets) - 1) * n_bins, np.uint64)
    is_occupied = np.zeros(len(signatures), bool)
    signatures[bin_indices[min_indices]], is_occupied[bin_indices[min_indices]] = (
        hashes[min_indices],
        True,
    )

    probe_order = np.argsort(
        arrays.mix_bits(np.arange(1, n_bins**2 + 1, dtype=np.uint64)).reshape(
            n_bins, n_bins
        ),
        axis=0,
    )
    empty_bins = np.flatnonzero(~is_occupied & np.repeat(np.diff(offsets) > 0, n_bins))
    for probe_offsets in probe_order - np.arange(n_bins):
        if not len(empty_bins):
            break
        probed_bins = empty_bins + probe_offsets[empty_bins % n_bins]
        found = is_occupied[probed_bins]
        signatures[empty_bins[found]] = signatures[probed_bins[found]]
        empty_bins = empty_bins[~found]
    return signatures.reshape(-1, n_bins)


def _sketch_batches(
    batches: Iterator[pa.RecordBatch], settings: MinHashSettings
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.rebatch_by_size(batches, "text"):
        hashes, offsets = compute_shingle_sets(batch["text"], settings.shingle_words)
        signatures = compute_minhash_signatures(
            hashes, offsets, settings.bands * settings.bins_per_band
        ).ravel()
        band_hashes = arrays.sequence_hashes(
            signatures, np.arange(0, len(signatures) + 1, settings.bins_per_band)
        )
        buckets = band_hashes.view(np.int64) ^ np.tile(
            np.arange(settings.bands), len(batch)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": np.diff(offsets),
                "digest": [
                    hashlib.sha256(shingles).digest()[:16]
                    for shingles in np.split(hashes, offsets[1:-1])
                ],
                "buckets": arrays.list_array(
                    buckets, np.arange(0, len(buckets) + 1, settings.bands)
                ),
            }
        )


def _find_components(
    distinct_sketches: DataFrame,
    texts: DataFrame,
    settings: MinHashSettings,
    work: Workspace,
) -> DataFrame:
    """Return the connected components of all links between distinct shingle sets that share a bucket."""
    bucket_entries = distinct_sketches.select(
        "doc_id", "n_shingles", explode("buckets").alias("bucket")
    )
    bucket_sizes = (
        bucket_entries.groupBy("bucket")
        .agg(F.count("*").alias("size"))
        .where("size > 1")
    )
    members = salted_join(bucket_entries, bucket_sizes, ["bucket"], "doc_id")
    members = work.stage(
        compact_partitions(
            members.withColumn("fan", ceil(col("size") / get_rows_per_salt(members)))
        )
    )
    candidate_ids = members.select("doc_id").distinct().hint("merge")
    shingle_sets = work.stage(
        _build_shingle_table(texts.join(candidate_ids, "doc_id", "left_semi"), settings)
    )

    centres = work.stage(_select_bucket_centres(members))
    star_edges = join_with_salt_counts(members, centres, ["bucket"], "doc_id").where(
        "doc_id != centre"
    )
    checked_pairs = work.stage(_distinct_pairs(star_edges))
    groups = connected_components(
        _confirmed_links(checked_pairs, shingle_sets, settings, work), work
    )
    unresolved = work.stage(
        _filter_multi_group_buckets(star_edges.select(*_MEMBER_COLUMNS), groups)
    )
    if unresolved.isEmpty():
        return groups
    return _merge_groups_until_stable(
        _prune_unlinkable_members(unresolved, shingle_sets, settings, work),
        groups,
        checked_pairs,
        shingle_sets,
        settings,
        work,
    )


def _merge_groups_until_stable(
    members: DataFrame,
    groups: DataFrame,
    checked_pairs: DataFrame,
    shingle_sets: DataFrame,
    settings: MinHashSettings,
    work: Workspace,
) -> DataFrame:
    """Merge `groups` over rounds of screening and verification until no unchecked candidate pair remains.

    Early rounds check only each centre's closest leaves, so that related groups merge before many pairs are checked.
    """
    for iteration in count():
        members = work.stage(
            _filter_multi_group_buckets(members.select(*_MEMBER_COLUMNS), groups)
        )
        if members.isEmpty():
            return groups
        max_leaves = _FIRST_LEAVES * _LEAF_GROWTH_FACTOR**iteration
        member_sketches = members.join(
            shingle_sets.select("doc_id", "n_shingles", "parity").hint("merge"),
            ["doc_id", "n_shingles"],
        )
        star_edges = work.stage(
            select_candidate_pairs(
                member_sketches, settings.min_percent, max_leaves + 1
            )
        )
        pairs = _distinct_pairs(star_edges.where(col("closeness") <= max_leaves))
        pairs = work.stage(
            pairs.join(checked_pairs.hint("merge"), ["low", "high"], "left_anti")
        )
        if (
            not pairs.isEmpty()
            and not (
                links := _confirmed_links(pairs, shingle_sets, settings, work)
            ).isEmpty()
        ):
            groups = connected_components(groups.union(links), work)
        if star_edges.where(col("closeness") > max_leaves).isEmpty():
            return groups
        checked_pairs = checked_pairs.union(pairs)


def _build_shingle_table(texts: DataFrame, settings: MinHashSettings) -> DataFrame:
    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_size(batches, "text"):
            hashes, offsets = compute_shingle_sets(
                batch["text"], settings.shingle_words
            )
            set_columns = [
                arrays.list_array(hashes.view(np.int64), offsets),
                compute_parity_sketches(hashes, offsets),
            ]
            yield pa.record_batch(
                [batch["doc_id"], np.diff(offsets), *set_columns],
                ["doc_id", "n_shingles", "set", "parity"],
            )

    return texts.mapInArrow(
        shingle_batches,
        "doc_id long, n_shingles long, set array<long>, parity array<long>",
    )


def _select_bucket_centres(members: DataFrame) -> DataFrame:
    """Select each bucket's member with the most collisions across all bands, as the likely original of the others."""
    documents = members.groupBy("doc_id").agg(
        F.sum("size").alias("met"),
        collect_list(struct("bucket", "fan")).alias("buckets"),
    )
    centre_id = F.min(struct(-col("met"), "doc_id"))["doc_id"]
    return (
        documents.select("doc_id", "met", inline("buckets"))
        .groupBy("bucket", "fan")
        .agg(centre_id.alias("centre"))
    )


def _distinct_pairs(star_edges: DataFrame) -> DataFrame:
    """Deduplicate pairs on (`low`, `high`), keeping an endpoint that was a centre as `centre` and the other as `doc_id`."""
    pair_key = [
        least("centre", "doc_id").alias("low"),
        greatest("centre", "doc_id").alias("high"),
    ]
    return star_edges.groupBy(pair_key).agg(
        F.min("centre").alias("centre"), F.max("doc_id").alias("doc_id")
    )


def _confirmed_links(
    pairs: DataFrame,
    shingle_sets: DataFrame,
    settings: MinHashSettings,
    work: Workspace,
) -> DataFrame:
    shingle_sets = shingle_sets.select("doc_id", "set")
    joined = salted_join(
        pairs,
        shingle_sets.toDF("centre", "centre_set").hint("merge"),
        ["centre"],
        "doc_id",
    )
    joined = salted_join(joined, shingle_sets.hint("merge"), ["doc_id"], "centre")
    is_link = settings.reaches(
        size(array_intersect("set", "centre_set")), size("set") + size("centre_set")
    )
    return work.stage(
        compact_partitions(joined.where(is_link).select("centre", "doc_id"))
    )


def _with_group(df: DataFrame, groups: DataFrame) -> DataFrame:
    joined = df.join(groups.toDF("doc_id", "root"), "doc_id", "left")
    return joined.withColumn("group", coalesce("root", "doc_id")).drop("root")


def _filter_multi_group_buckets(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Keep members of buckets that span several groups, flagging those outside the largest group as `is_centre`."""
    members = _with_group(members, groups)
    group_stats = members.groupBy("bucket", "fan", "group").agg(
        F.count("*").alias("n"), F.min("n_shingles").alias("least")
    )
    bucket_stats = group_stats.groupBy("bucket", "fan").agg(
        F.max(struct("n", "group"))["group"].alias("largest_group"),
        F.sum("n").alias("n_members"),
        (F.sum("n") - F.max("n")).alias("n_centres"),
        F.min("least").alias("smallest_set"),
    )
    multi_group_members = join_with_salt_counts(
        members, bucket_stats.where("n_centres > 0"), ["bucket"], "doc_id"
    )
    return multi_group_members.withColumn(
        "is_centre", col("group") != col("largest_group")
    )


def _prune_unlinkable_members(
    members: DataFrame,
    shingle_sets: DataFrame,
    settings: MinHashSettings,
    work: Workspace,
) -> DataFrame:
    """Keep members that share enough shingles with all other groups combined to link with their bucket's smallest set.

    This removes pages that only share a template, and heavily edited copies, without any pairwise comparison.
    """
    documents = shingle_sets.select("doc_id", "n_shingles", "set").hint("merge")
    documents = work.stage(
        documents.join(members.select("doc_id", "group").distinct(), "doc_id")
    )
    shingles = documents.select(
        "doc_id", "group", "n_shingles", explode("set").alias("shingle")
    )
    cross_group_flags = shingles.groupBy("shingle").agg(
        (F.min("group") < F.max("group")).alias("crosses")
    )
    shared_shingles = salted_join(
        shingles,
        cross_group_flags.where("crosses").hint("merge"),
        ["shingle"],
        "doc_id",
    )
    shared_counts = shared_shingles.groupBy("doc_id", "n_shingles").agg(
        F.count("*").alias("n_shared")
    )
    members_with_counts = members.join(
        work.stage(shared_counts).hint("merge"), ["doc_id", "n_shingles"]
    )
    return members_with_counts.where(
        settings.reaches(col("n_shared"), col("n_shingles") + col("smallest_set"))
    )
