"""Test suffix-sort and De Bruijn deduplication against brute-force implementations."""

import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from filingwake.llm import parcels, substring_dedup
from filingwake.llm.fragments import BUCKET_BYTES
from filingwake.llm.staging import Workspace
from filingwake.llm.substring_dedup import (
    compact_paths,
    cut_repeated_words,
    remove_repeated_words,
)
from filingwake.llm.suffix_dedup import (
    cut_repeated_bytes,
    group_equal_suffixes,
    remove_repeated_bytes,
)
from tests.llm import corpus
from tests.llm.corpus import (
    documents,
    random_text,
    duplicate_positions,
    positions_to_spans,
    split_words,
)
from tests.support import assert_rows_equal, physical_plan

PASSAGE = random_text(random.Random(5), 30)


def skewed_corpus():
    """Build a corpus dominated by one passage, plus two documents that repeat a single word."""
    rng = random.Random(2)
    texts = [
        f"{random_text(rng, 1)} {PASSAGE[: rng.randint(80, 100)]} {random_text(rng, 1)}"
        for _ in range(200)
    ]
    return list(enumerate([*texts, "a " * 2200, "a " * 2200]))


CASES = [(corpus.corpus_with_duplicates(), BUCKET_BYTES), (skewed_corpus(), 4000)]
CASE_IDS = ["whole buckets", "split buckets"]


@given(
    st.lists(st.sampled_from([0, 1, 255]), min_size=1, max_size=200), st.integers(1, 30)
)
def test_radix_sort_groups_equal_windows_in_order(values, depth):
    data = np.array(values + values[:40], np.uint8)
    starts = np.arange(max(len(data) - depth + 1, 0))
    expected = defaultdict(list)
    for start in starts:
        expected[data[start : start + depth].tobytes()].append(start)
    suffixes, offsets = group_equal_suffixes(data, starts, depth)
    actual = [
        sorted(suffixes[begin:end])
        for begin, end in zip(offsets, offsets[1:], strict=False)
    ]
    assert actual == [group for _, group in sorted(expected.items()) if len(group) > 1]


@pytest.mark.parametrize("rows, bucket_bytes", CASES, ids=CASE_IDS)
def test_repeated_bytes_match_brute_force(spark, rows, bucket_bytes):
    texts = {doc_id: (text or "").encode() for doc_id, text in rows}
    removed = duplicate_positions(texts, 50)
    actual = cut_repeated_bytes(
        documents(spark, rows), bucket_bytes=bucket_bytes
    ).collect()
    assert len(actual) == len(rows) and any(removed.values())
    for doc_id, n_bytes, spans, deduped in actual:
        assert (n_bytes, spans) == (
            len(texts[doc_id]),
            positions_to_spans(removed[doc_id]),
        )
        assert deduped == bytes(
            byte for pos, byte in enumerate(texts[doc_id]) if pos not in removed[doc_id]
        )


@pytest.mark.parametrize("rows, bucket_bytes", CASES, ids=CASE_IDS)
def test_repeated_words_match_brute_force(spark, monkeypatch, rows, bucket_bytes):
    monkeypatch.setattr(substring_dedup, "WALKS_PER_ROW", 7)
    texts = {doc_id: tuple(split_words(text)) for doc_id, text in rows}
    removed = duplicate_positions(texts, 13)
    actual = cut_repeated_words(
        documents(spark, rows), bucket_bytes=bucket_bytes
    ).collect()
    assert len(actual) == len(rows) and any(removed.values())
    for doc_id, n_words, n_removed, spans, deduped in actual:
        assert (n_words, n_removed, spans) == (
            len(texts[doc_id]),
            len(removed[doc_id]),
            positions_to_spans(removed[doc_id]),
        )
        assert deduped == " ".join(
            word for pos, word in enumerate(texts[doc_id]) if pos not in removed[doc_id]
        )


@pytest.mark.parametrize("rows, bucket_bytes", CASES, ids=CASE_IDS)
def test_spans_match_brute_force_with_multi_hop_shuffle(
    spark, monkeypatch, rows, bucket_bytes
):
    monkeypatch.setattr(parcels, "MAX_FAN_OUT", 4)
    removed = duplicate_positions(
        {doc_id: (text or "").encode() for doc_id, text in rows}, 50
    )
    actual = cut_repeated_bytes(
        documents(spark, rows), bucket_bytes=bucket_bytes
    ).collect()
    assert {row.doc_id: row.spans for row in actual} == {
        doc_id: positions_to_spans(removed[doc_id]) for doc_id, _ in rows
    }


def test_compacted_paths_split_where_walk_set_changes(spark):
    one_walk, two_walks = [(8, 3)], [(8, 3), (9, -1)]
    edges = [
        (1, 0, 2, one_walk),
        (1, 2, 5, one_walk),
        (1, 5, 6, two_walks),
        (1, 6, 9, two_walks),
        (1, 9, 10, one_walk),
        (2, 10, 11, one_walk),
    ]
    schema = "source_id long, head long, tail long, walks array<struct<doc_id long, shift long>>"
    paths = compact_paths(
        spark.createDataFrame(edges, schema), Workspace(spark)
    ).collect()
    assert sorted(paths) == [
        (1, 0, 5, one_walk),
        (1, 5, 9, two_walks),
        (1, 9, 10, one_walk),
        (2, 10, 11, one_walk),
    ]


def test_partially_removed_multibyte_characters_are_dropped(spark):
    # In UTF-8, the characters before the passage share their last byte, and those after it share their first byte.
    rows = [(1, f"é{PASSAGE}é"), (2, f"Aũ{PASSAGE}èZ")]
    assert_rows_equal(
        remove_repeated_bytes(documents(spark, rows)).select("doc_id", "text"),
        [rows[0], (2, "AZ")],
    )


@pytest.mark.parametrize(
    "remove, rest", [(remove_repeated_bytes, "X\n\tY"), (remove_repeated_words, "X\nY")]
)
def test_null_ids_duplicate_rows_and_colliding_columns(spark, remove, rest):
    unchanged = [(None, PASSAGE), (3, PASSAGE), (3, PASSAGE), (4, None), (5, "")]
    docs = corpus.with_colliding_columns(
        documents(spark, unchanged + [(6, f"X\n{PASSAGE}\tY")] * 2)
    )
    result = remove(docs)
    assert_rows_equal(result.select("doc_id", "text"), unchanged + [(6, rest)] * 2)
    corpus.assert_colliding_columns_preserved(result, docs)


@pytest.mark.parametrize("cut", [cut_repeated_bytes, cut_repeated_words])
@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, PASSAGE)]], ids=["no rows", "no repeats"]
)
def test_returns_no_spans_without_duplicates(spark, cut, rows):
    assert [row.spans for row in cut(documents(spark, rows)).collect()] == [[]] * len(
        rows
    )


def test_span_join_does_not_broadcast_for_small_corpus(spark):
    assert "Broadcast" not in physical_plan(
        cut_repeated_words(documents(spark, [(1, PASSAGE), (2, PASSAGE)]))
    )
