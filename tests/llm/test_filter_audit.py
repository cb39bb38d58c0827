"""Test the bit-packed counters against a brute-force run of every filter order on synthetic documents."""

import random
import re
from collections import Counter
from itertools import permutations, product

import pytest
from pyspark.errors import SparkRuntimeException

from filingwake.llm.filter_audit import (
    STANDARD_FILTERS,
    STANDARD_MARKS,
    PackedCounters,
    audit_filters,
    rank_orders_by_cost,
    evaluate_standard_filters,
)
from tests.llm import corpus
from tests.llm.corpus import documents, random_text, split_words
from tests.support import assert_rows_equal


def reference_filter_attribution(docs, filters, marks, separator=""):
    """Yield the expected audit rows. `docs` holds (group key, set of failed filters and marks) pairs."""
    for group in {group for group, _ in docs}:
        group_docs, rows, total_removed = (
            [flags for doc_group, flags in docs if doc_group == group],
            [],
            Counter(),
        )
        for order in permutations(filters):
            remaining = group_docs
            for step, name in enumerate(order, 1):
                removed, remaining = [flags for flags in remaining if name in flags], [
                    flags for flags in remaining if name not in flags
                ]
                n_redundant = sum(name in flags for flags in group_docs) - len(removed)
                n_unique = sum(flags & set(filters) == {name} for flags in group_docs)
                removed_per_mark = [
                    sum(mark in flags for flags in removed) for mark in marks
                ]
                rows.append(
                    (
                        name,
                        separator.join(order),
                        step,
                        len(remaining),
                        len(removed),
                        n_redundant,
                        n_unique,
                        *removed_per_mark,
                    )
                )
                total_removed[name] += len(removed)
        yield from ((group, *row, total_removed[name]) for name, *row in rows)


def reference_filter_results(rows, labels):
    for doc_id, text, source in rows:
        text, words = text or "", split_words(text)
        earlier_texts = [
            other_text or ""
            for other_id, other_text, _ in rows
            if None not in (other_id, doc_id) and other_id < doc_id
        ]
        doc_labels = [
            label for label in labels if doc_id is not None and label[0] == doc_id
        ]
        failed = [len(words) < 200, 100 * len(set(words)) < 50 * len(words)]
        failed += [
            100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            bool(re.search("[#$%&*|]", text)),
        ]
        failed += [text in earlier_texts]
        yield doc_id, source or "", *failed, any(
            label[1] == 1 for label in doc_labels
        ), any(label[2] == 1 for label in doc_labels)


def make_labels_df(spark, labels):
    return corpus.with_colliding_columns(
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    )


def test_standard_audit_matches_brute_force(spark, keys_are_hot):
    rng = random.Random(2)
    boundary_texts = [
        " ".join(f"w{i % n_distinct}" for i in range(n))
        for n in (199, 200)
        for n_distinct in (99, 100)
    ]
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        *boundary_texts,
        "A" + "é" * 49,
        "A" + "é" * 48,
        "a A",
        "<a>",
        random_text(rng, 40_000),
    ]
    texts += [f"{random_text(rng, 250).lower()} {symbol}" for symbol in "#$%&*|."] + [
        "hot copy"
    ] * 20
    rows = [
        (doc_id, text, rng.choice(["a", "b", "", None]))
        for doc_id, text in enumerate(rng.sample(texts * 2, 80))
    ]
    rows += [
        (None, "hot copy", "a"),
        (None, "alone", "a"),
        (500, "alone", "a"),
        *[(501, "twice", "c")] * 2,
    ]
    labels = [
        (doc_id, rng.choice([0, 1, None]), rng.choice([0, 1, None]))
        for doc_id in rng.choices(range(90), k=90)
    ]
    labels += [(None, 1, 1)]

    flags_df = evaluate_standard_filters(
        corpus.with_colliding_columns(documents(spark, rows)),
        make_labels_df(spark, labels),
    )
    expected = list(reference_filter_results(rows, labels))
    assert_rows_equal(flags_df, expected)
    names = [*STANDARD_FILTERS, *STANDARD_MARKS]
    docs = [
        (group, {name for name, flag in zip(names, flags, strict=True) if flag})
        for _, group, *flags in expected
    ]
    audit_df = audit_filters(flags_df, STANDARD_FILTERS, "source", STANDARD_MARKS)
    assert_rows_equal(
        audit_df, reference_filter_attribution(docs, STANDARD_FILTERS, STANDARD_MARKS)
    )


def test_any_boolean_columns_can_be_audited(spark):
    names = ["mask", "count", "kept", "step"]
    rows = [
        (group, *flags)
        for group in (1, 2)
        for flags in product([True, False, None], repeat=4)
    ] + [(3, *[False] * 4)]
    flags_df = spark.createDataFrame(
        rows, ", ".join(["shard int", *(f"{name} boolean" for name in names)])
    )
    docs = [
        (str(group), {name for name, flag in zip(names, flags, strict=True) if flag})
        for group, *flags in rows
    ]
    assert_rows_equal(
        audit_filters(flags_df, names[:3], "shard", names[3:]),
        reference_filter_attribution(docs, names[:3], names[3:], ","),
    )


@pytest.mark.parametrize(
    "names", ["ABC", ("short", "toxic", "copy")], ids=["letters", "words"]
)
def test_filter_orders_are_ranked_by_execution_cost(spark, names):
    rng = random.Random(4)
    costs = dict(zip(names, [1, 20, 3], strict=True))
    rows = [
        (
            rng.choice("xy"),
            *(rng.random() < failure_rate for failure_rate in (0.1, 0.6, 0.5)),
        )
        for _ in range(80)
    ]
    rows += [("tied", False, False, False)]

    def compute_cost(group, order):
        remaining, total = [
            dict(zip(names, failed, strict=True))
            for doc_group, *failed in rows
            if doc_group == group
        ], 0
        for name in order:
            total, remaining = total + costs[name] * len(remaining), [
                failed for failed in remaining if not failed[name]
            ]
        return total, ("" if names == "ABC" else ",").join(order)

    expected = [
        (group, order, cost, rank)
        for group in ("x", "y", "tied")
        for rank, (cost, order) in enumerate(
            sorted(compute_cost(group, order) for order in permutations(names)), 1
        )
    ]
    audit_df = audit_filters(
        spark.createDataFrame(rows, ["shard", *names]), list(names), "shard"
    )
    assert_rows_equal(rank_orders_by_cost(audit_df, costs), expected)
    with pytest.raises(SparkRuntimeException, match="No cost is given"):
        rank_orders_by_cost(audit_df, {names[0]: 1}).collect()


def test_packed_counters_do_not_overflow_into_adjacent_fields():
    counters = PackedCounters(5, STANDARD_MARKS)
    max_docs = (2**63 - 1) // 120
    packed = counters.pack(0b1100001)
    assert (
        counters.unpack(max_docs * packed, max_docs)
        == max_docs * counters.unpack(packed, 1)
    ).all()
    with pytest.raises(OverflowError):
        counters.unpack((max_docs + 1) * packed, max_docs + 1)


@pytest.mark.parametrize(
    "rows", [[], [(1, None, None)]], ids=["no documents", "no labels"]
)
def test_empty_input(spark, rows):
    flags_df = evaluate_standard_filters(
        documents(spark, rows), make_labels_df(spark, [])
    )
    assert audit_filters(
        flags_df, STANDARD_FILTERS, "source", STANDARD_MARKS
    ).count() == 600 * len(rows)
