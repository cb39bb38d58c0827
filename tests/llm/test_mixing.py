from collections import Counter
from fractions import Fraction
from itertools import count, islice, takewhile
from math import ceil

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from filingwake.llm import deadlines
from filingwake.llm.mixing import (
    mix_sources,
    mixed_documents,
    count_documents_by_source,
    source_usage,
    tempered_weights,
    to_integer_shares,
)
from filingwake.llm.staging import Workspace
from tests.llm import corpus
from tests.llm.corpus import documents
from tests.support import assert_rows_equal, physical_plan

SIZES = {"web": 900, "books": 61, "code": 200, None: 40, "unwanted": 5}
WEIGHTS = {"web": 0.45, "books": 0.2, "code": 0.3, None: 0.05}
ROWS = [
    (doc_id, None, source) for doc_id, source in enumerate(Counter(SIZES).elements())
]


def assert_proportional_mix(order, weights):
    scheduled = Counter()
    for n_slots, source in enumerate(order, 1):
        scheduled[source] += 1
        assert all(
            abs(scheduled[name] - weight * n_slots) < 1
            for name, weight in weights.items()
        )


def reference_slot_schedule(shares):
    """Yield (source, block, release, deadline) for each slot using naive earliest-deadline-first scheduling."""
    period = sum(shares.values())
    scheduled = Counter()
    for slot in count():
        released = [
            name
            for name, share in shares.items()
            if scheduled[name] * period // share <= slot
        ]
        next_deadlines = {
            name: ceil(Fraction((scheduled[name] + 1) * period, shares[name]))
            for name in released
        }
        deadline, _, name = min(
            (next_deadlines[name], shares[name], name) for name in released
        )
        yield name, scheduled[name], scheduled[name] * period // shares[name], deadline
        scheduled[name] += 1


def reference_span_schedule(blocks, shares, span_slots):
    def apply_per_span(func, table):
        spans = sorted(set(table["span"].to_pylist()))
        return pa.concat_tables(
            func(table.filter(pc.field("span") == span), span_slots) for span in spans
        )

    tiers = {
        f"{share:03}": sorted(name for name in shares if shares[name] == share)
        for share in shares.values()
    }
    runs = {
        (tier, *fields, 0, len(tiers[tier]))
        for name, *fields in blocks
        for tier in [f"{shares[name]:03}"]
    }
    table = pa.table(
        list(map(list, zip(*runs))),
        names=["tier", "block", "release", "deadline", "first", "count"],
    )
    first_pass = apply_per_span(
        deadlines.try_span,
        table.append_column("span", pc.divide(table["release"], span_slots)),
    )
    pending = first_pass.filter(~pc.field("settled")).combine_chunks().to_batches(3)
    carryover = pa.Table.from_batches(deadlines.carry_over_runs(pending, span_slots))
    assigned = pa.concat_tables(
        [
            first_pass.filter(pc.field("settled")).select(carryover.column_names),
            carryover,
        ]
    )
    scheduled = apply_per_span(deadlines.serve, assigned).to_pylist()
    return {
        run["slot"] + n: tiers[run["tier"]][run["first"] + n]
        for run in scheduled
        for n in range(run["count"])
    }


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 40), min_size=1, max_size=8),
    st.integers(0, 12),
    st.integers(1, 30),
)
def test_sources_stay_within_one_block_of_target(shares, n_low_weight, span_slots):
    shares = {
        str(source): share for source, share in enumerate(shares + [1] * n_low_weight)
    }
    period = sum(shares.values())
    blocks = list(islice(reference_slot_schedule(shares), period))
    source_by_slot = reference_span_schedule(blocks, shares, span_slots)
    order = [source_by_slot[slot] for slot in range(period)]
    assert order == [source for source, *_ in blocks]
    assert_proportional_mix(
        order * 2, {source: Fraction(share, period) for source, share in shares.items()}
    )


def test_distributed_schedule_with_short_spans_matches_sequential_schedule(
    spark, nothing_fits, monkeypatch
):
    monkeypatch.setattr(deadlines, "MAX_SPAN_SLOTS", 7)
    sizes = {
        "web": 200,
        "books": 47,
        **dict.fromkeys("abcdefghijklmnopqrst", 1),
        "z": 3,
    }
    shares = {name: size * 10**40 + 1 for name, size in sizes.items()}
    rows = [
        (doc_id, None, source)
        for doc_id, source in enumerate(Counter(sizes).elements())
    ]
    mix = mix_sources(documents(spark, rows), shares, block_size=1)
    expected = takewhile(
        lambda entry: entry[1] < sizes[entry[0]], reference_slot_schedule(shares)
    )
    assert_rows_equal(
        mix.select("slot", "source", "block", "release", "deadline"),
        [(n, *t) for n, t in enumerate(expected)],
    )
    assert "SortMergeJoin" in physical_plan(mix)


def test_converts_weights_to_integer_shares():
    assert to_integer_shares({"a": 0.7, "b": 0.2, "c": 0.1, "d": 0}) == {
        "a": 7,
        "b": 2,
        "c": 1,
    }
    assert to_integer_shares({"a": 1 / 3, "b": 2 / 3}) == {"a": 1, "b": 2}
    assert to_integer_shares({"a": 10**12 + 1, "b": 10**11}) == {
        "a": 10**12 + 1,
        "b": 10**11,
    }
    with pytest.raises(ValueError):
        to_integer_shares({"a": -1, "b": 2})


def test_tempering_downweights_only_large_sources():
    expected = {
        "a": 1,
        "b": 1,
        "c": round((900 * 1198) ** 0.5),
        "d": round((900 * 2400) ** 0.5),
    }
    assert (
        tempered_weights({"a": 1, "b": 1, "c": 1198, "d": 2400}, block_size=1)
        == expected
    )


@pytest.mark.parametrize("max_epochs", [1, 3])
def test_mix_is_proportional_and_contiguous_until_source_is_exhausted(
    spark, max_epochs
):
    mix = (
        mix_sources(documents(spark, ROWS), WEIGHTS | {"absent": 1}, 4, max_epochs)
        .orderBy("slot", "place")
        .collect()
    )
    blocks = sorted({(row.slot, row.block, row.source) for row in mix})
    assert [slot for slot, _, _ in blocks] == list(range(len(blocks)))
    assert_proportional_mix(
        [source for _, _, source in blocks],
        {name: Fraction(str(weight)) for name, weight in WEIGHTS.items()},
    )
    assert all(
        row.release <= row.slot < row.deadline and row.weight == WEIGHTS[row.source]
        for row in mix
    )
    assert (
        len({(row.slot, row.place) for row in mix})
        == len({(row.document, row.epoch) for row in mix})
        == len(mix)
    )
    source_counts = Counter(row.source for row in mix)
    assert source_counts["books"] == 61 * max_epochs
    assert source_counts["web"] == 4 * sum(source == "web" for _, _, source in blocks)


def test_integer_shares_preserve_low_weight_sources():
    weights = {
        "web": 30_000_000,
        "books": 9_999_940,
        "letters": 30,
        None: 30,
        "unwanted": 0,
    }
    assert to_integer_shares(weights) == {
        "web": 3_000_000,
        "books": 999_994,
        "letters": 3,
        None: 3,
    }
    assert to_integer_shares({"a": 0.75, "b": 0.25}) == {"a": 3, "b": 1}


def test_long_tail_sources_do_not_truncate_large_mix(spark):
    source_expr = "case when id < 40 then 'tiny' || id when id < 52 then 'small' else 'large' || id % 20 end"
    docs = spark.range(8_000_052).selectExpr("id as doc_id", f"{source_expr} as source")
    tail_sizes = {"small": 12} | {f"tiny{i}": 1 for i in range(40)}
    large_sizes = {f"large{i}": 400_000 for i in range(20)}
    weights = tempered_weights(tail_sizes | large_sizes, block_size=4)
    source_counts = dict(
        mix_sources(docs, weights, block_size=4).groupBy("source").count().collect()
    )
    # A period has 57,260 blocks per large source and 43 tail blocks. The next tail block comes 1/43 of a period later.
    assert source_counts == tail_sizes | dict.fromkeys(
        large_sizes, 4 * (57_260 + ceil(57_260 / 43))
    )


def test_default_mix_of_long_tail_keeps_all_documents_and_carries_over_few_rows(
    spark, monkeypatch
):
    carryover_counts = []
    original_stage = Workspace.stage

    def stage_spy(workspace, df):
        staged = original_stage(workspace, df)
        if "settled" in df.columns:
            carryover_counts.append(staged.where("not settled").count())
        return staged

    monkeypatch.setattr(Workspace, "stage", stage_spy)
    docs = spark.range(120_000).selectExpr(
        "id as doc_id", "if(id < 20000, 'tiny' || id, 'large' || id % 10) as source"
    )
    mix = mix_sources(docs)
    counts = mix.selectExpr(
        "count(*)", "count(distinct document)", "count(distinct slot)", "max(slot) + 1"
    )
    assert_rows_equal(counts, [(120_000, 120_000, 45_000, 45_000)])
    assert 0 < sum(carryover_counts) < 20


def test_reports_documents_excluded_by_target_weights(spark, caplog):
    docs = documents(spark, ROWS)
    assert (
        source_usage(docs, mix_sources(docs)).where("unused != 0").isEmpty()
        and not caplog.text
    )
    mix = mix_sources(docs, WEIGHTS)
    used = Counter(row.source for row in mix.collect())
    assert_rows_equal(
        source_usage(docs, mix),
        [(name, size, used[name], size - used[name]) for name, size in SIZES.items()],
    )
    assert f"leave {len(ROWS) - used.total()} documents of 4 sources out" in caplog.text


def test_mix_includes_low_weight_sources(spark):
    sizes = {"web": 300, "books": 80, None: 2, **dict.fromkeys("abcdef", 3)}
    rows = [
        (doc_id, None, source)
        for doc_id, source in enumerate(Counter(sizes).elements())
    ]
    mix = mixed_documents(documents(spark, rows), sizes, block_size=1).collect()
    assert sorted(mix) == rows
    assert_proportional_mix(
        [row.source == "web" for row in mix],
        {True: Fraction(3, 4), False: Fraction(1, 4)},
    )
    assert_proportional_mix(
        [row.source for row in mix],
        {name: Fraction(size, 400) for name, size in sizes.items()},
    )


def test_supports_distinct_source_per_document(spark, nothing_fits):
    docs = spark.range(100_001).selectExpr(
        "id as doc_id", "string(nullif(id, 0)) as source"
    )
    mix = mix_sources(docs, tempered_weights(count_documents_by_source(docs)))
    counts = mix.selectExpr(
        "count(*)",
        "count(distinct document.doc_id)",
        "count(distinct slot)",
        "max(slot) + 1",
    )
    assert_rows_equal(counts, [(100_001,) * 4])


def test_tempered_weights_match_for_dataframe_and_mapping(spark):
    assert dict(
        tempered_weights(count_documents_by_source(documents(spark, ROWS))).collect()
    ) == tempered_weights(SIZES)


@pytest.mark.parametrize(
    "values", ["('web', 0.5)", "('web', -1)", "('web', 1), ('web', 2)"]
)
def test_rejects_invalid_weight_tables(spark, values):
    with pytest.raises(ValueError):
        mix_sources(
            documents(spark, ROWS),
            spark.sql(f"values {values} as weights(source, weight)"),
        )


def test_documents_are_shuffled_only_twice_without_broadcast(spark, nothing_fits):
    plan = physical_plan(
        mixed_documents(
            spark.range(500).selectExpr("id as doc_id", "string(id % 7) as source")
        )
    )
    # Documents are shuffled to assign their positions and to move them there. The third exchange shuffles the positions.
    assert plan.count("Exchange") == 3 and "rangepartitioning" not in plan


def test_order_depends_on_seed_but_not_on_partitioning(spark):
    first, second = (
        mixed_documents(documents(spark, ROWS, n_partitions), WEIGHTS).collect()
        for n_partitions in (1, 7)
    )
    assert (
        first
        == second
        != mixed_documents(documents(spark, ROWS), WEIGHTS, seed=1).collect()
    )


def test_null_ids_duplicate_rows_and_colliding_columns(spark):
    rows = [
        (None, None, None),
        (None, "", None),
        (1, "x" * 10**6, "a"),
        (2, "b", "a"),
        (2, "b", "a"),
    ]
    docs = corpus.with_colliding_columns(documents(spark, rows))
    result = mixed_documents(docs, {None: 1, "a": 1})
    assert_rows_equal(result.select("doc_id", "text", "source"), rows)
    corpus.assert_colliding_columns_preserved(result, docs)


def test_empty_input(spark):
    assert mix_sources(documents(spark, []), tempered_weights({})).isEmpty()
