"""Test the source divergence audit against a per-term reference implementation on synthetic documents."""

import random
import re
from collections import Counter, defaultdict

import pytest

from filingwake.llm import divergence
from filingwake.llm.divergence import audit_sources
from tests.llm import corpus
from tests.llm.corpus import lower_ascii, random_text
from tests.support import assert_rows_equal


def reference_divergence(rows, min_documents=3, top_terms=200):
    term_freqs = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower_ascii(text))
        term_freqs[lang or ""][source or ""].update(terms)
        doc_freqs[lang or ""].update(set(terms))

    def compute_scaled_probabilities(counts, vocab):
        total = sum(counts[term] + 1 for term in vocab)
        return {term: 1 + 10**9 * (counts[term] + 1) // total for term in vocab}

    for lang, counts_by_source in term_freqs.items():
        vocab = [term for term, n in doc_freqs[lang].items() if n >= min_documents]
        q = compute_scaled_probabilities(
            sum(counts_by_source.values(), Counter()), vocab
        )
        probs_by_source = {
            source: compute_scaled_probabilities(counts, vocab)
            for source, counts in counts_by_source.items()
        }
        for source, p in probs_by_source.items():
            pairs = {
                name: sum((p[t] - other[t]) ** 2 // other[t] for t in vocab)
                for name, other in probs_by_source.items()
            }
            del pairs[source]
            terms = {
                t: (p[t] - q[t]) ** 2 // q[t]
                for t in vocab
                if counts_by_source[source][t] and p[t] > q[t]
            }
            for part, values, limit in (
                ("pair", pairs, None),
                ("term", terms, top_terms),
            ):
                ranked = sorted(
                    (-value, item.encode()) for item, value in values.items()
                )[:limit]
                for rank, (value, item) in enumerate(ranked, 1):
                    yield lang, source, part, item.decode(), -value, rank


def table(spark, rows):
    return corpus.with_colliding_columns(
        spark.createDataFrame(rows, "text string, lang string, source string")
    )


def mixed_corpus():
    rng = random.Random(1)
    sources = ["hot"] * 6 + ["b", "B", "é", "\U0001d400", "Ａ", "", None]
    rows = [
        (random_text(rng, n_words), rng.choice(["en", "", None]), rng.choice(sources))
        for n_words in range(1, 300)
    ]
    rows += [(text, "en", "odd") for text in corpus.EDGE_CASE_TEXTS * 3] + [
        (random_text(rng, 40_000), "en", "long")
    ]
    rows += [
        ("12, 34!", "en", "no terms"),
        ("rare", "no kept terms", "a"),
        (None, "no kept terms", "b"),
    ]
    return rows + [("x9y_X", "one source", "a")] * 3


def test_audit_matches_brute_force(spark):
    expected = list(reference_divergence(mixed_corpus()))
    assert max(rank for *_, rank in expected) == 200
    assert_rows_equal(audit_sources(table(spark, mixed_corpus())), expected)


def test_small_chunk_and_tile_sizes_do_not_change_results(
    spark, keys_are_hot, monkeypatch
):
    for name, value in {
        "CHUNK_BYTES": 5000,
        "SOURCES_PER_BLOCK": 3,
        "COUNTS_PER_TILE": 400,
    }.items():
        monkeypatch.setattr(divergence, name, value)
    assert_rows_equal(
        audit_sources(table(spark, mixed_corpus()), 2, 7),
        reference_divergence(mixed_corpus(), 2, 7),
    )


@pytest.mark.parametrize("top_terms", [1, 3, 4])
def test_tied_terms_are_ranked_in_utf8_order(spark, top_terms):
    # The sources are nearly identical, so several term scores round down to the same value.
    shared_text = (
        "z z Ａ \U0001d400 \U0001d400 \U0001d400 b " * 40_000 + "pad " * 40_000
    )
    rows = [(shared_text, "en", "a"), (shared_text + "pad " * 10, "en", "b")]
    expected = list(reference_divergence(rows, 1, top_terms))
    ranked_terms = [
        (item, value)
        for _, source, part, item, value, _ in expected
        if (source, part) == ("a", "term")
    ]
    assert (
        ranked_terms == [("b", 0), ("z", 0), ("Ａ", 0), ("\U0001d400", 0)][:top_terms]
    )
    assert_rows_equal(audit_sources(table(spark, rows), 1, top_terms), expected)


def test_scaled_probability_is_exact_when_product_exceeds_64_bits(spark):
    count, total = 7 * 10**12 + 1, 3 * 10**13 + 7
    result_df = spark.sql(f"SELECT {count} AS count, {total} AS mass").select(
        divergence._scaled_probability("count", "mass")
    )
    assert_rows_equal(result_df, [(1 + 10**9 * (count + 1) // total,)])


def test_empty_input(spark):
    assert audit_sources(table(spark, [])).isEmpty()
