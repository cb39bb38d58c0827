import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from filingwake.llm import minhash, screening, staging
from filingwake.llm.minhash import (
    MinHashSettings,
    drop_near_duplicates,
    find_near_duplicate_groups,
    compute_shingle_sets,
    compute_minhash_signatures,
)
from tests.llm import corpus
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    lower_ascii,
    random_text,
    smallest_connected,
    split_words,
)
from tests.support import assert_rows_equal, settings


def reference_duplicate_groups(rows, size):
    shingles = {}
    for doc_id, text in rows:
        words = split_words(lower_ascii(text))
        shingles[doc_id] = {
            tuple(words[start : start + size])
            for start in range(max(len(words) - size, 0) + 1)
            if words
        }
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if (shared := len(shingles[a] & shingles[b]))
        and 100 * shared >= 80 * (len(shingles[a]) + len(shingles[b]) - shared)
    ]
    return [
        (node, len(shingles[node]), root, node == root)
        for node, root in smallest_connected(shingles, edges).items()
    ]


def test_groups_match_brute_force(spark):
    rows = corpus.corpus_with_duplicates() + [
        (1001, "ONE"),
        (1002, "one one"),
        (1003, "É"),
        (1004, "é"),
    ]
    # One pair has a Jaccard similarity of exactly 80 percent; the other is just below the threshold.
    rows += [
        (1005, "a b c d e f g h"),
        (1006, "a b c d e f g"),
        (1007, "p q r s t u v"),
        (1008, "p q r s t u"),
    ]
    actual = find_near_duplicate_groups(
        documents(spark, rows), MinHashSettings(shingle_words=4)
    )
    assert_rows_equal(actual, reference_duplicate_groups(rows, 4))


def test_finds_edges_missed_by_initial_star_graphs(spark, keys_are_hot):
    """Pages from one template are near the similarity threshold, and most of them collide in every single-bin band."""
    rng = random.Random(7)
    template = random_text(rng, 300)
    texts = [apply_random_edits(rng, template, rng.randint(3, 9)) for _ in range(90)]
    texts += [
        " ".join(template.split()[start : start + 100]) for start in range(0, 200, 7)
    ]
    rows = list(zip(rng.sample(range(1000), len(texts)), texts, strict=True))
    expected = reference_duplicate_groups(rows, 5)
    assert 5 < len({root for _, _, root, _ in expected}) < 100
    assert_rows_equal(
        find_near_duplicate_groups(
            documents(spark, rows), MinHashSettings(bands=12, bins_per_band=1)
        ),
        expected,
    )


def templated_pages(n_pages):
    """Generate pages from a template with 60 binary fields. All are similar, but few pairs reach the threshold."""
    rng = random.Random(11)
    passages = [
        " ".join(f"w{field}-{position}" for position in range(11))
        for field in range(60)
    ]
    return [
        (doc_id, " ".join(f"{passage} {rng.choice('yn')}" for passage in passages))
        for doc_id in range(n_pages)
    ]


@pytest.fixture
def confirmed(monkeypatch):
    """Record the candidate pairs whose full shingle sets are compared."""
    pairs = []
    original_confirm = minhash._confirmed_links

    def confirm_spy(candidates, *args):
        pairs.extend(
            frozenset(pair) for pair in candidates.select("centre", "doc_id").collect()
        )
        return original_confirm(candidates, *args)

    monkeypatch.setattr(minhash, "_confirmed_links", confirm_spy)
    return pairs


def test_comparison_count_is_linear_for_templated_pages(spark, confirmed):
    rows = templated_pages(500)
    assert_rows_equal(
        find_near_duplicate_groups(documents(spark, rows)),
        reference_duplicate_groups(rows, 5),
    )
    assert len(set(confirmed)) == len(confirmed) <= len(rows) * MinHashSettings().bands


def test_groups_match_brute_force_with_small_tiles_and_single_leaf_stars(
    spark, confirmed, monkeypatch
):
    monkeypatch.setattr(screening, "TILE_SIDE", 9)
    monkeypatch.setattr(screening, "BITS_PER_MEMBER", 0.5)
    monkeypatch.setattr(minhash, "_FIRST_LEAVES", 1)
    rows = [
        (doc_id, " ".join(text.split()[: 120 + doc_id % 25]))
        for doc_id, text in templated_pages(60)
    ]
    expected = reference_duplicate_groups(rows, 5)
    assert 5 < len({root for _, _, root, _ in expected}) < 55
    assert_rows_equal(
        find_near_duplicate_groups(
            documents(spark, rows), MinHashSettings(bands=8, bins_per_band=1)
        ),
        expected,
    )
    assert len(set(confirmed)) == len(confirmed)


@pytest.mark.parametrize("n_words", [6, 60, 3000])
def test_densified_signatures_estimate_jaccard_similarity(n_words):
    estimates = []
    for trial in range(200):
        words = [f"w{trial}-{i}" for i in range(n_words)]
        texts = pa.array(
            [" ".join(words[: n_words * 5 // 6]), " ".join(words[n_words // 6 :])]
        )
        signature_a, signature_b = compute_minhash_signatures(
            *compute_shingle_sets(texts, 1), 64
        )
        assert signature_a.all()
        estimates.append((signature_a == signature_b).mean())
    assert np.mean(estimates) == pytest.approx(4 / 6, abs=0.02)


def test_null_ids_duplicate_rows_and_colliding_columns(spark):
    text = random_text(random.Random(8), 50)
    expected = [
        (None, text),
        (2, text),
        (2, text),
        (5, None),
        (6, None),
        (7, ""),
        (8, ""),
    ]
    docs = corpus.with_colliding_columns(
        documents(spark, [*expected, (3, text), (3, text), (4, f"{text} more")])
    )
    result = drop_near_duplicates(docs)
    assert_rows_equal(result.select("doc_id", "text"), expected)
    corpus.assert_colliding_columns_preserved(result, docs)


def test_empty_input(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()


def test_small_corpus_is_not_staged_as_one_file_per_shuffle_partition(
    spark, nothing_fits, monkeypatch
):
    staged, original_stage = [], staging.stage
    monkeypatch.setattr(
        staging,
        "stage",
        lambda *args: staged.append(original_stage(*args)) or staged[-1],
    )
    texts = [random_text(random.Random(seed), 60) for seed in range(40)]
    rows = list(enumerate([*texts, *(f"{text} more" for text in texts)]))
    with settings(spark, {"spark.sql.shuffle.partitions": "24"}):
        assert_rows_equal(
            find_near_duplicate_groups(documents(spark, rows).coalesce(2)),
            reference_duplicate_groups(rows, 5),
        )
    assert (
        max(len(table.inputFiles()) for table in staged)
        <= spark.sparkContext.defaultParallelism
    )
