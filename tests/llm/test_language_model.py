import random
from collections import Counter
from math import isfinite, log10

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit

from filingwake.llm import arrays, gru
from filingwake.llm.language_model import N_GROUPS, ModelSettings, score_documents
from tests.llm import corpus
from tests.llm.corpus import documents, lower_ascii, split_words
from tests.support import assert_rows_equal

HOLDOUT_CONDITION = "pmod(doc_id, 5) = 1"


def random_weights():
    template = gru.init_weights(np.ones(gru.N_SYMBOLS), 5, 0)
    return template.like(np.random.default_rng(1).normal(0, 0.5, len(template.flat())))


def reference_log_likelihood(weights, symbols):
    """Compute the log-likelihood with the standard GRU recurrence, one token at a time."""
    state, total = np.zeros(5), 0.0
    for prev_symbol, symbol in zip([gru.END, *symbols], symbols, strict=False):
        input_proj = (
            weights.from_input @ weights.embedding[prev_symbol]
            + weights.gate_bias[:, 0]
        ).reshape(3, 5)
        state_proj = (weights.from_state @ state).reshape(3, 5)
        reset, update = 1 / (1 + np.exp(-input_proj[:2] - state_proj[:2]))
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * state_proj[2]
        )
        class_id, index_in_class = divmod(symbol, gru.CLASS_SIZE)
        for matrix, target in (
            (weights.to_class, class_id),
            (weights.to_place[class_id], index_in_class),
        ):
            exp_logits = np.exp(matrix @ np.append(state, 1))
            total += np.log(exp_logits[target] / exp_logits.sum())
    return total


def test_state_is_carried_across_windows_and_reset_between_documents(monkeypatch):
    monkeypatch.setattr(gru, "_TOKENS_PER_SCORING_WINDOW", 12)
    rng = np.random.default_rng(2)
    weights = random_weights()
    sequences = [
        [*rng.integers(1, gru.N_SYMBOLS, length), gru.END]
        for length in (0, 50, 3, 40, 0, 17, 45, 9)
    ]
    offsets = arrays.lengths_to_offsets([len(sequence) for sequence in sequences])
    actual = gru.compute_log_likelihoods(
        weights, np.concatenate(sequences).astype(np.uint16), offsets
    )
    assert actual == pytest.approx(
        [reference_log_likelihood(weights, sequence) for sequence in sequences],
        rel=1e-6,
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(3)
    weights = random_weights()
    inputs, targets = rng.choice(
        np.array([gru.END, 1, 70, 71, 4095], np.uint16), (2, 6, 3)
    )
    state = rng.normal(size=(5, 3))
    _, gradient, _ = gru.compute_window_gradient(weights, inputs, targets, state)
    for name, param_grad in gradient._asdict().items():
        step = 1e-6 * rng.normal(size=param_grad.shape)
        perturbed = (
            weights._replace(**{name: getattr(weights, name) + sign * step})
            for sign in (1, -1)
        )
        loss_plus, loss_minus = (
            gru.compute_window_gradient(params, inputs, targets, state)[0]
            for params in perturbed
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (param_grad * step).sum(), rel=1e-4
        ), name


def tokenize(text):
    return [*split_words(lower_ascii(text)), None]


@pytest.mark.parametrize("common_words", [3, 10**6])
def test_counts_match_brute_force_and_untrained_model_matches_unigram(
    spark, common_words
):
    rows = corpus.corpus_with_duplicates() + [
        (None, "no id"),
        (1000, "twice"),
        (1000, "twice"),
        (1001, "Never seen"),
    ]
    counts = Counter(
        token
        for doc_id, text in rows
        if (doc_id or 0) % 5 != 1
        for token in tokenize(text)
    )
    assert len(counts) > gru.N_SYMBOLS
    total, expected = counts.total(), []
    for doc_id, text in rows:
        freqs = [counts[token] for token in tokenize(text)]
        # The baseline reserves probability mass for one unseen word; the GRU reserves it for one per spelling group.
        scores = [
            sum(log10((c + 0.5) / (total + 0.5 * (len(counts) + n_oov))) for c in freqs)
            for n_oov in (1, N_GROUPS)
        ]
        expected.append(
            (
                doc_id,
                (doc_id or 0) % 5 == 1,
                len(freqs),
                sum(map(bool, freqs)),
                total,
                *scores,
            )
        )
    docs = corpus.with_colliding_columns(documents(spark, rows))
    scored = score_documents(
        docs,
        expr(HOLDOUT_CONDITION),
        ModelSettings(learning_rate=0, common_words=common_words),
    )
    assert_rows_equal(
        scored.drop("score", "perplexity"), [row[:-1] for row in expected]
    )
    assert_rows_equal(scored.drop("perplexity"), expected, tolerance=1e-5)


def test_model_learns_word_order_from_training_rows_only(spark):
    rng = random.Random(4)

    def make_cyclic_text(step):
        start = rng.randrange(30)
        return " ".join(f"w{(start + step * i) % 30}" for i in range(60))

    rows = [
        (doc_id, make_cyclic_text(-1 if doc_id % 10 == 6 else 1))
        for doc_id in range(1500)
    ]
    scored = score_documents(
        documents(spark, rows),
        expr(HOLDOUT_CONDITION),
        ModelSettings(shard_tokens=20_000),
    )
    held_out = (
        scored.where("held_out").groupBy(col("doc_id") % 10).avg("score", "base_score")
    )
    (_, forward_score, base_score), (_, backward_score, _) = sorted(held_out.collect())
    assert forward_score > base_score / 4 and backward_score < base_score


def test_no_training_rows(spark):
    scored = (
        score_documents(documents(spark, [(1, "a b"), (2, None)]), lit(True))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.n_tokens, row.n_known, row.train_tokens) for row in scored] == [
        (3, 0, 0),
        (1, 0, 0),
    ]
    assert all(
        row.base_score == pytest.approx(0) and isfinite(row.score) for row in scored
    )


def test_empty_input(spark):
    assert score_documents(documents(spark, []), lit(False)).isEmpty()
