"""Test tokenisation and n-gram counts against per-document Python reference implementations."""

import hashlib
import math
import random
import re
from collections import Counter

import hypothesis
import pyarrow as pa
import pytest
from hypothesis import strategies as st

from filingwake.operators import corpus as corpus_module
from filingwake.operators.corpus import Corpus
from filingwake.operators.frequencies import estimate_distinct_ngrams
from filingwake.operators.lemmas import (
    PLURAL_ENDINGS,
    build_lemma_table,
    build_word_replacements,
)
from filingwake.operators.tokens import Tokens
from filingwake.plans import text as text_jobs
from filingwake.plans import words, words_sql
from tests.support import assert_rows_equal, make_df, append_table_files, settings

TEXTS = st.lists(
    st.none()
    | st.text("aAbB1-_ .\n\0\xe9\u0130\u212a\U0001d400", max_size=30)
    | st.text(),
    max_size=6,
)


def reference_tokenize(text):
    return re.findall("[a-z0-9-]+", (text or "").lower())


def reference_ngrams(tokens, size):
    return [
        " ".join(tokens[start : start + size])
        for start in range(len(tokens) - size + 1)
    ]


@hypothesis.settings(deadline=None, database=None, max_examples=400)
@hypothesis.given(TEXTS, st.integers(1, 4))
def test_batch_tokenisation_matches_per_document_reference(texts, size):
    replacements = {"a": None, "b": "ab", "ab": "a"}
    table = pa.table({"word": list(replacements), "token": list(replacements.values())})
    batch = pa.array(["left out", *texts], pa.string()).slice(1)
    tokens = Tokens.concat(
        [Tokens.from_texts(part).replace(table) for part in (batch[:2], batch[2:])]
    )
    expected = [
        [
            replacements.get(word, word)
            for word in reference_tokenize(text)
            if word != "a"
        ]
        for text in texts
    ]

    assert tokens.lists().to_pylist() == expected
    assert tokens.texts().to_pylist() == [
        {"text": " ".join(doc), "length": len(doc)} for doc in expected
    ]
    assert tokens.ngrams(size).lists().to_pylist() == [
        reference_ngrams(doc, size) for doc in expected
    ]
    assert list(map(sorted, tokens.distinct().lists().to_pylist())) == [
        sorted(set(doc)) for doc in expected
    ]


def test_prose_tokens_support_unicode_and_have_at_least_two_characters():
    texts = pa.array(
        ["A caf\xc9's net_sales: x\xb2, \u682a\u5f0f e\u0301t \U0001d400", None]
    )
    assert Tokens.from_prose(texts).lists().to_pylist() == [
        ["caf\xe9", "net_sales", "x\xb2", "\u682a\u5f0f"],
        [],
    ]


def test_lemma_table_prefers_irregular_forms_then_shortest_noun(spark):
    nouns = [
        "base",
        "box",
        "glass",
        "glasses",
        "leaf",
        "leave",
        "chairman",
        "company",
        "new",
        "news",
    ]
    irregular = [
        ("basis", "bases"),
        ("datum", "data"),
        ("data", None),
        ("axis", "axes"),
        ("axle", "axes"),
    ]
    lexicon = make_df(
        spark, "noun_lexicon", [*[(noun,) for noun in nouns * 2], *irregular, ("ax",)]
    )
    lemmas = dict(build_lemma_table(lexicon).collect())
    expected = {
        "bases": "basis",
        "axes": "axis",
        "boxes": "box",
        "glasses": "glass",
        "leaves": "leaf",
        "chairmen": "chairman",
        "companies": "company",
        "news": "new",
        "data": "data",
        "glass": "glass",
        "unknowns": "unknowns",
    }
    assert {word: lemmas.get(word, word) for word in expected} == expected


@pytest.mark.parametrize("by_join", [False, True])
def test_stop_words_are_removed_before_lemmatisation(spark, request, by_join):
    if by_join:
        request.getfixturevalue("nothing_fits")
    documents = spark.createDataFrame(
        [(1, "Its cans CAN cost - 10"), (2, None), (3, "its")], "id int, text string"
    )
    stop_words = spark.createDataFrame([("its",), ("can",), ("can",)], "word string")
    replacements = build_word_replacements(
        stop_words, make_df(spark, "noun_lexicon", [("it",), ("can",)])
    )
    corpus = Corpus.from_text(documents, "text").replacing(replacements, ["id"])
    assert_rows_equal(
        corpus.documents.select("id", corpus.tokens()),
        [(1, ["can", "cost", "-", "10"]), (2, []), (3, [])],
    )


@pytest.fixture
def documents():
    rng = random.Random(2)
    rows = [
        (i, rng.choice("xxy"), rng.choices("abcde", k=rng.randrange(30)))
        for i in range(60)
    ]
    return [*rows, (60, "short", ["a"]), (61, "short", None), (62, None, ["a", "a"])]


@pytest.fixture
def corpus(spark, documents, monkeypatch):
    monkeypatch.setattr(corpus_module, "TOKENS_PER_CHUNK", 100)
    df = spark.createDataFrame(documents, "id int, kind string, tokens array<string>")
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 3}):
        yield Corpus.from_tokens(df.repartition(2), "tokens")


def test_ngram_counts_aggregate_across_batches_and_chunks(corpus, documents):
    term_freq, doc_freq = Counter(), Counter()
    for _, kind, tokens in documents:
        ngrams = [
            (kind, ngram)
            for size in (1, 3)
            for ngram in reference_ngrams(tokens or [], size)
        ]
        term_freq.update(ngrams)
        doc_freq.update(set(ngrams))
    assert_rows_equal(
        corpus.ngram_statistics(["kind"], [1, 3]),
        [(*key, n, doc_freq[key]) for key, n in term_freq.items()],
    )


def test_opposite_sign_collisions_cancel_in_hashed_vectors(corpus, documents):
    expected = []
    for doc_id, _, tokens in documents:
        sums = Counter()
        for ngram in reference_ngrams(tokens or [], 2):
            digest = hashlib.md5(ngram.encode()).hexdigest()
            sums[int(digest[:8], 16) % 3] += 1 if digest < "8" else -1
        expected += [
            (doc_id, bucket, n, n / math.hypot(*sums.values()))
            for bucket, n in sums.items()
            if n
        ]
    assert_rows_equal(corpus.hashed_vectors(["id"], 2, buckets=3), expected)


def test_distinct_estimate_is_zero_for_group_without_ngrams(corpus):
    estimates = estimate_distinct_ngrams(corpus, ["kind"], [1, 2]).where(
        "kind = 'short'"
    )
    assert_rows_equal(estimates, [("short", 1, 1, 1), ("short", 2, 0, 0)])


def test_vocabulary_estimates_are_within_tolerance(spark, data_dir, duck):
    exact = {
        row[:2]: row[2:] for row in duck.sql(words_sql.NGRAM_VOCABULARY).fetchall()
    }
    estimates = {
        row[:2]: row[2:]
        for row in words.approx_ngram_vocabulary(spark, data_dir).collect()
    }
    assert estimates == {
        key: (total, pytest.approx(distinct, rel=0.03))
        for key, (total, distinct) in exact.items()
    }


def test_frequent_bigram_estimates_are_within_error_bound(spark, data_dir, duck):
    exact = {
        row[:3]: row[3] for row in duck.sql(words_sql.CLASS_BIGRAM_COUNTS).fetchall()
    }
    totals = Counter()
    for key, count in exact.items():
        totals[key[:2]] += count
    estimates = {
        row[:3]: row[3:]
        for row in words.approx_frequent_bigrams(spark, data_dir).collect()
    }

    frequent = {key for key, count in exact.items() if count >= 0.001 * totals[key[:2]]}
    assert frequent and frequent <= set(estimates)
    for key, (estimate, total) in estimates.items():
        assert total == totals[key[:2]]
        assert (
            0.0005 * total
            <= estimate
            <= exact[key]
            <= estimate + words.FREQUENT_ITEM_ERROR_BOUND * total
        )


@pytest.mark.parametrize("min_documents", [1, 3])
def test_learned_lemmas_match_brute_force(spark, tmp_path, min_documents):
    rng = random.Random(min_documents)
    forms = [
        stem + ending
        for stem in ("", "lo", "bu", "9")
        for pair in PLURAL_ENDINGS.items()
        for ending in pair
    ]
    texts = [None, *(" ".join(rng.choices(forms, k=9)) for _ in range(20))]
    documents = [
        [word for word in reference_tokenize(text) if word != "lox"] for text in texts
    ]
    doc_freq = Counter(word for doc in documents for word in set(doc))
    expected = []
    for word, occurrences in Counter(word for doc in documents for word in doc).items():
        stems = [
            word.removesuffix(plural) + singular
            for plural, singular in PLURAL_ENDINGS.items()
            if word.endswith(plural)
        ]
        candidates = [
            word,
            *(stem for stem in stems if doc_freq[stem] >= min_documents),
        ]
        expected.append(
            (
                word,
                min(candidates, key=lambda candidate: (len(candidate), candidate)),
                occurrences,
            )
        )
    assert sum(word != lemma for word, lemma, _ in expected) > 5

    reports = [(key, "A", "10-K", None, None, text) for key, text in enumerate(texts)]
    input_dir = append_table_files(
        tmp_path, reports=reports, stop_words=[("lox", "prose")]
    )
    assert_rows_equal(
        text_jobs.build_learned_lemma_map(
            spark, input_dir, min_documents=min_documents
        ),
        expected,
    )


def test_jobs_learn_lemmas_only_when_no_lexicon_is_stored(spark, tmp_path):
    def get_first_report_tokens():
        corpus = text_jobs.build_lemma_corpus(
            make_df(spark, "reports", reports[:1]), input_dir
        )
        return corpus.documents.select(corpus.tokens()).first()[0]

    reports = [
        (key, "A", "10-K", None, None, text)
        for key, text in enumerate(["Taxes loss", "tax los", "tax"])
    ]
    input_dir = append_table_files(tmp_path, reports=reports, stop_words=[])
    assert get_first_report_tokens() == ["tax", "los"]
    text_jobs.build_learned_lemma_map(spark, input_dir, input_dir, min_documents=2)
    assert get_first_report_tokens() == ["tax", "loss"]


@pytest.mark.parametrize("size, per_chunk", [(1, 12), (3, 4)])
def test_chunk_size_is_bounded_within_batch_and_decreases_with_ngram_size(
    spark, monkeypatch, size, per_chunk
):
    monkeypatch.setattr(corpus_module, "TOKENS_PER_CHUNK", 120)
    single_batch_df = spark.range(60, numPartitions=1).selectExpr(
        "array_repeat('a', 9) AS tokens"
    )
    partial_counts = Corpus.from_tokens(single_batch_df, "tokens").partial_ngram_counts(
        [], [size]
    )
    assert_rows_equal(
        partial_counts,
        [(size, " ".join("a" * size), per_chunk * (10 - size))] * (60 // per_chunk),
    )


@pytest.mark.parametrize(
    "value, per_piece", [("repeat('ab ', 10)", 4), ("array_repeat('ab', 5)", 3)]
)
def test_per_document_slices_large_batches_by_byte_limit(
    spark, monkeypatch, value, per_piece
):
    monkeypatch.setattr(corpus_module, "BYTES_PER_READ", 120, raising=False)
    single_batch_df = spark.range(60, numPartitions=1).selectExpr(f"{value} AS value")
    corpus = (Corpus.from_tokens if value.startswith("array") else Corpus.from_prose)(
        single_batch_df, "value"
    )
    slice_size = corpus.per_document(
        lambda tokens: pa.repeat(len(tokens.offsets) - 1, len(tokens.offsets) - 1),
        "bigint",
    )
    assert_rows_equal(single_batch_df.select(slice_size), [(per_piece,)] * 60)


def test_large_batch_is_tokenised_in_slices_and_counted_as_one_chunk(
    spark, monkeypatch
):
    def tokenize_slice(texts):
        assert len(texts) <= 4
        return Tokens.from_texts(texts)

    monkeypatch.setattr(corpus_module, "BYTES_PER_READ", 120, raising=False)
    single_batch_df = spark.range(60, numPartitions=1).selectExpr(
        "repeat('ab ', 10) AS text"
    )
    assert_rows_equal(
        Corpus(single_batch_df, "text", tokenize_slice).partial_ngram_counts([], [2]),
        [(2, "ab ab", 540)],
    )
