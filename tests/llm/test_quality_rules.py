import random
import re
from collections import Counter

from filingwake.llm.quality_rules import (
    SIGNALS,
    QualityRules,
    filter_documents,
    judge_documents,
)
from tests.llm import corpus
from tests.llm.corpus import documents, random_text, split_words
from tests.support import assert_rows_equal

RULES = QualityRules(max_line_documents=6, max_line_percent=50, min_line_documents=3)


def reference_quality_signals(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    signals = (
        len(words),
        len("".join(words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
    )
    return (
        *signals,
        len(repeated),
        len(words) < 20 or 100 * len(repeated) > 30 * len(words),
    )


def test_signals_match_brute_force(spark):
    rows = corpus.corpus_with_duplicates() + [
        (1000, "a\na\n a\na\r\n \n \n\n#*$%&|<>!\na"),
        (None, "b\nb\n"),
        (None, "b"),
    ]
    result = judge_documents(documents(spark, rows))
    assert_rows_equal(
        result.select("doc_id", *SIGNALS, "base_failed"),
        [(doc_id, *reference_quality_signals(text)) for doc_id, text in rows],
    )
    assert result.where("base_failed and kept").isEmpty()


def test_removes_boilerplate_lines_by_per_host_frequency(spark, keys_are_hot):
    rng = random.Random(3)
    notice = random_text(rng, 40)
    duplicate_text = random_text(rng, 30)
    rows, expected = [], []

    def add_document(host, text, expected_text):
        rows.append((len(rows), text, host))
        if expected_text is not None:
            expected.append((len(rows) - 1, expected_text))

    for i in range(7):
        body = random_text(rng, 30)
        page_label = ("Page  1", "PAGE\t7 ", "page 0\r")[i % 3]
        add_document(
            "large", f"{page_label}\n{body}\n{notice}\n{page_label}", f"{body}\n"
        )
    for _ in range(6):
        text = (
            f"six documents hold this\n{random_text(rng, 30)}\nsix documents hold this"
        )
        add_document("large", text, text)
    for _ in range(20):
        add_document("large", duplicate_text, duplicate_text)
    add_document("large", f"{notice}\nlittle else", None)
    add_document("other", f"{notice}\nPage 1", f"{notice}\nPage 1")
    for _ in range(3):
        body = random_text(rng, 30)
        add_document(None, f"on all pages of a small host\n{body}", body)

    docs = corpus.with_colliding_columns(documents(spark, rows))
    result = filter_documents(docs, rules=RULES)
    assert_rows_equal(result.select("doc_id", "text"), expected)
    corpus.assert_colliding_columns_preserved(result, docs)


def test_rows_with_null_or_duplicate_ids_are_filtered_independently(spark):
    valid_text = random_text(random.Random(4), 30)
    expected = [(None, valid_text), (0, valid_text), (1, valid_text), (1, valid_text)]
    result = filter_documents(
        documents(spark, [*expected, (None, None), (1, "short"), (2, "")])
    )
    assert_rows_equal(result.select("doc_id", "text"), expected)


def test_empty_input(spark):
    assert filter_documents(documents(spark, [])).isEmpty()


def test_filter_decisions_match_brute_force(spark):
    rng = random.Random(4)
    notices = [f"{random_text(rng, rng.randint(3, 40))} page {{}}" for _ in range(8)]
    rows = []
    for doc_id in range(150):
        lines = [
            rng.choice([str, str.upper])(notice).format(doc_id % 9)
            for notice in rng.sample(notices, doc_id % 4)
        ]
        rows.append(
            (
                doc_id,
                "\n".join([*lines, random_text(rng, rng.randint(0, 22))]),
                rng.choice([*"aaaaaaaabbcd", None]),
            )
        )
    rows += rows[:20]

    def normalize_line(line):
        return tuple(split_words(re.sub("[0-9]", "0", corpus.lower_ascii(line))))

    expected = []
    for doc_id, text, host in rows:
        host_docs = [
            set(map(normalize_line, other.split("\n")))
            for other in {t for _, t, h in rows if h == host}
        ]
        doc_freqs = {
            line: sum(normalize_line(line) in lines for lines in host_docs)
            for line in text.split("\n")
        }
        boilerplate = {
            line
            for line, n in doc_freqs.items()
            if n > 6 or (n >= 3 and 100 * n > 50 * len(host_docs))
        }
        n_words, *_, base_failed = reference_quality_signals(text)
        n_words_left = sum(
            len(split_words(line))
            for line in text.split("\n")
            if line not in boilerplate
        )
        too_short = n_words_left < n_words and (
            n_words_left < 10 or 100 * n_words_left < 25 * n_words
        )
        expected.append(
            (doc_id, n_words_left, base_failed, not base_failed and not too_short)
        )
    assert sum(not failed and not kept for *_, failed, kept in expected) > 10
    result = judge_documents(documents(spark, rows), rules=RULES)
    assert_rows_equal(
        result.select("doc_id", "n_words_left", "base_failed", "kept"), expected
    )
