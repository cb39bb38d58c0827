"""Test the positional index against a brute-force scan, using synthetic documents and benchmark items."""

import random
import re

import pytest

from filingwake.llm import phrase_index
from filingwake.llm.__main__ import main
from filingwake.llm.decontamination import (
    contamination_in,
    drop_contaminated,
    find_contamination,
    find_leaked_items,
    remove_contaminated_passages,
)
from filingwake.llm.phrase_index import PhraseIndex
from tests.llm import corpus
from tests.llm.corpus import documents, lower_ascii, random_text
from tests.support import assert_rows_equal, plan_nodes, inject_write_failure

QUESTION = (
    "Which of these 12 rivers flows north, and why does it never freeze in winter?"
)
WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def reference_tokenize(text):
    return WORD_PATTERN.findall(lower_ascii(text))


def find_phrase_matches(words, phrase, slop):
    """Yield (start, end, skipped word count) for the shortest match at each start position."""
    for start in (pos for pos, word in enumerate(words) if word == phrase[0]):
        remaining = list(phrase)
        for end, word in enumerate(
            words[start : start + len(phrase) + slop], start + 1
        ):
            if word == remaining[0] and not (remaining := remaining[1:]):
                yield start, end, end - start - len(phrase)
                break


def reference_contamination(rows, items, width=10, slop=2):
    item_ids_by_phrase = {}
    for item_id, text in items:
        words = reference_tokenize(text)
        for start in range(max(len(words) - width + 1, min(len(words), 1))):
            item_ids_by_phrase.setdefault(
                tuple(words[start : start + width]), set()
            ).add(item_id)
    for doc_id, text in rows:
        words = reference_tokenize(text)
        matches = [
            (*match, ids)
            for phrase, ids in item_ids_by_phrase.items()
            for match in find_phrase_matches(words, phrase, slop)
        ]
        spans = sorted(
            (start, end) for start, end, n_skipped, _ in matches if not n_skipped
        )
        item_ids = sorted(
            {
                str(matched_id)
                for *_, n_skipped, ids in matches
                if not n_skipped
                for matched_id in ids - {None}
            }
        )
        exact_positions = {pos for span in spans for pos in range(*span)}
        near_positions = {
            pos for start, end, *_ in matches for pos in range(start, end)
        }
        span_structs = [{"start": start, "end": end} for start, end in spans]
        yield doc_id, len(words), span_structs, len(exact_positions), item_ids, bool(
            exact_positions
        ), len(near_positions)


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def contaminated_corpus():
    rng = random.Random(3)
    passage = random_text(rng, 40)
    items = [
        (9, QUESTION),
        (10, QUESTION),
        (10, "one"),
        (100, passage),
        (None, "No id here"),
        (2, None),
        (3, "?!"),
    ]
    items += [
        (4, "ab AB ab"),
        (5, "ÀÉ \U0001f600"),
        (6, "never seen anywhere"),
        (9, QUESTION),
    ]
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        *(random_text(rng, 80) for _ in range(30)),
        f"{random_text(rng, 30_000)} {passage}",
    ]
    texts += [
        f"{random_text(rng, 5)} {passage[rng.randrange(150) :]}" for _ in range(20)
    ]
    texts += [
        QUESTION.upper(),
        QUESTION.replace(" ", "_\n"),
        QUESTION.replace("north", "due north"),
    ]
    texts += ["no ID here", "àé"]
    # Split a window across two consecutive documents; matches must not cross the boundary.
    texts += [QUESTION[:30], QUESTION[30:]]
    return [*enumerate(texts), (None, QUESTION), (7, QUESTION), (7, QUESTION)], items


def test_contamination_matches_brute_force(spark):
    rows, items = contaminated_corpus()
    docs_df = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    expected = list(reference_contamination(rows, items))
    assert {(row[5], row[6] > row[3]) for row in expected} >= {
        (True, False),
        (False, True),
        (False, False),
    }
    assert_rows_equal(
        find_contamination(docs_df, make_benchmark_df(spark, items)), expected
    )


def test_small_segment_block_and_step_sizes_do_not_change_results(
    spark, keys_are_hot, monkeypatch
):
    monkeypatch.setattr(phrase_index, "PHRASES_PER_BLOCK", 15)
    monkeypatch.setattr(phrase_index, "CANDIDATES_PER_STEP", 10)
    rows, items = contaminated_corpus()
    result_df = find_contamination(
        documents(spark, rows), make_benchmark_df(spark, items), segment_bytes=4000
    )
    assert_rows_equal(result_df, reference_contamination(rows, items))


@pytest.mark.parametrize("slop", [0, 1, 4])
def test_finds_all_phrase_matches_with_small_vocabulary(spark, tmp_path, slop):
    rng = random.Random(slop)
    rows = [
        (doc_id, " ".join(rng.choices("abcd", [9, 5, 2, 1], k=rng.randrange(40))))
        for doc_id in range(60)
    ]
    phrases = {" ".join(rng.choices("abcde", k=rng.randint(1, 6))) for _ in range(80)}
    index = PhraseIndex.build(documents(spark, rows), f"{tmp_path}/index")
    result_df = index.find(
        spark.createDataFrame([(phrase,) for phrase in phrases], "phrase string"), slop
    )
    expected = [
        (doc_id, phrase, *match)
        for doc_id, text in rows
        for phrase in phrases
        for match in find_phrase_matches(text.split(), phrase.split(), slop)
    ]
    assert_rows_equal(result_df.drop("document"), expected)


def test_saved_index_can_be_queried_with_new_benchmark(spark, tmp_path):
    rows, _ = contaminated_corpus()
    PhraseIndex.build(documents(spark, rows), f"{tmp_path}/index")
    items = [(1, "these 12 rivers flow south")]
    result_df = contamination_in(
        PhraseIndex.load(spark, f"{tmp_path}/index"),
        make_benchmark_df(spark, items),
        3,
        0,
    )
    assert_rows_equal(result_df, reference_contamination(rows, items, 3, 0))


def reference_leaks(rows, items, width=10):
    docs = [
        (doc_id, f" {' '.join(reference_tokenize(text))} ") for doc_id, text in rows
    ]
    for item_id, text in items:
        words, leaked_positions, doc_ids_per_window = (
            reference_tokenize(text),
            set(),
            [[]],
        )
        for start in range(max(len(words) - width + 1, min(len(words), 1))):
            window = words[start : start + width]
            if doc_ids := [
                doc_id
                for doc_id, normalized_text in docs
                if f" {' '.join(window)} " in normalized_text
            ]:
                leaked_positions.update(range(start, start + len(window)))
                doc_ids_per_window.append(doc_ids)
        min_doc_id = min(
            (
                doc_id
                for doc_ids in doc_ids_per_window
                for doc_id in doc_ids
                if doc_id is not None
            ),
            default=None,
        )
        item_id_str = None if item_id is None else str(item_id)
        yield item_id_str, len(words), len(leaked_positions), bool(
            leaked_positions
        ), max(map(len, doc_ids_per_window)), min_doc_id


def reference_span_removal(rows, items):
    for (doc_id, text), (_, _, spans, *_) in zip(
        rows, reference_contamination(rows, items), strict=True
    ):
        words = list(WORD_PATTERN.finditer(lower_ascii(text)))
        removed_positions = {
            pos
            for span in spans
            for pos in range(words[span["start"]].start(), words[span["end"] - 1].end())
        }
        yield doc_id, text and "".join(
            char for pos, char in enumerate(text) if pos not in removed_positions
        )


def test_leaked_items_match_brute_force(spark, keys_are_hot):
    rows, items = contaminated_corpus()
    items += [(200 + i, f"{QUESTION} Give {i} reasons.") for i in range(12)]
    expected = list(reference_leaks(rows, items))
    assert any(0 < n_leaked < n_words for _, n_words, n_leaked, *_ in expected)
    result_df = find_leaked_items(
        documents(spark, rows),
        corpus.with_colliding_columns(make_benchmark_df(spark, items)),
    )
    assert_rows_equal(result_df, expected)


def test_passage_removal_avoids_shuffle_and_preserves_other_data(spark, tmp_path):
    rows, items = contaminated_corpus()
    corpus.with_colliding_columns(documents(spark, rows)).write.parquet(
        f"{tmp_path}/docs"
    )
    docs_df = spark.read.parquet(f"{tmp_path}/docs")
    result_df = remove_contaminated_passages(docs_df, make_benchmark_df(spark, items))
    assert "Exchange" not in [node.nodeName() for node in plan_nodes(result_df)]
    assert_rows_equal(
        result_df.select("doc_id", "text"), reference_span_removal(rows, items)
    )
    corpus.assert_colliding_columns_preserved(result_df, docs_df)


def test_drop_contaminated_handles_null_ids_duplicate_rows_and_colliding_columns(spark):
    clean_rows = [(None, "clean"), (1, None), (2, ""), (3, "clean"), (3, "clean")]
    docs_df = corpus.with_colliding_columns(
        documents(spark, [*clean_rows, (None, QUESTION), (3, QUESTION), (4, QUESTION)])
    )
    result_df = drop_contaminated(
        docs_df,
        corpus.with_colliding_columns(make_benchmark_df(spark, [(1, QUESTION)])),
    )
    assert_rows_equal(result_df.select("doc_id", "text"), clean_rows)
    corpus.assert_colliding_columns_preserved(result_df, docs_df)


@pytest.mark.parametrize(
    "rows, items",
    [([], [(1, QUESTION)]), ([(1, QUESTION)], []), ([(1, None)], [(1, QUESTION)])],
    ids=["no documents", "no items", "no words"],
)
def test_empty_input(spark, rows, items):
    input_dfs = documents(spark, rows), make_benchmark_df(spark, items)
    assert_rows_equal(
        find_contamination(*input_dfs), reference_contamination(rows, items)
    )
    assert_rows_equal(find_leaked_items(*input_dfs), reference_leaks(rows, items))
    assert_rows_equal(
        remove_contaminated_passages(*input_dfs).select("doc_id", "text"), rows
    )


def test_incremental_index_matches_brute_force_after_failed_write(
    spark, tmp_path, monkeypatch
):
    (rows, items), path = contaminated_corpus(), f"{tmp_path}/index"
    PhraseIndex.build(documents(spark, rows[::3]), path, 500)
    PhraseIndex.add(documents(spark, []), path, "nothing")
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        inject_write_failure(patch, "batch=second")
        PhraseIndex.add(documents(spark, rows[1::3]), path, "second", 500)
    for batch_name, batch_rows in [
        ("second", rows[1::3]),
        ("week 3/*", rows[2::3]),
        ("second", rows[1::3]),
    ]:
        index = PhraseIndex.add(documents(spark, batch_rows), path, batch_name, 500)
    assert_rows_equal(
        contamination_in(index, make_benchmark_df(spark, items)),
        reference_contamination(rows, items),
    )
    batch_df = (
        PhraseIndex.load(spark, path, "week 3/*")
        .documents()
        .select("doc_id", "n_words")
    )
    assert_rows_equal(
        batch_df,
        [(doc_id, len(reference_tokenize(text))) for doc_id, text in rows[2::3]],
    )


def test_cli_indexes_two_batches_and_searches_one(spark, tmp_path):
    make_benchmark_df(spark, [(1, QUESTION)]).write.parquet(f"{tmp_path}/items")
    batches = {"old": [(1, QUESTION)], "new": [(2, f"Quiz: {QUESTION}"), (3, "clean")]}
    for batch_name, rows in batches.items():
        documents(spark, rows).write.parquet(f"{tmp_path}/{batch_name}")
        main(
            [
                "index",
                f"{tmp_path}/{batch_name}",
                f"{tmp_path}/index",
                "--batch",
                batch_name,
            ]
        )
    options = ["--benchmark", f"{tmp_path}/items", "--batch", "new"]
    main(["indexed-contamination", f"{tmp_path}/index", f"{tmp_path}/found", *options])
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/found"),
        reference_contamination(batches["new"], [(1, QUESTION)]),
    )
