"""Test the jobs on the sample Parquet tables and the pipeline on synthetic documents."""

import hashlib
import random
import zlib
from collections import Counter

import duckdb
import pytest
from pyspark.sql.functions import desc, lit
from tokenizers import Tokenizer

import corpus_pipeline
from filingwake.llm import jobs, jobs_sql
from filingwake.llm.__main__ import main
from filingwake.llm.mixing import mix_sources
from filingwake.llm.staging import stage, with_stored_position
from tests.llm import corpus
from tests.llm.corpus import documents, apply_random_edits, random_text
from tests.support import assert_matches_sql, assert_rows_equal, physical_plan, settings


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def stored_ids(stored_texts, tokenizer_dir):
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/{jobs.TOKENIZER_FILE}")
    return {
        doc_id: tokenizer.encode(text, add_special_tokens=False).ids
        for doc_id, text in sorted(stored_texts.items())
    }


@pytest.mark.parametrize(
    "job, sql",
    [
        (jobs.repeated_bytes_report, jobs_sql.REPEATED_BYTES),
        (jobs.repeated_words_report, jobs_sql.REPEATED_WORDS),
        (jobs.document_duplicates, jobs_sql.DOCUMENT_DUPLICATES),
        (jobs.embedding_duplicates, jobs_sql.EMBEDDING_DUPLICATES),
        (jobs.contamination_report, jobs_sql.CONTAMINATION),
        (jobs.source_divergence, jobs_sql.SOURCE_DIVERGENCE),
        (jobs.filter_interactions, jobs_sql.FILTER_INTERACTIONS),
    ],
    ids=[
        "bytes",
        "words",
        "documents",
        "embeddings",
        "contamination",
        "divergence",
        "filters",
    ],
)
def test_job_matches_reference_sql(spark, small_data_dir, job, sql):
    conn = duckdb.connect()
    for name in ("documents", "embeddings", "benchmark", "labels"):
        conn.read_parquet(f"{small_data_dir}/{name}.parquet").create_view(name)
    assert_matches_sql(job(spark, small_data_dir), conn, sql)


def test_source_mix_prunes_text_column(spark, small_data_dir, stored_texts):
    mix_df = jobs.source_mix(spark, small_data_dir)
    assert "text" not in physical_plan(mix_df)
    assert_rows_equal(mix_df.select("doc_id"), [(doc_id,) for doc_id in stored_texts])


def test_quality_report_keeps_only_passing_documents(
    spark, small_data_dir, stored_texts
):
    report_rows = jobs.quality_report(spark, small_data_dir).collect()
    assert len(report_rows) == len(stored_texts)
    assert {(row.base_failed, row.kept) for row in report_rows} == {
        (True, False),
        (False, True),
    }


def test_cli_encode_decode_round_trip(
    spark, small_data_dir, stored_texts, tokenizer_dir, tmp_path
):
    vocab_args = ["--vocabulary", f"{tokenizer_dir}/{jobs.TOKENIZER_FILE}"]
    main(
        [
            "encode",
            f"{small_data_dir}/documents.parquet",
            f"{tmp_path}/ids",
            *vocab_args,
        ]
    )
    main(["decode", f"{tmp_path}/ids", f"{tmp_path}/texts", *vocab_args])
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/texts").select("doc_id", "text"),
        stored_texts.items(),
    )


def test_cli_decontaminate_accepts_benchmark_table(spark, small_data_dir, tmp_path):
    docs_path, benchmark_path = (
        f"{small_data_dir}/{name}.parquet" for name in ("documents", "benchmark")
    )
    main(
        ["decontaminate", docs_path, f"{tmp_path}/clean", "--benchmark", benchmark_path]
    )
    clean_df = jobs.contamination_report(spark, small_data_dir).where(
        "not contaminated"
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/clean").select("doc_id"),
        clean_df.select("doc_id"),
    )


def test_round_trip_report(
    spark, small_data_dir, stored_texts, stored_ids, tokenizer_dir
):
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/{jobs.TOKENIZER_FILE}")
    expected = []
    for doc_id, ids in stored_ids.items():
        text = stored_texts[doc_id]
        end_offsets = {
            end for _, end in tokenizer.encode(text, add_special_tokens=False).offsets
        }
        expected.append(
            (
                doc_id,
                len(ids),
                sha256(" ".join(map(str, ids))),
                sha256(text),
                len(text),
                len(ids) - len(end_offsets),
            )
        )
    assert any(n_split_tokens for *_, n_split_tokens in expected)
    assert_rows_equal(jobs.round_trip_report(spark, small_data_dir), expected)


def test_token_store_report(spark, small_data_dir, stored_ids):
    expected, offset = [], 0
    for doc_id, ids in stored_ids.items():
        checksum = zlib.crc32(
            b"".join(token_id.to_bytes(4, "little") for token_id in [*ids, 2])
        )
        expected.append((doc_id, offset, len(ids) + 1, checksum))
        offset += len(ids) + 1
    assert_rows_equal(jobs.token_store_report(spark, small_data_dir), expected)


def test_language_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, small_data_dir, stored_texts
):
    held_out = (
        jobs.language_model_scores(spark, small_data_dir).where("held_out").collect()
    )
    assert {row.doc_id for row in held_out} == {
        doc_id for doc_id in stored_texts if zlib.crc32(b"%d" % doc_id) % 5 == 1
    }
    assert sum(row.score for row in held_out) > 0.98 * sum(
        row.base_score for row in held_out
    )


def test_each_pipeline_stage_produces_expected_output(spark, tokenizer_dir):
    rng = random.Random(9)
    texts = [random_text(rng, 120) for _ in range(80)]
    rows = [
        (doc_id, text, "ab"[doc_id % 2] if doc_id < 14 else "hot")
        for doc_id, text in enumerate(texts)
    ]
    unique_prefix = random_text(rng, 90)
    rows += [
        (100, None, "a"),
        (101, "buy now " * 30, "a"),
        (102, apply_random_edits(rng, texts[0], 1), "a"),
    ]
    rows += [
        (103, f"{unique_prefix}|{texts[1][:400]}", "a"),
        (None, random_text(rng, 40), None),
    ]
    docs_df = corpus.with_colliding_columns(documents(spark, rows)).withColumn(
        "n_chars", lit(0).cast("long")
    )

    stage_dfs = [docs_df]
    for _, function in corpus_pipeline.STAGES:
        stage_dfs.append(stage(function(spark, stage_dfs[-1], "unused")))
    for result_df in stage_dfs[1:-1]:
        corpus.assert_colliding_columns_preserved(result_df, docs_df)
    filtered, deduplicated, trimmed, mixed, encoded = (
        {row.doc_id: row for row in df.collect()} for df in stage_dfs[1:]
    )

    assert filtered.keys() == {doc_id for doc_id, _, _ in rows} - {100, 101}
    assert deduplicated.keys() == trimmed.keys() == filtered.keys() - {102}
    assert [trimmed[doc_id].text for doc_id in range(80)] == texts
    assert (trimmed[103].text, trimmed[103].n_chars) == (
        f"{unique_prefix}|",
        len(unique_prefix) + 1,
    )
    assert mixed == trimmed
    assert {doc_id: row.decoded_sha256 for doc_id, row in encoded.items()} == {
        k: sha256(r.text) for k, r in mixed.items()
    }


def test_encoding_preserves_source_mix_order(spark, tokenizer_dir):
    rng = random.Random(6)
    docs_df = documents(
        spark,
        [
            (doc_id, random_text(rng, rng.randint(1, 300)), "aab"[doc_id % 3])
            for doc_id in range(200)
        ],
    )
    mix_order_df = mix_sources(docs_df).select("slot", "place", "document.doc_id")
    expected = [row.doc_id for row in sorted(mix_order_df.collect())]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        mixed_df = stage(corpus_pipeline.mix_to_weights(spark, docs_df, "unused"))
    assert [row.doc_id for row in mixed_df.collect()] != expected
    encoded_df = corpus_pipeline.encode_tokens(spark, mixed_df, "unused")
    assert "hashpartitioning" not in physical_plan(encoded_df)
    assert_rows_equal(
        encoded_df.select("position", "doc_id"), list(enumerate(expected))
    )


@pytest.mark.parametrize(
    "prepare", [stage, lambda df: df], ids=["stored", "not stored"]
)
def test_assigns_positions_to_edge_case_rows_without_broadcast(
    spark, keys_are_hot, prepare
):
    rows = [
        (None, None),
        (4, ""),
        (4, ""),
        *((doc_id, "x" * doc_id) for doc_id in range(90, 0, -1)),
    ]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr(
        "*", "1 as _metadata", "2 as position"
    )
    assert_rows_equal(
        with_stored_position(prepare(docs_df), "doc_id", "text"),
        [(*row, pos) for pos, row in enumerate(rows)],
    )


def test_pipeline_handles_empty_input(spark, tmp_path, tokenizer_dir):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


@pytest.mark.parametrize(
    "name, function", corpus_pipeline.STAGES, ids=dict(corpus_pipeline.STAGES)
)
def test_each_stage_handles_null_long_and_duplicate_rows(
    spark, tokenizer_dir, name, function
):
    rng = random.Random(12)
    clean_rows = [
        (1, random_text(rng, 60_000), "a"),
        *[(2, random_text(rng, 50), "b")] * 2,
        (None, random_text(rng, 50), None),
    ]
    empty_text_rows = [(3, None, "a"), (4, "", "a")]
    result_df = function(
        spark, documents(spark, clean_rows + empty_text_rows), "unused"
    )
    if name == "byte_bpe":
        expected = [
            (doc_id, len(text or ""), sha256(text or ""))
            for doc_id, text, _ in clean_rows + empty_text_rows
        ]
        assert_rows_equal(
            result_df.select("doc_id", "n_chars", "decoded_sha256"), expected
        )
    else:
        assert_rows_equal(
            result_df,
            clean_rows if name == "quality_rules" else clean_rows + empty_text_rows,
        )


def test_pipeline_samples_sources_by_given_weights(spark, tmp_path, tokenizer_dir):
    rng = random.Random(13)
    rows = [(doc_id, random_text(rng, 30), "aab"[doc_id % 3]) for doc_id in range(48)]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    encoded_df = corpus_pipeline.run(spark, str(tmp_path), {"a": 1, "b": 2})
    assert Counter(rows[row.doc_id][2] for row in encoded_df.collect()) == {
        "a": 8,
        "b": 16,
    }


def test_positions_follow_sort_order(spark):
    docs_df = stage(documents(spark, [(doc_id, "x") for doc_id in range(50)])).orderBy(
        desc("doc_id")
    )
    assert_rows_equal(
        with_stored_position(docs_df, "doc_id"), [(49 - pos, pos) for pos in range(50)]
    )
