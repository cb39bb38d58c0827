"""Test byte-level BPE against tiktoken and Hugging Face tokenizers, and test token store round trips."""

import base64
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from filingwake.llm import byte_bpe
from filingwake.llm.byte_bpe import (
    Codec,
    decode_documents,
    encode_documents,
    load_vocabulary,
)
from filingwake.llm.jobs import RANKS_FILE, TOKENIZER_FILE
from filingwake.llm.token_store import (
    ShardReader,
    ShardWriter,
    read_token_store,
    to_planes,
    write_token_store,
)
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text
from tests.support import assert_rows_equal

# Standard pre-tokenization regex for byte-level BPE.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
TEXT_FRAGMENTS = [
    *" \n\t\r\xa0\x85\u2003\u3000\u180e\x1f\x00àÅ漢\U0001f600'.1",
    "'s",
    "the",
    "'LL",
    "<|endoftext|>",
    "  ",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join), max_size=4
)


@pytest.fixture(scope="module")
def vocabulary(tokenizer_dir):
    return load_vocabulary(f"{tokenizer_dir}/{RANKS_FILE}")


@pytest.fixture(scope="module")
def codec(vocabulary):
    return Codec(vocabulary)


@pytest.fixture(scope="module")
def by_ranks(tokenizer_dir):
    lines = map(bytes.split, Path(tokenizer_dir, RANKS_FILE).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def whole_text_tokenizer(tokenizer_dir):
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/{TOKENIZER_FILE}")
    tokenizer.encode_special_tokens = True
    return tokenizer


@settings(max_examples=500, deadline=None)
@given(texts=TEXTS)
def test_codec_round_trips_and_matches_reference_ids_and_offsets(
    codec, by_ranks, whole_text_tokenizer, texts
):
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [by_ranks(text) for text in texts]
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]
    spans = [
        [(span["start"], span["end"]) for span in row]
        for row in codec.character_spans(ids).to_pylist()
    ]
    assert spans == [whole_text_tokenizer.encode(text).offsets for text in texts]


def test_full_cache_does_not_affect_encoding(vocabulary, by_ranks, monkeypatch):
    monkeypatch.setattr(byte_bpe, "CACHED_WORDS", 10)
    codec = Codec(vocabulary)
    text = random_text(random.Random(1), 2000)
    assert [codec.encode(pa.array([text]))[0].as_py() for _ in range(2)] == [
        by_ranks(text)
    ] * 2


def test_rejects_unsupported_tokenizer_types(tokenizer_dir):
    with pytest.raises(ValueError):
        load_vocabulary(f"{tokenizer_dir}/word_bpe_49k.json")


def test_documents_round_trip_through_token_ids(spark, vocabulary, by_ranks):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, random_text(random.Random(2), 300_000)),
        (3, "one"),
    ]
    encoded = encode_documents(
        corpus.with_colliding_columns(documents(spark, rows)), vocabulary, offsets=True
    )
    assert_rows_equal(
        encoded.select("doc_id", "ids"),
        [(doc_id, by_ranks(text or "")) for doc_id, text in rows],
    )
    decoded = decode_documents(encoded, vocabulary).select("doc_id", "text")
    assert_rows_equal(decoded, [(doc_id, text or "") for doc_id, text in rows])


def test_truncated_characters_and_unknown_ids_are_replaced(spark, vocabulary, by_ranks):
    ids = by_ranks("a漢")
    tokens = spark.createDataFrame(
        enumerate([ids, ids[:-1], [-1, None, 2**40], None]),
        "doc_id long, ids array<long>",
    )
    expected = enumerate(["a漢", "a\ufffd", "\ufffd" * 3, ""])
    assert_rows_equal(
        decode_documents(tokens, vocabulary).select("doc_id", "text"), expected
    )


def test_byte_and_bit_planes_match_known_values():
    ids = np.array([0x0103, 0x0201], "<u2")
    assert to_planes(ids, 8).tolist() == [[3, 1], [1, 2]]
    assert (to_planes(ids, 1)[:, 0] >> 6).tolist() == [
        0b11,
        0b10,
        *[0] * 6,
        0b10,
        0b01,
        *[0] * 6,
    ]


@pytest.mark.parametrize("id_bytes, plane_bits", [(2, 8), (2, 1), (4, 8), (4, 1)])
def test_shard_reader_reads_ranges_and_detects_corruption(id_bytes, plane_bits):
    ids = np.random.default_rng(0).integers(0, min(2**31, 256**id_bytes), 1000)
    sink = pa.BufferOutputStream()
    writer = ShardWriter(sink, id_bytes, 99, plane_bits)
    writer.add(pa.array([None, 4], pa.int64()), ids[:300], np.array([1, 299]))
    writer.add(pa.array([2**63 - 1]), ids[300:], np.array([700]))
    assert writer.finish() == (3, 1000)
    content = sink.getvalue().to_pybytes()

    reader = ShardReader(pa.BufferReader(content))
    assert (reader.doc_id.to_pylist(), reader.offsets.tolist()) == (
        [None, 4, 2**63 - 1],
        [0, 1, 300, 1000],
    )
    for start, end in [(0, 1000), (98, 100), (99, 198), (995, 1000), (0, 0)]:
        assert reader.read(start, end).tolist() == ids[start:end].tolist()

    # Flip one bit to simulate corruption. It must be detected and must not affect other blocks.
    corrupt_reader = ShardReader(
        pa.BufferReader(content[:12] + bytes([content[12] ^ 1]) + content[13:])
    )
    assert corrupt_reader.read(99, 1000).tolist() == ids[99:].tolist()
    with pytest.raises(zstandard.ZstdError):
        corrupt_reader.read(0, 1)
    with pytest.raises(ValueError):
        ShardReader(pa.BufferReader(content[:-1]))


@pytest.mark.parametrize("end_id, plane_bits", [(2, 8), (70_000, 1)])
def test_store_contains_all_documents_in_id_order(
    spark, vocabulary, by_ranks, tmp_path, end_id, plane_bits
):
    rows = corpus.corpus_with_duplicates() + [
        (None, "no id"),
        (777, "# twice #"),
        (777, "# twice #"),
    ]
    docs = corpus.with_colliding_columns(documents(spark, rows))
    path = f"{tmp_path}/a store"
    write_token_store(docs, vocabulary, path, end_id, plane_bits, block_ids=1000)
    # Simulate a partial shard left by a lost executor.
    Path(path, "shards", "000000-unfinished.ids").write_bytes(b"half")
    expected, start = [], 0
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is not None, row[0])):
        expected.append((doc_id, start, [*by_ranks(text or ""), end_id]))
        start += len(expected[-1][2])
    assert_rows_equal(read_token_store(spark, path).drop("ids_crc32"), expected)
    with pytest.raises(FileExistsError):
        write_token_store(docs, vocabulary, path, end_id)


def test_empty_input(spark, vocabulary, tmp_path):
    write_token_store(documents(spark, []), vocabulary, str(tmp_path), 2)
    assert read_token_store(spark, str(tmp_path)).isEmpty()
    assert encode_documents(documents(spark, []), vocabulary).isEmpty()
