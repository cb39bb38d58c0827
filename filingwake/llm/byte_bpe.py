"""Byte-level BPE encoding and decoding of Arrow batches with the `tokenizers` library.

Special tokens are never added, and special-token strings in the input are encoded as ordinary text. A null
text or id list is treated as empty. Rows are processed independently, so null or duplicate document ids
pass through. Texts are never truncated, and empty input produces empty output.
"""

import base64
import json
from collections.abc import Iterator, Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8
from pyspark.sql.types import StructType
from tokenizers import Tokenizer, models, pre_tokenizers

from filingwake.llm import arrays
from filingwake.llm.staging import select_text_bytes

# Limits of each Python worker's token id cache: number of words, and bytes per word.
CACHED_WORDS = 500_000
MAX_CACHED_WORD_BYTES = 32

_WORDS_PER_RUN = 64

# Bytes that map to themselves in a byte-level vocabulary: the printable Latin-1 characters.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


def byte_to_code_point_map() -> dict[int, int]:
    """Map each byte to its vocabulary code point. Non-printable bytes get consecutive code points from 256."""
    non_printable = (byte for byte in range(256) if byte not in _PRINTABLE_BYTES)
    return {byte: byte for byte in _PRINTABLE_BYTES} | {
        byte: 256 + index for index, byte in enumerate(non_printable)
    }


def load_vocabulary(path: str) -> str:
    """Load a `tokenizers` file or a `.tiktoken` rank file and return the tokenizer as JSON.

    The file is read on the driver. Ranks are applied to the matches of the standard byte-level
    split pattern, and any two tokens may merge if their concatenation has a rank.
    """
    if not path.endswith(".tiktoken"):
        return _validate_tokenizer_config(
            json.loads(Path(path).read_text(encoding="utf-8"))
        )
    code_points = byte_to_code_point_map()
    lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
    ranks = {
        base64.b64decode(token).decode("latin-1").translate(code_points): int(rank)
        for token, rank in lines
    }
    merges = [
        (token[:split_at], token[split_at:])
        for token in sorted(ranks, key=ranks.get)
        for split_at in range(1, len(token))
        if token[:split_at] in ranks and token[split_at:] in ranks
    ]
    tokenizer = Tokenizer(models.BPE(ranks, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    return tokenizer.to_str()


def _validate_tokenizer_config(config: dict) -> str:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    is_standard = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    modifies_text = config.get("normalizer") or pre_tokenizer.get("add_prefix_space")
    if (
        not is_standard
        or modifies_text
        or not all(token["special"] for token in config["added_tokens"])
    ):
        raise ValueError(
            "Expected a byte-level tokenizer with the standard split that leaves the text unchanged."
        )
    return json.dumps(config | {"truncation": None, "padding": None})


class Codec:
    """Process-local BPE encoder and decoder with a word-level cache."""

    def __init__(self, vocabulary: str):
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._tokenizer.encode_special_tokens = True
        tokens = {
            token_id: token
            for token, token_id in self._tokenizer.get_vocab(
                with_added_tokens=False
            ).items()
        }
        to_byte = {
            code_point: byte for byte, code_point in byte_to_code_point_map().items()
        }
        id_to_bytes = {
            token_id: token.translate(to_byte).encode("latin-1")
            for token_id, token in tokens.items()
        }
        id_to_bytes |= {
            token_id: str(token).encode()
            for token_id, token in self._tokenizer.get_added_tokens_decoder().items()
        }
        self.n_ids = max(id_to_bytes) + 1
        # The extra entry after the last id is the fallback for out-of-vocabulary ids.
        unknown = "\N{REPLACEMENT CHARACTER}".encode()
        self._bytes = pa.array(
            [id_to_bytes.get(token_id, unknown) for token_id in range(self.n_ids + 1)],
            pa.large_binary(),
        )
        self._lengths = pc.binary_length(self._bytes).to_numpy()
        whitespace_end_bytes = [
            char.encode()[-1] for char in map(chr, range(0x3001)) if char.isspace()
        ]
        self._may_end_space = np.isin(np.arange(256), whitespace_end_bytes)
        self._cache: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text to token ids. The texts must be valid UTF-8.

        Texts are split into words at boundaries that no match of the split pattern can cross, so
        each distinct word, including its leading whitespace, is tokenized only once.
        """
        data, offsets = arrays.flatten(texts)
        is_boundary = self._safe_cuts(data)
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = arrays.binary_array(data, word_offsets).dictionary_encode()
        word_tokens = pa.array(
            list(map(self._cache.get, _to_bytes_list(words.dictionary))),
            pa.large_binary(),
        )
        is_cache_miss = word_tokens.is_null()
        word_tokens = pc.replace_with_mask(
            word_tokens,
            is_cache_miss,
            self._learn(words.dictionary.filter(is_cache_miss)),
        )
        packed_ids, packed_offsets = arrays.flatten(word_tokens.take(words.indices))
        return arrays.list_array(
            packed_ids.view(np.int32),
            packed_offsets[np.searchsorted(word_offsets, offsets)] // 4,
        )

    def _safe_cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of safe split offsets: where a whitespace run starts or punctuation follows a letter."""
        prev_bytes, next_bytes = data[:-1], data[1:]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (
            (prev_bytes - np.uint8(ord("a")) < 26)
            & (next_bytes >= ord("!"))
            & (next_bytes <= ord("/"))
        )
        whitespace_indices = np.flatnonzero(
            (next_bytes == ord(" ")) | (next_bytes == ord("\n"))
        )
        is_boundary[whitespace_indices + 1] = ~self._may_end_space[
            prev_bytes[whitespace_indices]
        ]
        return is_boundary

    def _learn(self, words: pa.Array) -> pa.Array:
        """Tokenize and cache words, returning their ids packed as bytes. Words are concatenated into runs where safe."""
        data, offsets = arrays.flatten(words)
        is_run_boundary = ~self._safe_cuts(data)[offsets]
        is_run_boundary[::_WORDS_PER_RUN] = True
        runs = (
            arrays.binary_array(data, offsets[is_run_boundary])
            .cast(pa.large_string())
            .to_pylist()
        )
        encodings = (
            self._tokenizer.encode_batch_fast([run], add_special_tokens=False)[0]
            for run in runs
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int32
        )
        packed_ids = arrays.binary_array(
            ids,
            np.searchsorted(arrays.lengths_to_offsets(self._lengths[ids]), offsets) * 4,
        )
        to_cache = np.flatnonzero(np.diff(offsets) <= MAX_CACHED_WORD_BYTES)[
            : CACHED_WORDS - len(self._cache)
        ]
        self._cache.update(
            zip(
                _to_bytes_list(words.take(to_cache)),
                _to_bytes_list(packed_ids.take(to_cache)),
                strict=True,
            )
        )
        return packed_ids

    def decode(self, id_lists: pa.ListArray) -> pa.BinaryArray:
        """Decode each id list to raw bytes. Tokens are concatenated before any UTF-8 decoding."""
        data, token_offsets, list_offsets = self._spell(id_lists)
        return arrays.binary_array(data, token_offsets[list_offsets]).cast(pa.binary())

    def character_spans(self, id_lists: pa.ListArray) -> pa.ListArray:
        """Return each token's start and end in its text, in code points. Tokens that split a character overlap."""
        data, token_offsets, list_offsets = self._spell(id_lists)
        char_offsets = arrays.lengths_to_offsets(arrays.utf8_start_mask(data))
        text_starts = np.repeat(
            char_offsets[token_offsets[list_offsets[:-1]]], np.diff(list_offsets)
        )
        bounds = [
            char_offsets[token_offsets[:-1] + 1] - 1 - text_starts,
            char_offsets[token_offsets[1:]] - text_starts,
        ]
        spans = pa.StructArray.from_arrays(
            [bound.astype(np.int32) for bound in bounds], ["start", "end"]
        )
        return arrays.list_array(spans, list_offsets)

    def _spell(
        self, id_lists: pa.ListArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        token_bytes = self._bytes.take(np.minimum(ids.view(np.uint32), self.n_ids))
        return *arrays.flatten(token_bytes), arrays.lengths_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        )


def _to_bytes_list(values: pa.Array) -> list[bytes]:
    return values.to_numpy(zero_copy_only=False).tolist()


class BroadcastCodec:
    """Broadcast vocabulary whose codec is built once per Python worker and reused across tasks."""

    def __init__(self, spark: SparkSession, vocabulary: str):
        self._shared = spark.sparkContext.broadcast({"vocabulary": vocabulary})

    def get(self) -> Codec:
        """Return this worker's codec, creating it on first use."""
        worker_state = self._shared.value
        if "codec" not in worker_state:
            worker_state["codec"] = Codec(worker_state["vocabulary"])
        return worker_state["codec"]


def select_valid_text_bytes(docs: DataFrame, *carried: str) -> DataFrame:
    """Apply `select_text_bytes` after replacing invalid UTF-8 with U+FFFD."""
    return select_text_bytes(
        docs.select("doc_id", make_valid_utf8("text").alias("text"), *carried), *carried
    )


def encode_documents(
    docs: DataFrame,
    vocabulary: str,
    offsets: bool = False,
    decoded: bool = False,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Tokenize each row's `text` with a vocabulary from `load_vocabulary`, returning `doc_id` and `ids`.

    Optionally adds the character `offsets` of the tokens, the bytes `decoded` from the ids, and the
    pass-through columns of `docs` listed in `carried`.
    """
    broadcast_codec = BroadcastCodec(docs.sparkSession, vocabulary)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_size(batches, "text"):
            codec = broadcast_codec.get()
            columns = {"doc_id": batch["doc_id"], "ids": codec.encode(batch["text"])}
            if offsets:
                columns["offsets"] = codec.character_spans(columns["ids"])
            if decoded:
                columns["decoded"] = codec.decode(columns["ids"])
            yield pa.record_batch(columns | {name: batch[name] for name in carried})

    optional_ddl = (
        ", offsets array<struct<start int, end int>>" * offsets
        + ", decoded binary" * decoded
    )
    schema = [
        *StructType.fromDDL(f"doc_id long, ids array<int>{optional_ddl}"),
        *(docs.schema[name] for name in carried),
    ]
    return select_valid_text_bytes(docs, *carried).mapInArrow(
        encode_batches, StructType(schema)
    )


def decode_documents(tokens: DataFrame, vocabulary: str) -> DataFrame:
    """Decode each row's `ids`, returning `doc_id`, the exact `decoded` bytes, and those bytes as `text`.

    Characters split across tokens are reassembled. Truncated characters and null or unknown ids
    become U+FFFD.
    """
    broadcast_codec = BroadcastCodec(tokens.sparkSession, vocabulary)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "decoded": broadcast_codec.get().decode(batch["ids"]),
                }
            )

    ids_df = tokens.select(
        col("doc_id").cast("long"), col("ids").try_cast("array<int>").alias("ids")
    )
    decoded_df = ids_df.mapInArrow(decode_batches, "doc_id long, decoded binary")
    return decoded_df.withColumn("text", make_valid_utf8(col("decoded").cast("string")))
