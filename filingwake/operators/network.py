"""Embed texts by mean-pooling the hidden states of a pretrained transformer run with ONNX Runtime.

Requires the optional packages `onnxruntime` and `tokenizers` on the executors.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    expr,
    inline,
    lit,
    posexplode,
    size,
    struct,
)

from filingwake.operators.embeddings import BATCH_SIZE


@dataclass(frozen=True)
class NetworkEncoder:
    """Text encoder backed by an ONNX model and its `tokenizer.json`, which must be readable by every executor.

    The model takes input_ids and optionally attention_mask, token_type_ids and position_ids; its first
    output is the last hidden state. `max_tokens` is its context length. Longer texts are split into windows
    of that length and mean-pooled over the tokens of all windows. Padding is excluded from the mean unless
    `include_padding` is set, which pads each text to the longest window in its batch and so makes its
    embedding depend on the other texts in that batch.
    """

    model_path: str
    tokenizer_path: str
    max_tokens: int = 512
    pad_id: int = 0
    batch_size: int = BATCH_SIZE
    include_padding: bool = False

    def embed(self, documents: DataFrame) -> DataFrame:
        """See `Encoder`. Each Python worker loads the model once and runs it on `batch_size` windows at a time."""

        @arrow_udf("array<struct<ids: array<bigint>, n_pooled: int>>")
        def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return self._windows(batches)

        @arrow_udf("array<double>")
        def forward(ids: pa.Array, n_pooled: pa.Array) -> pa.Array:
            batches = batched(
                zip(ids.to_pylist(), n_pooled.to_pylist(), strict=True), self.batch_size
            )
            sums = [
                row
                for batch in batches
                for row in self._summed_states(*zip(*batch, strict=True))
            ]
            return pa.array(sums, pa.list_(pa.float64()))

        key = struct(*documents.drop("text").columns).alias("key")
        windows = documents.select(key, inline(tokenize(coalesce("text", lit("")))))
        sums = posexplode(forward("ids", "n_pooled")).alias("component", "total")
        means = (
            windows.select("key", size("ids").alias("n_tokens"), "n_pooled", sums)
            .groupBy("key", "component")
            .agg(
                expr("sum(n_tokens) AS n_tokens"),
                expr("sum(total) / greatest(sum(n_pooled), 1) AS mean"),
            )
        )
        pooled = means.groupBy("key").agg(
            expr("int(max(n_tokens)) AS token_count"),
            expr("sort_array(collect_list(struct(component, mean))).mean AS embedding"),
        )
        return pooled.select("key.*", "token_count", "embedding")

    def _windows(self, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        """Tokenize each text into one or more windows.

        Each window has its token `ids`, including special tokens, and the number of positions to mean-pool.
        """
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(self.tokenizer_path)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        if (
            max_text_tokens := self.max_tokens
            - tokenizer.num_special_tokens_to_add(False)
        ) < 1:
            raise ValueError(
                "The context must be longer than the tokenizer's special tokens."
            )

        def split_into_windows(text: str) -> list[list[int]]:
            encoding = tokenizer.encode(text, add_special_tokens=False)
            # Truncation moves tokens beyond the first window to `overflowing`, with one entry per window.
            encoding.truncate(max_text_tokens)
            processed = tokenizer.post_process(encoding)
            return [window.ids for window in (processed, *processed.overflowing)]

        for texts in batches:
            rows = []
            for batch in batched(
                map(split_into_windows, texts.to_pylist()), self.batch_size
            ):
                padded_length = (
                    max(len(first) for first, *_ in batch)
                    if self.include_padding
                    else 0
                )
                for first, *rest in batch:
                    rows.append(
                        [
                            (first, max(len(first), padded_length)),
                            *((ids, len(ids)) for ids in rest),
                        ]
                    )
            yield pa.array(
                rows,
                pa.list_(
                    pa.struct({"ids": pa.list_(pa.int64()), "n_pooled": pa.int32()})
                ),
            )

    def _summed_states(
        self, token_ids: tuple[list[int], ...], n_pooled: tuple[int, ...]
    ) -> np.ndarray:
        session = _load_onnx_session(self.model_path)
        positions = np.tile(np.arange(max(*n_pooled, 1)), (len(token_ids), 1))
        attention_mask = positions < np.array([len(ids) for ids in token_ids])[:, None]
        padded_ids = np.full_like(positions, self.pad_id)
        padded_ids[attention_mask] = np.concatenate(token_ids)
        inputs = {
            "input_ids": padded_ids,
            "attention_mask": attention_mask.astype(np.int64),
            "token_type_ids": np.zeros_like(padded_ids),
            "position_ids": positions,
        }
        hidden_states = session.run(
            None, {spec.name: inputs[spec.name] for spec in session.get_inputs()}
        )[0]
        pooling_mask = positions < np.array(n_pooled)[:, None]
        return hidden_states.sum(
            axis=1, where=pooling_mask[:, :, None], dtype=np.float64
        )


@lru_cache(maxsize=1)
def _load_onnx_session(path: str):
    import onnxruntime

    options = onnxruntime.SessionOptions()
    # Spark already runs one task per core.
    options.intra_op_num_threads = 1
    providers = [
        name
        for name in onnxruntime.get_available_providers()
        if name.startswith(("CUDA", "CPU"))
    ]
    return onnxruntime.InferenceSession(path, options, providers=providers)
