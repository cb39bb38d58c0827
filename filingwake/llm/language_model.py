"""Score documents with a GRU language model trained on the corpus itself.

Tokens are the words of a text, with ASCII letters lowercased, followed by one end token. The most frequent
words have their own symbol in the model vocabulary. Any other word's probability is that of its prefix group's
symbol times its smoothed share of that group's training count, so no word is out of vocabulary.

Training runs for one epoch. Documents are hash-partitioned into equal-sized shards; each round trains several
shards in parallel from the same weights and averages the results. Rounds start with one shard and then grow.

A null or empty text consists of only the end token. Every row is a document, even if its id is null or duplicated.
Without training rows the base score is 0 and the model keeps its initial weights. Texts are never
truncated, and empty input produces empty output.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat
from math import ceil, log, log10
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    conv,
    count,
    count_if,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    substring,
    xxhash64,
)

from filingwake.llm import arrays, gru
from filingwake.llm.staging import stage, workspace
from filingwake.operators.skew import salted_join
from filingwake.session import apply_defaults

SMOOTHING = 0.5

# A word's prefix group is its first two bytes modulo this prime.
N_GROUPS = 251
_FIRST_GROUP_ID = gru.END + 1
_FIRST_WORD_ID = _FIRST_GROUP_ID + N_GROUPS

_MAX_COMMON_WORD_BYTES = 64
_ROUND_GROWTH_FACTOR = 6
_WEIGHTS_PER_BLOCK = 256
_WORD_COUNT_FLUSH_SIZE = 2**20
_SCORING_BATCH_BYTES = 2**22


@dataclass(frozen=True)
class ModelSettings:
    """Settings for a GRU with `width` hidden units, trained `window` tokens at a time on shards of about `shard_tokens`.

    If a round has more shards than `max_replicas`, each replica trains on several sequentially. Counts for the
    `common_words` most frequent words are broadcast; the rest are looked up with a join.
    """

    width: int = 16
    window: int = 16
    learning_rate: float = 0.03
    shard_tokens: int = 1_000_000
    max_replicas: int = 4096
    common_words: int = 2**18
    seed: int = 0


DEFAULT_SETTINGS = ModelSettings()


class _Lexicon(NamedTuple):
    """The common words with their training counts, and the smoothed count of each model symbol."""

    words: list[bytes]
    counts: np.ndarray
    n_symbol_words: int
    symbol_mass: np.ndarray


def score_documents(
    docs: DataFrame, held_out: Column, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Train on the rows where `held_out` is false or null, then score every row of `docs`.

    Returns `doc_id`, `held_out`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`,
    `base_score` (log10 probability under the smoothed unigram counts), `score` (log10 probability under
    the GRU) and the GRU's `perplexity`.
    """
    apply_defaults(docs.sparkSession)
    texts = docs.select(
        col("doc_id").cast("long"),
        coalesce(held_out, lit(False)).alias("held_out"),
        col("text").cast("binary"),
    )
    with workspace(docs.sparkSession) as work:
        partial_counts = texts.drop("doc_id").mapInArrow(
            _count_words, "word binary, count long, uses long"
        )
        word_counts = work.stage(
            partial_counts.groupBy("word").agg(
                F.sum("count").alias("count"), F.sum("uses").alias("uses")
            )
        )
        n_documents = texts.where("not held_out").count()
        lexicon, n_words, n_distinct = _build_lexicon(
            word_counts, n_documents, settings
        )
        n_tokens = n_words + n_documents
        vocab_size = n_distinct + (n_documents > 0)

        # Staging makes the generated row ids stable; they distinguish rows with the same doc_id.
        encoded = work.stage(
            _encode(texts, lexicon).withColumn("row", monotonically_increasing_id())
        )
        weights = _fit(encoded.where("not held_out"), lexicon, n_tokens, settings)
        scored = _with_log_likelihood(encoded.drop("rare_words"), weights)
        scored = scored.join(_aggregate_rare_words(encoded, word_counts), "row", "left")
        scored = scored.fillna(0, ["rare_known", "rare_log_counts"])

        log_counts = (
            col("log_counts") + col("rare_log_counts") + log10(n_documents + SMOOTHING)
        )
        score = col("log_likelihood") / log(10) + log_counts - col("log_masses")
        return stage(
            scored.select(
                "doc_id",
                "held_out",
                "n_tokens",
                (col("n_known") + col("rare_known") + int(n_documents > 0)).alias(
                    "n_known"
                ),
                lit(n_tokens).cast("long").alias("train_tokens"),
                (
                    log_counts
                    - col("n_tokens") * log10(n_tokens + SMOOTHING * (vocab_size + 1))
                ).alias("base_score"),
                score.alias("score"),
                F.pow(10.0, -score / col("n_tokens")).alias("perplexity"),
            )
        )


def _tokenize_batch(batch: pa.RecordBatch) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Dictionary-encode a batch's words. Return the dictionary, each token's index into it, and the text offsets."""
    data, offsets = arrays.flatten(batch["text"])
    words = arrays.split_words(arrays.lower_ascii(data), offsets)
    encoded = words.strings().cast(pa.binary()).dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy(), words.offsets


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial word counts: `count` over the training texts and `uses` over all texts."""

    def merge_counts(partial_counts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        totals = pa.Table.from_batches(partial_counts).group_by(
            "word", use_threads=False
        )
        totals = totals.aggregate([("count", "sum"), ("uses", "sum")])
        return totals.rename_columns(["word", "count", "uses"]).to_batches()

    buffer = []
    for batch in arrays.rebatch_by_size(batches, "text"):
        words, codes, offsets = _tokenize_batch(batch)
        is_train = np.repeat(
            ~batch["held_out"].to_numpy(zero_copy_only=False), np.diff(offsets)
        )
        train_counts, total_counts = (
            np.bincount(indices, minlength=len(words))
            for indices in (codes[is_train], codes)
        )
        buffer.append(
            pa.record_batch(
                {"word": words, "count": train_counts, "uses": total_counts}
            )
        )
        if sum(map(len, buffer)) >= _WORD_COUNT_FLUSH_SIZE:
            yield from merge_counts(buffer)
            buffer = []
    if buffer:
        yield from merge_counts(buffer)


def _build_lexicon(
    word_counts: DataFrame, n_documents: int, settings: ModelSettings
) -> tuple[_Lexicon, int, int]:
    """Return the lexicon (words with their own symbol first) and the total and distinct training word counts."""
    short_words = word_counts.where(octet_length("word") <= _MAX_COMMON_WORD_BYTES)
    symbol_words = (
        short_words.where("count > 0")
        .orderBy(desc("count"), "word")
        .limit(gru.N_SYMBOLS - _FIRST_WORD_ID)
        .toArrow()
    )
    group_key = conv(F.hex(substring("word", 1, 2)), 16, 10).cast("int") % N_GROUPS
    group_stats = (
        word_counts.groupBy(group_key)
        .agg(F.sum("count"), count_if(col("count") > 0))
        .collect()
    )
    group_ids, n_words, n_distinct = np.array(group_stats, np.int64).reshape(-1, 3).T
    common_words = _most_frequent_words(short_words, settings.common_words)

    lexicon_words = pa.concat_tables([symbol_words, common_words])
    count_by_word = dict(
        zip(
            lexicon_words["word"].to_pylist(),
            lexicon_words["count"].to_pylist(),
            strict=True,
        )
    )
    word_mass = symbol_words["count"].to_numpy() + SMOOTHING
    mass = np.zeros(gru.N_SYMBOLS)
    mass[gru.END] = n_documents + SMOOTHING
    mass[_FIRST_WORD_ID:][: len(symbol_words)] = word_mass
    # Each group reserves mass for one unseen word and excludes words that have their own symbol.
    mass[_FIRST_GROUP_ID:_FIRST_WORD_ID] = SMOOTHING - np.bincount(
        _assign_word_groups(symbol_words["word"]), word_mass, N_GROUPS
    )
    mass[_FIRST_GROUP_ID + group_ids] += n_words + SMOOTHING * n_distinct
    lexicon = _Lexicon(
        list(count_by_word),
        np.array(list(count_by_word.values()), np.int64),
        len(symbol_words),
        mass,
    )
    return lexicon, int(n_words.sum()), int(n_distinct.sum())


def _most_frequent_words(word_counts: DataFrame, limit: int) -> pa.Table:
    """Return at most `limit` words: all those above a frequency cutoff derived from a histogram of `uses`."""
    histogram = (
        word_counts.groupBy("uses")
        .agg(count("*").alias("words"))
        .toArrow()
        .sort_by([("uses", "descending")])
    )
    excluded_freqs = histogram["uses"].to_numpy()[
        np.cumsum(histogram["words"].to_numpy()) > limit
    ]
    return word_counts.where(col("uses") > int(excluded_freqs.max(initial=0))).toArrow()


def _assign_word_groups(words: pa.Array) -> np.ndarray:
    data, offsets = arrays.flatten(words)
    first_byte = data[offsets[:-1]].astype(np.int64)
    second_byte = data[np.minimum(offsets[:-1] + 1, len(data) - 1)]
    return (
        np.where(np.diff(offsets) > 1, first_byte << 8 | second_byte, first_byte)
        % N_GROUPS
    )


def _encode(texts: DataFrame, lexicon: _Lexicon) -> DataFrame:
    """Replace each text with its symbol ids, aggregates over its common words, and a list of its rare words."""
    broadcast_lexicon = texts.sparkSession.sparkContext.broadcast(
        ({word: word_id for word_id, word in enumerate(lexicon.words)}, *lexicon[1:])
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_to_id, lexicon_counts, n_symbol_words, mass = broadcast_lexicon.value
        lexicon_counts = np.append(lexicon_counts, 0)
        for batch in arrays.rebatch_by_size(batches, "text"):
            words, codes, offsets = _tokenize_batch(batch)
            word_ids = np.fromiter(
                map(word_to_id.get, words.to_numpy(zero_copy_only=False), repeat(-1)),
                np.int64,
            )
            is_rare = word_ids < 0
            counts = lexicon_counts[word_ids]
            word_symbols = np.where(
                is_rare | (word_ids >= n_symbol_words),
                _FIRST_GROUP_ID + _assign_word_groups(words),
                _FIRST_WORD_ID + word_ids,
            )
            symbols = np.insert(word_symbols.astype("<u2")[codes], offsets[1:], gru.END)
            n_tokens = np.diff(offsets) + 1
            is_rare_token = is_rare[codes]
            log_count = np.where(is_rare, 0, np.log10(counts + SMOOTHING))
            log_mass = np.log10(mass[word_symbols])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "held_out": batch["held_out"],
                    "n_tokens": n_tokens,
                    "n_known": arrays.row_sums((counts > 0)[codes], offsets),
                    "log_counts": arrays.row_sums(
                        log_count[codes], offsets, np.float64
                    ),
                    "log_masses": arrays.row_sums(log_mass[codes], offsets, np.float64)
                    + log10(mass[gru.END]),
                    "symbols": arrays.binary_array(
                        symbols, arrays.lengths_to_offsets(2 * n_tokens)
                    ).cast(pa.binary()),
                    "rare_words": arrays.list_array(
                        words.take(codes[is_rare_token]),
                        arrays.lengths_to_offsets(is_rare_token)[offsets],
                    ),
                }
            )

    stats_schema = "n_tokens long, n_known long, log_counts double, log_masses double"
    return texts.mapInArrow(
        encode_batches,
        f"doc_id long, held_out boolean, {stats_schema}, symbols binary, rare_words array<binary>",
    )


def _aggregate_rare_words(encoded: DataFrame, word_counts: DataFrame) -> DataFrame:
    """Aggregate rare-word statistics per row. Only a word that is too long for the lexicon can be a hot key."""
    words = encoded.select("row", explode("rare_words").alias("word"))
    tokens = salted_join(words, word_counts.hint("merge"), ["word"], "row")
    return tokens.groupBy("row").agg(
        count_if(col("count") > 0).alias("rare_known"),
        F.sum(F.log10(col("count") + SMOOTHING)).alias("rare_log_counts"),
    )


def _fit(
    train_df: DataFrame, lexicon: _Lexicon, n_tokens: int, settings: ModelSettings
) -> gru.Weights:
    weights = gru.init_weights(lexicon.symbol_mass, settings.width, settings.seed)
    n_shards = ceil(n_tokens / settings.shard_tokens)
    hashed = train_df.select(
        xxhash64(lit(settings.seed), "doc_id", "symbols").alias("draw"), "symbols"
    )
    n_trained, round_size = 0, 1
    while round_size := min(round_size, n_shards - n_trained):
        shard = pmod("draw", lit(n_shards)) - n_trained
        n_replicas = min(round_size, settings.max_replicas)
        round_df = hashed.where(shard.between(0, round_size - 1)).repartitionById(
            n_replicas, (shard % n_replicas).cast("int")
        )
        weights = _train_round(round_df.sortWithinPartitions("draw"), weights, settings)
        n_trained = n_trained + round_size
        round_size = round_size * _ROUND_GROWTH_FACTOR
    return weights


def _train_round(
    round_df: DataFrame, weights: gru.Weights, settings: ModelSettings
) -> gru.Weights:
    """Train a replica of `weights` on each partition, then average the replicas blockwise, weighted by token count."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        replica, n_tokens = weights, 0
        # Allow twice a shard's tokens, at two bytes each, so that a single shard is not split across batches.
        for batch in arrays.rebatch_by_size(
            batches, "symbols", 4 * settings.shard_tokens
        ):
            symbols = arrays.flatten(batch["symbols"])[0].view("<u2")
            replica = gru.train(
                replica, symbols, settings.window, settings.learning_rate
            )
            n_tokens += len(symbols)
        if n_tokens:
            flat_weights = replica.flat()
            blocks = arrays.list_array(
                flat_weights,
                np.append(
                    np.arange(0, len(flat_weights), _WEIGHTS_PER_BLOCK),
                    len(flat_weights),
                ),
            )
            columns = [
                np.arange(len(blocks)),
                blocks,
                np.full(len(blocks), float(n_tokens)),
            ]
            yield pa.record_batch(columns, ["block", "weights", "n_tokens"])

    trained = round_df.mapInArrow(
        train_partition, "block long, weights array<float>, n_tokens double"
    )
    weighted_mean = Summarizer.mean(array_to_vector("weights"), col("n_tokens"))
    block_means = [
        block.toArray()
        for _, block in sorted(trained.groupBy("block").agg(weighted_mean).collect())
    ]
    return (
        weights.like(np.concatenate(block_means).astype(np.float32))
        if block_means
        else weights
    )


def _with_log_likelihood(encoded: DataFrame, weights: gru.Weights) -> DataFrame:
    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_size(batches, "symbols", _SCORING_BATCH_BYTES):
            data, offsets = arrays.flatten(batch["symbols"])
            log_likelihoods = gru.compute_log_likelihoods(
                weights, data.view("<u2"), offsets // 2
            )
            yield batch.drop_columns("symbols").append_column(
                "log_likelihood", pa.array(log_likelihoods)
            )

    return encoded.mapInArrow(
        score_batches,
        encoded.drop("symbols").withColumn("log_likelihood", lit(0.0)).schema,
    )
