"""Document tokenisation: token lists, document lengths and n-gram counts for a corpus of any size."""

import hashlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import DataType, StructType

from filingwake.functions.hashing import HASH_BUCKETS
from filingwake.operators.joins import attach, collect_if_small
from filingwake.operators.tokens import Tokens

# Approximate tokens per chunk, divided by the largest n-gram size because nearly every long n-gram is unique
# and must be materialised as a string. Spark pre-aggregates a task's chunks before the shuffle.
TOKENS_PER_CHUNK = 1_000_000

# Tokenising uses many times the text's size in memory, so a task reads about this many bytes at a time,
# regardless of the session's Arrow batch size.
BYTES_PER_READ = 2**20
BYTES_PER_LISTED_TOKEN = 8


@dataclass(frozen=True)
class Corpus:
    """A DataFrame of documents and the batch tokeniser for one of its columns.

    Tokenising and counting happen in the same pass over the text, so individual tokens never become
    Spark rows and only partial counts are shuffled.
    """

    documents: DataFrame
    column: str
    read: Callable[[pa.Array], Tokens]

    @classmethod
    def from_tokens(cls, documents: DataFrame, column: str) -> "Corpus":
        """Create a corpus from a `column` that already holds token lists."""
        return cls(documents, column, Tokens.from_lists)

    @classmethod
    def from_text(cls, documents: DataFrame, column: str) -> "Corpus":
        """Create a corpus that tokenises `column` into lowercase runs of ASCII letters, digits and hyphens."""
        return cls(documents, column, Tokens.from_texts)

    @classmethod
    def from_prose(cls, documents: DataFrame, column: str) -> "Corpus":
        """Create a corpus that tokenises `column` into lowercase words of any script, at least two characters long."""
        return cls(documents, column, Tokens.from_prose)

    def replacing(self, replacements: DataFrame, key: Sequence[str]) -> "Corpus":
        """Normalise tokens using a table from `build_word_replacements`. Documents must be unique by `key`.

        A table within the broadcast limit is collected and shipped in the task closure; a larger one is joined.
        """
        tokenise = self.read
        lookup_table = collect_if_small(replacements)
        if lookup_table is None:
            return self._replaced_by_join(replacements, key)
        return replace(self, read=lambda values: tokenise(values).replace(lookup_table))

    def where(self, condition: Column) -> "Corpus":
        """Filter the documents by `condition`."""
        return replace(self, documents=self.documents.where(condition))

    def length(self) -> Column:
        """Return a column with each document's token count."""
        return self.per_document(Tokens.lengths, "int")

    def tokens(self) -> Column:
        """Return a column with each document's tokens in text order."""
        return self.per_document(Tokens.lists, "array<string>")

    def text(self) -> Column:
        """Return a struct column with each document's space-joined tokens as `text` and token count as `length`."""
        return self.per_document(Tokens.texts, "text string, length int")

    def ngram_counts(
        self, by: Sequence[str], size: int, min_share: float | None = None
    ) -> DataFrame:
        """Count the `occurrences` of every `ngram` of `size` tokens in each group of documents.

        The counts are exact unless `min_share` is given; see `partial_ngram_counts`.
        """
        partial_counts = self.partial_ngram_counts(by, [size], min_share)
        return partial_counts.groupBy(*by, "ngram").agg(
            F.sum("occurrences").alias("occurrences")
        )

    def partial_ngram_counts(
        self, by: Sequence[str], sizes: Sequence[int], min_share: float | None = None
    ) -> DataFrame:
        """Return ngram_size, ngram and occurrences per group and chunk, for the caller to aggregate.

        With `min_share`, each group in a chunk also gets a row with a null ngram, which replaces all
        n-grams below that share of the group's total in the chunk. This bounds the rows per chunk and
        keeps totals exact, while an aggregated n-gram is undercounted by less than `min_share` of the total.
        """

        def count_ngrams(tokens: Tokens, doc_groups: np.ndarray) -> Iterator[tuple]:
            for size in sizes:
                ngrams = tokens.ngrams(size)
                group_ids, codes, occurrences = ngrams.tally(doc_groups)
                if min_share is not None:
                    is_rare = (
                        occurrences
                        < min_share * np.bincount(group_ids, occurrences)[group_ids]
                    )
                    groups = np.unique(doc_groups)
                    rare_totals = np.bincount(
                        group_ids[is_rare], occurrences[is_rare], len(doc_groups)
                    )[groups].astype(np.int64)
                    yield groups, np.full(len(groups), size, np.int32), pa.nulls(
                        len(groups), pa.string()
                    ), rare_totals
                    group_ids = group_ids[~is_rare]
                    codes = codes[~is_rare]
                    occurrences = occurrences[~is_rare]
                yield group_ids, np.full(
                    len(group_ids), size, np.int32
                ), ngrams.words.take(codes), occurrences

        return self._per_group(
            by,
            max(sizes),
            count_ngrams,
            "ngram_size int, ngram string, occurrences bigint",
        )

    def ngram_statistics(self, by: Sequence[str], sizes: Sequence[int]) -> DataFrame:
        """Return term frequency (`occurrences`) and document frequency (`documents`) per group and `ngram` of `sizes`."""

        def count_ngrams(tokens: Tokens, doc_groups: np.ndarray) -> Iterator[tuple]:
            for ngrams in map(tokens.ngrams, sizes):
                group_ids, codes, occurrences = ngrams.tally(doc_groups)
                yield group_ids, ngrams.words.take(
                    codes
                ), occurrences, ngrams.distinct().tally(doc_groups)[2]

        partial_counts = self._per_group(
            by,
            max(sizes),
            count_ngrams,
            "ngram string, occurrences bigint, documents bigint",
        )
        return partial_counts.groupBy(*by, "ngram").agg(
            *[F.sum(name).alias(name) for name in ("occurrences", "documents")]
        )

    def hashed_vectors(
        self, key: Sequence[str], size: int, buckets: int = HASH_BUCKETS
    ) -> DataFrame:
        """Feature-hash each document's n-grams into a sparse unit vector of bucket, signed_count and weight rows.

        Buckets match `hash_bucket`, and the digest's first bit gives the sign, so collisions tend
        to cancel out. No vocabulary or shuffle is needed.
        """

        def hash_ngrams(tokens: Tokens, doc_groups: np.ndarray) -> Iterator[tuple]:
            ngrams = tokens.ngrams(size)
            digests = b"".join(
                hashlib.md5(ngram).digest()
                for ngram in ngrams.words.cast(pa.binary()).to_numpy(False)
            )
            group_ids, codes, occurrences = ngrams.tally(doc_groups)
            hashes = np.frombuffer(digests, ">u4")[::4].astype(np.int64)[codes]
            bucket_keys, inverse_indices = np.unique(
                group_ids * buckets + hashes % buckets, return_inverse=True
            )
            signed_counts = np.bincount(
                inverse_indices, np.where(hashes >> 31, -occurrences, occurrences)
            )
            group_ids, bucket_ids = np.divmod(bucket_keys[signed_counts != 0], buckets)
            signed_counts = signed_counts[signed_counts != 0]
            norms = np.sqrt(np.bincount(group_ids, signed_counts * signed_counts))
            yield group_ids, bucket_ids.astype(np.int32), signed_counts.astype(
                np.int32
            ), signed_counts / norms[group_ids]

        return self._per_group(
            key, size, hash_ngrams, "bucket int, signed_count int, weight double"
        )

    def per_document(
        self, transform: Callable[[Tokens], pa.Array], result_type: DataType | str
    ) -> Column:
        """Return a column computed by `transform`, which maps a batch's tokens to one value per document."""
        tokenise, read_bytes = self.read, BYTES_PER_READ

        def apply(values: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    transform(tokenise(values[row_slice]))
                    for row_slice in _slice_by_bytes(values, read_bytes)
                ]
            )

        # Mark the UDF nondeterministic so the optimizer doesn't re-evaluate it in each filter on the result.
        return arrow_udf(apply, result_type).asNondeterministic()(self.column)

    def _per_group(
        self,
        by: Sequence[str],
        size: int,
        summarise: Callable[[Tokens, np.ndarray], Iterator[tuple]],
        columns: str,
    ) -> DataFrame:
        """Run `summarise` on chunks of documents sized for n-grams of up to `size` tokens.

        A group's id is the index of its first row in the chunk. `summarise` receives each document's group id
        and yields an array of group ids followed by one array for each of `columns`."""
        tokenise = self.read
        column = self.column
        max_tokens = max(TOKENS_PER_CHUNK // size, 1)
        schema = StructType(
            [
                *(self.documents.schema[name] for name in by),
                *StructType.fromDDL(columns),
            ]
        )
        names, read_bytes = schema.names, BYTES_PER_READ

        def summarise_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sub_batches = (
                batch[row_slice]
                for batch in batches
                for row_slice in _slice_by_bytes(batch[column], read_bytes)
            )
            for chunk in _chunk_by_tokens(
                ((batch.select(by), tokenise(batch[column])) for batch in sub_batches),
                max_tokens,
            ):
                group_keys, token_batches = zip(*chunk)
                group_keys, tokens = pa.concat_batches(group_keys), Tokens.concat(
                    token_batches
                )
                for group_ids, *values in summarise(
                    tokens, _first_row_indices(group_keys)
                ):
                    yield pa.record_batch(
                        [
                            *(keys.take(group_ids) for keys in group_keys.columns),
                            *values,
                        ],
                        names=names,
                    )

        return self.documents.select(*by, column).mapInArrow(
            summarise_partition, schema
        )

    def _replaced_by_join(
        self, replacements: DataFrame, key: Sequence[str]
    ) -> "Corpus":
        words = self.documents.select(*key, self.tokens().alias("words"))
        words = words.select(*key, posexplode("words").alias("place", "word"))
        tokens = (
            attach(
                words,
                replacements.distinct().withColumn("listed", lit(True)),
                ["word"],
                "left",
                spread=key,
            )
            .withColumn(
                "token", when(col("listed"), col("token")).otherwise(col("word"))
            )
            .dropna(subset=["token"])
        )
        ordered_tokens = sort_array(collect_list(struct("place", "token")))["token"]
        token_lists = tokens.groupBy(*key).agg(ordered_tokens.alias("replaced_tokens"))
        return Corpus.from_tokens(
            self.documents.join(token_lists, list(key), "left"), "replaced_tokens"
        )


def _slice_by_bytes(values: pa.Array, target_bytes: int) -> list[slice]:
    """Split texts or token lists into slices of whole rows that start within the same `target_bytes`-byte range."""
    if pa.types.is_nested(values.type):
        sizes = (
            pc.list_value_length(values).fill_null(0).to_numpy().astype(np.int64)
            * BYTES_PER_LISTED_TOKEN
        )
    else:
        sizes = pc.binary_length(values.cast(pa.string())).fill_null(0).to_numpy()
    split_points = (
        np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // target_bytes)) + 1
    )
    return [
        slice(start, end)
        for start, end in pairwise([0, *split_points.tolist(), len(values)])
    ]


def _chunk_by_tokens(
    batches: Iterator[tuple[pa.RecordBatch, Tokens]], max_tokens: int
) -> Iterator[list[tuple[pa.RecordBatch, Tokens]]]:
    """Regroup batches into chunks of whole documents, ending each with the document that reaches `max_tokens`."""
    chunk, remaining = [], max_tokens
    for group_keys, tokens in batches:
        # Count one extra token per document so that empty documents also fill a chunk.
        cumulative_sizes = tokens.offsets + np.arange(len(tokens.offsets))
        start, n_documents = 0, len(cumulative_sizes) - 1
        while start < n_documents:
            end = min(
                int(
                    np.searchsorted(
                        cumulative_sizes, cumulative_sizes[start] + remaining
                    )
                ),
                n_documents,
            )
            chunk.append(
                (group_keys.slice(start, end - start), tokens.between(start, end))
            )
            remaining -= cumulative_sizes[end] - cumulative_sizes[start]
            start = end
            if remaining <= 0:
                yield chunk
                chunk, remaining = [], max_tokens
    if chunk:
        yield chunk


def _first_row_indices(group_keys: pa.RecordBatch) -> np.ndarray:
    """Return, for each row, the index of the first row with the same values."""
    rows = (
        zip(*(column.to_pylist() for column in group_keys.columns))
        if group_keys.columns
        else [()] * group_keys.num_rows
    )
    first_indices = {}
    return np.array(
        [first_indices.setdefault(values, index) for index, values in enumerate(rows)],
        np.int64,
    )
