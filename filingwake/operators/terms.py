"""Bag-of-words and TF-IDF features, with a vocabulary fitted on the training documents only."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    expr,
    isnotnull,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from filingwake.operators.corpus import Corpus
from filingwake.operators.joins import attach, collect_if_small
from filingwake.operators.lemmas import build_word_replacements
from filingwake.operators.ranking import assign_row_numbers
from filingwake.operators.tokens import Tokens
from filingwake.scratch import checkpoint_to_parquet

VOCABULARY_SCHEMA = "term string, train_filings bigint, idf double, position bigint"


@dataclass(frozen=True)
class TermFeatures:
    """Settings for n-gram features of the given `sizes`, weighted by raw count or L2-normalized TF-IDF.

    `min_documents` is the minimum training document frequency for a term to enter the vocabulary.
    """

    sizes: tuple[int, ...]
    tfidf: bool
    min_documents: int = 5


def build_term_corpus(documents: DataFrame, stop_words: DataFrame) -> Corpus:
    """Tokenize the `text` column and remove stop words. The remaining columns form the document key."""
    key_columns = documents.drop("text").columns
    return Corpus.from_prose(documents, "text").replacing(
        build_word_replacements(stop_words), key_columns
    )


@dataclass(frozen=True)
class Vocabulary:
    """A fitted vocabulary, stored as a DataFrame so that it does not have to fit on one machine.

    `terms` has the columns term, train_filings, idf and `position`, the feature index from 0 to `size` - 1.
    Feature vectors only include positions below `width`.
    """

    features: TermFeatures
    terms: DataFrame
    size: int
    train_documents: int
    width: int

    @classmethod
    def learn(cls, train_corpus: Corpus, features: TermFeatures) -> "Vocabulary":
        """Fit a vocabulary on the frequent terms of a corpus from `build_term_corpus`.

        IDF is ln((1 + n) / (1 + df)) + 1. Spark ML's IDF omits the final + 1.
        """
        n_documents = train_corpus.documents.count()
        frequent_terms = train_corpus.ngram_statistics([], features.sizes).where(
            f"documents >= {features.min_documents}"
        )
        terms = frequent_terms.selectExpr(
            "ngram AS term",
            "documents AS train_filings",
            f"ln({1 + n_documents} / (1 + documents)) + 1 AS idf",
        )
        terms, size = assign_row_numbers(terms, "position")
        return cls(features, terms, size, n_documents, size)

    def narrowed_to(self, fit_corpus: Corpus) -> "Vocabulary":
        """Restrict feature vectors to the terms in `fit_corpus`, keeping all vocabulary terms and IDF values.

        A model fitted on that corpus gives every other term a weight of 0, so it does not need to store them.
        """
        seen_terms = fit_corpus.ngram_statistics([], self.features.sizes).selectExpr(
            "ngram AS term", "true AS seen"
        )
        flagged_terms = self.terms.drop("position").join(seen_terms, "term", "left")
        terms, _ = assign_row_numbers(
            flagged_terms, "position", [asc_nulls_last("seen"), "term"]
        )
        return replace(
            self, terms=terms.drop("seen"), width=terms.where("seen").count()
        )

    def matrix(self, corpus: Corpus) -> DataFrame:
        """Return the document-term matrix, with one row per document and in-vocabulary `term`.

        The value columns are idf and weight for TF-IDF features, or term_count and train_filings otherwise.
        """
        if self.features.tfidf:
            weighted_df = self._weighted_terms(corpus, ["term", "idf"])
            array_columns = "term, idf, weight"
        else:
            weighted_df = self._weighted_terms(corpus, ["term", "train_filings"])
            array_columns = "term, term_count, train_filings"
        return weighted_df.selectExpr(
            *_get_key_columns(corpus), f"inline(arrays_zip({array_columns}))"
        )

    def vectors(self, corpus: Corpus) -> DataFrame:
        """Return a checkpointed DataFrame with each document's `known_terms` count and sparse `features` vector."""
        weighted_df = self._weighted_terms(corpus, ["position", "idf"])
        serialized_df = weighted_df.withColumn(
            "held", expr(f"size(filter(position, place -> place < {self.width}))")
        ).selectExpr(
            *_get_key_columns(corpus),
            "size(position) AS known_terms",
            f"""struct(0Y AS type, {max(self.width, 1)} AS size,
                       CAST(slice(position, 1, held) AS array<int>) AS indices,
                       CAST(slice(weight, 1, held) AS array<double>) AS `values`) AS features""",
        )
        # No SQL expression builds a sparse vector, so write the struct to Parquet and read it back as a VectorUDT.
        return checkpoint_to_parquet(
            serialized_df, serialized_df.schema[:-1].add("features", VectorUDT())
        )

    def _weighted_terms(self, corpus: Corpus, columns: Sequence[str]) -> DataFrame:
        """Return per-document arrays of term_count, weight and the vocabulary's `columns`, ordered by position.

        Out-of-vocabulary terms are dropped. A vocabulary within the broadcast limit is shipped with the tasks
        to avoid a shuffle. A larger one is joined, with frequent terms spread across tasks to mitigate skew.
        """
        lookup_table = collect_if_small(self.terms, self.size)
        counts_df = (
            self._joined(corpus, columns)
            if lookup_table is None
            else self._looked_up(corpus, columns, lookup_table)
        )
        if not self.features.tfidf:
            return counts_df.selectExpr("*", "term_count AS weight")
        tfidf_df = counts_df.selectExpr(
            "*",
            "zip_with(term_count, idf, (count, rarity) -> count * rarity) AS product",
        )
        normalize_expr = "squares -> transform(product, value -> value / sqrt(squares))"
        weights_expr = f"aggregate(product, 0D, (squares, value) -> squares + value * value, {normalize_expr})"
        return tfidf_df.selectExpr("*", f"{weights_expr} AS weight")

    def _looked_up(
        self, corpus: Corpus, columns: Sequence[str], table: pa.Table
    ) -> DataFrame:
        sizes, table = self.features.sizes, table.sort_by("position").select(
            list(dict.fromkeys(["term", *columns]))
        )
        fields = [
            StructField("term_count", IntegerType()),
            *(self.terms.schema[name] for name in columns),
        ]

        def look_up_terms(tokens: Tokens) -> pa.Array:
            flat_indices = []
            for ngrams in map(tokens.ngrams, sizes):
                term_indices = _find_term_indices(ngrams.words, table["term"])[
                    ngrams.codes
                ]
                doc_indices = np.repeat(
                    np.arange(len(ngrams.offsets) - 1), np.diff(ngrams.offsets)
                )
                flat_indices.append(
                    (doc_indices * len(table) + term_indices)[term_indices >= 0]
                )
            flat_indices, counts = np.unique(
                np.concatenate(flat_indices), return_counts=True
            )
            doc_indices, term_indices = np.divmod(flat_indices, len(table))
            offsets = np.searchsorted(
                doc_indices, np.arange(len(tokens.offsets))
            ).astype(np.int32)
            values = [
                counts.astype(np.int32),
                *(table[name].take(term_indices).combine_chunks() for name in columns),
            ]
            lists = [pa.ListArray.from_arrays(offsets, value) for value in values]
            return pa.StructArray.from_arrays(lists, ["term_count", *columns])

        matched_terms = corpus.per_document(
            look_up_terms,
            StructType([StructField(f.name, ArrayType(f.dataType)) for f in fields]),
        )
        return corpus.documents.withColumn("found", matched_terms).select(
            *_get_key_columns(corpus), "found.*"
        )

    def _joined(self, corpus: Corpus, columns: Sequence[str]) -> DataFrame:
        key_columns = _get_key_columns(corpus)
        counts_df = corpus.partial_ngram_counts(key_columns, self.features.sizes)
        counts_df = checkpoint_to_parquet(
            counts_df.selectExpr(
                *key_columns, "ngram AS term", "int(occurrences) AS term_count"
            )
        )
        matched_df = attach(counts_df, self.terms, ["term"], spread=key_columns)
        # Add placeholder rows to preserve documents with no in-vocabulary terms.
        padded_df = matched_df.unionByName(
            corpus.documents.select(key_columns), allowMissingColumns=True
        )
        term_struct = when(
            isnotnull("term"),
            struct(col("position").alias("order"), "term_count", *columns),
        )
        grouped_df = padded_df.groupBy(key_columns).agg(
            sort_array(collect_list(term_struct)).alias("found")
        )
        return grouped_df.select(
            *key_columns, *[f"found.{name}" for name in ("term_count", *columns)]
        )


def _find_term_indices(words: pa.Array, terms: pa.ChunkedArray) -> np.ndarray:
    """Return the index of each word in `terms`, or -1 if it is missing.

    Both arrays must be free of duplicates. Only the shorter one is used to build the hash table.
    """
    if len(terms) <= len(words):
        return pc.index_in(words, terms).fill_null(-1).to_numpy()
    word_indices = pc.index_in(terms, words).fill_null(-1).to_numpy()
    term_indices = np.full(len(words), -1, np.int32)
    term_indices[word_indices[word_indices >= 0]] = np.flatnonzero(word_indices >= 0)
    return term_indices


def _get_key_columns(corpus: Corpus) -> list[str]:
    return [
        name for name in corpus.documents.columns if name not in ("text", corpus.column)
    ]
