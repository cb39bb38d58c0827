"""Text embeddings computed by mean pooling token vectors."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, when

from filingwake.operators.corpus import Corpus
from filingwake.operators.joins import attach
from filingwake.operators.ranking import assign_row_numbers, lookup_value

BATCH_SIZE = 80
PAD_TOKEN = "[pad]"


class Encoder(Protocol):
    """Interface for encoding texts as fixed-length vectors."""

    def embed(self, documents: DataFrame) -> DataFrame:
        """Replace `text` with `token_count` and `embedding`. The other columns must uniquely identify each document."""


@dataclass(frozen=True)
class TokenVectorEncoder:
    """Averages static `vectors` (encoder, token, embedding) over the in-vocabulary tokens that fit the context length.

    `max_tokens` maps encoder names to context lengths. If it has more than one entry, the `encoder`
    column selects the encoder for each document.
    """

    vectors: DataFrame
    dimensions: int
    max_tokens: Mapping[str, int]

    def embed(self, documents: DataFrame) -> DataFrame:
        """See `Encoder`. Tokens are runs of ASCII letters and digits. Missing values are treated as zero.

        Token lists are shuffled once, before they are exploded; the window and aggregation reuse that partitioning.
        """
        texts = documents.withColumn("text", expr("replace(text, '-', ' ')"))
        token_lists = texts.withColumn(
            "tokens", Corpus.from_text(texts, "text").tokens()
        ).drop("text")
        token_lists = token_lists.repartition(*documents.drop("text").columns)
        if len(self.max_tokens) == 1:
            token_lists = token_lists.withColumn("encoder", lit(*self.max_tokens))
        key = token_lists.drop("tokens").columns
        tokens = token_lists.selectExpr(
            *key, "posexplode_outer(tokens) AS (place, token)"
        )
        token_vectors = attach(
            tokens, self.vectors, ["encoder", "token"], "left", spread=key
        )
        running_window = (
            Window.partitionBy(key)
            .orderBy("place")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        within_context = count("embedding").over(running_window) <= lookup_value(
            "encoder", self.max_tokens
        )
        mean_template = (
            "nvl(sum(get(embedding, {})) / greatest(count(embedding), 1), 0)"
        )
        return (
            token_vectors.withColumn(
                "embedding", when(within_context, col("embedding"))
            )
            .groupBy(key)
            .agg(
                expr("int(count(embedding)) AS token_count"),
                expr(
                    f"array({', '.join(map(mean_template.format, range(self.dimensions)))}) AS embedding"
                ),
            )
        )

    def embed_padded(self, documents: DataFrame, batch_column: str) -> DataFrame:
        """Like `embed`, but pad each text to its batch's `padded_length` and include the padding in the mean.

        A text's vector then depends on its batch, so use this only to reproduce embeddings computed that way.
        """
        pad_vectors = self.vectors.where(col("token") == PAD_TOKEN).selectExpr(
            "encoder", "embedding AS padding"
        )
        max_token_count = F.max("token_count").over(
            Window.partitionBy("encoder", batch_column)
        )
        embedded = attach(
            self.embed(documents).withColumn("padded_length", max_token_count),
            pad_vectors,
            ["encoder"],
            "left",
        )
        weighted_mean = "(mean * token_count + nvl(get(padding, i), 0D) * (padded_length - token_count)) / padded_length"
        padded_embedding = expr(
            f"if(token_count < padded_length, transform(embedding, (mean, i) -> {weighted_mean}), embedding)"
        )
        return embedded.withColumn("embedding", padded_embedding).drop("padding")


def with_batch_number(
    documents: DataFrame, order_by: Sequence[str], batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Add a zero-based `batch_number` that splits the documents, sorted by `order_by`, into consecutive batches."""
    numbered, _ = assign_row_numbers(documents, "batch_number", order_by)
    return numbered.withColumn("batch_number", expr(f"batch_number div {batch_size}"))


def explode_embeddings(embedded: DataFrame) -> DataFrame:
    """Explode each embedding into one row per `component`, with its `mean_value`."""
    return embedded.selectExpr(
        "*", "posexplode(embedding) AS (component, mean_value)"
    ).drop("embedding")
