"""Specifications of the study's nine classifiers: the management discussion slice and features that each uses."""

from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql.functions import col

from filingwake.functions.text import slice_text
from filingwake.operators.logistic import Objective
from filingwake.operators.terms import TermFeatures
from filingwake.operators.text_classifier import MAX_FIT_ROWS

EMBEDDING_DIMENSIONS = 16


@dataclass(frozen=True)
class EmbeddingFeatures:
    """Mean-pooled token vectors from one `encoder` in the token_vectors table, with a context length of `max_tokens`."""

    encoder: str
    max_tokens: int


@dataclass(frozen=True)
class ModelSpec:
    """Configuration for a classifier that predicts `label` from code points [`start`, `stop`) of the discussion.

    Term models are fitted on at most roughly `max_fit_rows` training filings; see `TextClassifier.train`.
    """

    name: str
    start: int
    stop: int
    features: TermFeatures | EmbeddingFeatures
    label: str = "target_3"
    objective: Objective = Objective()
    max_fit_rows: int = MAX_FIT_ROWS

    @property
    def uses_embeddings(self) -> bool:
        """Whether this is an embedding model. These keep filings with an empty slice, while term models drop them."""
        return isinstance(self.features, EmbeddingFeatures)

    @property
    def horizon(self) -> int:
        """The label's horizon in days after publication, parsed from its column name."""
        return int(self.label.split("_")[1])

    def text(self) -> Column:
        """Return the model's slice of the `mda` column."""
        return slice_text(col("mda"), self.start, self.stop)


BOW_UNIGRAMS = ModelSpec(
    "bow_unigrams", 22_500, 24_500, TermFeatures((1,), tfidf=False)
)
BOW_BIGRAMS = ModelSpec("bow_bigrams", 45_500, 48_500, TermFeatures((2,), tfidf=False))
BOW_TRIGRAMS = ModelSpec(
    "bow_trigrams", 56_500, 59_500, TermFeatures((3,), tfidf=False)
)
TFIDF_UNIGRAMS = ModelSpec("tfidf_unigrams", 500, 3_500, TermFeatures((1,), tfidf=True))
TFIDF_UP_TO_BIGRAMS = ModelSpec(
    "tfidf_up_to_bigrams", 60_500, 66_500, TermFeatures((1, 2), tfidf=True)
)
TFIDF_UP_TO_TRIGRAMS = ModelSpec(
    "tfidf_up_to_trigrams", 500, 4_500, TermFeatures((1, 2, 3), tfidf=True)
)
GENERAL_EMBEDDINGS = ModelSpec(
    "general_embeddings",
    42_080,
    47_080,
    EmbeddingFeatures("general", 512),
    "target_10_index",
)
GENERATIVE_EMBEDDINGS_L1 = ModelSpec(
    "generative_embeddings_l1",
    7_500,
    10_500,
    EmbeddingFeatures("generative", 1024),
    "target_1_index",
    Objective(loss_weight=3.0, l1=True, max_iterations=3000),
)
FINANCE_EMBEDDINGS = ModelSpec(
    "finance_embeddings",
    46_000,
    51_000,
    EmbeddingFeatures("finance", 512),
    "target_10_index",
    Objective(max_iterations=3000),
)

TERM_MODELS = (
    BOW_UNIGRAMS,
    BOW_BIGRAMS,
    BOW_TRIGRAMS,
    TFIDF_UNIGRAMS,
    TFIDF_UP_TO_BIGRAMS,
    TFIDF_UP_TO_TRIGRAMS,
)
EMBEDDING_MODELS = (GENERAL_EMBEDDINGS, GENERATIVE_EMBEDDINGS_L1, FINANCE_EMBEDDINGS)
MODELS = (*TERM_MODELS, *EMBEDDING_MODELS)

# Multinomial variant of the TF-IDF unigram model, with "no change" as a separate class.
THREE_WAY_DIRECTION = replace(
    TFIDF_UNIGRAMS,
    name="three_way_direction",
    label="target_3_p",
    objective=Objective(multinomial=True),
)
