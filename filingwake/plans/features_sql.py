"""DuckDB SQL equivalents of the plans in `features`."""

from filingwake.plans.datasets_sql import MDA_DATASET
from filingwake.plans.prices_sql import CLOSE_COLUMNS

COMPLETE_ANNUAL_FILINGS = f"""
SELECT *, if(left(md5('42:' || report_id), 1) IN ('0', '1', '2', '3'), 'test', 'train') AS split
FROM ({MDA_DATASET}) WHERE report_type = '10-K' AND list_count([{CLOSE_COLUMNS}]) = 5 AND mda <> ''"""

MODEL_INPUT_ROWS = f"SELECT report_id, split, target_3, length(mda)::INT AS mda_chars FROM ({COMPLETE_ANNUAL_FILINGS})"

MDA_SLICES = f"""
SELECT * FROM (
    UNPIVOT (
        SELECT report_id, mda[22501:24500] AS bow_unigrams, mda[45501:48500] AS bow_bigrams,
               mda[56501:59500] AS bow_trigrams, mda[501:3500] AS tfidf_unigrams,
               mda[60501:66500] AS tfidf_up_to_bigrams, mda[501:4500] AS tfidf_up_to_trigrams,
               mda[42081:47080] AS general_embeddings, mda[7501:10500] AS generative_embeddings_l1,
               mda[46001:51000] AS finance_embeddings
        FROM ({COMPLETE_ANNUAL_FILINGS}))
    ON COLUMNS(* EXCLUDE report_id) INTO NAME model_name VALUE slice_text)
WHERE slice_text <> '' OR contains(model_name, 'embeddings')"""


def _term_matrix_sql(start: int, stop: int, ngram_sizes: list[int]) -> str:
    return rf"""
    WITH documents AS MATERIALIZED (
        SELECT report_id, split, regexp_extract_all(lower(mda[{start + 1}:{stop}]), '[\pL\pN_]+') AS words
        FROM ({COMPLETE_ANNUAL_FILINGS}) WHERE length(mda) > {start}),
    kept AS (
        SELECT report_id, split, list(word ORDER BY place) AS words
        FROM (SELECT report_id, split, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM documents)
        WHERE length(word) > 1 AND word NOT IN (SELECT word FROM stop_words WHERE list_name = 'model') GROUP BY ALL),
    terms AS (
        SELECT report_id, split, unnest(list_transform(
                   range(len(words) - size + 1), lambda i: array_to_string(words[i + 1:i + size], ' '))) AS term
        FROM (SELECT *, unnest({ngram_sizes}) AS size FROM kept))
    SELECT report_id, split, term, count(*)::INT AS term_count,
           count(*) FILTER (split = 'train') OVER (PARTITION BY term) AS train_filings,
           (SELECT count(*) FROM documents WHERE split = 'train') AS n
    FROM terms GROUP BY report_id, split, term QUALIFY train_filings >= 5"""


def _term_counts_sql(start: int, stop: int, ngram_sizes: list[int]) -> str:
    return f"SELECT * EXCLUDE (n) FROM ({_term_matrix_sql(start, stop, ngram_sizes)})"


def tfidf_weights_sql(start: int, stop: int, ngram_sizes: list[int]) -> str:
    """Build a query for the TF-IDF weights of n-grams of the given sizes in an MD&A slice."""
    return f"""
    SELECT report_id, split, term, idf,
           term_count * idf / sqrt(sum(pow(term_count * idf, 2)) OVER (PARTITION BY report_id)) AS weight
    FROM (SELECT *, ln((1 + n) / (1 + train_filings)) + 1 AS idf FROM ({_term_matrix_sql(start, stop, ngram_sizes)}))"""


BOW_UNIGRAM_COUNTS = _term_counts_sql(22500, 24500, [1])
BOW_BIGRAM_COUNTS = _term_counts_sql(45500, 48500, [2])
BOW_TRIGRAM_COUNTS = _term_counts_sql(56500, 59500, [3])
TFIDF_UNIGRAM_WEIGHTS = tfidf_weights_sql(500, 3500, [1])
TFIDF_UP_TO_BIGRAM_WEIGHTS = tfidf_weights_sql(60500, 66500, [1, 2])
TFIDF_UP_TO_TRIGRAM_WEIGHTS = tfidf_weights_sql(500, 4500, [1, 2, 3])

_COMPONENT_SUMS = f"""
WITH texts AS MATERIALIZED (
    SELECT report_id, batch_number, unnest(['general', 'generative', 'finance']) AS encoder,
           regexp_extract_all(lower(unnest([mda[42081:47080], mda[7501:10500], mda[46001:51000]])), '[a-z0-9]+')
               AS tokens
    FROM (SELECT *, (row_number() OVER (ORDER BY publication_date, report_id) - 1) // 80 AS batch_number
          FROM ({COMPLETE_ANNUAL_FILINGS}))),
kept AS (
    SELECT report_id, encoder, embedding
    FROM (SELECT report_id, encoder, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place FROM texts)
    JOIN token_vectors USING (token, encoder)
    QUALIFY row_number() OVER (PARTITION BY report_id, encoder ORDER BY place) <= if(encoder = 'generative', 1024, 512))
SELECT report_id, encoder, component::INT AS component, batch_number, count(embedding)::INT AS token_count,
       coalesce(sum(embedding[component + 1]::DOUBLE), 0) AS total
FROM (SELECT report_id, encoder, batch_number, unnest(range(16)) AS component FROM texts)
LEFT JOIN kept USING (report_id, encoder) GROUP BY ALL"""

MEAN_POOLED_EMBEDDINGS = f"""
SELECT report_id, encoder, component, token_count, total / greatest(token_count, 1) AS mean_value
FROM ({_COMPONENT_SUMS})"""

PADDED_BATCH_EMBEDDINGS = f"""
SELECT report_id, encoder, component, batch_number, padded_length,
       (total + (padded_length - token_count) * coalesce(embedding[component + 1]::DOUBLE, 0))
           / greatest(padded_length, 1) AS mean_value
FROM (SELECT *, max(token_count) OVER (PARTITION BY encoder, batch_number) AS padded_length FROM ({_COMPONENT_SUMS}))
LEFT JOIN (SELECT * FROM token_vectors WHERE token = '[pad]') USING (encoder)"""
