"""DuckDB SQL equivalent of the `token_updates` plan, fully recomputed from the loaded tables."""

from filingwake.plans.ingest_sql import ADDED_REPORTS, QUOTES_AFTER_LOAD
from filingwake.plans.prices_sql import (
    CLOSE_NAMES,
    TARGET_COLUMNS,
    with_closes_sql,
    with_targets_sql,
)
from filingwake.plans.text_sql import lemmatize_words, tokenize_documents

UPDATED_TOKEN_DATASET = f"""
WITH filings AS MATERIALIZED (
    SELECT *, row_number() OVER () AS filing FROM (FROM reports UNION ALL BY NAME FROM ({ADDED_REPORTS}))),
lists AS (
    SELECT filing, list(lemma ORDER BY place) AS lemmas
    FROM ({lemmatize_words(tokenize_documents("SELECT filing, full_content FROM filings"))}) GROUP BY filing)
SELECT report_id AS stored_id, now.ticker, now.publication_date, now.report_date, now.report_type,
       CASE WHEN was.close_day_before IS NULL THEN 'added'
            WHEN {" OR ".join(f"now.{name} IS DISTINCT FROM was.{name}" for name in CLOSE_NAMES)} THEN 'repriced'
            ELSE 'unchanged' END AS row_state,
       coalesce(lemmas, []) AS tokens, coalesce(len(lemmas), 0)::INT AS full_content_length,
       {", ".join(f"now.{name}" for name in CLOSE_NAMES)}, {TARGET_COLUMNS}
FROM ({with_targets_sql(with_closes_sql("filings", QUOTES_AFTER_LOAD))}) now
LEFT JOIN ({with_closes_sql()}) was USING (report_id) LEFT JOIN lists USING (filing)
WHERE now.close_day_before IS NOT NULL"""
