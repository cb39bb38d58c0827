"""DuckDB SQL equivalents of the `quality` plans."""

from filingwake.operators.rules import ValidationRules
from filingwake.plans.ingest_sql import (
    FETCHED_COMPANIES,
    FILE_NAME,
    HAS_COMPANY,
    HAS_SERIES,
    LANDED_FILINGS,
    with_body_sql,
)
from filingwake.plans.warehouse import COMPANY_RULES, QUOTE_RULES, REPORT_RULES

FILE_MATCHES = f"""
SELECT file_path, cik, ticker FROM filing_files LEFT JOIN companies ON cik <> '' AND contains({FILE_NAME}, cik)
WHERE ends_with(file_path, '.txt')"""

COMPACT_QUOTES = """
WITH marked AS (
    SELECT *, first_value(quote_id) OVER slot AS kept_id, first_value(close_price) OVER slot AS kept_close
    FROM daily_quotes
    WINDOW slot AS (PARTITION BY ticker, quote_date, if(quote_date IS NULL, quote_id, NULL) ORDER BY quote_id))
SELECT daily_quotes.* EXCLUDE (loaded_at), dropped_rows, revised_rows
FROM daily_quotes JOIN (
    SELECT kept_id, count(*) - 1 AS dropped_rows,
           count(*) FILTER (close_price IS DISTINCT FROM kept_close) AS revised_rows
    FROM marked GROUP BY kept_id) ON quote_id = kept_id"""


def _violations_sql(dataset: str, source_query: str, rules: ValidationRules) -> str:
    key_not_null = " AND ".join(f"{name} IS NOT NULL" for name in rules.key)
    counts = [
        *(
            f"'not_null', '{name}', count(*) FROM checked WHERE {name} IS NULL"
            for name in rules.required
        ),
        *(
            f"'max_length', '{name}', count(*) FROM checked WHERE length({name}) > {limit}"
            for name, limit in rules.max_lengths.items()
        ),
        f"'unique', 'key', count(*) - count(DISTINCT ({', '.join(rules.key)})) FROM checked WHERE {key_not_null}",
    ]
    selects = " UNION ALL ".join(f"SELECT '{dataset}', {count}" for count in counts)
    return f"(WITH checked AS MATERIALIZED ({source_query}) {selects})"


RULE_VIOLATIONS = f"""
SELECT * FROM (
    {_violations_sql("quotes", "SELECT * FROM daily_quotes", QUOTE_RULES)}
    UNION ALL {_violations_sql("companies", FETCHED_COMPANIES, COMPANY_RULES)}
    UNION ALL {_violations_sql("reports", LANDED_FILINGS, REPORT_RULES)}
) counted(dataset, rule, column_name, violations) WHERE violations > 0"""

FAILED_RESPONSES = f"""
WITH responses AS (
    SELECT 'candles' AS feed, *, ({HAS_SERIES}) IS TRUE AS usable FROM ({with_body_sql("candle_responses")})
    UNION ALL SELECT 'overview', *, ({HAS_COMPANY}) IS TRUE FROM ({with_body_sql("overview_responses")}))
SELECT feed, response_id, ticker,
       CASE WHEN payload IS NULL THEN 'no_payload'
            WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'not_json'
            WHEN list_has_any(json_keys(body), ['Information', 'Error Message']) THEN 'vendor_message'
            ELSE 'incomplete' END AS reason,
       NOT bool_or(usable) OVER (PARTITION BY feed, ticker) AS needs_refetch
FROM responses QUALIFY NOT usable"""
