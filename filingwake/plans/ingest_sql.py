"""DuckDB SQL equivalents of the plans in `ingest` and `refresh`."""

from filingwake.functions.sections import MDA
from filingwake.plans.prices_sql import (
    CLOSE_COLUMNS,
    CLOSE_NAMES,
    TARGET_COLUMNS,
    with_closes_sql,
    with_targets_sql,
)
from filingwake.plans.text_sql import section_text, strip_whitespace
from filingwake.plans.warehouse import COMPANY_RULES
from filingwake.sources.vendor import COMPANY_FIELDS

REPORT_KEY = "ticker, report_type, publication_date, report_date"
HAS_SERIES = """json_type(body, '$."Time Series (Daily)"') = 'OBJECT'"""
HAS_COMPANY = f"list_has_all(json_keys(body), {list(COMPANY_FIELDS)})"
FILE_NAME = "string_split(file_path, '/')[-1]"

_CANDLE_COLUMNS = (
    "ticker, quote_date, open_price, high_price, low_price, close_price, volume"
)


def with_body_sql(responses_table: str) -> str:
    """Build a query that adds a `body` column holding the payload if it is valid JSON, otherwise NULL."""
    return f"SELECT *, if(json_valid(payload), payload, NULL) AS body FROM {responses_table}"


def _candle_field_sql(
    json_key: str, pattern: str = r"-?[0-9]+(\.[0-9]+)?", sql_type: str = "DOUBLE"
) -> str:
    return f"""TRY_CAST(regexp_extract(candle ->> '$."{json_key}"', '^{pattern}$') AS {sql_type})"""


CANDLES = f"""
SELECT response_id, ticker,
       TRY_CAST(regexp_extract(day, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') AS DATE) AS quote_date,
       {_candle_field_sql("1. open")} AS open_price, {_candle_field_sql("2. high")} AS high_price, {_candle_field_sql("3. low")} AS low_price,
       {_candle_field_sql("4. close")} AS close_price, {_candle_field_sql("5. volume", "[0-9]+", "BIGINT")} AS volume
FROM (
    SELECT response_id, ticker, unnest(json_keys(body, '$."Time Series (Daily)"')) AS day,
           unnest(json_extract(body, '$."Time Series (Daily)".*')) AS candle
    FROM ({with_body_sql("candle_responses")}) WHERE {HAS_SERIES})"""

ADDED_QUOTES = f"""
SELECT {_CANDLE_COLUMNS}, response_id FROM ({CANDLES}) ANTI JOIN daily_quotes USING (ticker, quote_date)
WHERE quote_date IS NOT NULL AND length(ticker) <= 20
QUALIFY row_number() OVER (PARTITION BY ticker, quote_date ORDER BY response_id) = 1"""

LOADED_QUOTES = f"""
SELECT {_CANDLE_COLUMNS}, NULL::BIGINT AS response_id FROM daily_quotes WHERE quote_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ticker, quote_date ORDER BY quote_id) = 1
UNION ALL SELECT * FROM ({ADDED_QUOTES})"""

_COMPANY_VALUES = ", ".join(
    f"body ->> '{json_key}' AS {name}" for json_key, name in COMPANY_FIELDS.items()
)

FETCHED_COMPANIES = f"""
SELECT * REPLACE (repeat('0', greatest(10 - length(cik), 0)) || cik AS cik)
FROM (SELECT response_id, {_COMPANY_VALUES} FROM ({with_body_sql("overview_responses")}) WHERE {HAS_COMPANY})"""

LOADED_COMPANIES = f"""
SELECT *, NULL::BIGINT AS response_id FROM companies
UNION ALL BY NAME
SELECT * FROM ({FETCHED_COMPANIES}) ANTI JOIN companies USING (ticker)
WHERE {" AND ".join(f"{name} IS NOT NULL" for name in COMPANY_RULES.required)}
  AND {" AND ".join(f"length({name}) <= {max_length}" for name, max_length in COMPANY_RULES.max_lengths.items())}
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY response_id) = 1"""


def _header_date_sql(field: str) -> str:
    value_expr = f"last(value ORDER BY place) FILTER (field = '{field}')"
    return f"try_strptime(regexp_extract({value_expr}, '^[0-9]{{8}}$'), '%Y%m%d')::DATE"


_HEADER_VALUE = strip_whitespace("split_part(line, ':', 2)")

FILING_HEADERS = rf"""
WITH lines AS (
    SELECT file_path, unnest(lines) AS line, generate_subscripts(lines, 1) AS place
    FROM (SELECT file_path,
                 regexp_split_to_array(coalesce(file_text, ''), '[\n-\r\x1c-\x1e\x85\x{{2028}}\x{{2029}}]') AS lines
          FROM filing_files)),
fields AS (
    SELECT file_path, place, {_HEADER_VALUE} AS value,
           CASE WHEN contains(line, 'CONFORMED SUBMISSION TYPE:') THEN 'type'
                WHEN contains(line, 'FILED AS OF DATE:') THEN 'filed'
                WHEN contains(line, 'CONFORMED PERIOD OF REPORT:') THEN 'period' END AS field
    FROM lines)
SELECT file_path, last(value ORDER BY place) FILTER (field = 'type') AS report_type,
       {_header_date_sql("filed")} AS publication_date, {_header_date_sql("period")} AS report_date
FROM fields GROUP BY file_path"""


def _watched_ciks_sql(companies_table: str) -> str:
    return f"""
    SELECT cik, max(ticker) AS ticker, count(*) AS watched_tickers
    FROM {companies_table} SEMI JOIN watchlist USING (ticker) WHERE cik <> '' GROUP BY cik"""


def _landed_filings_sql(companies_table: str) -> str:
    return rf"""
    SELECT file_path, {REPORT_KEY}, regexp_replace(file_text, '\r\n?', chr(10), 'g') AS full_content
    FROM filing_files JOIN ({FILING_HEADERS}) USING (file_path)
    JOIN ({_watched_ciks_sql(companies_table)}) ON contains({FILE_NAME}, cik) WHERE ends_with(file_path, '.txt')"""


def added_reports_sql(companies_table: str, files_table: str = "filing_files") -> str:
    """Build a query for new filings among the feed files in `files_table`, deduplicated by its earliest `landed_at`."""
    return f"""
    SELECT {REPORT_KEY}, file_path, full_content
    FROM ({_landed_filings_sql(companies_table)}) JOIN {files_table} USING (file_path) ANTI JOIN reports USING ({REPORT_KEY})
    WHERE length(ticker) <= 20 AND length(report_type) <= 10
      AND publication_date IS NOT NULL AND report_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {REPORT_KEY} ORDER BY landed_at, file_path) = 1"""


WATCHED_CIKS = _watched_ciks_sql("companies")
LANDED_FILINGS = _landed_filings_sql("companies")
ADDED_REPORTS = added_reports_sql("companies")

LOADED_REPORTS_WITHOUT_IDS = f"""
SELECT {REPORT_KEY}, file_path, length(full_content)::INT AS content_chars
FROM (SELECT * FROM reports UNION ALL BY NAME SELECT * FROM ({ADDED_REPORTS}))"""

QUOTES_AFTER_LOAD = f"(SELECT *, 0 AS quote_id FROM ({LOADED_QUOTES}))"
_REPORTS_AFTER_LOADS = f"""(
SELECT * FROM reports UNION ALL BY NAME SELECT * FROM ({added_reports_sql(f"({LOADED_COMPANIES})")}))"""

DATASET_AFTER_LOADS = f"""
SELECT {REPORT_KEY}, file_path IS NOT NULL AS is_new, {CLOSE_COLUMNS}, {TARGET_COLUMNS},
       length({section_text(MDA)})::INT AS mda_chars
FROM ({with_targets_sql(with_closes_sql(_REPORTS_AFTER_LOADS, QUOTES_AFTER_LOAD))})
WHERE close_day_before IS NOT NULL AND report_type IN ('10-Q', '10-K')"""

REFRESHED_PRICES = f"""
SELECT report_id,
       {" + ".join(f"(now.{name} IS DISTINCT FROM was.{name})::INT" for name in CLOSE_NAMES)} AS changed_closes,
       {", ".join(f"now.{name}" for name in CLOSE_NAMES)}, {TARGET_COLUMNS}
FROM ({with_targets_sql(with_closes_sql(quotes=QUOTES_AFTER_LOAD))}) now JOIN ({with_closes_sql()}) was USING (report_id)
WHERE changed_closes > 0"""
