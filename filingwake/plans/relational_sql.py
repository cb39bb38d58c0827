"""DuckDB SQL equivalents of the `relational` plans, using the original table names."""

from filingwake.functions.sections import SECTIONS
from filingwake.plans.datasets_sql import SECTION_DATASET
from filingwake.plans.prices_sql import deduplicated_quotes_sql
from filingwake.plans.quality_sql import COMPACT_QUOTES

LATEST_CANDLES = f"""
WITH kept AS ({COMPACT_QUOTES}),
latest AS (
    FROM kept WHERE quote_date IS NOT NULL QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY quote_date DESC) = 1)
SELECT c.ticker, asset_type AS assettype, company_name AS name, exchange_name AS exchange,
       fiscal_year_end AS fiscalyearend,
       (SELECT count(*) FROM kept WHERE kept.ticker = c.ticker) AS quote_rows,
       (SELECT count(*) FROM reports WHERE reports.ticker = c.ticker) AS filings,
       (SELECT max(report_id) FROM reports WHERE reports.ticker = c.ticker) AS last_report_id,
       quote_id, quote_date, open_price AS open, high_price AS high, low_price AS low, close_price AS close, volume
FROM companies c LEFT JOIN latest USING (ticker)"""

EVENT_WINDOW_RETURNS = f"""
WITH days AS (
    SELECT report_id, quote_date, close_price AS close,
           row_number() OVER (PARTITION BY report_id ORDER BY quote_date) - 1
               - count(*) FILTER (quote_date < publication_date) OVER (PARTITION BY report_id) AS trading_day
    FROM reports JOIN ({deduplicated_quotes_sql()}) USING (ticker))
SELECT report_id, days.trading_day::INT AS trading_day, days.quote_date, days.close,
       nullif(days.close / nullif(eve.close, 0) - 1, 'NaN'::DOUBLE) AS price_return
FROM days LEFT JOIN (FROM days WHERE trading_day = -1) eve USING (report_id)
WHERE days.trading_day BETWEEN -5 AND 20"""

SECTION_LENGTHS = f"""
SELECT year(publication_date)::INT AS publication_year, report_type, target_3, count(*) AS filings,
       {", ".join(f"count({name}) AS with_{name}, avg({name}_length) AS mean_{name}_length" for name, *_ in SECTIONS)}
FROM ({SECTION_DATASET}) GROUP BY ALL"""
