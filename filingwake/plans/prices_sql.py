"""DuckDB SQL equivalents of the `prices` plans."""

_HORIZONS = (1, 3, 10, 30)

FILING_COLUMNS = "report_id, ticker, publication_date, report_date, report_type"
CLOSE_NAMES = ("close_day_before", *(f"close_day_after_{k}" for k in _HORIZONS))
CLOSE_COLUMNS = ", ".join(CLOSE_NAMES)
TARGET_COLUMNS = ", ".join(
    f"target_{k}{suffix}" for suffix in ("", "_p") for k in _HORIZONS
)


def deduplicated_quotes_sql(quotes: str = "daily_quotes") -> str:
    """Build a query that deduplicates quotes by ticker and date, keeping the first one loaded."""
    return f"""
    SELECT ticker, quote_date, quote_id, if(isnan(close_price), NULL, close_price) AS close_price
    FROM {quotes} WHERE quote_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ticker, quote_date ORDER BY quote_id) = 1"""


def with_closes_sql(reports: str = "reports", quotes: str = "daily_quotes") -> str:
    """Build a query that adds the five close price columns to `reports` using as-of joins."""
    return f"""
    WITH q AS ({deduplicated_quotes_sql(quotes)})
    SELECT r.*, b.close_price AS close_day_before, a1.close_price AS close_day_after_1,
           a3.close_price AS close_day_after_3, a10.close_price AS close_day_after_10,
           a30.close_price AS close_day_after_30
    FROM {reports} r
    ASOF LEFT JOIN q b ON r.ticker = b.ticker AND r.publication_date > b.quote_date
    ASOF LEFT JOIN q a1 ON r.ticker = a1.ticker AND r.publication_date < a1.quote_date
    ASOF LEFT JOIN q a3 ON r.ticker = a3.ticker AND r.publication_date + 3 < a3.quote_date
    ASOF LEFT JOIN q a10 ON r.ticker = a10.ticker AND r.publication_date + 10 < a10.quote_date
    ASOF LEFT JOIN q a30 ON r.ticker = a30.ticker AND r.publication_date + 30 < a30.quote_date"""


def _price_ratio_sql(close_column: str) -> str:
    return f"nullif({close_column} / nullif(close_day_before, 0), 'NaN'::DOUBLE)"


def with_targets_sql(closes_query: str) -> str:
    """Build a query that adds the eight target columns to `closes_query`."""
    targets = []
    for k in _HORIZONS:
        ratio = _price_ratio_sql(f"close_day_after_{k}")
        case = "CASE WHEN close_day_before IS NULL THEN NULL"
        targets += [
            f"{case} WHEN {ratio} > 1 THEN 1 ELSE 0 END AS target_{k}",
            f"{case} WHEN {ratio} - 1 > 5e-3 THEN 1 WHEN {ratio} - 1 < -5e-3 THEN -1 ELSE 0 END AS target_{k}_p",
        ]
    return f"SELECT *, {', '.join(targets)} FROM ({closes_query})"


PRICED_FILINGS = f"SELECT * FROM ({with_targets_sql(with_closes_sql())}) WHERE close_day_before IS NOT NULL"
STUDIED_FILINGS = (
    f"SELECT * FROM ({PRICED_FILINGS}) WHERE report_type IN ('10-Q', '10-K')"
)

EVENT_STUDY_PRICES = f"""
SELECT {FILING_COLUMNS}, full_content, {CLOSE_COLUMNS} FROM ({with_closes_sql()}) ORDER BY publication_date"""

CLOSES_AND_TARGETS = f"SELECT report_id, {CLOSE_COLUMNS}, {TARGET_COLUMNS} FROM ({with_targets_sql(with_closes_sql())})"

CLOSE_BEFORE_PUBLICATION = f"""
SELECT report_id, quote_id, quote_date, close_price, (publication_date - quote_date)::INT AS age_days
FROM reports r ASOF LEFT JOIN ({deduplicated_quotes_sql()}) q ON r.ticker = q.ticker AND publication_date > quote_date"""

CLOSES_AFTER_PUBLICATION = f"""
SELECT report_id, horizon, quote_id, quote_date, close_price, (quote_date - publication_date)::INT AS days_after
FROM (SELECT *, unnest([1, 3, 10, 30]) AS horizon, publication_date + unnest([0, 3, 10, 30]) AS due FROM reports) r
ASOF LEFT JOIN ({deduplicated_quotes_sql()}) q ON r.ticker = q.ticker AND due < quote_date"""

CLOSES_ON_OR_AFTER_HORIZON = f"""
SELECT report_id, horizon, q.quote_date, q.close_price,
       q.quote_date IS DISTINCT FROM s.quote_date AS differs_from_strict
FROM (SELECT *, unnest([1, 3, 10, 30]) AS horizon FROM reports) r
ASOF LEFT JOIN ({deduplicated_quotes_sql()}) q ON r.ticker = q.ticker AND publication_date + horizon <= q.quote_date
JOIN ({CLOSES_AFTER_PUBLICATION}) s USING (report_id, horizon)"""

DIRECTION_TARGETS = (
    f"SELECT report_id, report_type, {TARGET_COLUMNS} FROM ({PRICED_FILINGS})"
)

HORIZON_RETURNS = f"""
WITH later AS (
    SELECT report_id, close_day_before, unnest([1, 3, 10, 30]) AS horizon,
           unnest([{", ".join(CLOSE_NAMES[1:])}]) AS later_close
    FROM ({PRICED_FILINGS}))
SELECT report_id, horizon, ratio - 1 AS price_return, (ratio > 1)::INT AS direction,
       CASE WHEN ratio - 1 > 5e-3 THEN 1 WHEN ratio - 1 < -5e-3 THEN -1 WHEN ratio IS NOT NULL THEN 0 END
           AS banded_direction
FROM (SELECT *, {_price_ratio_sql("later_close")} AS ratio FROM later)"""

PRICE_COVERAGE = f"""
SELECT ticker, count(*) AS filings,
       count(*) FILTER (close_day_before IS NULL) AS dropped,
       count(*) FILTER (close_day_before = 0) AS zero_before,
       count(close_day_before) FILTER (close_day_after_1 IS NULL) AS missing_after_1,
       count(close_day_before) FILTER (close_day_after_3 IS NULL) AS missing_after_3,
       count(close_day_before) FILTER (close_day_after_10 IS NULL) AS missing_after_10,
       count(close_day_before) FILTER (close_day_after_30 IS NULL) AS missing_after_30,
       count(*) FILTER (list_count([{CLOSE_COLUMNS}]) = 5) AS complete
FROM ({with_closes_sql()}) GROUP BY ticker"""


def _excess_returns_sql(levels_query: str) -> str:
    return f"""
    WITH levels AS ({levels_query}),
    excess AS (
        SELECT report_id, horizon,
               nullif(a.close_price / nullif(b.close_price, 0), 'NaN'::DOUBLE) - exp(la.level - lb.level) AS excess
        FROM ({CLOSE_BEFORE_PUBLICATION}) b JOIN ({CLOSES_AFTER_PUBLICATION}) a USING (report_id)
        LEFT JOIN levels lb ON lb.quote_date = b.quote_date LEFT JOIN levels la ON la.quote_date = a.quote_date)
    SELECT report_id, report_type,
           max(excess) FILTER (horizon = 1) AS excess_return_1, max(excess) FILTER (horizon = 10) AS excess_return_10,
           (excess_return_1 > 0)::INT AS target_1_index, (excess_return_10 > 0)::INT AS target_10_index
    FROM reports JOIN excess USING (report_id) GROUP BY report_id, report_type"""


INDEX_RELATIVE_TARGETS = _excess_returns_sql(f"""
    WITH usable AS (
        SELECT *, dense_rank() OVER (ORDER BY quote_date) AS trading_day
        FROM ({deduplicated_quotes_sql()}) WHERE close_price > 0 AND isfinite(close_price))
    SELECT today.quote_date,
           sum(coalesce(avg(ln(today.close_price) - ln(eve.close_price)), 0)) OVER (ORDER BY today.quote_date) AS level
    FROM usable today LEFT JOIN usable eve ON eve.ticker = today.ticker AND eve.trading_day = today.trading_day - 1
    GROUP BY today.quote_date""")

PUBLISHED_INDEX_TARGETS = _excess_returns_sql("""
    SELECT quote_date, ln(close_level) AS level
    FROM (FROM index_quotes WHERE index_name = 'ALLBOARD'
          QUALIFY row_number() OVER (PARTITION BY quote_date ORDER BY index_quote_id) = 1)
    WHERE close_level > 0 AND isfinite(close_level)""")
