"""SQL table functions for as-of price lookups, to be joined on the filing id. These return one row per filing:

- `close_before(days)`: quote_date and close of the last quote strictly before the publication date plus `days`;
- `close_after(days)`: quote_date and close of the first quote strictly after that date;
- `closes_around(array(days, ...))`: both lookups for multiple offsets in one query, accessed as `before[days].close`,
  `after[days].quote_date` and so on. An offset that wasn't requested returns null.

`days` is an offset in calendar days, may be negative, and defaults to 0. Matching follows `event_study`: the first
loaded quote of each day is used, there is no distance limit, and a day without a valid close still matches.

`trading_days(first_day, last_day)` uses offsets in the ticker's own trading days instead, and returns trading_day,
quote_date and close for each available day in that range. Day -1 is the last quote before publication, and
day 0 is the first on or after it.

These replace correlated subqueries such as
`quote_date = (SELECT max(quote_date) ... WHERE quote_date < publication_date)`, which Spark either rejects or runs as
a nested loop join. Each function is inlined and optimised with the calling query.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from filingwake.operators.asof import N_SALTS

_QUOTE_SCHEMA = "quote_date DATE, close DOUBLE"

# Quotes are deduplicated by day and filings by day and salt, so the date range bounds each ticker's window partition.
_ASOF_SEARCH_SQL = """
WITH timeline AS (
    SELECT ticker, day, published, salt, days, min_by(close, quote_id) AS close
    FROM (SELECT ticker, bigint(unix_date(quote_date)) AS day, NULL AS published, NULL AS salt, NULL AS days,
                 quote_id, close
          FROM lookup_quotes
          UNION ALL
          SELECT ticker, bigint(unix_date(published)) + days, published, salt, days, NULL, NULL
          FROM (SELECT ticker, published, salt, explode({offsets}) AS days FROM lookup_filings))
    WHERE day IS NOT NULL
    GROUP BY ticker, day, published, salt, days),
matched AS (
    SELECT ticker, published, salt, days,
           struct(date_from_unix_date(max(quoted) OVER earlier) AS quote_date,
                  max_by(close, quoted) OVER earlier AS close) AS before,
           struct(date_from_unix_date(min(quoted) OVER later) AS quote_date,
                  min_by(close, quoted) OVER later AS close) AS after
    FROM (SELECT *, int(if(salt IS NULL, day, NULL)) AS quoted FROM timeline)
    WINDOW earlier AS (PARTITION BY ticker ORDER BY day RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
           later AS (PARTITION BY ticker ORDER BY day DESC RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
per_slot AS ({per_slot})
SELECT /*+ MERGE(per_slot) */ report_id, {columns}
FROM lookup_filings LEFT JOIN per_slot USING (ticker, published, salt)"""

_QUOTES_BY_OFFSET_SQL = """
    SELECT ticker, published, salt,
           map_from_entries(collect_list(struct(days, before))) AS before,
           map_from_entries(collect_list(struct(days, after))) AS after
    FROM matched GROUP BY ticker, published, salt"""

# Quotes and filings are both indexed by the number of preceding trading days, so a range lookup becomes an equi-join.
_TRADING_DAYS_SQL = """
WITH timeline AS (
    SELECT ticker, day, salt, min_by(close, quote_id) AS close
    FROM (SELECT ticker, quote_date AS day, NULL AS salt, quote_id, close FROM lookup_quotes
          UNION ALL
          SELECT ticker, published, salt, NULL, NULL FROM lookup_filings)
    WHERE day IS NOT NULL
    GROUP BY ticker, day, salt),
numbered AS (
    SELECT *, count_if(salt IS NULL) OVER earlier AS number FROM timeline
    WINDOW earlier AS (PARTITION BY ticker ORDER BY unix_date(day) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
wanted AS (
    SELECT ticker, day AS published, salt, trading_day, number + trading_day AS number
    FROM numbered LATERAL VIEW explode(if(first_day <= last_day, sequence(first_day, last_day), NULL)) AS trading_day
    WHERE salt IS NOT NULL),
quoted AS (SELECT ticker, number, day AS quote_date, close FROM numbered WHERE salt IS NULL),
per_slot AS (SELECT /*+ MERGE(quoted) */ * FROM wanted JOIN quoted USING (ticker, number))
SELECT /*+ MERGE(per_slot) */ report_id, trading_day, quote_date, close
FROM lookup_filings JOIN per_slot USING (ticker, published, salt)"""


def _build_lookup_function(side: str) -> tuple[str, str, str]:
    query = _ASOF_SEARCH_SQL.format(
        offsets="array(offset_days)",
        per_slot="SELECT * FROM matched",
        columns=f"{side}.*",
    )
    return "offset_days INT DEFAULT 0", _QUOTE_SCHEMA, query


# Function name -> (parameters, output columns after the id, query).
PRICE_FUNCTIONS = {
    "close_before": _build_lookup_function("before"),
    "close_after": _build_lookup_function("after"),
    "closes_around": (
        "offsets ARRAY<INT>",
        f"before MAP<INT, STRUCT<{_QUOTE_SCHEMA}>>, after MAP<INT, STRUCT<{_QUOTE_SCHEMA}>>",
        _ASOF_SEARCH_SQL.format(
            offsets="offsets", per_slot=_QUOTES_BY_OFFSET_SQL, columns="before, after"
        ),
    ),
    "trading_days": (
        "first_day INT, last_day INT",
        f"trading_day INT, {_QUOTE_SCHEMA}",
        _TRADING_DAYS_SQL,
    ),
}


def register_price_functions(
    filings: DataFrame,
    quotes: DataFrame,
    id_col: str = "report_id",
    names: Iterable[str] = tuple(PRICE_FUNCTIONS),
) -> None:
    """Register the temporary SQL functions in `names` over these DataFrames. They return the filing id as `id_col`."""
    salt_expr = f"pmod(hash(report_id), {N_SALTS}) AS salt"
    salted_filings = filings.selectExpr(
        "report_id", "ticker", "publication_date AS published", salt_expr
    )
    salted_filings.createOrReplaceTempView("lookup_filings")
    closes = quotes.selectExpr(
        "ticker", "quote_date", "quote_id", "nanvl(close_price, NULL) AS close"
    )
    closes.createOrReplaceTempView("lookup_quotes")
    for name in names:
        parameters, columns, query = PRICE_FUNCTIONS[name]
        filings.sparkSession.sql(
            f"""CREATE OR REPLACE TEMPORARY FUNCTION {name}({parameters})
                RETURNS TABLE ({id_col} BIGINT, {columns}) RETURN {query}"""
        )
