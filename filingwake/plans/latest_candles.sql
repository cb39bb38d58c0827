-- Each company's latest candle and number of filings, in the names of the relational database.
WITH candles AS (
    SELECT ticker,
           count(*) AS quote_rows,
           max_by(struct(id, quote_date, open, high, low, close, volume), quote_date) AS latest
    FROM quotes
    GROUP BY ticker
),
filed AS (
    SELECT ticker, count(*) AS filings, max(id) AS last_report_id
    FROM reports
    GROUP BY ticker
)
SELECT ticker,
       AssetType AS assettype,
       Name AS name,
       Exchange AS exchange,
       FiscalYearEnd AS fiscalyearend,
       coalesce(quote_rows, 0) AS quote_rows,
       coalesce(filings, 0) AS filings,
       last_report_id,
       latest.id AS quote_id,
       latest.quote_date,
       latest.open,
       latest.high,
       latest.low,
       latest.close,
       latest.volume
FROM companies
LEFT JOIN candles USING (ticker)
LEFT JOIN filed USING (ticker);
