-- Filings per sector and form. Counting per ticker first leaves one row per firm and form to join.
WITH per_ticker AS (
    SELECT ticker,
           report_type,
           count(*) AS filings,
           min(publication_date) AS first_published,
           max(publication_date) AS last_published
    FROM reports
    GROUP BY ticker, report_type
)
SELECT coalesce(companies.sector, 'UNKNOWN') AS sector,
       report_type,
       CAST(sum(filings) AS BIGINT) AS filings,
       count(*) AS tickers,
       min(first_published) AS first_published,
       max(last_published) AS last_published
FROM per_ticker
LEFT JOIN companies USING (ticker)
GROUP BY coalesce(companies.sector, 'UNKNOWN'), report_type;
