-- Per year, form and three-day price direction: how many filings have each section, and its mean number of words.
SELECT year(publication_date) AS publication_year, report_type, target_3, count(*) AS filings,
       count(mda_length) AS with_mda, avg(mda_length) AS mean_mda_length,
       count(market_risk_length) AS with_market_risk, avg(market_risk_length) AS mean_market_risk_length,
       count(risk_factors_length) AS with_risk_factors, avg(risk_factors_length) AS mean_risk_factors_length
FROM reports JOIN filing_closes USING (report_id) JOIN filing_sections USING (report_id)
WHERE close_day_before IS NOT NULL
GROUP BY ALL
