"""DuckDB SQL equivalents of the `lengths` queries."""

from filingwake.plans.datasets_sql import SECTION_DATASET
from filingwake.plans.prices_sql import FILING_COLUMNS, STUDIED_FILINGS, TARGET_COLUMNS
from filingwake.plans.text_sql import CLEAN_FILING_TEXT

LENGTHS = f"""
SELECT {FILING_COLUMNS}, {TARGET_COLUMNS}, word_count AS words,
       if(report_type = '10-Q', 50000, 110000) AS threshold, word_count > threshold AS is_long
FROM ({STUDIED_FILINGS}) JOIN ({CLEAN_FILING_TEXT}) USING (report_id)"""

_QUARTILES = """quantile_cont(words, 0.25) AS q1, quantile_cont(words, 0.5) AS median_length,
    quantile_cont(words, 0.75) AS q3"""

LENGTH_SUMMARY = f"""
SELECT report_type, count(*) AS filings, avg(words) AS mean_length, stddev_samp(words) AS std_length,
       min(words) AS min_length, {_QUARTILES}, max(words) AS max_length
FROM ({LENGTHS}) GROUP BY report_type"""

LENGTH_HISTOGRAM = f"""
WITH lengths AS ({LENGTHS}),
ranges AS (
    SELECT report_type, if(report_type = '10-Q', 35, 20) AS bins, if(min(words) = max(words), 5e-1, 0) AS margin,
           min(words) - margin AS lo, max(words) + margin AS hi
    FROM lengths GROUP BY report_type)
SELECT report_type, bin::INT AS bin, lo + bin * (hi - lo) / bins AS bin_start,
       lo + (bin + 1) * (hi - lo) / bins AS bin_end,
       count(*) FILTER ((words - lo) * bins >= bin * (hi - lo)
                        AND ((words - lo) * bins < (bin + 1) * (hi - lo) OR bin = bins - 1)) AS filings
FROM (SELECT *, unnest(range(bins)) AS bin FROM ranges) JOIN lengths USING (report_type) GROUP BY ALL"""

LENGTH_BOX_STATS = f"""
WITH members AS (
    SELECT report_type, unnest(['all', if(target_3 = 1, 'up', 'not_up')]) AS subgroup, words FROM ({LENGTHS})),
boxes AS (SELECT report_type, subgroup, {_QUARTILES} FROM members GROUP BY ALL)
SELECT report_type, subgroup, count(*) AS filings, q1, median_length, q3,
       least(q1, min(words) FILTER (words >= q1 - 1.5 * (q3 - q1))) AS whisker_low,
       greatest(q3, max(words) FILTER (words <= q3 + 1.5 * (q3 - q1))) AS whisker_high,
       count(*) FILTER (words < q1 - 1.5 * (q3 - q1) OR words > q3 + 1.5 * (q3 - q1)) AS outliers
FROM members JOIN boxes USING (report_type, subgroup) GROUP BY report_type, subgroup, q1, median_length, q3"""

LONG_REPORT_SHARE = f"""
SELECT report_type, threshold, count(*) AS filings, count(*) FILTER (is_long) AS long_filings,
       100 * long_filings / filings AS long_percent
FROM ({LENGTHS}) GROUP BY report_type, threshold"""


def _as_date_sql(epoch_day: str) -> str:
    return f"DATE '1970-01-01' + floor({epoch_day})::INT"


LONG_REPORT_DATES = f"""
SELECT report_type, count(*) AS long_filings, {_as_date_sql("avg(day)")} AS mean_date,
       min(publication_date) AS first_date, {_as_date_sql("quantile_cont(day, 0.25)")} AS q1_date,
       {_as_date_sql("quantile_cont(day, 0.5)")} AS median_date, {_as_date_sql("quantile_cont(day, 0.75)")} AS q3_date,
       max(publication_date) AS last_date
FROM (SELECT *, publication_date - DATE '1970-01-01' AS day FROM ({LENGTHS}) WHERE is_long) GROUP BY report_type"""

LONG_REPORT_TICKERS = f"""
SELECT ranked.*, company_name, sector FROM (
    SELECT report_type, ticker, count(*) AS long_filings,
           row_number() OVER (PARTITION BY report_type ORDER BY count(*) DESC, ticker)::INT AS ticker_rank
    FROM ({LENGTHS}) WHERE is_long GROUP BY report_type, ticker) ranked
LEFT JOIN companies USING (ticker) WHERE ticker_rank <= 10"""

LONG_REPORT_PERIODS = f"""
SELECT report_date, count(*) AS long_filings,
       row_number() OVER (ORDER BY count(*) DESC, report_date)::INT AS period_rank
FROM ({LENGTHS}) WHERE is_long AND report_type = '10-K' GROUP BY report_date QUALIFY period_rank <= 10"""

TARGET_BALANCE = f"""
SELECT report_type, is_long, target, target_value, count(*) AS filings,
       count(*) / sum(count(*)) OVER (PARTITION BY report_type, is_long, target) AS share
FROM (UNPIVOT ({LENGTHS}) ON {TARGET_COLUMNS} INTO NAME target VALUE target_value)
GROUP BY report_type, is_long, target, target_value"""


def two_tailed_p_value_sql(z: str) -> str:
    """Build a SQL expression for the two-tailed normal p-value of `z`, using Simpson's rule with 4000 steps."""
    return f"""if({z} <= 0, 1, sqrt(2 / pi()) / 1200 * list_sum(list_transform(
        range(4000), lambda i: if(i = 0, 1, 2 + 2 * (i % 2)) * exp(-pow({z} + i / 400, 2) / 2))))"""


def _rank_test_sql(source_sql: str, group_cols: str) -> str:
    """Build a query for the Mann-Whitney U test per group, using average ranks for ties."""
    return f"""
    WITH ranked AS (
        SELECT *, count(*) OVER (PARTITION BY {group_cols}, words) AS tied,
               rank() OVER (PARTITION BY {group_cols} ORDER BY words) + (tied - 1) / 2 AS place
        FROM ({source_sql})),
    sums AS (
        SELECT {group_cols}, count(*) FILTER (target = 0) AS n0, count(*) FILTER (target = 1) AS n1, count(*) AS n,
               avg(words) FILTER (target = 0) AS mean0, avg(words) FILTER (target = 1) AS mean1,
               sum(place) FILTER (target = 0) - n0 * (n0 + 1) / 2 AS u_statistic,
               sum(tied * tied - 1) AS ties, min(words) < max(words) AS varies
        FROM ranked GROUP BY {group_cols} HAVING n0 > 0 AND n1 > 0),
    scores AS (
        SELECT *, if(varies, (abs(u_statistic - n0 * n1 / 2) - 0.5)
                             / sqrt(n0 * n1 / 12 * (n + 1 - ties / (n * (n - 1)))), NULL) AS z
        FROM sums)
    SELECT {group_cols}, n0, n1, mean0, mean1, u_statistic, {two_tailed_p_value_sql("z")} AS p_value
    FROM scores"""


LENGTH_RANK_TEST = _rank_test_sql(
    f"SELECT report_type, words, target_3 AS target FROM ({LENGTHS})", "report_type"
)

SECTION_LENGTH_RANK_TESTS = _rank_test_sql(
    f"""
    SELECT report_type, section_name, words, unnest([1, 3, 10, 30]) AS horizon,
           unnest([target_1, target_3, target_10, target_30]) AS target
    FROM (SELECT report_type, {TARGET_COLUMNS}, unnest(['mda', 'market_risk', 'risk_factors']) AS section_name,
                 unnest([mda_length, market_risk_length, risk_factors_length]) AS words
          FROM ({SECTION_DATASET}))
    WHERE report_type IN ('10-Q', '10-K') AND words IS NOT NULL""",
    "report_type, section_name, horizon",
)

LENGTH_MOMENT_TEST = f"""
SELECT report_type, target_3, count(*) AS filings,
       if(count(*) >= 3 AND min(words) < max(words), avg(gap ** 3) / avg(gap ** 2) ** 1.5, NULL) AS skewness,
       if(skewness IS NOT NULL, avg(gap ** 4) / avg(gap ** 2) ** 2, NULL) AS kurtosis,
       filings / 6 * (skewness ** 2 + (kurtosis - 3) ** 2 / 4) AS jb_statistic,
       if(exp(-jb_statistic / 2) < 1e-300, 0, exp(-jb_statistic / 2)) AS p_value
FROM (SELECT *, words - avg(words) OVER (PARTITION BY report_type, target_3) AS gap FROM ({LENGTHS}))
GROUP BY report_type, target_3"""

# The recursive CTE `walk` builds the exact null distribution of U: it steps through a group's filings in ascending
# length order and counts the ways to assign `chosen` of them to the smaller class.
COMPANY_RANK_TESTS = f"""
WITH RECURSIVE cases AS MATERIALIZED (SELECT ticker, report_type, words, target_3 AS target FROM ({LENGTHS})),
tests AS MATERIALIZED (
    SELECT *, least(n0, n1) AS smaller, n0 + n1 AS n, smaller <= 8 AND lengths = n AS is_exact
    FROM ({_rank_test_sql("FROM cases", "ticker, report_type")})
    JOIN (SELECT ticker, report_type, count(DISTINCT words) AS lengths FROM cases GROUP BY ALL)
    USING (ticker, report_type)),
walk(smaller, n, taken, chosen, u, ways) AS (
    SELECT DISTINCT smaller, n, 0::BIGINT, 0::BIGINT, 0::BIGINT, 1::HUGEINT FROM tests WHERE is_exact
    UNION ALL
    SELECT smaller, n, taken + 1, chosen + pick, u + pick * (taken - chosen), sum(ways)
    FROM walk, range(2) picks(pick) WHERE taken < n AND chosen + pick <= smaller GROUP BY ALL),
spread AS MATERIALIZED (SELECT smaller, n, u, ways FROM walk WHERE taken = n AND chosen = smaller)
SELECT ticker, report_type, n0, n1, u_statistic, is_exact,
       if(is_exact, least(1, 2 * sum(ways) FILTER (u >= greatest(u_statistic, n0 * n1 - u_statistic)) / sum(ways)),
          any_value(p_value)) AS p_value
FROM tests LEFT JOIN spread USING (smaller, n) GROUP BY ticker, report_type, n0, n1, u_statistic, is_exact"""
