"""DuckDB SQL reference implementation of `classifiers.classification_report`."""

from filingwake.plans.prices_sql import STUDIED_FILINGS

CLASSIFICATION_REPORT = f"""
WITH scored AS (SELECT report_type, target_30_p AS truth, target_1_p AS guess FROM ({STUDIED_FILINGS})),
classes AS (
    SELECT report_type, class::VARCHAR AS line_name,
           coalesce(avg((truth = guess)::INT) FILTER (guess = class), 0) AS precision_score,
           coalesce(avg((truth = guess)::INT) FILTER (truth = class), 0) AS recall_score,
           coalesce(2 * precision_score * recall_score / nullif(precision_score + recall_score, 0), 0) AS f1_score,
           count(*) FILTER (truth = class) AS support
    FROM (SELECT DISTINCT report_type, unnest([truth, guess]) AS class FROM scored) JOIN scored USING (report_type)
    GROUP BY report_type, class)
SELECT * FROM classes
UNION ALL
SELECT report_type, 'macro avg', avg(precision_score), avg(recall_score), avg(f1_score), sum(support)::BIGINT
FROM classes GROUP BY report_type
UNION ALL
SELECT report_type, 'weighted avg', weighted_avg(precision_score, support), weighted_avg(recall_score, support),
       weighted_avg(f1_score, support), sum(support)::BIGINT
FROM classes GROUP BY report_type
UNION ALL
SELECT report_type, 'accuracy', avg((truth = guess)::INT) AS share, share, share, count(*)
FROM scored GROUP BY report_type"""
