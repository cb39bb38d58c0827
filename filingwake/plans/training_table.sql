-- The training table of quarterly and annual filings: five closes, eight targets and the management discussion.
-- A move that can't be measured counts as 0; leave out zeroifnull to keep it unknown.
WITH discussions AS (
    SELECT report_id, ticker, publication_date, report_date, report_type, mda_text(full_content) AS mda
    FROM reports
    WHERE report_type IN ('10-Q', '10-K')),
closes AS (
    SELECT report_id,
           before[0].close AS close_day_before,
           after[0].close AS close_day_after_1,
           after[3].close AS close_day_after_3,
           after[10].close AS close_day_after_10,
           after[30].close AS close_day_after_30
    FROM closes_around(array(0, 3, 10, 30)))
SELECT * EXCEPT (mda),
       zeroifnull(direction(close_day_before, close_day_after_1)) AS target_1,
       zeroifnull(direction(close_day_before, close_day_after_3)) AS target_3,
       zeroifnull(direction(close_day_before, close_day_after_10)) AS target_10,
       zeroifnull(direction(close_day_before, close_day_after_30)) AS target_30,
       zeroifnull(banded_direction(close_day_before, close_day_after_1, :band)) AS target_1_p,
       zeroifnull(banded_direction(close_day_before, close_day_after_3, :band)) AS target_3_p,
       zeroifnull(banded_direction(close_day_before, close_day_after_10, :band)) AS target_10_p,
       zeroifnull(banded_direction(close_day_before, close_day_after_30, :band)) AS target_30_p,
       mda
FROM discussions JOIN closes USING (report_id)
WHERE close_day_before IS NOT NULL;
