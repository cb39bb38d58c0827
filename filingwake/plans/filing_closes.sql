-- Every filing with its last close before publication and its first after four horizons, oldest first.
-- For other horizons, change the numbers of calendar days.
SELECT reports.id AS report_id,
       ticker,
       publication_date,
       report_date,
       report_type,
       full_content,
       closes.before[0].close AS close_day_before,
       closes.after[0].close AS close_day_after_1,
       closes.after[3].close AS close_day_after_3,
       closes.after[10].close AS close_day_after_10,
       closes.after[30].close AS close_day_after_30
FROM reports
LEFT JOIN closes_around(array(0, 3, 10, 30)) AS closes ON closes.id = reports.id
ORDER BY publication_date, report_id;
