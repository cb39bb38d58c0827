-- Each filing's closes over a window of trading days, with their return since the last close before publication.
SELECT report_id, days.trading_day, days.quote_date, days.close, price_return(eve.close, days.close) AS price_return
FROM trading_days(:first_day, :last_day) AS days
JOIN close_before() AS eve USING (report_id);
