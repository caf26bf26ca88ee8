-- Per feed month of the mirror: stored rows and how many days after the month's end
-- they were stored (UTC dates), with the rows stored more than a year late.
SELECT year, month,
       CAST(count(*) AS BIGINT) AS n_rows,
       CAST(min(date_diff('day', last_day(make_date(year, month, 1)), CAST(stored_at AS DATE))) AS INTEGER) AS min_lag_days,
       CAST(max(date_diff('day', last_day(make_date(year, month, 1)), CAST(stored_at AS DATE))) AS INTEGER) AS max_lag_days,
       CAST(count(*) FILTER (WHERE date_diff('day', last_day(make_date(year, month, 1)), CAST(stored_at AS DATE)) > 365) AS BIGINT) AS n_backfilled
FROM filing_archives
GROUP BY year, month
