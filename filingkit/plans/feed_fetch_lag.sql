-- Per feed month: stored documents and how many days after the month's end
-- they were first and last fetched (UTC dates).
SELECT year, month,
       CAST(count(*) AS BIGINT) AS n_documents,
       min(fetched_at) AS first_fetched,
       max(fetched_at) AS last_fetched,
       CAST(min(date_diff('day', last_day(make_date(year, month, 1)), CAST(fetched_at AS DATE))) AS INTEGER) AS first_lag_days,
       CAST(max(date_diff('day', last_day(make_date(year, month, 1)), CAST(fetched_at AS DATE))) AS INTEGER) AS last_lag_days
FROM feed_docs
GROUP BY year, month
