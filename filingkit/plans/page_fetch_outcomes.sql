-- Filing-page fetches per fetch month (UTC): how many, by outcome, and over how many pages.
SELECT CAST(year(fetched_at) AS INTEGER) AS year,
       CAST(month(fetched_at) AS INTEGER) AS month,
       CAST(count(*) AS BIGINT) AS n_fetches,
       CAST(count(*) FILTER (WHERE http_status = 200) AS BIGINT) AS n_ok,
       CAST(count(*) FILTER (WHERE http_status BETWEEN 400 AND 499) AS BIGINT) AS n_client_errors,
       CAST(count(*) FILTER (WHERE http_status >= 500) AS BIGINT) AS n_server_errors,
       CAST(count(DISTINCT doc_url) AS BIGINT) AS n_pages
FROM primary_docs
GROUP BY 1, 2
