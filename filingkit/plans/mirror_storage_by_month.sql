-- Rows, archives, repeats and bytes of the archive mirror per feed month,
-- straight from the stored table (unique_bytes counts each filing's latest copy).
WITH per_key AS (
  SELECT year, month, filing_id,
         count(*) AS n_rows,
         sum(octet_length(content)) AS n_bytes,
         arg_max(octet_length(content), stored_at) AS latest_bytes,
         max(stored_at) AS last_stored
  FROM filing_archives
  GROUP BY year, month, filing_id
)
SELECT year, month,
       CAST(sum(n_rows) AS BIGINT) AS n_rows,
       CAST(count(*) AS BIGINT) AS n_archives,
       CAST(sum(n_rows) - count(*) AS BIGINT) AS n_repeats,
       CAST(sum(n_bytes) AS BIGINT) AS bytes,
       CAST(sum(latest_bytes) AS BIGINT) AS unique_bytes,
       max(last_stored) AS last_stored
FROM per_key
GROUP BY year, month
