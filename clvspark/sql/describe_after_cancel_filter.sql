-- describe_after_cancel_filter: reference result in DuckDB over the input tables.
WITH kept AS (SELECT * FROM invoice_lines WHERE NOT coalesce(contains(invoice, 'C'), false))
  SELECT 'quantity' AS "column", CAST(count(v) AS BIGINT) AS count, avg(v) AS mean,
         CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std, min(v) AS min,
         quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50,
         quantile_cont(v, 0.75) AS p75, max(v) AS max
  FROM (SELECT CASE WHEN isnan(CAST(quantity AS DOUBLE)) THEN NULL ELSE CAST(quantity AS DOUBLE) END AS v FROM kept)
UNION ALL
  SELECT 'price' AS "column", CAST(count(v) AS BIGINT) AS count, avg(v) AS mean,
         CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std, min(v) AS min,
         quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50,
         quantile_cont(v, 0.75) AS p75, max(v) AS max
  FROM (SELECT CASE WHEN isnan(CAST(price AS DOUBLE)) THEN NULL ELSE CAST(price AS DOUBLE) END AS v FROM kept)
UNION ALL
  SELECT 'customer_id' AS "column", CAST(count(v) AS BIGINT) AS count, avg(v) AS mean,
         CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std, min(v) AS min,
         quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50,
         quantile_cont(v, 0.75) AS p75, max(v) AS max
  FROM (SELECT CASE WHEN isnan(CAST(customer_id AS DOUBLE)) THEN NULL ELSE CAST(customer_id AS DOUBLE) END AS v FROM kept)
