-- describe_lifetime_summary: reference result in DuckDB over the input tables.
WITH base AS (
  SELECT * FROM invoice_lines
  WHERE invoice IS NOT NULL AND stock_code IS NOT NULL AND description IS NOT NULL
    AND quantity IS NOT NULL AND NOT isnan(quantity) AND invoice_ts IS NOT NULL
    AND price IS NOT NULL AND NOT isnan(price) AND customer_id IS NOT NULL
    AND country IS NOT NULL AND loaded_at IS NOT NULL
    AND NOT coalesce(contains(invoice, 'C'), false)
    AND quantity > 0 AND NOT isnan(quantity)
    AND price > 0 AND NOT isnan(price)
),
q AS (
  SELECT quantile_cont(quantity, 0.01) AS q_lo, quantile_cont(quantity, 0.99) AS q_hi,
         quantile_cont(price, 0.01) AS p_lo, quantile_cont(price, 0.99) AS p_hi
  FROM base
),
fences AS (
  SELECT q_lo, q_hi, p_lo, p_hi,
         q_lo - 1.5 * (q_hi - q_lo) AS q_low, q_hi + 1.5 * (q_hi - q_lo) AS q_up,
         p_lo - 1.5 * (p_hi - p_lo) AS p_low, p_hi + 1.5 * (p_hi - p_lo) AS p_up
  FROM q
),
capped AS (
  SELECT invoice, stock_code, description,
         CASE WHEN quantity > q_up THEN q_up ELSE quantity END AS quantity,
         invoice_ts,
         CASE WHEN price > p_up THEN p_up ELSE price END AS price,
         customer_id, country, loaded_at
  FROM base, fences
),
per_invoice AS (
  SELECT customer_id, invoice, min(invoice_ts) AS first_ts, max(invoice_ts) AS last_ts,
         sum(CAST(quantity * price AS DECIMAL(28, 6))) AS amount
  FROM capped GROUP BY customer_id, invoice
),
per_customer AS (
  SELECT customer_id, min(first_ts) AS first_ts, max(last_ts) AS last_ts,
         CAST(count(*) AS BIGINT) AS frequency, CAST(sum(amount) AS DOUBLE) AS revenue
  FROM per_invoice GROUP BY customer_id
),
summary AS (
  SELECT customer_id,
         CAST(floor((epoch(last_ts) - epoch(first_ts)) / 86400) AS DOUBLE) / 7 AS recency,
         CAST(floor((epoch(TIMESTAMP '2011-12-11 00:00:00') - epoch(first_ts)) / 86400) AS DOUBLE) / 7 AS tenure,
         frequency, revenue / frequency AS monetary
  FROM per_customer WHERE frequency > 1
)
  SELECT 'recency' AS "column", CAST(count(v) AS BIGINT) AS count, avg(v) AS mean,
         CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std, min(v) AS min,
         quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50,
         quantile_cont(v, 0.75) AS p75, max(v) AS max
  FROM (SELECT CASE WHEN isnan(CAST(recency AS DOUBLE)) THEN NULL ELSE CAST(recency AS DOUBLE) END AS v FROM summary)
UNION ALL
  SELECT 'tenure' AS "column", CAST(count(v) AS BIGINT) AS count, avg(v) AS mean,
         CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std, min(v) AS min,
         quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50,
         quantile_cont(v, 0.75) AS p75, max(v) AS max
  FROM (SELECT CASE WHEN isnan(CAST(tenure AS DOUBLE)) THEN NULL ELSE CAST(tenure AS DOUBLE) END AS v FROM summary)
UNION ALL
  SELECT 'frequency' AS "column", CAST(count(v) AS BIGINT) AS count, avg(v) AS mean,
         CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std, min(v) AS min,
         quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50,
         quantile_cont(v, 0.75) AS p75, max(v) AS max
  FROM (SELECT CASE WHEN isnan(CAST(frequency AS DOUBLE)) THEN NULL ELSE CAST(frequency AS DOUBLE) END AS v FROM summary)
UNION ALL
  SELECT 'monetary' AS "column", CAST(count(v) AS BIGINT) AS count, avg(v) AS mean,
         CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std, min(v) AS min,
         quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50,
         quantile_cont(v, 0.75) AS p75, max(v) AS max
  FROM (SELECT CASE WHEN isnan(CAST(monetary AS DOUBLE)) THEN NULL ELSE CAST(monetary AS DOUBLE) END AS v FROM summary)
