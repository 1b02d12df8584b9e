-- frequency_calibration: reference result in DuckDB over the input tables.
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
),
model_input AS (SELECT frequency, tenure AS T FROM summary)
SELECT CAST(0 AS INTEGER) AS n, CAST(count(*) FILTER (WHERE frequency = 0) AS BIGINT) AS observed,
       coalesce(sum(exp((lgamma(0.793e0) + lgamma(2.426e0 + 0) - lgamma(0.793e0 + 2.426e0 + 0)) - (lgamma(0.793e0) + lgamma(2.426e0) - lgamma(0.793e0 + 2.426e0))) * exp(lgamma(0.243e0 + 0) - lgamma(0.243e0) - lgamma(0 + 1)) * pow(4.414e0 / (4.414e0 + T), 0.243e0) * pow(T / (4.414e0 + T), 0)), 0e0) AS expected
FROM model_input
UNION ALL
SELECT CAST(1 AS INTEGER) AS n, CAST(count(*) FILTER (WHERE frequency = 1) AS BIGINT) AS observed,
       coalesce(sum(exp((lgamma(0.793e0) + lgamma(2.426e0 + 1) - lgamma(0.793e0 + 2.426e0 + 1)) - (lgamma(0.793e0) + lgamma(2.426e0) - lgamma(0.793e0 + 2.426e0))) * exp(lgamma(0.243e0 + 1) - lgamma(0.243e0) - lgamma(1 + 1)) * pow(4.414e0 / (4.414e0 + T), 0.243e0) * pow(T / (4.414e0 + T), 1) + exp((lgamma(0.793e0 + 1) + lgamma(2.426e0 + 1 - 1) - lgamma(0.793e0 + 1 + 2.426e0 + 1 - 1)) - (lgamma(0.793e0) + lgamma(2.426e0) - lgamma(0.793e0 + 2.426e0))) * (1 - (exp(lgamma(0.243e0 + 0) - lgamma(0.243e0) - lgamma(0 + 1)) * pow(4.414e0 / (4.414e0 + T), 0.243e0) * pow(T / (4.414e0 + T), 0)))), 0e0) AS expected
FROM model_input
UNION ALL
SELECT CAST(2 AS INTEGER) AS n, CAST(count(*) FILTER (WHERE frequency = 2) AS BIGINT) AS observed,
       coalesce(sum(exp((lgamma(0.793e0) + lgamma(2.426e0 + 2) - lgamma(0.793e0 + 2.426e0 + 2)) - (lgamma(0.793e0) + lgamma(2.426e0) - lgamma(0.793e0 + 2.426e0))) * exp(lgamma(0.243e0 + 2) - lgamma(0.243e0) - lgamma(2 + 1)) * pow(4.414e0 / (4.414e0 + T), 0.243e0) * pow(T / (4.414e0 + T), 2) + exp((lgamma(0.793e0 + 1) + lgamma(2.426e0 + 2 - 1) - lgamma(0.793e0 + 1 + 2.426e0 + 2 - 1)) - (lgamma(0.793e0) + lgamma(2.426e0) - lgamma(0.793e0 + 2.426e0))) * (1 - (exp(lgamma(0.243e0 + 0) - lgamma(0.243e0) - lgamma(0 + 1)) * pow(4.414e0 / (4.414e0 + T), 0.243e0) * pow(T / (4.414e0 + T), 0) + exp(lgamma(0.243e0 + 1) - lgamma(0.243e0) - lgamma(1 + 1)) * pow(4.414e0 / (4.414e0 + T), 0.243e0) * pow(T / (4.414e0 + T), 1)))), 0e0) AS expected
FROM model_input
UNION ALL
SELECT CAST(3 AS INTEGER) AS n, CAST(count(*) FILTER (WHERE frequency = 3) AS BIGINT) AS observed,
       coalesce(sum(exp((lgamma(0.793e0) + lgamma(2.426e0 + 3) - lgamma(0.793e0 + 2.426e0 + 3)) - (lgamma(0.793e0) + lgamma(2.426e0) - lgamma(0.793e0 + 2.426e0))) * exp(lgamma(0.243e0 + 3) - lgamma(0.243e0) - lgamma(3 + 1)) * pow(4.414e0 / (4.414e0 + T), 0.243e0) * pow(T / (4.414e0 + T), 3) + exp((lgamma(0.793e0 + 1) + lgamma(2.426e0 + 3 - 1) - lgamma(0.793e0 + 1 + 2.426e0 + 3 - 1)) - (lgamma(0.793e0) + lgamma(2.426e0) - lgamma(0.793e0 + 2.426e0))) * (1 - (exp(lgamma(0.243e0 + 0) - lgamma(0.243e0) - lgamma(0 + 1)) * pow(4.414e0 / (4.414e0 + T), 0.243e0) * pow(T / (4.414e0 + T), 0) + exp(lgamma(0.243e0 + 1) - lgamma(0.243e0) - lgamma(1 + 1)) * pow(4.414e0 / (4.414e0 + T), 0.243e0) * pow(T / (4.414e0 + T), 1) + exp(lgamma(0.243e0 + 2) - lgamma(0.243e0) - lgamma(2 + 1)) * pow(4.414e0 / (4.414e0 + T), 0.243e0) * pow(T / (4.414e0 + T), 2)))), 0e0) AS expected
FROM model_input
UNION ALL
SELECT CAST(4 AS INTEGER) AS n, CAST(count(*) FILTER (WHERE frequency = 4) AS BIGINT) AS observed,
       coalesce(sum(exp((lgamma(0.793e0) + lgamma(2.426e0 + 4) - lgamma(0.793e0 + 2.426e0 + 4)) - (lgamma(0.793e0) + lgamma(2.426e0) - lgamma(0.793e0 + 2.426e0))) * exp(lgamma(0.243e0 + 4) - lgamma(0.243e0) - lgamma(4 + 1)) * pow(4.414e0 / (4.414e0 + T), 0.243e0) * pow(T / (4.414e0 + T), 4) + exp((lgamma(0.793e0 + 1) + lgamma(2.426e0 + 4 - 1) - lgamma(0.793e0 + 1 + 2.426e0 + 4 - 1)) - (lgamma(0.793e0) + lgamma(2.426e0) - lgamma(0.793e0 + 2.426e0))) * (1 - (exp(lgamma(0.243e0 + 0) - lgamma(0.243e0) - lgamma(0 + 1)) * pow(4.414e0 / (4.414e0 + T), 0.243e0) * pow(T / (4.414e0 + T), 0) + exp(lgamma(0.243e0 + 1) - lgamma(0.243e0) - lgamma(1 + 1)) * pow(4.414e0 / (4.414e0 + T), 0.243e0) * pow(T / (4.414e0 + T), 1) + exp(lgamma(0.243e0 + 2) - lgamma(0.243e0) - lgamma(2 + 1)) * pow(4.414e0 / (4.414e0 + T), 0.243e0) * pow(T / (4.414e0 + T), 2) + exp(lgamma(0.243e0 + 3) - lgamma(0.243e0) - lgamma(3 + 1)) * pow(4.414e0 / (4.414e0 + T), 0.243e0) * pow(T / (4.414e0 + T), 3)))), 0e0) AS expected
FROM model_input
UNION ALL
SELECT CAST(5 AS INTEGER) AS n, CAST(count(*) FILTER (WHERE frequency = 5) AS BIGINT) AS observed,
       coalesce(sum(exp((lgamma(0.793e0) + lgamma(2.426e0 + 5) - lgamma(0.793e0 + 2.426e0 + 5)) - (lgamma(0.793e0) + lgamma(2.426e0) - lgamma(0.793e0 + 2.426e0))) * exp(lgamma(0.243e0 + 5) - lgamma(0.243e0) - lgamma(5 + 1)) * pow(4.414e0 / (4.414e0 + T), 0.243e0) * pow(T / (4.414e0 + T), 5) + exp((lgamma(0.793e0 + 1) + lgamma(2.426e0 + 5 - 1) - lgamma(0.793e0 + 1 + 2.426e0 + 5 - 1)) - (lgamma(0.793e0) + lgamma(2.426e0) - lgamma(0.793e0 + 2.426e0))) * (1 - (exp(lgamma(0.243e0 + 0) - lgamma(0.243e0) - lgamma(0 + 1)) * pow(4.414e0 / (4.414e0 + T), 0.243e0) * pow(T / (4.414e0 + T), 0) + exp(lgamma(0.243e0 + 1) - lgamma(0.243e0) - lgamma(1 + 1)) * pow(4.414e0 / (4.414e0 + T), 0.243e0) * pow(T / (4.414e0 + T), 1) + exp(lgamma(0.243e0 + 2) - lgamma(0.243e0) - lgamma(2 + 1)) * pow(4.414e0 / (4.414e0 + T), 0.243e0) * pow(T / (4.414e0 + T), 2) + exp(lgamma(0.243e0 + 3) - lgamma(0.243e0) - lgamma(3 + 1)) * pow(4.414e0 / (4.414e0 + T), 0.243e0) * pow(T / (4.414e0 + T), 3) + exp(lgamma(0.243e0 + 4) - lgamma(0.243e0) - lgamma(4 + 1)) * pow(4.414e0 / (4.414e0 + T), 0.243e0) * pow(T / (4.414e0 + T), 4)))), 0e0) AS expected
FROM model_input
UNION ALL
SELECT CAST(6 AS INTEGER) AS n, CAST(count(*) FILTER (WHERE frequency = 6) AS BIGINT) AS observed,
       coalesce(sum(exp((lgamma(0.793e0) + lgamma(2.426e0 + 6) - lgamma(0.793e0 + 2.426e0 + 6)) - (lgamma(0.793e0) + lgamma(2.426e0) - lgamma(0.793e0 + 2.426e0))) * exp(lgamma(0.243e0 + 6) - lgamma(0.243e0) - lgamma(6 + 1)) * pow(4.414e0 / (4.414e0 + T), 0.243e0) * pow(T / (4.414e0 + T), 6) + exp((lgamma(0.793e0 + 1) + lgamma(2.426e0 + 6 - 1) - lgamma(0.793e0 + 1 + 2.426e0 + 6 - 1)) - (lgamma(0.793e0) + lgamma(2.426e0) - lgamma(0.793e0 + 2.426e0))) * (1 - (exp(lgamma(0.243e0 + 0) - lgamma(0.243e0) - lgamma(0 + 1)) * pow(4.414e0 / (4.414e0 + T), 0.243e0) * pow(T / (4.414e0 + T), 0) + exp(lgamma(0.243e0 + 1) - lgamma(0.243e0) - lgamma(1 + 1)) * pow(4.414e0 / (4.414e0 + T), 0.243e0) * pow(T / (4.414e0 + T), 1) + exp(lgamma(0.243e0 + 2) - lgamma(0.243e0) - lgamma(2 + 1)) * pow(4.414e0 / (4.414e0 + T), 0.243e0) * pow(T / (4.414e0 + T), 2) + exp(lgamma(0.243e0 + 3) - lgamma(0.243e0) - lgamma(3 + 1)) * pow(4.414e0 / (4.414e0 + T), 0.243e0) * pow(T / (4.414e0 + T), 3) + exp(lgamma(0.243e0 + 4) - lgamma(0.243e0) - lgamma(4 + 1)) * pow(4.414e0 / (4.414e0 + T), 0.243e0) * pow(T / (4.414e0 + T), 4) + exp(lgamma(0.243e0 + 5) - lgamma(0.243e0) - lgamma(5 + 1)) * pow(4.414e0 / (4.414e0 + T), 0.243e0) * pow(T / (4.414e0 + T), 5)))), 0e0) AS expected
FROM model_input
