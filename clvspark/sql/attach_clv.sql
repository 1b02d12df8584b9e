-- attach_clv: reference result in DuckDB over the input tables.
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
model_input AS (SELECT customer_id, CAST(frequency AS DOUBLE) AS x, recency AS tx, tenure AS T, monetary AS m FROM summary),
horizons AS (SELECT * FROM (SELECT * FROM (VALUES (1e0), (4e0), (12e0), (4.345e0), (8.69e0), (13.035e0))) h(t)),
grid AS (
  SELECT s.customer_id, h.t, s.x, s.tx, s.T,
         0.793e0 + 2.426e0 + s.x - 1 AS c,
         h.t / (4.414e0 + s.T + h.t) AS z,
         j.range AS j
  FROM model_input s, horizons h, range(0, 1500) j
),
terms AS (
  SELECT customer_id, t, j,
         sum(ln(abs(((0.793e0 + 2.426e0 - 1 - 0.243e0) + j) * ((0.793e0 - 1) + j) * z / ((c + j) * (j + 1))))) OVER w AS ln_term,
         sum(CASE WHEN ((0.793e0 + 2.426e0 - 1 - 0.243e0) + j) * ((0.793e0 - 1) + j) < 0 THEN 1 ELSE 0 END) OVER w AS negatives
  FROM grid
  WINDOW w AS (PARTITION BY customer_id, t ORDER BY j ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
series AS (
  SELECT customer_id, t, 1 + sum(CASE WHEN negatives % 2 = 1 THEN -exp(ln_term) ELSE exp(ln_term) END) AS f
  FROM terms GROUP BY customer_id, t
),
expected AS (
  SELECT s.customer_id, e.t,
         CASE WHEN e.t = 0 THEN 0e0 ELSE
           (0.793e0 + 2.426e0 + s.x - 1) / (0.793e0 - 1)
           * (1 - pow(1 - e.t / (4.414e0 + s.T + e.t), (0.793e0 - 1)) * e.f)
           / (1 + CASE WHEN s.x > 0 THEN 0.793e0 / (2.426e0 + s.x - 1)
                        * pow((4.414e0 + s.T) / (4.414e0 + s.tx), 0.243e0 + s.x) ELSE 0 END)
         END AS y
  FROM series e JOIN model_input s ON s.customer_id = e.customer_id
),
wide AS (
  SELECT customer_id,
         max(y) FILTER (WHERE t = 1e0) AS y1, max(y) FILTER (WHERE t = 4e0) AS y4,
         max(y) FILTER (WHERE t = 12e0) AS y12,
         max(y) FILTER (WHERE t = 4.345e0) AS m1, max(y) FILTER (WHERE t = 8.69e0) AS m2,
         max(y) FILTER (WHERE t = 13.035e0) AS m3
  FROM expected GROUP BY customer_id
),
scores AS (
  SELECT i.customer_id, w.y1, w.y4, w.y12, CASE WHEN 6.25e0 * x + (3.74e0 - 1) > 0 THEN 6.25e0 * (15.44e0 + CASE WHEN x = 0 THEN 0 ELSE x * m END) / (6.25e0 * x + (3.74e0 - 1)) END AS spend,
         CASE WHEN 6.25e0 * x + (3.74e0 - 1) > 0 THEN 6.25e0 * (15.44e0 + CASE WHEN x = 0 THEN 0 ELSE x * m END) / (6.25e0 * x + (3.74e0 - 1)) END * (w.m1 / 1.01e0 + (w.m2 - w.m1) / pow(1.01e0, 2) + (w.m3 - w.m2) / pow(1.01e0, 3)) AS clv
  FROM model_input i JOIN wide w USING (customer_id)
)
SELECT s.customer_id, s.recency, s.tenure, s.frequency, s.monetary, c.clv
FROM summary s LEFT JOIN scores c USING (customer_id)
