-- cap_outliers: reference result in DuckDB over the input tables.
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
)
SELECT invoice, stock_code, description,
       CASE WHEN quantity > q_up THEN q_up ELSE quantity END AS quantity,
       invoice_ts,
       CASE WHEN price > p_up THEN p_up ELSE price END AS price,
       customer_id, country, loaded_at,
       quantity > q_up AS quantity_capped, price > p_up AS price_capped
FROM base, fences
