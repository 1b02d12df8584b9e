-- customer_count: reference result in DuckDB over the input tables.
WITH clean AS (
  SELECT *, quantity * price AS line_total FROM invoice_lines
  WHERE NOT coalesce(contains(invoice, 'C'), false)
    AND quantity > 0 AND NOT isnan(quantity)
    AND invoice IS NOT NULL AND stock_code IS NOT NULL AND description IS NOT NULL
    AND quantity IS NOT NULL AND NOT isnan(quantity) AND invoice_ts IS NOT NULL
    AND price IS NOT NULL AND NOT isnan(price) AND customer_id IS NOT NULL
    AND country IS NOT NULL AND loaded_at IS NOT NULL
),
per_invoice AS (
  SELECT customer_id, invoice, sum(quantity) AS units,
         sum(CAST(line_total AS DECIMAL(28, 6))) AS amount
  FROM clean GROUP BY customer_id, invoice
),
totals AS (
  SELECT customer_id, CAST(count(*) AS BIGINT) AS total_transaction,
         CAST(sum(units) AS DOUBLE) AS total_unit, CAST(sum(amount) AS DOUBLE) AS total_price
  FROM per_invoice GROUP BY customer_id
)
SELECT CAST(count(*) AS BIGINT) AS customers FROM totals
