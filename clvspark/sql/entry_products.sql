-- entry_products: reference result in DuckDB over the input tables.
WITH clean AS (
  SELECT *, quantity * price AS line_total FROM invoice_lines
  WHERE NOT coalesce(contains(invoice, 'C'), false)
    AND quantity > 0 AND NOT isnan(quantity)
    AND invoice IS NOT NULL AND stock_code IS NOT NULL AND description IS NOT NULL
    AND quantity IS NOT NULL AND NOT isnan(quantity) AND invoice_ts IS NOT NULL
    AND price IS NOT NULL AND NOT isnan(price) AND customer_id IS NOT NULL
    AND country IS NOT NULL AND loaded_at IS NOT NULL
),
customers AS (
  SELECT customer_id, min(invoice_ts) AS first_ts, count(DISTINCT invoice) AS invoices FROM clean GROUP BY customer_id
),
later AS (
  SELECT customer_id, sum(CAST(line_total AS DECIMAL(28, 6))) AS amount
  FROM clean JOIN customers USING (customer_id) WHERE invoice_ts > first_ts GROUP BY customer_id
),
brought AS (
  SELECT DISTINCT stock_code, customer_id FROM clean JOIN customers USING (customer_id) WHERE invoice_ts = first_ts
)
SELECT stock_code, count(*) AS customers, count(*) FILTER (WHERE invoices > 1) AS repeat_customers,
       count(*) FILTER (WHERE invoices > 1) / count(*) AS repeat_rate,
       CAST(sum(coalesce(amount, 0)) AS DOUBLE) AS later_revenue
FROM brought JOIN customers USING (customer_id) LEFT JOIN later USING (customer_id)
GROUP BY stock_code
