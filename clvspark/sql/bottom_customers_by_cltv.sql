-- bottom_customers_by_cltv: reference result in DuckDB over the input tables.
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
),
stats AS (
  SELECT count(*) AS n, 1 - count(*) FILTER (WHERE total_transaction > 1) / count(*) AS churn
  FROM totals
),
valued AS (
  SELECT customer_id, total_transaction, total_unit, total_price,
         total_price / total_transaction AS avg_order_value,
         total_transaction / n AS purchase_frequency,
         total_price * 1e-1 AS profit_margin,
         (total_price / total_transaction) * (total_transaction / n) AS customer_value,
         churn
  FROM totals, stats
),
scored AS (
  SELECT * EXCLUDE (churn),
         CASE WHEN churn = 0 THEN NULL ELSE (customer_value / churn) * profit_margin END AS cltv
  FROM valued
),
edges AS (
  SELECT quantile_cont(cltv, 0.25) AS e1, quantile_cont(cltv, 0.5) AS e2,
         quantile_cont(cltv, 0.75) AS e3
  FROM scored WHERE cltv IS NOT NULL
),
historical AS (
  SELECT scored.*,
         CASE WHEN cltv IS NULL THEN NULL WHEN cltv <= e1 THEN 'D' WHEN cltv <= e2 THEN 'C'
              WHEN cltv <= e3 THEN 'B' ELSE 'A' END AS segment
  FROM scored, edges
),
ranked AS (SELECT customer_id, cltv, segment, CAST(row_number() OVER (ORDER BY cltv DESC NULLS LAST, customer_id ASC) AS BIGINT) AS rank FROM historical)
SELECT * FROM ranked WHERE rank > (SELECT count(*) FROM ranked) - 5
