-- cleaning_row_counts: reference result in DuckDB over the input tables.
SELECT 'historical' AS path, CAST(0 AS INTEGER) AS step_no, 'raw' AS step,
       CAST(count(*) FILTER (WHERE true) AS BIGINT) AS rows
FROM invoice_lines
UNION ALL
SELECT 'historical' AS path, CAST(1 AS INTEGER) AS step_no, 'drop_cancelled' AS step,
       CAST(count(*) FILTER (WHERE NOT coalesce(contains(invoice, 'C'), false)) AS BIGINT) AS rows
FROM invoice_lines
UNION ALL
SELECT 'historical' AS path, CAST(2 AS INTEGER) AS step_no, 'positive_quantity' AS step,
       CAST(count(*) FILTER (WHERE NOT coalesce(contains(invoice, 'C'), false) AND quantity > 0 AND NOT isnan(quantity)) AS BIGINT) AS rows
FROM invoice_lines
UNION ALL
SELECT 'historical' AS path, CAST(3 AS INTEGER) AS step_no, 'drop_incomplete' AS step,
       CAST(count(*) FILTER (WHERE NOT coalesce(contains(invoice, 'C'), false) AND quantity > 0 AND NOT isnan(quantity) AND invoice IS NOT NULL AND stock_code IS NOT NULL AND description IS NOT NULL
    AND quantity IS NOT NULL AND NOT isnan(quantity) AND invoice_ts IS NOT NULL
    AND price IS NOT NULL AND NOT isnan(price) AND customer_id IS NOT NULL
    AND country IS NOT NULL AND loaded_at IS NOT NULL) AS BIGINT) AS rows
FROM invoice_lines
UNION ALL
SELECT 'predictive' AS path, CAST(0 AS INTEGER) AS step_no, 'raw' AS step,
       CAST(count(*) FILTER (WHERE true) AS BIGINT) AS rows
FROM invoice_lines
UNION ALL
SELECT 'predictive' AS path, CAST(1 AS INTEGER) AS step_no, 'drop_incomplete' AS step,
       CAST(count(*) FILTER (WHERE invoice IS NOT NULL AND stock_code IS NOT NULL AND description IS NOT NULL
    AND quantity IS NOT NULL AND NOT isnan(quantity) AND invoice_ts IS NOT NULL
    AND price IS NOT NULL AND NOT isnan(price) AND customer_id IS NOT NULL
    AND country IS NOT NULL AND loaded_at IS NOT NULL) AS BIGINT) AS rows
FROM invoice_lines
UNION ALL
SELECT 'predictive' AS path, CAST(2 AS INTEGER) AS step_no, 'drop_cancelled' AS step,
       CAST(count(*) FILTER (WHERE invoice IS NOT NULL AND stock_code IS NOT NULL AND description IS NOT NULL
    AND quantity IS NOT NULL AND NOT isnan(quantity) AND invoice_ts IS NOT NULL
    AND price IS NOT NULL AND NOT isnan(price) AND customer_id IS NOT NULL
    AND country IS NOT NULL AND loaded_at IS NOT NULL AND NOT coalesce(contains(invoice, 'C'), false)) AS BIGINT) AS rows
FROM invoice_lines
UNION ALL
SELECT 'predictive' AS path, CAST(3 AS INTEGER) AS step_no, 'positive_quantity' AS step,
       CAST(count(*) FILTER (WHERE invoice IS NOT NULL AND stock_code IS NOT NULL AND description IS NOT NULL
    AND quantity IS NOT NULL AND NOT isnan(quantity) AND invoice_ts IS NOT NULL
    AND price IS NOT NULL AND NOT isnan(price) AND customer_id IS NOT NULL
    AND country IS NOT NULL AND loaded_at IS NOT NULL AND NOT coalesce(contains(invoice, 'C'), false) AND quantity > 0 AND NOT isnan(quantity)) AS BIGINT) AS rows
FROM invoice_lines
UNION ALL
SELECT 'predictive' AS path, CAST(4 AS INTEGER) AS step_no, 'positive_price' AS step,
       CAST(count(*) FILTER (WHERE invoice IS NOT NULL AND stock_code IS NOT NULL AND description IS NOT NULL
    AND quantity IS NOT NULL AND NOT isnan(quantity) AND invoice_ts IS NOT NULL
    AND price IS NOT NULL AND NOT isnan(price) AND customer_id IS NOT NULL
    AND country IS NOT NULL AND loaded_at IS NOT NULL
    AND NOT coalesce(contains(invoice, 'C'), false)
    AND quantity > 0 AND NOT isnan(quantity)
    AND price > 0 AND NOT isnan(price)) AS BIGINT) AS rows
FROM invoice_lines
