-- null_counts_raw: reference result in DuckDB over the input tables.
SELECT 'invoice' AS "column", CAST(count(*) FILTER (WHERE invoice IS NULL) AS BIGINT) AS nulls FROM invoice_lines
UNION ALL
SELECT 'stock_code' AS "column", CAST(count(*) FILTER (WHERE stock_code IS NULL) AS BIGINT) AS nulls FROM invoice_lines
UNION ALL
SELECT 'description' AS "column", CAST(count(*) FILTER (WHERE description IS NULL) AS BIGINT) AS nulls FROM invoice_lines
UNION ALL
SELECT 'quantity' AS "column", CAST(count(*) FILTER (WHERE quantity IS NULL OR isnan(quantity)) AS BIGINT) AS nulls FROM invoice_lines
UNION ALL
SELECT 'invoice_ts' AS "column", CAST(count(*) FILTER (WHERE invoice_ts IS NULL) AS BIGINT) AS nulls FROM invoice_lines
UNION ALL
SELECT 'price' AS "column", CAST(count(*) FILTER (WHERE price IS NULL OR isnan(price)) AS BIGINT) AS nulls FROM invoice_lines
UNION ALL
SELECT 'customer_id' AS "column", CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS nulls FROM invoice_lines
UNION ALL
SELECT 'country' AS "column", CAST(count(*) FILTER (WHERE country IS NULL) AS BIGINT) AS nulls FROM invoice_lines
UNION ALL
SELECT 'loaded_at' AS "column", CAST(count(*) FILTER (WHERE loaded_at IS NULL) AS BIGINT) AS nulls FROM invoice_lines
