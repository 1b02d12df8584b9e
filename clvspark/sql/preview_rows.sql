-- preview_rows: reference result in DuckDB over the input tables.
SELECT * FROM invoice_lines
ORDER BY invoice ASC NULLS FIRST, stock_code ASC NULLS FIRST, description ASC NULLS FIRST, quantity ASC NULLS FIRST, invoice_ts ASC NULLS FIRST, price ASC NULLS FIRST, customer_id ASC NULLS FIRST, country ASC NULLS FIRST, loaded_at ASC NULLS FIRST
LIMIT 5
