-- positive_price: reference result in DuckDB over the input tables.
SELECT * FROM invoice_lines
WHERE price > 0 AND NOT isnan(price)
