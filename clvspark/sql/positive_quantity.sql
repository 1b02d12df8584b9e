-- positive_quantity: reference result in DuckDB over the input tables.
SELECT * FROM invoice_lines
WHERE quantity > 0 AND NOT isnan(quantity)
