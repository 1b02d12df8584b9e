-- drop_cancelled: reference result in DuckDB over the input tables.
SELECT * FROM invoice_lines
WHERE NOT coalesce(contains(invoice, 'C'), false)
