-- cancelled_lines: reference result in DuckDB over the input tables.
SELECT * FROM invoice_lines
WHERE coalesce(contains(invoice, 'C'), false)
