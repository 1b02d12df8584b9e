-- line_totals: reference result in DuckDB over the input tables.
SELECT *, quantity * price AS line_total FROM invoice_lines
