-- transactions_incremental_load: reference result in DuckDB over the input tables.
SELECT *, strftime(invoice_ts, '%Y-%m') AS invoice_month FROM invoice_lines
