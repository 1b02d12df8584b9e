-- clean_historical: reference result in DuckDB over the input tables.
SELECT *, quantity * price AS line_total FROM invoice_lines
WHERE NOT coalesce(contains(invoice, 'C'), false)
    AND quantity > 0 AND NOT isnan(quantity)
    AND invoice IS NOT NULL AND stock_code IS NOT NULL AND description IS NOT NULL
    AND quantity IS NOT NULL AND NOT isnan(quantity) AND invoice_ts IS NOT NULL
    AND price IS NOT NULL AND NOT isnan(price) AND customer_id IS NOT NULL
    AND country IS NOT NULL AND loaded_at IS NOT NULL
