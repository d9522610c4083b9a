SELECT 'invoice_no' AS column_name, count(*) FILTER (WHERE invoice_no IS NULL) AS null_count FROM invoice_lines
UNION ALL SELECT 'stock_code', count(*) FILTER (WHERE stock_code IS NULL) FROM invoice_lines
UNION ALL SELECT 'description', count(*) FILTER (WHERE description IS NULL) FROM invoice_lines
UNION ALL SELECT 'quantity', count(*) FILTER (WHERE quantity IS NULL) FROM invoice_lines
UNION ALL SELECT 'invoice_date', count(*) FILTER (WHERE invoice_date IS NULL) FROM invoice_lines
UNION ALL SELECT 'unit_price', count(*) FILTER (WHERE unit_price IS NULL OR isnan(unit_price)) FROM invoice_lines
UNION ALL SELECT 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM invoice_lines
UNION ALL SELECT 'region', count(*) FILTER (WHERE region IS NULL) FROM invoice_lines
