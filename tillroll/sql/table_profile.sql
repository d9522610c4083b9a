SELECT column_name, data_type, non_null_count, (SELECT count(*) FROM invoice_lines) AS row_count FROM (
  SELECT 'source_file' AS column_name, 'string' AS data_type, count(source_file) AS non_null_count FROM invoice_lines
  UNION ALL SELECT 'invoice_no', 'string', count(invoice_no) FROM invoice_lines
  UNION ALL SELECT 'stock_code', 'string', count(stock_code) FROM invoice_lines
  UNION ALL SELECT 'description', 'string', count(description) FROM invoice_lines
  UNION ALL SELECT 'quantity', 'bigint', count(quantity) FROM invoice_lines
  UNION ALL SELECT 'invoice_date', 'string', count(invoice_date) FROM invoice_lines
  UNION ALL SELECT 'unit_price', 'double', count(*) FILTER (WHERE unit_price IS NOT NULL AND NOT isnan(unit_price)) FROM invoice_lines
  UNION ALL SELECT 'customer_id', 'string', count(customer_id) FROM invoice_lines
  UNION ALL SELECT 'region', 'string', count(region) FROM invoice_lines
  UNION ALL SELECT 'received_at', 'timestamp_ntz', count(received_at) FROM invoice_lines)
