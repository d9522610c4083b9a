SELECT * FROM (
  SELECT *, CASE WHEN quantity IS NULL OR unit_price IS NULL OR isnan(unit_price) OR customer_id IS NULL THEN 'missing_critical'
                 WHEN unit_price = 0 THEN 'zero_price' WHEN invoice_date IS NULL THEN 'missing_date' END AS reason
  FROM invoice_lines)
WHERE reason IS NOT NULL
