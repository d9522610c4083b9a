SELECT invoice_no, stock_code, coalesce(description, 'unknown') AS description, quantity, invoice_date, unit_price,
       coalesce(customer_id, 'unknown') AS customer_id, region
FROM invoice_lines
