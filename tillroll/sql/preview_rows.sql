SELECT * FROM invoice_lines
ORDER BY source_file NULLS FIRST, invoice_no NULLS FIRST, stock_code NULLS FIRST, description NULLS FIRST,
         quantity NULLS FIRST, invoice_date NULLS FIRST, unit_price NULLS FIRST, customer_id NULLS FIRST,
         region NULLS FIRST, received_at NULLS FIRST
LIMIT 10
