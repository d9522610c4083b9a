SELECT invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, region,
       quantity * CASE WHEN isnan(unit_price) THEN NULL ELSE unit_price END AS total_cost
FROM invoice_lines
