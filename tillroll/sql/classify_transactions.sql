SELECT invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, region,
       CASE WHEN stock_code IN ('amazonfee', 'post', 's', 'pads', 'cruk', 'dcgssgirl', 'm', 'd', 'dot') THEN 'otros'
            WHEN quantity > 0 THEN 'ventas' WHEN quantity < 0 THEN 'devoluciones' ELSE 'otros' END AS transaction_type
FROM invoice_lines
