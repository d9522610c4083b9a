SELECT invoice_date, strptime(invoice_date, '%d/%m/%Y %H:%M') AS invoice_time
FROM (SELECT DISTINCT invoice_date FROM invoice_lines WHERE invoice_date IS NOT NULL)
