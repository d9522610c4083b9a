SELECT invoice_date, CAST(month(t) AS INTEGER) AS month, CAST(year(t) AS INTEGER) AS year
FROM (SELECT invoice_date, strptime(invoice_date, '%d/%m/%Y %H:%M') AS t
      FROM (SELECT DISTINCT invoice_date FROM invoice_lines WHERE invoice_date IS NOT NULL))
