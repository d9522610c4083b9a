ingested AS (
  SELECT invoice_no, stock_code, description, quantity,
         strptime(invoice_date, '%d/%m/%Y %H:%M') AS invoice_date,
         CASE WHEN isnan(unit_price) THEN NULL ELSE unit_price END AS unit_price,
         customer_id, region
  FROM invoice_lines
), lines AS (
  SELECT invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, region,
         quantity * unit_price AS total_cost,
         CAST(month(invoice_date) AS INTEGER) AS month, CAST(year(invoice_date) AS INTEGER) AS year
  FROM ingested
)
