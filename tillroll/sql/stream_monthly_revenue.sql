-- needs: ingested
, d AS (
  SELECT DISTINCT invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, region FROM ingested
  WHERE quantity IS NOT NULL AND unit_price IS NOT NULL AND customer_id IS NOT NULL AND invoice_date IS NOT NULL
    AND unit_price <> 0)
SELECT CAST(year(invoice_date) AS INTEGER) AS year, CAST(month(invoice_date) AS INTEGER) AS month,
       sum(quantity * unit_price) AS revenue, count(*) AS lines
FROM d GROUP BY 1, 2
