WITH landed AS (
  SELECT DISTINCT invoice_no, stock_code, description, quantity, strptime(invoice_date, '%d/%m/%Y %H:%M') AS invoice_date,
         CASE WHEN isnan(unit_price) THEN NULL ELSE unit_price END AS unit_price, customer_id, region,
         CASE WHEN invoice_no IS NOT NULL THEN source_file ELSE '' END AS delivery
  FROM invoice_lines
), deliveries AS (
  SELECT invoice_no, CASE WHEN invoice_no IS NOT NULL THEN source_file ELSE '' END AS delivery, max(received_at) AS received_at
  FROM invoice_lines GROUP BY 1, 2
), ends AS (
  SELECT invoice_no, delivery, row_number() OVER (PARTITION BY invoice_no ORDER BY received_at, delivery) = 1 AS is_first,
         row_number() OVER (PARTITION BY invoice_no ORDER BY received_at DESC, delivery DESC) = 1 AS is_last
  FROM deliveries
)
SELECT CAST(year(invoice_date) AS INTEGER) AS year, CAST(month(invoice_date) AS INTEGER) AS month,
       count(*) FILTER (is_last) AS lines, round(coalesce(sum(quantity * unit_price) FILTER (is_last), 0), 2) AS revenue,
       round(coalesce(sum(quantity * unit_price) FILTER (is_first), 0), 2) AS first_revenue
FROM landed l JOIN ends e ON l.delivery = e.delivery AND l.invoice_no IS NOT DISTINCT FROM e.invoice_no
WHERE (is_first OR is_last) AND invoice_date IS NOT NULL
GROUP BY 1, 2
