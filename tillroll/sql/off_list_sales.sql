-- needs: ingested prepared
, sold AS (
  SELECT *, CAST(date_trunc('month', invoice_date) AS DATE) AS sale_month FROM prepared
  WHERE transaction_type = 'ventas' AND stock_code IS NOT NULL AND invoice_date IS NOT NULL
), monthly AS (
  SELECT stock_code, sale_month, unit_price AS list_price FROM sold GROUP BY 1, 2, 3
  QUALIFY row_number() OVER (PARTITION BY stock_code, sale_month ORDER BY count(*) DESC, unit_price DESC) = 1
), marked AS (
  SELECT *, list_price IS DISTINCT FROM lag(list_price) OVER (PARTITION BY stock_code ORDER BY sale_month) AS changed
  FROM monthly
), listed AS (
  SELECT *, max(CASE WHEN changed THEN sale_month END) OVER (PARTITION BY stock_code ORDER BY sale_month) AS listed_since
  FROM marked
)
SELECT invoice_no, stock_code, customer_id, region, invoice_date, quantity, unit_price, list_price, listed_since,
       quantity * (unit_price - list_price) AS difference
FROM sold JOIN listed USING (stock_code, sale_month) WHERE unit_price <> list_price
