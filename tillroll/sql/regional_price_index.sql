-- needs: ingested prepared
, sold AS (
  SELECT * FROM prepared
  WHERE transaction_type = 'ventas' AND unit_price > 0 AND stock_code IS NOT NULL AND region IS NOT NULL
), home AS (
  SELECT stock_code, sum(total_cost) / sum(quantity) AS home_price FROM sold WHERE region = 'United Kingdom' GROUP BY 1
), compared AS (
  SELECT region, count(DISTINCT stock_code) AS n_products, sum(total_cost) AS revenue, sum(quantity * home_price) AS home_value
  FROM sold JOIN home USING (stock_code) WHERE region <> 'United Kingdom' GROUP BY 1
), whole AS (
  SELECT region, sum(total_cost) AS whole FROM sold GROUP BY 1
)
SELECT region, n_products, revenue, home_value, revenue / home_value AS price_index, revenue / whole AS coverage
FROM compared JOIN whole USING (region)
