-- needs: ingested prepared
, monthly_revenue__out AS (
SELECT month, coalesce(sum(total_cost), 0.0) AS total_cost FROM prepared WHERE month IS NOT NULL GROUP BY month
),
price_volume__out AS (
SELECT unit_price, CAST(sum(quantity) AS BIGINT) AS quantity FROM prepared WHERE unit_price IS NOT NULL GROUP BY unit_price
),
region_return_counts__out AS (
SELECT region, count(*) AS count FROM prepared
WHERE transaction_type = 'devoluciones' AND region IS NOT NULL GROUP BY region
),
region_sale_counts__out AS (
SELECT region, count(*) AS count FROM prepared WHERE transaction_type = 'ventas' AND region IS NOT NULL GROUP BY region
),
top_products__out AS (
SELECT description, CAST(sum(quantity) AS BIGINT) AS quantity FROM prepared WHERE description IS NOT NULL
GROUP BY description ORDER BY quantity DESC, description LIMIT 10
),
top_returned_products__out AS (
SELECT description, CAST(sum(quantity) AS BIGINT) AS quantity FROM prepared
WHERE quantity < 0 AND description IS NOT NULL GROUP BY description ORDER BY quantity, description LIMIT 10
),
region_price_distribution__q AS (
  SELECT region, count(*) AS n, avg(unit_price) AS mean, quantile_cont(unit_price, 0.25) AS q1,
         quantile_cont(unit_price, 0.5) AS median, quantile_cont(unit_price, 0.75) AS q3
  FROM prepared WHERE region IS NOT NULL AND unit_price IS NOT NULL GROUP BY region
), region_price_distribution__f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM region_price_distribution__q),
region_price_distribution__out AS (
SELECT region_price_distribution__f.region, any_value(n) AS n, any_value(mean) AS mean, any_value(q1) AS q1, any_value(median) AS median,
       any_value(q3) AS q3,
       least(any_value(q1), min(CASE WHEN p.unit_price >= lo THEN p.unit_price END)) AS whisker_low,
       greatest(any_value(q3), max(CASE WHEN p.unit_price <= hi THEN p.unit_price END)) AS whisker_high,
       CAST(count(*) FILTER (WHERE p.unit_price < lo OR p.unit_price > hi) AS BIGINT) AS n_outliers
FROM region_price_distribution__f JOIN prepared p ON p.region = region_price_distribution__f.region AND p.unit_price IS NOT NULL GROUP BY region_price_distribution__f.region
)
SELECT 'monthly_revenue' AS report, CAST(month AS VARCHAR) AS key, 'total_cost' AS metric, CAST(total_cost AS DOUBLE) AS value FROM monthly_revenue__out
UNION ALL SELECT 'price_volume' AS report, CAST(unit_price AS VARCHAR) AS key, 'quantity' AS metric, CAST(quantity AS DOUBLE) AS value FROM price_volume__out
UNION ALL SELECT 'region_return_counts' AS report, CAST(region AS VARCHAR) AS key, 'count' AS metric, CAST(count AS DOUBLE) AS value FROM region_return_counts__out
UNION ALL SELECT 'region_sale_counts' AS report, CAST(region AS VARCHAR) AS key, 'count' AS metric, CAST(count AS DOUBLE) AS value FROM region_sale_counts__out
UNION ALL SELECT 'top_products' AS report, CAST(description AS VARCHAR) AS key, 'quantity' AS metric, CAST(quantity AS DOUBLE) AS value FROM top_products__out
UNION ALL SELECT 'top_returned_products' AS report, CAST(description AS VARCHAR) AS key, 'quantity' AS metric, CAST(quantity AS DOUBLE) AS value FROM top_returned_products__out
UNION ALL SELECT 'region_price_distribution' AS report, CAST(region AS VARCHAR) AS key, 'n' AS metric, CAST(n AS DOUBLE) AS value FROM region_price_distribution__out
UNION ALL SELECT 'region_price_distribution' AS report, CAST(region AS VARCHAR) AS key, 'mean' AS metric, CAST(mean AS DOUBLE) AS value FROM region_price_distribution__out
UNION ALL SELECT 'region_price_distribution' AS report, CAST(region AS VARCHAR) AS key, 'q1' AS metric, CAST(q1 AS DOUBLE) AS value FROM region_price_distribution__out
UNION ALL SELECT 'region_price_distribution' AS report, CAST(region AS VARCHAR) AS key, 'median' AS metric, CAST(median AS DOUBLE) AS value FROM region_price_distribution__out
UNION ALL SELECT 'region_price_distribution' AS report, CAST(region AS VARCHAR) AS key, 'q3' AS metric, CAST(q3 AS DOUBLE) AS value FROM region_price_distribution__out
UNION ALL SELECT 'region_price_distribution' AS report, CAST(region AS VARCHAR) AS key, 'whisker_low' AS metric, CAST(whisker_low AS DOUBLE) AS value FROM region_price_distribution__out
UNION ALL SELECT 'region_price_distribution' AS report, CAST(region AS VARCHAR) AS key, 'whisker_high' AS metric, CAST(whisker_high AS DOUBLE) AS value FROM region_price_distribution__out
UNION ALL SELECT 'region_price_distribution' AS report, CAST(region AS VARCHAR) AS key, 'n_outliers' AS metric, CAST(n_outliers AS DOUBLE) AS value FROM region_price_distribution__out
