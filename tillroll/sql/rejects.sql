counted AS (SELECT *, count(*) AS _c FROM lines GROUP BY ALL)
, first_copies AS (SELECT * EXCLUDE (_c, _k) FROM (SELECT *, unnest(range(_c - 1)) AS _k FROM counted))
, critical AS (
  SELECT DISTINCT * FROM lines
  WHERE quantity IS NULL OR unit_price IS NULL OR customer_id IS NULL OR total_cost IS NULL)
, zero AS (SELECT * FROM resolved WHERE unit_price = 0)
, counted_again AS (SELECT *, count(*) AS _c FROM resolved WHERE unit_price IS DISTINCT FROM 0.0 GROUP BY ALL)
, second_copies AS (SELECT * EXCLUDE (_c, _k) FROM (SELECT *, unnest(range(_c - 1)) AS _k FROM counted_again))
, quantity_out AS (
  SELECT base.* FROM base, quantity_fence WHERE NOT (quantity BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)))
, price_out AS (
  SELECT a.* FROM after_quantity a, price_fence
  WHERE NOT (unit_price BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)))
, rejected AS (
SELECT *, 'duplicate' AS reason FROM first_copies
UNION ALL SELECT *, 'critical_null' FROM critical
UNION ALL SELECT *, 'zero_price' FROM zero
UNION ALL SELECT *, 'duplicate' FROM second_copies
UNION ALL SELECT *, 'quantity_outlier' FROM quantity_out
UNION ALL SELECT *, 'price_outlier' FROM price_out
)
