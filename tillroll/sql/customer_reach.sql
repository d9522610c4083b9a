-- needs: ingested prepared
, sold AS (
  SELECT DISTINCT region, customer_id, CAST(invoice_date AS DATE) AS bought FROM prepared
  WHERE transaction_type = 'ventas' AND invoice_date IS NOT NULL
), both_views AS (
  SELECT region, false AS overall, customer_id, bought FROM sold WHERE region IS NOT NULL
  UNION ALL SELECT NULL, true, customer_id, bought FROM sold
), days AS (
  SELECT CAST(unnest(generate_series(min(bought), max(bought), INTERVAL 1 DAY)) AS DATE) AS day FROM sold
), places AS (
  SELECT DISTINCT region, overall FROM both_views
)
SELECT p.region, d.day, count(DISTINCT CASE WHEN bought > d.day - 7 THEN customer_id END) AS customers_7,
       count(DISTINCT CASE WHEN bought > d.day - 30 THEN customer_id END) AS customers_30,
       count(DISTINCT customer_id) AS customers_90
FROM places p CROSS JOIN days d LEFT JOIN both_views b
  ON b.overall = p.overall AND b.region IS NOT DISTINCT FROM p.region AND b.bought > d.day - 90 AND b.bought <= d.day
GROUP BY p.region, p.overall, d.day
