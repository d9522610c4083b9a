-- needs: ingested prepared
, q AS (
  SELECT region, quantile_cont(unit_price, 0.25) AS q1, quantile_cont(unit_price, 0.75) AS q3
  FROM prepared WHERE region IS NOT NULL AND unit_price IS NOT NULL GROUP BY region
)
SELECT p.region, p.unit_price, count(*) AS n_lines FROM prepared p JOIN q ON p.region = q.region
WHERE p.unit_price < q1 - 1.5 * (q3 - q1) OR p.unit_price > q3 + 1.5 * (q3 - q1)
GROUP BY p.region, p.unit_price
