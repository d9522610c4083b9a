-- needs: ingested prepared
, q AS (
  SELECT region, count(*) AS n, avg(unit_price) AS mean, quantile_cont(unit_price, 0.25) AS q1,
         quantile_cont(unit_price, 0.5) AS median, quantile_cont(unit_price, 0.75) AS q3
  FROM prepared WHERE region IS NOT NULL AND unit_price IS NOT NULL GROUP BY region
), f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.region, any_value(n) AS n, any_value(mean) AS mean, any_value(q1) AS q1, any_value(median) AS median,
       any_value(q3) AS q3,
       least(any_value(q1), min(CASE WHEN p.unit_price >= lo THEN p.unit_price END)) AS whisker_low,
       greatest(any_value(q3), max(CASE WHEN p.unit_price <= hi THEN p.unit_price END)) AS whisker_high,
       CAST(count(*) FILTER (WHERE p.unit_price < lo OR p.unit_price > hi) AS BIGINT) AS n_outliers
FROM f JOIN prepared p ON p.region = f.region AND p.unit_price IS NOT NULL GROUP BY f.region
