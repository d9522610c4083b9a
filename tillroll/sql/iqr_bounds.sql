, v AS (SELECT CAST(quantity AS DOUBLE) AS quantity, CASE WHEN isnan(unit_price) THEN NULL ELSE unit_price END AS unit_price
        FROM invoice_lines)
, q AS (
  SELECT 'quantity' AS column_name, quantile_cont(quantity, 0.25) AS q1, quantile_cont(quantity, 0.75) AS q3 FROM v
  UNION ALL SELECT 'unit_price', quantile_cont(unit_price, 0.25), quantile_cont(unit_price, 0.75) FROM v)
SELECT column_name, q1, q3, q1 - 1.5 * (q3 - q1) AS lower_bound, q3 + 1.5 * (q3 - q1) AS upper_bound FROM q
