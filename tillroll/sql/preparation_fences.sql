-- needs: ingested prepared
SELECT 'quantity' AS column_name, q1 - 1.5 * (q3 - q1) AS lower_bound, q3 + 1.5 * (q3 - q1) AS upper_bound
FROM quantity_fence
UNION ALL
SELECT 'unit_price', q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1) FROM price_fence
