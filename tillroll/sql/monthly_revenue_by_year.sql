-- needs: ingested prepared
SELECT year, month, coalesce(sum(total_cost), 0.0) AS total_cost FROM prepared
WHERE year IS NOT NULL AND month IS NOT NULL GROUP BY year, month
