-- needs: ingested prepared
SELECT region, year, month, coalesce(sum(total_cost), 0.0) AS total_cost, count(*) AS lines FROM prepared
WHERE region IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL GROUP BY region, year, month
