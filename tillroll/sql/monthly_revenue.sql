-- needs: ingested prepared
SELECT month, coalesce(sum(total_cost), 0.0) AS total_cost FROM prepared WHERE month IS NOT NULL GROUP BY month
