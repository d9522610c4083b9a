-- needs: ingested prepared
SELECT description, CAST(sum(quantity) AS BIGINT) AS quantity FROM prepared WHERE description IS NOT NULL
GROUP BY description ORDER BY quantity DESC, description LIMIT 10
