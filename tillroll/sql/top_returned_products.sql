-- needs: ingested prepared
SELECT description, CAST(sum(quantity) AS BIGINT) AS quantity FROM prepared
WHERE quantity < 0 AND description IS NOT NULL GROUP BY description ORDER BY quantity, description LIMIT 10
