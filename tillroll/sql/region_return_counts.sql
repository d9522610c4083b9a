-- needs: ingested prepared
SELECT region, count(*) AS count FROM prepared
WHERE transaction_type = 'devoluciones' AND region IS NOT NULL GROUP BY region
