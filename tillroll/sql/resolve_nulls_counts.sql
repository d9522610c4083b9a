-- needs: ingested prepared
SELECT 'description' AS column_name, count(*) FILTER (WHERE description IS NULL) AS null_count FROM kept
UNION ALL SELECT 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM kept
