-- needs: ingested prepared
SELECT 'ingested' AS stage, count(*) AS row_count FROM lines
UNION ALL SELECT 'nulls_resolved', count(*) FROM resolved
UNION ALL SELECT 'cleaned', count(*) FROM cleaned
UNION ALL SELECT 'prepared', count(*) FROM prepared
