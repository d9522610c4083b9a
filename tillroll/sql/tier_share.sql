-- needs: ingested prepared rfm stored_model
SELECT cluster, count(*) AS count, round_even(100.0 * count(*) / (SELECT count(*) FROM segmented) * 100, 0) / 100 AS pct
FROM segmented WHERE cluster IS NOT NULL GROUP BY cluster
