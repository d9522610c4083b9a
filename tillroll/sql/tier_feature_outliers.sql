-- needs: ingested prepared rfm stored_model
, long AS (
  SELECT cluster, 'recency' AS metric, CAST(recency AS DOUBLE) AS value FROM segmented
  UNION ALL SELECT cluster, 'frequency', CAST(frequency AS DOUBLE) FROM segmented
  UNION ALL SELECT cluster, 'monetary', monetary FROM segmented
), q AS (
  SELECT cluster, metric, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
  FROM long WHERE cluster IS NOT NULL AND value IS NOT NULL GROUP BY cluster, metric
)
SELECT l.cluster, l.metric, l.value, count(*) AS n_lines
FROM long l JOIN q ON l.cluster = q.cluster AND l.metric = q.metric
WHERE l.value < q1 - 1.5 * (q3 - q1) OR l.value > q3 + 1.5 * (q3 - q1)
GROUP BY l.cluster, l.metric, l.value
