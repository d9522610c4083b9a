-- needs: ingested prepared rfm stored_model
, long AS (
  SELECT cluster, 'recency' AS metric, CAST(recency AS DOUBLE) AS value FROM segmented
  UNION ALL SELECT cluster, 'frequency', CAST(frequency AS DOUBLE) FROM segmented
  UNION ALL SELECT cluster, 'monetary', monetary FROM segmented
), q AS (
  SELECT cluster, metric, count(*) AS n, avg(value) AS mean, quantile_cont(value, 0.25) AS q1,
         quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
  FROM long WHERE cluster IS NOT NULL AND value IS NOT NULL GROUP BY cluster, metric
), f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.cluster, f.metric, any_value(n) AS n, any_value(mean) AS mean, any_value(q1) AS q1,
       any_value(median) AS median, any_value(q3) AS q3,
       least(any_value(q1), min(CASE WHEN l.value >= lo THEN l.value END)) AS whisker_low,
       greatest(any_value(q3), max(CASE WHEN l.value <= hi THEN l.value END)) AS whisker_high,
       CAST(count(*) FILTER (WHERE l.value < lo OR l.value > hi) AS BIGINT) AS n_outliers
FROM f JOIN long l ON l.cluster = f.cluster AND l.metric = f.metric AND l.value IS NOT NULL
GROUP BY f.cluster, f.metric
