-- needs: ingested prepared rfm stored_model
, tier_distribution__long AS (
  SELECT cluster, 'recency' AS metric, CAST(recency AS DOUBLE) AS value FROM segmented
  UNION ALL SELECT cluster, 'frequency', CAST(frequency AS DOUBLE) FROM segmented
  UNION ALL SELECT cluster, 'monetary', monetary FROM segmented
), tier_distribution__q AS (
  SELECT cluster, metric, count(*) AS n, avg(value) AS mean, quantile_cont(value, 0.25) AS q1,
         quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
  FROM tier_distribution__long WHERE cluster IS NOT NULL AND value IS NOT NULL GROUP BY cluster, metric
), tier_distribution__f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM tier_distribution__q),
tier_distribution__out AS (
SELECT tier_distribution__f.cluster, tier_distribution__f.metric, any_value(n) AS n, any_value(mean) AS mean, any_value(q1) AS q1,
       any_value(median) AS median, any_value(q3) AS q3,
       least(any_value(q1), min(CASE WHEN l.value >= lo THEN l.value END)) AS whisker_low,
       greatest(any_value(q3), max(CASE WHEN l.value <= hi THEN l.value END)) AS whisker_high,
       CAST(count(*) FILTER (WHERE l.value < lo OR l.value > hi) AS BIGINT) AS n_outliers
FROM tier_distribution__f JOIN tier_distribution__long l ON l.cluster = tier_distribution__f.cluster AND l.metric = tier_distribution__f.metric AND l.value IS NOT NULL
GROUP BY tier_distribution__f.cluster, tier_distribution__f.metric
),
tier_share__out AS (
SELECT cluster, count(*) AS count, round_even(100.0 * count(*) / (SELECT count(*) FROM segmented) * 100, 0) / 100 AS pct
FROM segmented WHERE cluster IS NOT NULL GROUP BY cluster
),
region_tier_crosstab__out AS (
SELECT region, count(*) FILTER (WHERE cluster = 'bronce') AS bronce, count(*) FILTER (WHERE cluster = 'oro') AS oro,
       count(*) FILTER (WHERE cluster = 'plata') AS plata,
       count(*) FILTER (WHERE cluster IN ('bronce', 'oro', 'plata')) AS total
FROM segmented WHERE region IS NOT NULL AND region <> 'United Kingdom' GROUP BY region
),
top_regions_by_tier__out AS (
SELECT region, count(*) FILTER (WHERE cluster = 'bronce') AS bronce, count(*) FILTER (WHERE cluster = 'oro') AS oro,
       count(*) FILTER (WHERE cluster = 'plata') AS plata,
       count(*) FILTER (WHERE cluster IN ('bronce', 'oro', 'plata')) AS total
FROM segmented WHERE region IS NOT NULL AND region <> 'United Kingdom' GROUP BY region
ORDER BY total DESC, region LIMIT 10
),
bottom_regions_by_tier__out AS (
SELECT region, count(*) FILTER (WHERE cluster = 'bronce') AS bronce, count(*) FILTER (WHERE cluster = 'oro') AS oro,
       count(*) FILTER (WHERE cluster = 'plata') AS plata,
       count(*) FILTER (WHERE cluster IN ('bronce', 'oro', 'plata')) AS total
FROM segmented WHERE region IS NOT NULL AND region <> 'United Kingdom' GROUP BY region
ORDER BY total, region LIMIT 10
),
tier_means__out AS (
SELECT cluster, round_even(avg(recency) * 100, 0) / 100 AS recency, round_even(avg(frequency) * 100, 0) / 100 AS frequency,
       round_even(avg(monetary) * 100, 0) / 100 AS monetary
FROM segmented WHERE cluster IS NOT NULL GROUP BY cluster
)
SELECT 'tier_distribution' AS report, CAST(cluster AS VARCHAR) || '|' || CAST(metric AS VARCHAR) AS key, 'n' AS metric, CAST(n AS DOUBLE) AS value FROM tier_distribution__out
UNION ALL SELECT 'tier_distribution' AS report, CAST(cluster AS VARCHAR) || '|' || CAST(metric AS VARCHAR) AS key, 'mean' AS metric, CAST(mean AS DOUBLE) AS value FROM tier_distribution__out
UNION ALL SELECT 'tier_distribution' AS report, CAST(cluster AS VARCHAR) || '|' || CAST(metric AS VARCHAR) AS key, 'q1' AS metric, CAST(q1 AS DOUBLE) AS value FROM tier_distribution__out
UNION ALL SELECT 'tier_distribution' AS report, CAST(cluster AS VARCHAR) || '|' || CAST(metric AS VARCHAR) AS key, 'median' AS metric, CAST(median AS DOUBLE) AS value FROM tier_distribution__out
UNION ALL SELECT 'tier_distribution' AS report, CAST(cluster AS VARCHAR) || '|' || CAST(metric AS VARCHAR) AS key, 'q3' AS metric, CAST(q3 AS DOUBLE) AS value FROM tier_distribution__out
UNION ALL SELECT 'tier_distribution' AS report, CAST(cluster AS VARCHAR) || '|' || CAST(metric AS VARCHAR) AS key, 'whisker_low' AS metric, CAST(whisker_low AS DOUBLE) AS value FROM tier_distribution__out
UNION ALL SELECT 'tier_distribution' AS report, CAST(cluster AS VARCHAR) || '|' || CAST(metric AS VARCHAR) AS key, 'whisker_high' AS metric, CAST(whisker_high AS DOUBLE) AS value FROM tier_distribution__out
UNION ALL SELECT 'tier_distribution' AS report, CAST(cluster AS VARCHAR) || '|' || CAST(metric AS VARCHAR) AS key, 'n_outliers' AS metric, CAST(n_outliers AS DOUBLE) AS value FROM tier_distribution__out
UNION ALL SELECT 'tier_share' AS report, CAST(cluster AS VARCHAR) AS key, 'count' AS metric, CAST(count AS DOUBLE) AS value FROM tier_share__out
UNION ALL SELECT 'tier_share' AS report, CAST(cluster AS VARCHAR) AS key, 'pct' AS metric, CAST(pct AS DOUBLE) AS value FROM tier_share__out
UNION ALL SELECT 'region_tier_crosstab' AS report, CAST(region AS VARCHAR) AS key, 'bronce' AS metric, CAST(bronce AS DOUBLE) AS value FROM region_tier_crosstab__out
UNION ALL SELECT 'region_tier_crosstab' AS report, CAST(region AS VARCHAR) AS key, 'oro' AS metric, CAST(oro AS DOUBLE) AS value FROM region_tier_crosstab__out
UNION ALL SELECT 'region_tier_crosstab' AS report, CAST(region AS VARCHAR) AS key, 'plata' AS metric, CAST(plata AS DOUBLE) AS value FROM region_tier_crosstab__out
UNION ALL SELECT 'region_tier_crosstab' AS report, CAST(region AS VARCHAR) AS key, 'total' AS metric, CAST(total AS DOUBLE) AS value FROM region_tier_crosstab__out
UNION ALL SELECT 'top_regions_by_tier' AS report, CAST(region AS VARCHAR) AS key, 'bronce' AS metric, CAST(bronce AS DOUBLE) AS value FROM top_regions_by_tier__out
UNION ALL SELECT 'top_regions_by_tier' AS report, CAST(region AS VARCHAR) AS key, 'oro' AS metric, CAST(oro AS DOUBLE) AS value FROM top_regions_by_tier__out
UNION ALL SELECT 'top_regions_by_tier' AS report, CAST(region AS VARCHAR) AS key, 'plata' AS metric, CAST(plata AS DOUBLE) AS value FROM top_regions_by_tier__out
UNION ALL SELECT 'top_regions_by_tier' AS report, CAST(region AS VARCHAR) AS key, 'total' AS metric, CAST(total AS DOUBLE) AS value FROM top_regions_by_tier__out
UNION ALL SELECT 'bottom_regions_by_tier' AS report, CAST(region AS VARCHAR) AS key, 'bronce' AS metric, CAST(bronce AS DOUBLE) AS value FROM bottom_regions_by_tier__out
UNION ALL SELECT 'bottom_regions_by_tier' AS report, CAST(region AS VARCHAR) AS key, 'oro' AS metric, CAST(oro AS DOUBLE) AS value FROM bottom_regions_by_tier__out
UNION ALL SELECT 'bottom_regions_by_tier' AS report, CAST(region AS VARCHAR) AS key, 'plata' AS metric, CAST(plata AS DOUBLE) AS value FROM bottom_regions_by_tier__out
UNION ALL SELECT 'bottom_regions_by_tier' AS report, CAST(region AS VARCHAR) AS key, 'total' AS metric, CAST(total AS DOUBLE) AS value FROM bottom_regions_by_tier__out
UNION ALL SELECT 'tier_means' AS report, CAST(cluster AS VARCHAR) AS key, 'recency' AS metric, CAST(recency AS DOUBLE) AS value FROM tier_means__out
UNION ALL SELECT 'tier_means' AS report, CAST(cluster AS VARCHAR) AS key, 'frequency' AS metric, CAST(frequency AS DOUBLE) AS value FROM tier_means__out
UNION ALL SELECT 'tier_means' AS report, CAST(cluster AS VARCHAR) AS key, 'monetary' AS metric, CAST(monetary AS DOUBLE) AS value FROM tier_means__out
