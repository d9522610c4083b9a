sales AS (
  SELECT * FROM prepared WHERE transaction_type = 'ventas' AND customer_id IS NOT NULL
), anchor AS (
  SELECT max(invoice_date) AS anchor FROM sales
), rfm AS (
  SELECT customer_id, CAST(date_sub('day', max(invoice_date), any_value(anchor)) AS BIGINT) AS recency,
         CAST(count(invoice_no) AS BIGINT) AS frequency, coalesce(sum(total_cost), 0.0) AS monetary
  FROM sales, anchor GROUP BY customer_id
), rfm_fence AS (
  SELECT 'recency' AS column_name, quantile_cont(CAST(recency AS DOUBLE), 0.25) AS q1,
         quantile_cont(CAST(recency AS DOUBLE), 0.75) AS q3 FROM rfm
  UNION ALL
  SELECT 'frequency', quantile_cont(CAST(frequency AS DOUBLE), 0.25), quantile_cont(CAST(frequency AS DOUBLE), 0.75) FROM rfm
  UNION ALL
  SELECT 'monetary', quantile_cont(monetary, 0.25), quantile_cont(monetary, 0.75) FROM rfm
), rfm_bounds AS (
  SELECT column_name, q1, q3, q1 - 1.5 * (q3 - q1) AS lower_bound, q3 + 1.5 * (q3 - q1) AS upper_bound FROM rfm_fence
), masked AS (
  SELECT customer_id,
    CASE WHEN recency BETWEEN (SELECT lower_bound FROM rfm_bounds WHERE column_name = 'recency')
                          AND (SELECT upper_bound FROM rfm_bounds WHERE column_name = 'recency') THEN recency END AS recency,
    CASE WHEN frequency BETWEEN (SELECT lower_bound FROM rfm_bounds WHERE column_name = 'frequency')
                            AND (SELECT upper_bound FROM rfm_bounds WHERE column_name = 'frequency') THEN frequency END AS frequency,
    CASE WHEN monetary BETWEEN (SELECT lower_bound FROM rfm_bounds WHERE column_name = 'monetary')
                           AND (SELECT upper_bound FROM rfm_bounds WHERE column_name = 'monetary') THEN monetary END AS monetary
  FROM rfm
), inliers AS (
  SELECT * FROM masked WHERE recency IS NOT NULL AND frequency IS NOT NULL AND monetary IS NOT NULL
)
