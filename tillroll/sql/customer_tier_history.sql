-- needs: ingested prepared
, q_sales AS (
  SELECT *, CAST(year(invoice_date) AS INTEGER) AS y, CAST(quarter(invoice_date) AS INTEGER) AS qtr FROM prepared
  WHERE transaction_type = 'ventas' AND customer_id IS NOT NULL AND invoice_date IS NOT NULL)
, per AS (
  SELECT y, qtr, customer_id, max(invoice_date) AS last, CAST(count(invoice_no) AS BIGINT) AS frequency,
         coalesce(sum(total_cost), 0.0) AS monetary
  FROM q_sales GROUP BY y, qtr, customer_id)
, anchors AS (SELECT y, qtr, max(last) AS anchor FROM per GROUP BY y, qtr)
, feats AS (
  SELECT per.y, per.qtr, customer_id, CAST(date_sub('day', last, anchor) AS BIGINT) AS recency, frequency, monetary
  FROM per JOIN anchors USING (y, qtr))
, fences AS (
  SELECT y, qtr,
         quantile_cont(CAST(recency AS DOUBLE), 0.25) AS r1, quantile_cont(CAST(recency AS DOUBLE), 0.75) AS r3,
         quantile_cont(CAST(frequency AS DOUBLE), 0.25) AS f1, quantile_cont(CAST(frequency AS DOUBLE), 0.75) AS f3,
         quantile_cont(monetary, 0.25) AS m1, quantile_cont(monetary, 0.75) AS m3
  FROM feats GROUP BY y, qtr)
, inl AS (
  SELECT feats.* FROM feats JOIN fences USING (y, qtr)
  WHERE recency BETWEEN r1 - 1.5 * (r3 - r1) AND r3 + 1.5 * (r3 - r1)
    AND frequency BETWEEN f1 - 1.5 * (f3 - f1) AND f3 + 1.5 * (f3 - f1)
    AND monetary BETWEEN m1 - 1.5 * (m3 - m1) AND m3 + 1.5 * (m3 - m1))
, d AS (
  SELECT i.y, i.qtr, i.customer_id, c.cluster_id,
         ((i.recency - c.recency) * (i.recency - c.recency) + (i.frequency - c.frequency) * (i.frequency - c.frequency))
           + (i.monetary - c.monetary) * (i.monetary - c.monetary) AS d2
  FROM inl i, (SELECT DISTINCT * FROM segment_centroids WHERE model_name = 'rfm_k3') c)
, n AS (SELECT y, qtr, customer_id, CAST(arg_min(cluster_id, (d2, cluster_id)) AS INTEGER) AS cluster_id FROM d GROUP BY ALL)
SELECT i.y AS year, i.qtr AS quarter, i.customer_id, i.recency, i.frequency, i.monetary, n.cluster_id,
       CASE n.cluster_id WHEN 0 THEN 'oro' WHEN 1 THEN 'bronce' WHEN 2 THEN 'plata' END AS cluster
FROM inl i JOIN n USING (y, qtr, customer_id)
