distances AS (
  SELECT i.customer_id, c.model_name, c.cluster_id,
         ((i.recency - c.recency) * (i.recency - c.recency) + (i.frequency - c.frequency) * (i.frequency - c.frequency))
           + (i.monetary - c.monetary) * (i.monetary - c.monetary) AS d2
  FROM inliers i, (SELECT DISTINCT * FROM segment_centroids) c
), nearest AS (
  SELECT customer_id, model_name, CAST(arg_min(cluster_id, (d2, cluster_id)) AS INTEGER) AS cluster_id
  FROM distances GROUP BY customer_id, model_name
), labelled AS (
  SELECT i.*, n.cluster_id,
         CASE n.cluster_id WHEN 0 THEN 'oro' WHEN 1 THEN 'bronce' WHEN 2 THEN 'plata' END AS cluster
  FROM inliers i JOIN nearest n ON i.customer_id = n.customer_id AND n.model_name = 'rfm_k3'
), segmented AS (
  SELECT p.*, l.recency, l.frequency, l.monetary, l.cluster
  FROM prepared p JOIN labelled l ON p.customer_id = l.customer_id
)
