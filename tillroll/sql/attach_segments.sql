-- needs: ingested prepared rfm stored_model
SELECT p.*, i.recency, i.frequency, i.monetary,
       CASE n.cluster_id WHEN 0 THEN 'oro' WHEN 1 THEN 'bronce' WHEN 2 THEN 'plata' END AS cluster
FROM prepared p JOIN inliers i ON p.customer_id = i.customer_id
JOIN nearest n ON n.customer_id = i.customer_id AND n.model_name = 'rfm_k10'
