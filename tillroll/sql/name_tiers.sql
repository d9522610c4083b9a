-- needs: ingested prepared rfm stored_model
SELECT customer_id, cluster_id,
       CASE cluster_id WHEN 0 THEN 'oro' WHEN 1 THEN 'bronce' WHEN 2 THEN 'plata' END AS cluster
FROM nearest WHERE model_name = 'rfm_k10'
