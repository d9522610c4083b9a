-- needs: ingested prepared rfm stored_model
SELECT i.*, n.cluster_id FROM inliers i JOIN nearest n ON i.customer_id = n.customer_id AND n.model_name = 'rfm_k3'
