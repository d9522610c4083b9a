-- needs: ingested prepared rfm
SELECT customer_id, frequency FROM rfm
