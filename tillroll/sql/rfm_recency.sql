-- needs: ingested prepared rfm
SELECT customer_id, recency FROM rfm
