-- needs: ingested prepared rfm
SELECT customer_id, monetary FROM rfm
