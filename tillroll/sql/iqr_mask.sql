-- needs: ingested prepared rfm
SELECT * FROM masked
