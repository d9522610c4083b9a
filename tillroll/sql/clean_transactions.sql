-- needs: ingested prepared
SELECT * FROM cleaned
