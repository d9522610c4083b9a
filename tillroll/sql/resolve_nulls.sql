-- needs: ingested prepared
SELECT * FROM resolved
