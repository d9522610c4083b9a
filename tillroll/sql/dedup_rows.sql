-- needs: ingested
SELECT DISTINCT * FROM lines
