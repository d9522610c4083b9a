-- needs: ingested
SELECT * FROM lines
