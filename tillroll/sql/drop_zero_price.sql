-- needs: ingested
SELECT * FROM lines WHERE unit_price IS DISTINCT FROM 0.0
