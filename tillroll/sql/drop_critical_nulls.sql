-- needs: ingested
SELECT * FROM lines
WHERE quantity IS NOT NULL AND unit_price IS NOT NULL AND customer_id IS NOT NULL AND total_cost IS NOT NULL
