-- needs: ingested
, d AS (SELECT DISTINCT * FROM ingested)
SELECT region, count(*) AS count FROM d
WHERE region IS NOT NULL AND quantity > 0
  AND (stock_code IS NULL OR stock_code NOT IN ('amazonfee', 'post', 's', 'pads', 'cruk', 'dcgssgirl', 'm', 'd', 'dot'))
GROUP BY region
