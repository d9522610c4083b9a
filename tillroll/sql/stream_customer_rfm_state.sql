-- needs: ingested
, d AS (SELECT DISTINCT * FROM ingested)
SELECT customer_id, max(invoice_date) AS last_sale, count(invoice_no) AS frequency, sum(quantity * unit_price) AS monetary
FROM d
WHERE customer_id IS NOT NULL AND unit_price IS NOT NULL AND quantity > 0
  AND (stock_code IS NULL OR stock_code NOT IN ('amazonfee', 'post', 's', 'pads', 'cruk', 'dcgssgirl', 'm', 'd', 'dot'))
GROUP BY customer_id
