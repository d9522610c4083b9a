-- needs: ingested
, moved AS (
  SELECT DISTINCT * FROM ingested
  WHERE customer_id IS NOT NULL AND stock_code IS NOT NULL AND invoice_date IS NOT NULL
    AND stock_code NOT IN ('amazonfee', 'post', 's', 'pads', 'cruk', 'dcgssgirl', 'm', 'd', 'dot')
)
SELECT invoice_no, customer_id, stock_code, description, quantity, invoice_date AS returned_at
FROM moved r
WHERE quantity < 0 AND NOT EXISTS (
  SELECT 1 FROM moved s
  WHERE s.quantity > 0 AND s.customer_id = r.customer_id AND s.stock_code = r.stock_code
    AND s.invoice_date <= r.invoice_date AND s.invoice_date >= r.invoice_date - INTERVAL 720 HOUR)
