-- needs: ingested prepared
, sold AS (
  SELECT customer_id, stock_code, invoice_date AS sold_at, CAST(sum(quantity) AS BIGINT) AS sold_quantity
  FROM prepared WHERE transaction_type = 'ventas' AND invoice_date IS NOT NULL GROUP BY ALL
)
SELECT invoice_no, r.customer_id, r.stock_code, description, quantity, invoice_date AS returned_at, sold_at,
       sold_quantity, CAST(floor(epoch(invoice_date - sold_at) / 86400) AS BIGINT) AS kept_days
FROM (SELECT * FROM prepared WHERE transaction_type = 'devoluciones') r
ASOF LEFT JOIN sold s ON r.customer_id = s.customer_id AND r.stock_code = s.stock_code AND r.invoice_date >= s.sold_at
