-- needs: ingested prepared rfm stored_model shared_invoices
, bought AS (
  SELECT DISTINCT customer_id, stock_code FROM prepared
  WHERE transaction_type = 'ventas' AND stock_code IS NOT NULL
    AND customer_id IN (SELECT customer_id FROM labelled WHERE cluster = 'plata')
), offers AS (
  SELECT b.customer_id, s.similar_code, max(s.similarity) AS score, arg_min(s.stock_code, (-s.similarity, s.stock_code)) AS reason
  FROM bought b JOIN similar_codes s ON b.stock_code = s.stock_code
  WHERE NOT EXISTS (FROM bought o WHERE o.customer_id = b.customer_id AND o.stock_code = s.similar_code)
  GROUP BY ALL
), places AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, similar_code) AS place FROM offers
)
SELECT customer_id, CAST(place AS INTEGER) AS rank, similar_code AS stock_code, score, reason AS because_of
FROM places WHERE place <= 10
