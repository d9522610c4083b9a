held AS (
  SELECT DISTINCT invoice_no, stock_code FROM prepared
  WHERE transaction_type = 'ventas' AND invoice_no IS NOT NULL AND stock_code IS NOT NULL
), invoices AS (SELECT stock_code, count(*) AS n FROM held GROUP BY stock_code), both_held AS (
  SELECT a.stock_code, b.stock_code AS similar_code, count(*) AS n_both
  FROM held a JOIN held b ON a.invoice_no = b.invoice_no AND a.stock_code <> b.stock_code GROUP BY ALL
), ranked AS (
  SELECT p.stock_code, similar_code, n_both, n_both / (i.n + j.n - n_both) AS similarity,
         row_number() OVER (PARTITION BY p.stock_code
                            ORDER BY n_both / (i.n + j.n - n_both) DESC, n_both DESC, similar_code) AS place
  FROM both_held p JOIN invoices i ON p.stock_code = i.stock_code JOIN invoices j ON similar_code = j.stock_code
), similar_codes AS (
  SELECT stock_code, CAST(place AS INTEGER) AS rank, similar_code, n_both, similarity FROM ranked WHERE place <= 10
)
