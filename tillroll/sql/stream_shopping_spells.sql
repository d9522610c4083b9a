-- needs: ingested
, sold AS (
  SELECT DISTINCT * FROM ingested
  WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL AND quantity > 0
    AND (stock_code IS NULL OR stock_code NOT IN ('amazonfee', 'post', 's', 'pads', 'cruk', 'dcgssgirl', 'm', 'd', 'dot'))
), marked AS (
  SELECT *, coalesce(invoice_date - lag(invoice_date) OVER w >= INTERVAL 168 HOUR, true) AS opens
  FROM sold WINDOW w AS (PARTITION BY customer_id ORDER BY invoice_date)
), numbered AS (
  SELECT *, sum(opens::INT) OVER (PARTITION BY customer_id ORDER BY invoice_date) AS spell FROM marked
)
SELECT customer_id, min(invoice_date) AS started_at, max(invoice_date) AS ended_at, count(DISTINCT invoice_no) AS invoices,
       count(*) AS lines, round(coalesce(sum(quantity * unit_price), 0), 2) AS revenue
FROM numbered GROUP BY customer_id, spell
