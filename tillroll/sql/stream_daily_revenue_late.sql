, t AS (
  SELECT CAST(strptime(invoice_date, '%d/%m/%Y %H:%M') AS DATE) AS invoice_day, received_at, quantity,
         CASE WHEN isnan(unit_price) THEN NULL ELSE unit_price END AS unit_price
  FROM invoice_lines WHERE invoice_date IS NOT NULL)
, m AS (SELECT *, received_at < CAST(invoice_day + INTERVAL 3 DAY AS TIMESTAMP) AS on_time FROM t)
SELECT invoice_day, coalesce(sum(CASE WHEN on_time THEN quantity * unit_price END), 0.0) AS revenue,
       count(*) FILTER (WHERE on_time) AS on_time_rows, count(*) FILTER (WHERE NOT on_time) AS late_rows
FROM m GROUP BY invoice_day
