-- needs: ingested prepared
, bought AS (
  SELECT customer_id, date_trunc('month', invoice_date) AS sale_month, total_cost,
         min(date_trunc('month', invoice_date)) OVER (PARTITION BY customer_id) AS cohort
  FROM prepared WHERE transaction_type = 'ventas' AND invoice_date IS NOT NULL
), cohorts AS (
  SELECT cohort, count(DISTINCT customer_id) AS n FROM bought GROUP BY cohort
), months AS (
  SELECT cohort, n, unnest(generate_series(0, date_diff('month', cohort, (SELECT max(sale_month) FROM bought)))) AS since
  FROM cohorts
)
SELECT CAST(m.cohort AS DATE) AS cohort_month, CAST(since AS INTEGER) AS months_since, n AS cohort_size,
       count(DISTINCT customer_id) AS active_customers, count(DISTINCT customer_id) / n AS retention,
       round(coalesce(sum(total_cost), 0.0), 2) AS revenue
FROM months m LEFT JOIN bought b ON b.cohort = m.cohort AND date_diff('month', b.cohort, b.sale_month) = since
GROUP BY m.cohort, since, n
