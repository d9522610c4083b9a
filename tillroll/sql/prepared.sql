kept AS (
  SELECT * FROM (SELECT DISTINCT * FROM lines)
  WHERE quantity IS NOT NULL AND unit_price IS NOT NULL AND customer_id IS NOT NULL AND total_cost IS NOT NULL
), resolved AS (
  SELECT invoice_no, stock_code, coalesce(description, 'unknown') AS description, quantity, invoice_date,
         unit_price, coalesce(customer_id, 'unknown') AS customer_id, region, total_cost, month, year
  FROM kept
), base AS (
  SELECT DISTINCT * FROM resolved WHERE unit_price IS DISTINCT FROM 0.0
), quantity_fence AS (
  SELECT quantile_cont(CAST(quantity AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(quantity AS DOUBLE), 0.75) AS q3
  FROM base
), after_quantity AS (
  SELECT base.* FROM base, quantity_fence
  WHERE quantity BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)
), price_fence AS (
  SELECT quantile_cont(unit_price, 0.25) AS q1, quantile_cont(unit_price, 0.75) AS q3 FROM after_quantity
), cleaned AS (
  SELECT a.* FROM after_quantity a, price_fence
  WHERE unit_price BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)
), prepared AS (
  SELECT *,
         CASE WHEN stock_code IN ('amazonfee', 'post', 's', 'pads', 'cruk', 'dcgssgirl', 'm', 'd', 'dot') THEN 'otros'
              WHEN quantity > 0 THEN 'ventas' WHEN quantity < 0 THEN 'devoluciones' ELSE 'otros' END
           AS transaction_type
  FROM cleaned
)
