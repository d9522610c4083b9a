WITH cleaned AS (
  SELECT upper(trim(regexp_replace(stock_code, '[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'))) AS product_code, description,
         nullif(upper(trim(regexp_replace(description, '[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'))), '') AS name
  FROM invoice_lines
), names AS (
  SELECT product_code, name, row_number() OVER (PARTITION BY product_code ORDER BY count(*) DESC, name) AS place
  FROM cleaned WHERE name IS NOT NULL GROUP BY product_code, name
)
SELECT c.product_code, any_value(n.name) AS name, count(*) AS n_lines, count(DISTINCT description) AS n_spellings
FROM cleaned c LEFT JOIN names n ON c.product_code = n.product_code AND place = 1
WHERE c.product_code <> '' GROUP BY c.product_code
