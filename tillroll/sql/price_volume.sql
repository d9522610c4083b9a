-- needs: ingested prepared
SELECT unit_price, CAST(sum(quantity) AS BIGINT) AS quantity FROM prepared WHERE unit_price IS NOT NULL GROUP BY unit_price
