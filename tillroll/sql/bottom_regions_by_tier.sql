-- needs: ingested prepared rfm stored_model
SELECT region, count(*) FILTER (WHERE cluster = 'bronce') AS bronce, count(*) FILTER (WHERE cluster = 'oro') AS oro,
       count(*) FILTER (WHERE cluster = 'plata') AS plata,
       count(*) FILTER (WHERE cluster IN ('bronce', 'oro', 'plata')) AS total
FROM segmented WHERE region IS NOT NULL AND region <> 'United Kingdom' GROUP BY region
ORDER BY total, region LIMIT 10
