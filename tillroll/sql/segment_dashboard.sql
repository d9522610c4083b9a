-- needs: ingested prepared rfm stored_model
, dated AS (SELECT *, date_trunc('month', invoice_date) AS period FROM segmented)
SELECT region, cluster, CAST(year(period) AS INTEGER) AS year, CAST(month(period) AS INTEGER) AS month,
       grouping(region) = 1 AS all_regions, grouping(cluster) = 1 AS all_clusters, grouping(period) = 1 AS all_months,
       count(*) AS lines, count(DISTINCT customer_id) AS customers, round(sum(total_cost), 2) AS revenue
FROM dated GROUP BY CUBE (region, cluster, period)
HAVING count(*) > 0
