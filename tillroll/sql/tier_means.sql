-- needs: ingested prepared rfm stored_model
SELECT cluster, round_even(avg(recency) * 100, 0) / 100 AS recency, round_even(avg(frequency) * 100, 0) / 100 AS frequency,
       round_even(avg(monetary) * 100, 0) / 100 AS monetary
FROM segmented WHERE cluster IS NOT NULL GROUP BY cluster
