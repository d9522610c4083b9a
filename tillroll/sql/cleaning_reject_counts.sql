-- needs: ingested prepared rejects
SELECT reason, count(*) AS lines, count(*) / (SELECT count(*) FROM lines) AS share
FROM rejected GROUP BY reason
