, landed AS (SELECT source_file AS file_name, count(*) AS n FROM invoice_lines GROUP BY source_file)
, uploaded AS (SELECT file_name, count(*) AS n FROM feed_text WHERE line_no > 1 GROUP BY file_name)
, a AS (
  SELECT f.file_name, f.channel, f.declared_rows,
         CAST(CASE f.channel WHEN 'landing' THEN coalesce(l.n, 0) WHEN 'upload' THEN coalesce(u.n, 0) ELSE 0 END AS BIGINT)
           AS actual_rows
  FROM feed_files f LEFT JOIN landed l ON l.file_name = f.file_name LEFT JOIN uploaded u ON u.file_name = f.file_name)
SELECT *, CASE WHEN declared_rows IS NULL THEN 'undeclared' WHEN declared_rows = actual_rows THEN 'match'
               ELSE 'mismatch' END AS status
FROM a
