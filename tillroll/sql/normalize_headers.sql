, h AS (
  SELECT t.file_name, string_split(t.text, f.sep) AS names FROM feed_text t JOIN feed_files f ON f.file_name = t.file_name
  WHERE t.line_no = 1)
, e AS (SELECT file_name, CAST(generate_subscripts(names, 1) AS INTEGER) AS position, unnest(names) AS raw_name FROM h)
SELECT file_name, position, raw_name,
       replace(regexp_replace(lower(raw_name), '^\s+|\s+$', '', 'g'), ' ', '_') AS column_name
FROM e
