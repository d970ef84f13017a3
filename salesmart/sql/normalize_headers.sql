-- STANDALONE
WITH parts AS (
  SELECT batch_id, unnest(string_split(header_line, ',')) AS raw_name,
         unnest(range(1, len(string_split(header_line, ',')) + 1)) AS position
  FROM feed_files
)
SELECT batch_id, CAST(position AS INTEGER) AS position, raw_name,
       replace(lower(trim(raw_name, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' ')), ' ', '_') AS column_name
FROM parts
