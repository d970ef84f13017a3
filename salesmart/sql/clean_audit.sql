, counts AS (
  SELECT (SELECT count(*) FROM parsed) AS rows_in,
         (SELECT count(*) FROM parsed WHERE date IS NULL) AS dropped_bad_date,
         (SELECT count(*) FROM parsed WHERE date IS NOT NULL) - (SELECT count(*) FROM firsts) AS dropped_duplicate,
         (SELECT count(*) FROM firsts) - (SELECT count(*) FROM clean_rows) AS dropped_not_positive,
         (SELECT count(*) FROM clean_rows) AS rows_kept
)
SELECT CAST(rows_in AS BIGINT) AS rows_in, CAST(dropped_bad_date AS BIGINT) AS dropped_bad_date,
       CAST(dropped_duplicate AS BIGINT) AS dropped_duplicate,
       CAST(dropped_not_positive AS BIGINT) AS dropped_not_positive, CAST(rows_kept AS BIGINT) AS rows_kept
FROM counts
