, landed AS (SELECT batch_id, count(*) AS n, count(DISTINCT line_no) AS lines FROM pos_feed GROUP BY batch_id),
kept AS (SELECT batch_id, count(*) AS k FROM clean_rows GROUP BY batch_id)
SELECT f.batch_id, f.file_name, f.declared_rows, CAST(coalesce(l.n, 0) AS BIGINT) AS landed_rows,
       CAST(coalesce(l.lines, 0) AS BIGINT) AS distinct_lines, CAST(coalesce(k.k, 0) AS BIGINT) AS kept_rows,
       EXISTS (SELECT 1 FROM feed_files e WHERE e.file_name = f.file_name AND e.batch_id < f.batch_id) AS is_resend,
       f.declared_rows = coalesce(l.n, 0) AS count_matches
FROM feed_files f LEFT JOIN landed l ON l.batch_id = f.batch_id LEFT JOIN kept k ON k.batch_id = f.batch_id
