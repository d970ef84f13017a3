, g AS (
  SELECT transaction_id, count(*) AS copies,
         count(DISTINCT struct_pack(a := transaction_id, b := p.date_raw, c := customer_id, d := gender, e := age_raw,
                                    f := product_category, g := quantity_raw, h := price_raw, i := total_raw, j := region)) AS versions,
         count(DISTINCT batch_id) AS files, min(struct_pack(b := batch_id, l := line_no)) AS first
  FROM (SELECT transaction_id, date AS date_raw, customer_id, gender, age AS age_raw, product_category,
               quantity AS quantity_raw, price_per_unit AS price_raw, total_amount AS total_raw, region, batch_id, line_no
        FROM pos_feed) p
  GROUP BY transaction_id HAVING count(*) > 1
)
SELECT g.transaction_id, CAST(copies AS BIGINT) AS copies, CAST(versions AS BIGINT) AS versions,
       CAST(files AS BIGINT) AS files, first.b AS first_batch_id, first.l AS first_line_no,
       g.transaction_id IN (SELECT transaction_id FROM clean_rows) AS kept
FROM g
