WITH w AS (
  SELECT txn_id, regexp_replace(node_path, '/$', '') AS node, written_at,
         CASE WHEN json_valid(doc) AND json_type(doc) = 'OBJECT' AND json_type(doc, '$.offset') IN ('UBIGINT', 'BIGINT')
              THEN TRY_CAST(json_extract(doc, '$.offset') AS BIGINT) END AS "offset"
  FROM offset_writes
)
SELECT txn_id, node, row_number() OVER (PARTITION BY node ORDER BY txn_id) AS seq, "offset", written_at,
       "offset" - last_value("offset" IGNORE NULLS) OVER (
         PARTITION BY node ORDER BY txn_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS advance,
       epoch_us(written_at) - epoch_us(lag(written_at) OVER (PARTITION BY node ORDER BY txn_id)) AS gap_us
FROM w
