WITH p AS (
  SELECT topic, "partition", "offset", COUNT(*) AS n
  FROM log_records GROUP BY topic, "partition", "offset"
)
SELECT topic, "partition", CAST(SUM(n) AS BIGINT) AS rows, COUNT(*) AS records,
       CAST(SUM(n - 1) AS BIGINT) AS repeated, COUNT(*) FILTER (WHERE n > 1) AS repeated_records
FROM p
GROUP BY topic, "partition"
