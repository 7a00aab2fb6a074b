WITH d AS (
  SELECT DISTINCT topic, "partition", "offset", key, value FROM log_records WHERE key IS NOT NULL
),
l AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY topic, "partition", key ORDER BY "offset" DESC) AS rn FROM d
)
SELECT topic, "partition", key, "offset", value
FROM l
WHERE rn = 1 AND value IS NOT NULL
