WITH iv AS (
  SELECT *, LEAD(elected_at) OVER (PARTITION BY topic, "partition" ORDER BY elected_at, change_id) AS valid_to
  FROM leader_changes
),
d AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM log_records),
led AS (
  SELECT d.*, iv.broker_host
  FROM d LEFT JOIN iv ON d.topic = iv.topic AND d."partition" = iv."partition"
                     AND d."timestamp" >= iv.elected_at
                     AND (iv.valid_to IS NULL OR d."timestamp" < iv.valid_to)
)
SELECT broker_host, CAST(timezone('UTC', "timestamp") AS DATE) AS day, COUNT(*) AS records,
       COUNT(DISTINCT (topic, "partition")) AS partitions
FROM led
GROUP BY broker_host, CAST(timezone('UTC', "timestamp") AS DATE)
