WITH iv AS (
  SELECT *, LEAD(elected_at) OVER (PARTITION BY topic, "partition" ORDER BY elected_at, change_id) AS valid_to
  FROM leader_changes
)
SELECT l.value AS payload, l.key, l."offset", l.topic, l."partition", 'ingest-hourly' AS client_id,
       iv.broker_host, iv.broker_port
FROM log_records l
LEFT JOIN iv ON l.topic = iv.topic AND l."partition" = iv."partition" AND l."timestamp" >= iv.elected_at
            AND (iv.valid_to IS NULL OR l."timestamp" < iv.valid_to)
