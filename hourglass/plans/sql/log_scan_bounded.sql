WITH items AS (
  SELECT s.client_id, s.partition_count, s.fetch_size_bytes,
         trim(string_split(coalesce(s.topics, ''), ',')[i], ' ') AS topic, i AS pos
  FROM consumer_settings s, range(1, len(string_split(coalesce(s.topics, ''), ',')) + 1) r(i)
),
assign AS (
  SELECT DISTINCT client_id, topic, partition_count, fetch_size_bytes
  FROM items WHERE topic <> '' AND partition_count >= 1
),
scan AS (
  SELECT a.client_id, l.topic, l."partition", l."offset", l."timestamp", l.key, l.value AS payload,
         a.fetch_size_bytes
  FROM log_records l JOIN assign a ON l.topic = a.topic AND l."partition" < a.partition_count
),
d AS (
  SELECT DISTINCT client_id, topic, "partition", "offset",
         CAST(coalesce(octet_length(payload), 0) AS BIGINT) AS size, fetch_size_bytes
  FROM scan
),
r AS (
  SELECT *,
         CAST(SUM(size) OVER (PARTITION BY client_id, topic, "partition" ORDER BY "offset"
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_bytes,
         ROW_NUMBER() OVER (PARTITION BY client_id, topic, "partition" ORDER BY "offset") AS rn
  FROM d
)
SELECT client_id, topic, "partition", "offset", size, running_bytes
FROM r
WHERE running_bytes <= fetch_size_bytes OR rn = 1
