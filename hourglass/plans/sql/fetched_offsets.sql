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
)
SELECT client_id, topic, "partition", MAX("offset") AS fetched, COUNT(*) AS rows
FROM scan
GROUP BY client_id, topic, "partition"
