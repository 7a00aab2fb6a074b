WITH items AS (
  SELECT s.client_id, trim(string_split(coalesce(s.topics, ''), ',')[i], ' ') AS topic, i AS pos
  FROM consumer_settings s, range(1, len(string_split(coalesce(s.topics, ''), ',')) + 1) r(i)
),
firsts AS (
  SELECT client_id, topic, MIN(pos) AS pos FROM items WHERE topic <> '' GROUP BY client_id, topic
),
known AS (SELECT DISTINCT topic FROM log_records),
lists AS (
  SELECT f.client_id,
         list(f.topic ORDER BY f.pos) AS topics_clean,
         list(f.topic ORDER BY f.pos) FILTER (WHERE k.topic IS NULL) AS unknown
  FROM firsts f LEFT JOIN known k ON f.topic = k.topic
  GROUP BY f.client_id
)
SELECT s.client_id,
       coalesce(l.topics_clean, []::VARCHAR[]) AS topics_clean,
       coalesce(l.unknown, []::VARCHAR[]) AS unknown,
       s.partition_count,
       coalesce(s.partition_count >= 1 AND s.fetch_size_bytes >= 1
                AND len(coalesce(l.topics_clean, []::VARCHAR[])) > 0
                AND len(coalesce(l.unknown, []::VARCHAR[])) = 0, false) AS valid
FROM consumer_settings s LEFT JOIN lists l ON s.client_id = l.client_id
