WITH d AS (
  SELECT topic, "partition", COUNT(DISTINCT "offset") AS records
  FROM log_records GROUP BY topic, "partition"
),
t AS (SELECT topic, SUM(records) AS total, COUNT(*) AS parts FROM d GROUP BY topic)
SELECT d.topic, d."partition", d.records, d.records / t.total AS share,
       d.records / (t.total / t.parts) AS ratio_to_mean
FROM d JOIN t ON d.topic = t.topic
