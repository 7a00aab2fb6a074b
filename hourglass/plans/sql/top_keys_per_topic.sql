WITH d AS (SELECT DISTINCT topic, "partition", "offset", key FROM log_records),
tot AS (SELECT topic, COUNT(*) AS total FROM d GROUP BY topic),
k AS (SELECT topic, key, COUNT(*) AS records FROM d WHERE key IS NOT NULL GROUP BY topic, key),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY topic ORDER BY records DESC, key ASC) AS rank FROM k)
SELECT r.topic, CAST(r.rank AS INTEGER) AS rank, r.key, r.records, r.records / tot.total AS share
FROM r JOIN tot ON r.topic = tot.topic
WHERE r.rank <= 10
