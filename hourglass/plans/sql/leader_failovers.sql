WITH iv AS (
  SELECT *,
         LEAD(elected_at) OVER (PARTITION BY topic, "partition" ORDER BY elected_at, change_id) AS valid_to,
         greatest(MAX(elected_at) OVER (PARTITION BY topic, "partition"),
                  TIMESTAMPTZ '2026-03-16 00:00:00+00') AS span_end
  FROM leader_changes
),
h AS (
  SELECT *, greatest(epoch_us(least(coalesce(valid_to, span_end), span_end))
                     - epoch_us(greatest(elected_at, TIMESTAMPTZ '2026-03-02 00:00:00+00')), 0) AS held
  FROM iv
)
SELECT topic, "partition",
       COUNT(*) FILTER (WHERE elected_at > TIMESTAMPTZ '2026-03-02 00:00:00+00'
                          AND elected_at < span_end) AS changes,
       CAST(coalesce(SUM(held) FILTER (WHERE broker_host IS NULL), 0) AS BIGINT) AS leaderless_us,
       COUNT(DISTINCT broker_host) FILTER (WHERE held > 0) AS hosts
FROM h
GROUP BY topic, "partition"
