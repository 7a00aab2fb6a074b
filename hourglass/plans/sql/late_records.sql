WITH d AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM log_records),
m AS (
  SELECT *, MAX("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM d
)
SELECT topic, "partition", "offset", timezone('UTC', "timestamp") AS "timestamp",
       CAST(epoch_us(prior_max) - epoch_us("timestamp") AS BIGINT) AS lateness_us
FROM m
WHERE "timestamp" < prior_max
