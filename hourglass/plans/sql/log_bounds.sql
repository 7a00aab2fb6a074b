SELECT topic, "partition", MIN("offset") AS earliest, MAX("offset") + 1 AS log_end,
       COUNT(DISTINCT "offset") AS records,
       MAX("offset") + 1 - MIN("offset") - COUNT(DISTINCT "offset") AS missing
FROM log_records
GROUP BY topic, "partition"
