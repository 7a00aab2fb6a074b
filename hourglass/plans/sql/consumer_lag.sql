WITH w AS (
  SELECT txn_id, doc, regexp_replace(node_path, '/$', '') AS p FROM offset_writes
),
n AS (
  SELECT txn_id, doc,
    CASE WHEN regexp_matches(p, '^(.*)/([^/]*)/([^/]*)/process/partition-([0-9]+)$') THEN 'processed'
         WHEN regexp_matches(p, '^(.*)/([^/]*)/([^/]*)/partition-([0-9]+)$') THEN 'fetched' END AS kind,
    CASE WHEN regexp_matches(p, '^(.*)/([^/]*)/([^/]*)/process/partition-([0-9]+)$') THEN regexp_extract(p, '^(.*)/([^/]*)/([^/]*)/process/partition-([0-9]+)$', 2)
         ELSE regexp_extract(p, '^(.*)/([^/]*)/([^/]*)/partition-([0-9]+)$', 2) END AS client_id,
    CASE WHEN regexp_matches(p, '^(.*)/([^/]*)/([^/]*)/process/partition-([0-9]+)$') THEN regexp_extract(p, '^(.*)/([^/]*)/([^/]*)/process/partition-([0-9]+)$', 3)
         ELSE regexp_extract(p, '^(.*)/([^/]*)/([^/]*)/partition-([0-9]+)$', 3) END AS topic,
    TRY_CAST(CASE WHEN regexp_matches(p, '^(.*)/([^/]*)/([^/]*)/process/partition-([0-9]+)$') THEN regexp_extract(p, '^(.*)/([^/]*)/([^/]*)/process/partition-([0-9]+)$', 4)
         ELSE regexp_extract(p, '^(.*)/([^/]*)/([^/]*)/partition-([0-9]+)$', 4) END AS INTEGER) AS "partition"
  FROM w
),
v AS (
  SELECT *, CASE WHEN coalesce(json_valid(doc), false) AND json_type(doc) = 'OBJECT'
                  AND json_type(doc, '$.offset') IN ('UBIGINT', 'BIGINT')
             THEN TRY_CAST(json_extract(doc, '$.offset') AS BIGINT) END AS off
  FROM n WHERE kind IS NOT NULL AND "partition" IS NOT NULL
),
cur AS (
  SELECT client_id, topic, kind, "partition", off FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY client_id, topic, kind, "partition"
                                 ORDER BY txn_id DESC) AS rn
    FROM v) t WHERE rn = 1
),
ledger AS (
  SELECT client_id, topic, "partition",
         MAX(off) FILTER (WHERE kind = 'fetched') AS fetched,
         MAX(off) FILTER (WHERE kind = 'processed') AS processed
  FROM cur GROUP BY client_id, topic, "partition"
),
bounds AS (
  SELECT topic, "partition", MIN("offset") AS earliest, MAX("offset") + 1 AS log_end
  FROM log_records GROUP BY topic, "partition"
),
d AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM log_records)
SELECT l.client_id, l.topic, l."partition", l.processed, b.log_end,
       (SELECT COUNT(*) FROM d WHERE d.topic = l.topic AND d."partition" = l."partition"
          AND (l.processed IS NULL OR d."offset" > l.processed)) AS lag_records,
       (SELECT timezone('UTC', MIN(d."timestamp")) FROM d WHERE d.topic = l.topic AND d."partition" = l."partition"
          AND (l.processed IS NULL OR d."offset" > l.processed)) AS oldest_unprocessed
FROM ledger l JOIN bounds b ON b.topic = l.topic AND b."partition" = l."partition"
