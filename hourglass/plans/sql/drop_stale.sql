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
w AS (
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
keys AS (
  SELECT a.client_id, b.topic, b."partition"
  FROM bounds b JOIN assign a ON a.topic = b.topic AND b."partition" < a.partition_count
  UNION
  SELECT l.client_id, l.topic, l."partition"
  FROM ledger l JOIN assign a
    ON a.client_id = l.client_id AND a.topic = l.topic AND l."partition" < a.partition_count
),
resume AS (
  SELECT k.client_id, k.topic, k."partition", b.earliest, l.fetched, l.processed,
         CASE WHEN l.fetched IS NULL THEN b.earliest
              WHEN l.processed IS NULL THEN l.fetched
              ELSE least(l.fetched, l.processed) END AS inclusive_start,
         CASE WHEN l.processed IS NOT NULL THEN l.processed + 1 ELSE b.earliest END AS next_start
  FROM keys k
  LEFT JOIN ledger l ON l.client_id = k.client_id AND l.topic = k.topic AND l."partition" = k."partition"
  LEFT JOIN bounds b ON b.topic = k.topic AND b."partition" = k."partition"
)
SELECT DISTINCT s.topic, s."partition", s."offset", timezone('UTC', s."timestamp") AS "timestamp",
       s.key, s.payload
FROM scan s
JOIN resume r ON r.client_id = s.client_id AND r.topic = s.topic AND r."partition" = s."partition"
WHERE s.client_id = 'ingest-hourly' AND s."offset" >= coalesce(r.next_start, r.earliest)
