WITH o AS (
  SELECT txn_id, node_path, doc,
         coalesce(json_valid(doc), false) AND json_type(doc) = 'OBJECT' AS obj
  FROM offset_writes
),
f AS (
  SELECT txn_id, node_path, doc, obj,
    obj AND json_type(doc, '$.offset') IS NOT NULL AS has_offset,
    CASE WHEN obj AND json_type(doc, '$.consumer.id') = 'VARCHAR'
         THEN json_extract_string(doc, '$.consumer.id') END AS consumer_id,
    CASE WHEN obj AND json_type(doc, '$.offset') IN ('UBIGINT', 'BIGINT')
         THEN TRY_CAST(json_extract(doc, '$.offset') AS BIGINT) END AS "offset",
    CASE WHEN obj AND json_type(doc, '$.partition') IN ('UBIGINT', 'BIGINT')
         THEN TRY_CAST(json_extract(doc, '$.partition') AS INTEGER) END AS "partition",
    CASE WHEN obj AND json_type(doc, '$.broker.host') = 'VARCHAR'
         THEN json_extract_string(doc, '$.broker.host') END AS broker_host,
    CASE WHEN obj AND json_type(doc, '$.broker.port') IN ('UBIGINT', 'BIGINT')
         THEN TRY_CAST(json_extract(doc, '$.broker.port') AS INTEGER) END AS broker_port,
    CASE WHEN obj AND json_type(doc, '$.topic') = 'VARCHAR'
         THEN json_extract_string(doc, '$.topic') END AS topic
  FROM o
),
p AS (
  SELECT *, regexp_replace(node_path, '/$', '') AS p FROM f
),
q AS (
  SELECT *,
    coalesce((regexp_matches(p, '^(.*)/([^/]*)/([^/]*)/process/partition-([0-9]+)$') OR regexp_matches(p, '^(.*)/([^/]*)/([^/]*)/partition-([0-9]+)$'))
             AND TRY_CAST(CASE WHEN regexp_matches(p, '^(.*)/([^/]*)/([^/]*)/process/partition-([0-9]+)$') THEN regexp_extract(p, '^(.*)/([^/]*)/([^/]*)/process/partition-([0-9]+)$', 4)
         ELSE regexp_extract(p, '^(.*)/([^/]*)/([^/]*)/partition-([0-9]+)$', 4) END AS INTEGER) IS NOT NULL, false) AS path_ok,
    CASE WHEN regexp_matches(p, '^(.*)/([^/]*)/([^/]*)/process/partition-([0-9]+)$') THEN regexp_extract(p, '^(.*)/([^/]*)/([^/]*)/process/partition-([0-9]+)$', 2)
         ELSE regexp_extract(p, '^(.*)/([^/]*)/([^/]*)/partition-([0-9]+)$', 2) END AS path_client,
    CASE WHEN regexp_matches(p, '^(.*)/([^/]*)/([^/]*)/process/partition-([0-9]+)$') THEN regexp_extract(p, '^(.*)/([^/]*)/([^/]*)/process/partition-([0-9]+)$', 3)
         ELSE regexp_extract(p, '^(.*)/([^/]*)/([^/]*)/partition-([0-9]+)$', 3) END AS path_topic,
    TRY_CAST(CASE WHEN regexp_matches(p, '^(.*)/([^/]*)/([^/]*)/process/partition-([0-9]+)$') THEN regexp_extract(p, '^(.*)/([^/]*)/([^/]*)/process/partition-([0-9]+)$', 4)
         ELSE regexp_extract(p, '^(.*)/([^/]*)/([^/]*)/partition-([0-9]+)$', 4) END AS INTEGER) AS path_partition
  FROM p
)
SELECT txn_id, node_path,
       CASE WHEN doc IS NULL THEN 'deleted'
            WHEN NOT obj THEN 'malformed'
            WHEN NOT has_offset THEN 'no_offset'
            WHEN "offset" IS NULL THEN 'bad_offset'
            WHEN NOT path_ok THEN 'bad_path'
            WHEN topic IS DISTINCT FROM path_topic OR "partition" IS DISTINCT FROM path_partition
                 OR consumer_id IS DISTINCT FROM path_client THEN 'mismatch' END AS reason
FROM q
WHERE doc IS NULL OR NOT obj OR NOT has_offset OR "offset" IS NULL OR NOT path_ok
   OR topic IS DISTINCT FROM path_topic OR "partition" IS DISTINCT FROM path_partition
   OR consumer_id IS DISTINCT FROM path_client
