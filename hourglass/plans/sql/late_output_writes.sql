WITH e AS (
  SELECT path, is_file, size_bytes, modified_at,
         regexp_extract(path, '^(.*?)/([^/]+)/hourly/([0-9]{4}/[0-9]{2}/[0-9]{2}/[0-9]{2})/([^/]+)(/.*)?$', 1) AS base,
         regexp_extract(path, '^(.*?)/([^/]+)/hourly/([0-9]{4}/[0-9]{2}/[0-9]{2}/[0-9]{2})/([^/]+)(/.*)?$', 2) AS route,
         regexp_extract(path, '^(.*?)/([^/]+)/hourly/([0-9]{4}/[0-9]{2}/[0-9]{2}/[0-9]{2})/([^/]+)(/.*)?$', 3) AS hour,
         regexp_extract(path, '^(.*?)/([^/]+)/hourly/([0-9]{4}/[0-9]{2}/[0-9]{2}/[0-9]{2})/([^/]+)(/.*)?$', 4) AS top,
         regexp_extract(path, '^(.*?)/([^/]+)/hourly/([0-9]{4}/[0-9]{2}/[0-9]{2}/[0-9]{2})/([^/]+)(/.*)?$', 5) AS rest
  FROM out_listing
  WHERE regexp_matches(path, '^(.*?)/([^/]+)/hourly/([0-9]{4}/[0-9]{2}/[0-9]{2}/[0-9]{2})/([^/]+)(/.*)?$')
),
grouped AS (
  SELECT base || '/' || route || '/hourly/' || hour || '/' || top AS dir, route, hour,
         bool_or(rest = '' AND NOT is_file) AS is_write,
         coalesce(bool_or(is_file AND regexp_matches(rest, '^/[^/]+$') AND suffix(rest, '_SUCCESS')),
                  false) AS complete,
         COUNT(*) AS entries,
         COUNT(*) FILTER (WHERE is_file AND regexp_matches(rest, '^/part-[^/]*[.]avro$')) AS data_files,
         CAST(coalesce(SUM(size_bytes) FILTER (
               WHERE is_file AND regexp_matches(rest, '^/part-[^/]*[.]avro$')), 0) AS BIGINT) AS data_bytes,
         MAX(modified_at) AS last_modified
  FROM e GROUP BY base, route, hour, top
),
wd AS (SELECT * FROM grouped WHERE is_write)
SELECT dir, route, hour, timezone('UTC', last_modified) AS last_modified,
       epoch_us(last_modified) - epoch_us(strptime(hour || ' +00', '%Y/%m/%d/%H %z')) AS delay_us
FROM wd
WHERE epoch_us(last_modified) - epoch_us(strptime(hour || ' +00', '%Y/%m/%d/%H %z')) >= 7200000000
