SELECT DISTINCT topic, "partition", "offset", timezone('UTC', "timestamp") AS "timestamp",
       timestamp_type, key, value
FROM log_records
