SELECT topic, "partition", "offset", key, value FROM log_records
