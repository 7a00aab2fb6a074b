"""Schemas of the log, the payload, the offset store and the output tree."""

from __future__ import annotations

import json

from pyspark.sql import types as T

# The payload schema: an EventList record holding an outer event type and an
# array of Event records of two strings.  Name and namespace are those the
# producers register, so files written under it resolve against their readers.
PAYLOAD_AVRO_SCHEMA = json.dumps({
    "type": "record",
    "name": "EventList",
    "namespace": "spark.kafka.consumer.receiver.domain.event.schema",
    "fields": [
        {"name": "eventType", "type": "string"},
        {"name": "value", "type": {
            "type": "array",
            "items": {
                "type": "record",
                "name": "Event",
                "fields": [
                    {"name": "eventType", "type": "string"},
                    {"name": "msg", "type": "string"},
                ],
            },
        }},
    ],
})

ITEM_TYPE = T.StructType([
    T.StructField("eventType", T.StringType()),
    T.StructField("msg", T.StringType()),
])
ITEMS_TYPE = T.ArrayType(ITEM_TYPE)
PAYLOAD_TYPE = T.StructType([
    T.StructField("eventType", T.StringType()),
    T.StructField("value", ITEMS_TYPE),
])

# The log as captured from the broker, with the Kafka source's column names.
LOG_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestamp_type", T.IntegerType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

# One document of the offset store, as the consumer writes it.
OFFSET_DOC_TYPE = T.StructType([
    T.StructField("consumer", T.StructType([T.StructField("id", T.StringType())])),
    T.StructField("offset", T.LongType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("broker", T.StructType([
        T.StructField("host", T.StringType()),
        T.StructField("port", T.IntegerType()),
    ])),
    T.StructField("topic", T.StringType()),
])

LISTING_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("is_file", T.BooleanType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("modified_at", T.TimestampType()),
])

POSITION = ["topic", "partition", "offset"]
PARTITION = ["topic", "partition"]
