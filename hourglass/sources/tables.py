"""Readers for the tables the jobs work on.

Each table is stored as Parquet under a data folder, one ``<name>.parquet``
path per table (a file or a folder of files).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hourglass.schemas import LISTING_SCHEMA, LOG_SCHEMA

LOG_RECORDS = "log_records"
OFFSET_WRITES = "offset_writes"
OUT_LISTING = "out_listing"
LEADER_CHANGES = "leader_changes"
CONSUMER_SETTINGS = "consumer_settings"
WRITE_FILES = "write_files"
WRITE_COMMITS = "write_commits"
WRITTEN_RECORDS = "written_records"

# Bytes of new log segments that one micro-batch reads.
BATCH_BYTES = 64 << 30

# What the Kafka source takes for a partition's earliest offset.
EARLIEST = -2

_SCHEMAS = {
    LOG_RECORDS: LOG_SCHEMA,
    OUT_LISTING: LISTING_SCHEMA,
    WRITE_FILES: LISTING_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Tables hold UTC instants and every hour and day the library cuts (output
    hours, daily counts, hour directories) is a UTC hour or day, which Spark's
    date functions compute in the session time zone.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table; the log and listing are read with their fixed schemas.

    The session time zone is pinned to UTC first (see ``use_utc``).
    """
    use_utc(spark)
    reader = spark.read
    if name in _SCHEMAS:
        reader = reader.schema(_SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def read_log_stream(spark: SparkSession, path: str,
                    max_bytes_per_trigger: int = BATCH_BYTES) -> DataFrame:
    """Read a file-backed log as a stream of records.

    Segments are picked up in modification-time order; each micro-batch takes
    new segment files up to ``max_bytes_per_trigger``, and at least one.
    """
    use_utc(spark)
    if path.endswith(".parquet"):
        # A log of one file: the stream source takes a single file only as a pattern.
        path = path.removesuffix("parquet") + "{parquet}"
    return (spark.readStream.schema(LOG_SCHEMA).option("maxBytesPerTrigger", str(max_bytes_per_trigger))
            .parquet(path))


def kafka_options(brokers: str, assignments: dict[str, list[int]],
                  starting_offsets: dict[str, dict[int, int]] | None = None,
                  max_offsets_per_trigger: int | None = None,
                  fetch_size_bytes: int | None = None) -> dict[str, str]:
    """Options of Spark's Kafka source for assigned partitions.

    ``assignments`` maps topic -> partitions; ``starting_offsets`` maps
    topic -> {partition: offset} (inclusive).  A client or partition without a
    position begins at the earliest record, not at the log end.
    """
    import json
    options = {"kafka.bootstrap.servers": brokers,
               "assign": json.dumps({t: sorted(ps) for t, ps in assignments.items()})}
    options["startingOffsets"] = "earliest"
    if starting_offsets:
        options["startingOffsets"] = json.dumps(
            {t: {str(p): int(starting_offsets.get(t, {}).get(p, EARLIEST)) for p in sorted(ps)}
             for t, ps in assignments.items()})
    if max_offsets_per_trigger:
        options["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    if fetch_size_bytes:
        options["kafka.max.partition.fetch.bytes"] = str(fetch_size_bytes)
    return options


def kafka_log_stream(spark: SparkSession, brokers: str, assignments: dict[str, list[int]],
                     starting_offsets: dict[str, dict[int, int]] | None = None,
                     max_offsets_per_trigger: int | None = None,
                     fetch_size_bytes: int | None = None) -> DataFrame:
    """Read assigned topic partitions from Kafka as a stream.

    Columns follow the Kafka source (``key``, ``value``, ``topic``,
    ``partition``, ``offset``, ``timestamp``, ``timestamp_type``); needs
    Spark's Kafka connector on the classpath.
    """
    use_utc(spark)
    options = kafka_options(brokers, assignments, starting_offsets, max_offsets_per_trigger,
                            fetch_size_bytes)
    return (spark.readStream.format("kafka").options(**options).load()
            .withColumnRenamed("timestampType", "timestamp_type"))
