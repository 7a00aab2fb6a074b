"""Queries on the log: scans, bounds, deliveries, keys, sizes and leaders.

Every query takes ``(spark, data_dir)`` and reads the tables under
``data_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.operators import leaders as L
from hourglass.operators import log_audit as A
from hourglass.operators.fetch_plan import fetch_plan
from hourglass.operators.routing import distinct_positions, with_summary
from hourglass.schemas import POSITION
from hourglass.session import new_work_dir
from hourglass.sources import log as S
from hourglass.sources.settings import assignments, validate_settings
from hourglass.sources.tables import (CONSUMER_SETTINGS, LEADER_CHANGES, LOG_RECORDS,
                                      read_table)

INGEST_CLIENT = "ingest-hourly"
PREVIEW_CLIENT = "receiver-preview"

# The span the leader audit covers: the days the log's records fall in.
LEADER_SPAN_START = "2026-03-02 00:00:00"
LEADER_SPAN_END = "2026-03-16 00:00:00"


def _log(spark, data_dir):
    return read_table(spark, data_dir, LOG_RECORDS)


def _settings(spark, data_dir):
    return read_table(spark, data_dir, CONSUMER_SETTINGS)


def _budgets(settings: DataFrame) -> DataFrame:
    return assignments(settings).select("client_id", "fetch_size_bytes").distinct()


def log_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The records that every consumer reads whose settings name a partition and a topic of the log."""
    log, settings = _log(spark, data_dir), _settings(spark, data_dir)
    readable = (validate_settings(settings, log)
                .where((F.col("partition_count") >= 1) & (F.size("topics_clean") > F.size("unknown")))
                .select("client_id"))
    return S.log_scan(log, settings.join(readable, "client_id", "left_semi"))


def log_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest offset, log end, records and missing offsets per partition."""
    return S.log_bounds(_log(spark, data_dir))


def union_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """The record streams of all topics as one, duplicates kept: a single scan reads them together."""
    log = _log(spark, data_dir).select("topic", "partition", "offset", "key", "value")
    return log


def preview_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten records the preview receiver reads, in log order."""
    settings = _settings(spark, data_dir)
    scan = S.log_scan(_log(spark, data_dir), settings, PREVIEW_CLIENT)
    return S.preview(scan, 10).select("topic", "partition", "offset", "key", "payload",
                                      "client_id")


def validate_consumer_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each consumer's cleaned topic list, unknown topics and validity."""
    return validate_settings(_settings(spark, data_dir), _log(spark, data_dir))


def event_records(spark: SparkSession, data_dir: str, client_id: str = INGEST_CLIENT) -> DataFrame:
    """Log rows in the consumer's record form, with the leader at record time."""
    log = _log(spark, data_dir)
    led = L.attach_leader(log, read_table(spark, data_dir, LEADER_CHANGES))
    return led.select(F.col("value").alias("payload"), "key", "offset", "topic", "partition",
                      F.lit(client_id).alias("client_id"), "broker_host", "broker_port")


def record_leader_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct records per leading broker and day."""
    records = distinct_positions(_log(spark, data_dir), ["timestamp"])
    return L.leader_history(records, read_table(spark, data_dir, LEADER_CHANGES))


def leader_failovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leader changes, leaderless time and hosts per partition over the span."""
    return L.leader_failovers(read_table(spark, data_dir, LEADER_CHANGES),
                              LEADER_SPAN_START, LEADER_SPAN_END)


def dedup_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.dedup_log(_log(spark, data_dir))


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.duplicate_deliveries(_log(spark, data_dir))


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.offset_gaps(_log(spark, data_dir))


def late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.late_records(_log(spark, data_dir))


def partition_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.partition_skew(_log(spark, data_dir))


def top_keys_per_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.top_keys(_log(spark, data_dir), 10)


def compacted_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.compacted_view(_log(spark, data_dir))


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.approx_distinct_keys(_log(spark, data_dir))


def payload_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.payload_size_quantiles(_log(spark, data_dir))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.heavy_keys(_log(spark, data_dir), 0.01)


def oversized_records(spark: SparkSession, data_dir: str) -> DataFrame:
    settings = _settings(spark, data_dir)
    scan = S.log_scan(_log(spark, data_dir), settings)
    return A.oversized_records(scan, _budgets(settings))


def partition_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.partition_assignment(_log(spark, data_dir), _settings(spark, data_dir))


def fetched_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.fetched_offsets(_log(spark, data_dir), _settings(spark, data_dir))


def log_scan_bounded(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.bounded_fetch(_log(spark, data_dir), _settings(spark, data_dir))


def quarantine_bad_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct records whose payload is null, empty or undecodable.

    The records are written with their raw bytes to a side table below the
    checkpoint root, and read back from it.
    """
    log = _log(spark, data_dir)
    reason = (F.when(F.col("value").isNull(), "null")
              .when(F.length("value") == 0, "empty")
              .when(F.col("event_type").isNull(), "undecodable"))
    tagged = with_summary(log, "value").withColumn("reason", reason)
    bad = (distinct_positions(tagged.where(F.col("reason").isNotNull()), ["reason", "value"])
           .select(*POSITION, "reason", F.length("value").cast("bigint").alias("size"), "value"))
    side_table = new_work_dir(spark, "quarantined-payloads")
    bad.write.mode("errorifexists").parquet(side_table)
    return spark.read.parquet(side_table).select(*POSITION, "reason", "size")



def fetch_batch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scanned partition split into successive fetches of the client's size."""
    settings = _settings(spark, data_dir)
    sizes = A.record_sizes(_log(spark, data_dir), settings)
    records = (S.assign_partitions(sizes, settings)
               .withColumnRenamed("fetch_size_bytes", "budget"))
    return fetch_plan(records).select("client_id", "topic", "partition", "fetch_no",
                                      "first_offset", "last_offset", "records", "bytes")
