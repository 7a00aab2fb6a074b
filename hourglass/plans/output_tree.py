"""Queries on the output tree listing and on where records are placed.

Every query takes ``(spark, data_dir)`` and reads the tables under
``data_dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.operators import output_tree as O
from hourglass.operators.routing import routed_events, routed_records
from hourglass.session import new_work_dir
from hourglass.sinks.avro import payload_columns, positioned_schema, read_hourly, write_hourly_groups
from hourglass.sources.log import log_scan
from hourglass.sources.settings import routes_of, settings_row
from hourglass.sources.tables import CONSUMER_SETTINGS, LOG_RECORDS, OUT_LISTING, read_table

INGEST_CLIENT = "ingest-hourly"


def _listing(spark, data_dir):
    return read_table(spark, data_dir, OUT_LISTING)


def sweep_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every write directory and whether a sweep would delete it."""
    return O.sweep_incomplete(_listing(spark, data_dir))


def output_hour_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.output_hour_inventory(_listing(spark, data_dir))


def stray_output_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.stray_files(_listing(spark, data_dir))


def late_output_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.late_writes(_listing(spark, data_dir), 2)


def _routed(spark, data_dir):
    settings = read_table(spark, data_dir, CONSUMER_SETTINGS)
    scan = log_scan(read_table(spark, data_dir, LOG_RECORDS), settings, INGEST_CLIENT)
    routes = routes_of(settings, INGEST_CLIENT)
    return routed_records(scan, routes, ["timestamp"]), routes, settings


def hourly_layout(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """The hour directory each route's records go to, with the records written there.

    The records are written below ``work`` as they would be below the client's
    output root, one subdirectory per write in each hour directory, and counted
    from what was written.
    """
    work = work or new_work_dir(spark, "hourly-layout")
    settings = read_table(spark, data_dir, CONSUMER_SETTINGS)
    scan = log_scan(read_table(spark, data_dir, LOG_RECORDS), settings, INGEST_CLIENT)
    rows = routed_events(scan, routes_of(settings, INGEST_CLIENT), ["timestamp"])
    rows = rows.select(*payload_columns(rows), "topic", "partition", "offset", "route",
                       F.date_format("timestamp", "yyyy/MM/dd/HH").alias("hour_path"))
    write_hourly_groups(rows.repartition("route", "hour_path"), work, "w" + uuid.uuid4().hex, positioned_schema())
    written = read_hourly(spark, work, positioned_schema()).select(
        "route", F.to_timestamp("hour_path", "yyyy/MM/dd/HH").alias("timestamp"))
    return O.hourly_layout(written, settings_row(settings, INGEST_CLIENT)["output_base"])


def skip_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which (route, hour) pairs get output at all."""
    records, routes, _ = _routed(spark, data_dir)
    return O.route_hour_grid(records, routes)


def output_file_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route: complete writes, data files, bytes and small files."""
    return O.output_file_sizes(_listing(spark, data_dir))
