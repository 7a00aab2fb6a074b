"""Queries on decoding and routing the log's payloads.

Every query takes ``(spark, data_dir)`` and reads the tables under
``data_dir``.  The ingestion client is ``ingest-hourly``, whose topic list
names the routes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.functions.avro import FAILFAST, PERMISSIVE
from hourglass.operators import routing as R
from hourglass.operators import sales, visitors
from hourglass.session import new_work_dir
from hourglass.sources.log import log_scan
from hourglass.sources.settings import routes_of
from hourglass.sources.tables import CONSUMER_SETTINGS, LOG_RECORDS, read_table

INGEST_CLIENT = "ingest-hourly"


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LOG_RECORDS)


def _scan_and_routes(spark: SparkSession, data_dir: str, client_id: str = INGEST_CLIENT):
    settings = read_table(spark, data_dir, CONSUMER_SETTINGS)
    scan = log_scan(_log(spark, data_dir), settings, client_id)
    return scan, routes_of(settings, client_id)


def decode_payloads(spark: SparkSession, data_dir: str, mode: str = PERMISSIVE) -> DataFrame:
    """Every log row with its decoded payload (null when it does not decode)."""
    out = R.decode_payloads(_log(spark, data_dir), "value", mode)
    return out.select("topic", "partition", "offset", "event", "ok")


def decode_payloads_failfast(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``decode_payloads``, but an undecodable payload fails the job."""
    return decode_payloads(spark, data_dir, FAILFAST)


def tag_event_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every log row tagged with its payload's outer event type."""
    out = R.tag_event_type(_log(spark, data_dir), "value")
    return out.select("route", "topic", "partition", "offset", "key",
                      F.col("value").alias("payload"))


def filter_event_type(spark: SparkSession, data_dir: str,
                      event_type: str = "basket-event") -> DataFrame:
    """Log rows whose payload's outer type is exactly ``event_type``."""
    out = R.filter_event_type(_log(spark, data_dir), event_type, "value")
    return out.select("topic", "partition", "offset", "route")


def route_events(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """The ingestion client's scan fanned out to its routes.

    The log is decoded once; the routed rows and the count of dropped records
    per unlisted type go to ``routed`` and ``dropped`` below ``work``.
    """
    work = work or new_work_dir(spark, "routes")
    scan, routes = _scan_and_routes(spark, data_dir)
    tagged = R.with_summary(scan, "payload").select("event_type", "topic", "partition", "offset")
    route = R.route_of(F.col("event_type"), routes)
    tagged.withColumn("route", route).where(F.col("event_type").isNotNull()).write.parquet(f"{work}/routed")
    tagged = spark.read.parquet(f"{work}/routed")
    (tagged.where(F.col("route").isNull()).groupBy("event_type").agg(F.count(F.lit(1)).alias("rows"))
     .write.parquet(f"{work}/dropped"))
    return tagged.where(F.col("route").isNotNull()).select("route", "topic", "partition", "offset")


def dropped_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the ingestion scan dropped per unlisted payload type."""
    scan, routes = _scan_and_routes(spark, data_dir)
    return R.route_events(scan, routes, "payload").dropped


def _routed_records(spark, data_dir, columns=()):
    scan, routes = _scan_and_routes(spark, data_dir)
    return R.routed_records(scan, routes, list(columns))


def route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct routed records, inner items and empty records per route."""
    return R.route_counts(_routed_records(spark, data_dir))


def routed_last_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, records and last offset per (route, topic, partition)."""
    scan, routes = _scan_and_routes(spark, data_dir)
    return R.routed_last_offsets(R.route_events(scan, routes, "payload").routed)


def misrouted_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct records routed away from their source topic, per (topic, route)."""
    return R.misrouted(_routed_records(spark, data_dir))


def unrouted_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decodable distinct records whose payload type is not a route."""
    scan, routes = _scan_and_routes(spark, data_dir)
    decoded = R.distinct_positions(R.with_summary(scan, "payload"), ["event_type"])
    return R.unrouted_types(decoded, routes)


def _routed_events(spark, data_dir, columns=()):
    scan, routes = _scan_and_routes(spark, data_dir)
    return R.routed_events(scan, routes, list(columns))


def flatten_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per inner event of every distinct routed record."""
    return R.flatten_events(_routed_events(spark, data_dir))


def inner_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items and records per (route, inner event type)."""
    return R.inner_type_counts(R.flatten_events(_routed_events(spark, data_dir)))


def hourly_route_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, items, payload bytes and keys per route and hour."""
    scan, routes = _scan_and_routes(spark, data_dir)
    sized = scan.withColumn("payload_size", F.length("payload"))
    return R.hourly_route_volume(R.routed_records(sized, routes, ["timestamp", "payload_size", "key"]))


def progress_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routed records grouped under the progress key."""
    scan, routes = _scan_and_routes(spark, data_dir)
    return R.progress_groups(R.route_events(scan, routes, "payload").routed, INGEST_CLIENT)


def latest_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest whole record of each progress group."""
    scan, routes = _scan_and_routes(spark, data_dir)
    routed = R.route_events(scan, routes, "payload").routed
    return R.latest_per_group(routed)


def visitor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each visitor's sessions over all topics, with their page views, baskets and purchases."""
    counted = {"page_views": "page-view-event", "baskets": "basket-event", "purchases": "purchase-event"}
    return visitors.visitor_sessions(_routed_records(spark, data_dir, ["timestamp", "key"]), counted)


def purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each purchase with the last ad impression that its visitor saw before it."""
    records = _routed_records(spark, data_dir, ["timestamp", "key"]).select(
        "route", "key", "timestamp", "topic", "partition", "offset")
    return (visitors.last_before(records, "purchase-event", "ad-impression-event")
            .select("topic", "partition", "offset", "key", F.col("timestamp").alias("purchased_at"),
                    F.col("last.topic").alias("ad_topic"), F.col("last.partition").alias("ad_partition"),
                    F.col("last.offset").alias("ad_offset"), F.col("last.timestamp").alias("shown_at")))


def _stored_items(spark, data_dir, routes, columns, prepare, path: str) -> DataFrame:
    """What ``prepare`` makes of the items of some routes, written to ``path`` once and read back.

    Records are routed before they are shuffled, so other routes' payloads stay where they are.
    """
    scan, listed = _scan_and_routes(spark, data_dir)
    routes = [r for r in routes if r in listed]
    wanted = R.with_summary(scan, "payload").where(F.col("event_type").isin(routes))
    items = prepare(R.flatten_events(R.routed_events(wanted, routes, columns), columns))
    items.write.parquet(path)
    return spark.read.schema(items.schema).parquet(path)


def daily_sales(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Payments and refunds per day and currency; items that tell no amount go to ``set_aside`` below ``work``."""
    work = work or new_work_dir(spark, "sales")
    items = _stored_items(spark, data_dir, [sales.PURCHASE], ["timestamp"], sales.sales_items, f"{work}/items")
    items.where(~F.col("usable")).drop("usable", "day").write.parquet(f"{work}/set_aside")
    return sales.daily_sales(items.where("usable"))


def open_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every visitor's basket still holds at the log's end, to remind those who left without buying."""
    steps = _stored_items(spark, data_dir, [sales.BASKET, sales.PURCHASE], ["timestamp", "key"], sales.basket_steps,
                          f"{new_work_dir(spark, 'baskets')}/steps")
    return sales.open_baskets(steps)
