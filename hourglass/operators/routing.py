"""Decoding, tagging and routing records by their payload's event type.

A record's route is its payload's outer ``eventType`` when that equals one of
the consumer's configured topic names exactly (case and spaces matter); the
source topic plays no part.  Records whose type is not a route, and records
whose payload does not decode (null, empty, truncated), get no route.

Routing needs only the outer type, so it runs on a summary decode that
validates the whole datum but builds no nested values.  Aggregates over
distinct records decode every delivered row first and deduplicate afterwards,
so the deduplication shuffle carries a few narrow columns instead of payloads.
"""

from __future__ import annotations

import string
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourglass.functions.avro import PERMISSIVE, decode_column, summary_column
from hourglass.operators.common import offset_stats
from hourglass.schemas import PAYLOAD_AVRO_SCHEMA, POSITION


def decode_payloads(df: DataFrame, payload_col: str = "value", mode: str = PERMISSIVE,
                    schema_json: str = PAYLOAD_AVRO_SCHEMA, out_col: str = "event") -> DataFrame:
    """Add ``event``, the decoded payload, and ``ok`` (it decoded)."""
    return (df.withColumn(out_col, decode_column(payload_col, schema_json, mode, df.sparkSession))
            .withColumn("ok", F.col(out_col).isNotNull()))


def with_summary(df: DataFrame, payload_col: str = "value",
                 schema_json: str = PAYLOAD_AVRO_SCHEMA) -> DataFrame:
    """Add ``event_type`` and ``items`` (null when the payload does not decode)."""
    s = summary_column(payload_col, schema_json)
    return (df.withColumn("_s", s)
            .withColumn("event_type", F.col("_s.eventType"))
            .withColumn("items", F.col("_s.value_items"))
            .drop("_s"))


def route_of(event_type: Column, routes: list[str]) -> Column:
    """The route of a record: its event type if it is a configured route."""
    return F.when(event_type.isin(list(routes)), event_type)


def misspelt_route_of(event_type: Column, routes: list[str]) -> Column:
    """The first route that an event type names but for its spelling; null if it is a route as it stands.

    Spaces around the type, the case of A to Z and '_' in place of '-' are forgiven.
    """
    def plain(name: Column) -> Column:
        return F.translate(F.trim(name), string.ascii_uppercase + "_", string.ascii_lowercase + "-")
    meant = F.coalesce(*[F.when(plain(event_type) == plain(F.lit(r)), F.lit(r)) for r in routes], F.lit(None))
    return F.when(~event_type.isin(list(routes)), meant)


def tag_event_type(df: DataFrame, payload_col: str = "value") -> DataFrame:
    """Tag each record with its payload's outer event type as ``route``."""
    return with_summary(df, payload_col).withColumnRenamed("event_type", "route").drop("items")


def filter_event_type(df: DataFrame, event_type: str, payload_col: str = "value") -> DataFrame:
    """Keep records whose payload's outer type equals ``event_type`` exactly."""
    return (with_summary(df, payload_col)
            .where(F.col("event_type") == F.lit(event_type))
            .withColumn("route", F.lit(event_type))
            .drop("event_type", "items"))


class Routed(NamedTuple):
    """Routed records and the count of records dropped per unlisted type."""
    routed: DataFrame
    dropped: DataFrame


def route_events(df: DataFrame, routes: list[str], payload_col: str = "value") -> Routed:
    """Fan records out to the configured routes, matched on payload type.

    ``routed`` keeps the input columns plus ``route``, ``event_type`` and
    ``items``, one row per input row.  ``dropped`` counts the decodable rows
    whose type is not a route, per type; undecodable rows are in neither.
    """
    tagged = with_summary(df, payload_col).withColumn("route", route_of(F.col("event_type"), routes))
    routed = tagged.where(F.col("route").isNotNull())
    dropped = (tagged.where(F.col("route").isNull() & F.col("event_type").isNotNull())
               .groupBy("event_type").agg(F.count(F.lit(1)).alias("rows")))
    return Routed(routed, dropped)


def distinct_positions(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per (topic, partition, offset), keeping ``columns``.

    Copies of a position are identical, so any one is kept.
    """
    keep = [c for c in columns if c not in POSITION]
    return df.select(*POSITION, *keep).dropDuplicates(POSITION)


def routed_records(scan: DataFrame, routes: list[str], columns: list[str],
                   payload_col: str = "payload") -> DataFrame:
    """Distinct routed records with ``route``, ``event_type``, ``items`` and ``columns``."""
    routed = route_events(scan, routes, payload_col).routed
    return distinct_positions(routed, ["route", "event_type", "items", *columns])


def routed_events(scan: DataFrame, routes: list[str], columns: list[str] = (),
                  payload_col: str = "payload", mode: str = PERMISSIVE) -> DataFrame:
    """Distinct routed records with their decoded item array ``events``.

    Deduplicates the raw records first, then decodes each position once.
    """
    distinct = distinct_positions(scan, [payload_col, *columns])
    decoded = decode_payloads(distinct, payload_col, mode)
    return (decoded.withColumn("event_type", F.col("event.eventType"))
            .withColumn("route", route_of(F.col("event_type"), routes))
            .where(F.col("route").isNotNull())
            .withColumn("events", F.col("event.value"))
            .drop("event", "ok"))


def route_counts(records: DataFrame) -> DataFrame:
    """Records, inner items and empty records per route (distinct records)."""
    return (records.groupBy("route")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.sum("items").cast("bigint").alias("items"),
                 F.count(F.when(F.col("items") == 0, 1)).alias("empty")))


def routed_last_offsets(routed_rows: DataFrame) -> DataFrame:
    """Per (route, topic, partition): delivered rows, distinct records, last offset."""
    stats = offset_stats(routed_rows, ["route", "topic", "partition"])
    return stats.select("route", "topic", "partition", "rows", "records",
                        F.col("max_offset").alias("last_offset"))


def misrouted(records: DataFrame) -> DataFrame:
    """Distinct records routed somewhere other than their source topic."""
    return (records.where(F.col("route") != F.col("topic"))
            .groupBy("topic", "route").agg(F.count(F.lit(1)).alias("records")))


def unrouted_types(decoded: DataFrame, routes: list[str]) -> DataFrame:
    """Decodable distinct records whose type is not a route, per type."""
    return (decoded.where(F.col("event_type").isNotNull()
                          & ~F.col("event_type").isin(list(routes)))
            .groupBy("event_type")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_distinct("topic").alias("topics")))


def flatten_events(events: DataFrame, columns: list[str] = ()) -> DataFrame:
    """One row per inner event: 1-based position, item type and message, after the record's ``columns``."""
    return (events.select("topic", "partition", "offset", "route", *columns,
                          F.posexplode("events").alias("pos", "item"))
            .select("topic", "partition", "offset", "route", *columns,
                    (F.col("pos") + 1).cast("int").alias("position"),
                    F.col("item.eventType").alias("item_type"),
                    F.col("item.msg").alias("msg")))


def inner_type_counts(flat: DataFrame) -> DataFrame:
    """Items and distinct records per (route, inner item type).

    Item rows are counted and their records' offsets gathered in bitmaps on
    each task, so the shuffle does not carry one row per item.
    """
    stats = offset_stats(flat, ["route", "item_type"])
    return stats.select("route", "item_type", F.col("rows").alias("items"), "records")


def hourly_route_volume(records: DataFrame) -> DataFrame:
    """Records, items, payload bytes and distinct keys per route and UTC hour."""
    return (records.withColumn("hour", F.date_trunc("hour", "timestamp"))
            .groupBy("route", "hour")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.sum("items").cast("bigint").alias("items"),
                 F.sum("payload_size").cast("bigint").alias("payload_bytes"),
                 F.count_distinct("key").alias("keys")))


def progress_groups(routed_rows: DataFrame, client_id: str) -> DataFrame:
    """Routed records grouped under (event type, client, topic, partition).

    ``routed_rows`` may hold repeated deliveries; records count positions.
    """
    return (offset_stats(routed_rows, ["route", "topic", "partition"])
            .withColumn("client_id", F.lit(client_id))
            .withColumn("label", F.concat_ws(":", "route", "client_id", "topic",
                                             F.col("partition").cast("string")))
            .select("label", "route", "client_id", "topic", "partition", "records",
                    "min_offset", "max_offset"))


def latest_per_group(records: DataFrame) -> DataFrame:
    """The whole record with the highest offset in each progress group.

    ``max_by`` aggregates partially on each task, so a hot group sends one
    candidate per task to the final merge.
    """
    best = F.max_by(F.struct("offset", "timestamp", "key", "payload"), "offset")
    return (records.groupBy("route", "topic", "partition").agg(best.alias("r"))
            .select("route", "topic", "partition", "r.offset", "r.timestamp", "r.key",
                    "r.payload"))
