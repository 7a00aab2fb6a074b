"""What visitors did: sessions, and the ad impression before each purchase.

A visitor is a message key, compared byte by byte.  One key (such as that of
all anonymous visitors) may hold a large share of all records, so no window
runs over a key's records: they are first cut by time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GAP_SECONDS = 30 * 60
SLOT_SECONDS = 10 * 60


def visitor_sessions(records: DataFrame, counted: dict[str, str], gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """One row per session: a key's records with less than the gap between one and the next.

    ``records`` holds key, timestamp and route; those without a key are left
    out.  ``counted`` names the columns that count a route's records.  Two
    records within a slot as long as the gap always share a session, so each
    task first reduces a key to one row per slot, and only slots are put in
    order.
    """
    slot = F.floor(F.unix_micros("timestamp") / (gap_seconds * 1_000_000))
    counts = {"records": F.count(F.lit(1)),
              **{name: F.count(F.when(F.col("route") == route, 1)) for name, route in counted.items()}}
    slots = (records.where(F.col("key").isNotNull()).groupBy("key", slot.alias("slot"))
             .agg(F.min("timestamp").alias("started_at"), F.max("timestamp").alias("ended_at"),
                  *[count.alias(name) for name, count in counts.items()]))
    in_order = Window.partitionBy("key").orderBy("slot")
    pause = F.unix_micros("started_at") - F.unix_micros(F.lag("ended_at").over(in_order))
    begins = F.when(pause >= gap_seconds * 1_000_000, 1).otherwise(0)
    return (slots.withColumn("begins", begins).withColumn("session", F.sum("begins").over(in_order))
            .groupBy("key", "session")
            .agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
                 *[F.sum(name).cast("bigint").alias(name) for name in counts])
            .drop("session"))


def last_before(records: DataFrame, event: str, cause: str, slot_seconds: int = SLOT_SECONDS) -> DataFrame:
    """Each record of route ``event`` with ``last``, its key's latest record of route ``cause`` not after it.

    ``last`` is a struct (timestamp, topic, partition, offset), null where there
    is none or the key is null; among equal times the greatest topic, partition
    and offset counts.  Records are compared within slots of time; the last
    cause of each slot is carried to the slots after it.
    """
    slot = F.floor(F.unix_micros("timestamp") / (slot_seconds * 1_000_000))
    shown = F.when(F.col("route") == cause, F.struct("timestamp", "topic", "partition", "offset"))
    rows = (records.where(F.col("route").isin(event, cause) & F.col("key").isNotNull())
            .withColumn("slot", slot).withColumn("shown", shown))
    earlier = Window.partitionBy("key").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    carried = (rows.groupBy("key", "slot").agg(F.max("shown").alias("newest"))
               .select("key", "slot", F.max("newest").over(earlier).alias("carried")))
    so_far = (Window.partitionBy("key", "slot").orderBy(F.unix_micros("timestamp"))
              .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    events = (rows.withColumn("own", F.max("shown").over(so_far)).where(F.col("route") == event)
              .join(carried, ["key", "slot"], "left").withColumn("last", F.coalesce("own", "carried"))
              .select(*records.columns, "last"))
    unknown = records.where((F.col("route") == event) & F.col("key").isNull())
    return events.unionByName(unknown, allowMissingColumns=True)
