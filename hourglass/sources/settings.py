"""Consumer settings: normalising topic lists, validation and assignments.

A consumer is configured with a comma-separated topic list as typed by a
person, and one partition count that applies to every listed topic: it reads
partitions ``0 .. partition_count - 1`` of each.  Lists are cleaned before any
read: items trimmed of spaces, empty items and repeats dropped, order kept,
case unchanged (topics match exactly).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



def clean_topics(col: Column | str) -> Column:
    """Split a typed topic list into a clean array of topic names."""
    col = F.col(col) if isinstance(col, str) else col
    items = F.transform(F.split(col, ","), lambda t: F.trim(t))
    return F.array_distinct(F.filter(items, lambda t: t != F.lit("")))


def validate_settings(settings: DataFrame, log: DataFrame) -> DataFrame:
    """Check each consumer's settings before a job reads anything.

    One row per settings row: the cleaned topic list, the listed topics the
    log does not have, and ``valid`` (partition count and fetch size at least
    1, at least one topic, no unknown topic; nulls make a row invalid).
    """
    known = log.select("topic").distinct()
    cleaned = settings.select(
        "client_id", "partition_count", "fetch_size_bytes",
        F.coalesce(clean_topics("topics"), F.array().cast("array<string>")).alias("topics_clean"))
    items = (cleaned.select("client_id", F.posexplode("topics_clean").alias("pos", "topic"))
             .join((known.withColumn("known", F.lit(True))), "topic", "left")
             .groupBy("client_id")
             .agg(F.sort_array(F.collect_list(F.when(F.col("known").isNull(),
                                                      F.struct("pos", "topic")))).alias("u")))
    return (cleaned.join(items, "client_id", "left")
            .select(
                "client_id", "topics_clean",
                F.coalesce(F.transform("u", lambda s: s["topic"]),
                           F.array().cast("array<string>")).alias("unknown"),
                "partition_count",
                F.coalesce(
                    (F.col("partition_count") >= 1) & (F.col("fetch_size_bytes") >= 1)
                    & (F.size("topics_clean") > 0)
                    & (F.coalesce(F.size("u"), F.lit(0)) == 0),
                    F.lit(False)).alias("valid")))


def assignments(settings: DataFrame, client_id: str | None = None) -> DataFrame:
    """What each consumer reads: one row per (client, listed topic).

    Clients with a partition count below 1 (or null) are rejected and read
    nothing.  Columns: client_id, topic, partition_count, fetch_size_bytes.
    """
    if client_id is not None:
        settings = settings.where(F.col("client_id") == client_id)
    return (settings.where(F.col("partition_count") >= 1)
            .select("client_id", "partition_count", "fetch_size_bytes",
                    F.explode(clean_topics("topics")).alias("topic")))


def routes_of(settings: DataFrame, client_id: str) -> list[str]:
    """The routes of a client: its cleaned topic list, in order.

    Collects one settings row; routes are configuration-sized.
    """
    rows = (settings.where(F.col("client_id") == client_id)
            .select(clean_topics("topics").alias("t")).collect())
    if not rows:
        raise ValueError(f"no settings for client {client_id!r}")
    return list(rows[0]["t"] or [])


def settings_row(settings: DataFrame, client_id: str):
    """The settings row of one client (one row of a configuration table)."""
    rows = settings.where(F.col("client_id") == client_id).collect()
    if not rows:
        raise ValueError(f"no settings for client {client_id!r}")
    return rows[0]
