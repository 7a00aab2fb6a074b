"""Partition leadership: which broker led a partition at a record's time.

Leader changes become validity intervals ``[elected_at, next elected_at)``
per partition (ties in time resolved by change id, so of two changes at the
same instant the later one holds).  Records find their interval by an
equi-join on (topic, partition, UTC day) plus a range condition: intervals
are cut into the days they cover, so each record meets only the few
intervals of its own day, however long the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourglass.schemas import PARTITION

def leader_intervals(changes: DataFrame) -> DataFrame:
    """One row per change: topic, partition, host, port, valid_from, valid_to."""
    w = Window.partitionBy(*PARTITION).orderBy("elected_at", "change_id")
    return (changes
            .withColumn("valid_to", F.lead("elected_at").over(w))
            .select(*PARTITION, "change_id", "broker_host", "broker_port",
                    F.col("elected_at").alias("valid_from"), "valid_to"))


def _by_day(intervals: DataFrame) -> DataFrame:
    """Closed intervals cut into the UTC days they touch."""
    return (intervals.where(F.col("valid_to") > F.col("valid_from"))
            .withColumn("day", F.explode(F.sequence(F.to_date("valid_from"),
                                                    F.to_date("valid_to")))))


def attach_leader(records: DataFrame, changes: DataFrame) -> DataFrame:
    """Add broker_host and broker_port of the leader at each record's timestamp.

    Null when the partition had no leader then, or no change precedes the
    record.  ``records`` needs topic, partition and timestamp.  Closed
    intervals are matched by (topic, partition, day); the last, open interval
    of each partition by (topic, partition).  Both sides are leader-history
    sized and broadcast when small.
    """
    iv = leader_intervals(changes)
    closed = (_by_day(iv).select(
        F.col("topic").alias("_ct"), F.col("partition").alias("_cp"), F.col("day").alias("_cd"),
        F.col("valid_from").alias("_cf"), F.col("valid_to").alias("_cu"),
        F.col("broker_host").alias("_ch"), F.col("broker_port").alias("_co")))
    opened = (iv.where(F.col("valid_to").isNull()).select(
        F.col("topic").alias("_ot"), F.col("partition").alias("_op"),
        F.col("valid_from").alias("_of"),
        F.col("broker_host").alias("_oh"), F.col("broker_port").alias("_oo")))
    in_closed = ((F.col("topic") == F.col("_ct")) & (F.col("partition") == F.col("_cp"))
                 & (F.to_date("timestamp") == F.col("_cd"))
                 & (F.col("timestamp") >= F.col("_cf")) & (F.col("timestamp") < F.col("_cu")))
    in_open = ((F.col("topic") == F.col("_ot")) & (F.col("partition") == F.col("_op"))
               & (F.col("timestamp") >= F.col("_of")))
    matched = F.col("_cf").isNotNull()
    return (records.join(closed, in_closed, "left").join(opened, in_open, "left")
            .withColumn("broker_host", F.when(matched, F.col("_ch")).otherwise(F.col("_oh")))
            .withColumn("broker_port", F.when(matched, F.col("_co")).otherwise(F.col("_oo")))
            .drop("_ct", "_cp", "_cd", "_cf", "_cu", "_ch", "_co",
                  "_ot", "_op", "_of", "_oh", "_oo"))


def leader_failovers(changes: DataFrame, span_start: str, span_end: str) -> DataFrame:
    """Leader changes, leaderless time and leading hosts per partition.

    The span runs from ``span_start`` to the later of ``span_end`` (UTC
    timestamps as 'yyyy-MM-dd HH:mm:ss') and the
    partition's last change, ends excluded.  ``changes`` counts changes
    inside it; ``leaderless_us`` the microseconds it spent without a leader;
    ``hosts`` the distinct hosts that led it at some time inside it.
    """
    iv = leader_intervals(changes)
    end_w = Window.partitionBy(*PARTITION)
    start = F.lit(span_start).cast("timestamp")
    iv = iv.withColumn("_end", F.greatest(F.max("valid_from").over(end_w),
                                          F.lit(span_end).cast("timestamp")))
    lo = F.greatest(F.col("valid_from"), start)
    hi = F.least(F.coalesce(F.col("valid_to"), F.col("_end")), F.col("_end"))
    held = F.greatest(F.unix_micros(hi) - F.unix_micros(lo), F.lit(0))
    return (iv.withColumn("_held", held)
            .groupBy(*PARTITION)
            .agg(F.count(F.when((F.col("valid_from") > start) & (F.col("valid_from") < F.col("_end")),
                                1)).alias("changes"),
                 F.coalesce(F.sum(F.when(F.col("broker_host").isNull(), F.col("_held"))),
                            F.lit(0)).cast("bigint").alias("leaderless_us"),
                 F.count_distinct(F.when(F.col("_held") > 0, F.col("broker_host"))).alias("hosts")))


def leader_history(records: DataFrame, changes: DataFrame) -> DataFrame:
    """Distinct records per leading broker and UTC day, with partitions led."""
    led = attach_leader(records.select(*PARTITION, "timestamp"), changes)
    return (led.withColumn("day", F.to_date("timestamp"))
            .groupBy("broker_host", "day")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_distinct("topic", "partition").alias("partitions")))
