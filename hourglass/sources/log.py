"""Scans of the partitioned log.

The log is addressed by (topic, partition, offset); order exists only within
a partition.  Positions may be delivered more than once (identical copies).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourglass.operators.common import offset_stats
from hourglass.sources.settings import assignments


def read_predicate(settings: DataFrame, client_id: str | None = None) -> Column:
    """A filter selecting the log rows some consumer reads.

    Topics are grouped by the widest partition count any consumer gives
    them: ``(topic IN (...) AND partition < n) OR ...``.  As a literal
    predicate it reaches the Parquet scan (row-group skipping, and directory
    pruning when the log is stored by topic).  Configuration-sized.
    """
    widest = (assignments(settings, client_id).groupBy("topic")
              .agg(F.max("partition_count").alias("n")).collect())
    by_count: dict[int, list[str]] = {}
    for row in widest:
        by_count.setdefault(int(row["n"]), []).append(row["topic"])
    terms = [F.col("topic").isin(sorted(topics)) & (F.col("partition") < F.lit(n))
             for n, topics in sorted(by_count.items())]
    return reduce(lambda a, b: a | b, terms) if terms else F.lit(False)


def log_scan(log: DataFrame, settings: DataFrame, client_id: str | None = None) -> DataFrame:
    """The records each configured consumer reads, as one stream of rows.

    A consumer reads partitions ``0 .. partition_count - 1`` of each cleaned,
    listed topic; higher partitions are never read.  One row per log row and
    consumer (copies kept), ``value`` renamed ``payload``.  Works on batch and
    streaming logs alike; the assignment side is configuration-sized and
    broadcast.
    """
    a = (assignments(settings, client_id)
                    .select("client_id", F.col("topic").alias("a_topic"), "partition_count"))
    log = log.where(read_predicate(settings, client_id))
    return (log.join(a, (log["topic"] == a["a_topic"]) & (log["partition"] < a["partition_count"]))
            .select("client_id", "topic", "partition", "offset", "timestamp", "key",
                    F.col("value").alias("payload")))


def assign_partitions(per_partition: DataFrame, settings: DataFrame,
                      client_id: str | None = None) -> DataFrame:
    """Attach the consumers reading each row's (topic, partition).

    Per-partition work (counts, bounds, running totals) does not depend on
    the consumer, so it is computed once over the log and fanned out to the
    consumers afterwards.  Adds client_id and fetch_size_bytes; a partition
    no consumer reads drops out.
    """
    a = (assignments(settings, client_id)
                    .select("client_id", F.col("topic").alias("_a_topic"), "partition_count",
                            "fetch_size_bytes"))
    return (per_partition.join(a, (per_partition["topic"] == a["_a_topic"])
                               & (per_partition["partition"] < a["partition_count"]))
            .drop("_a_topic", "partition_count"))


def read_partitions(log: DataFrame, settings: DataFrame) -> DataFrame:
    """Log rows of partitions some consumer reads (each row once)."""
    return log.where(read_predicate(settings))


def log_bounds(log: DataFrame) -> DataFrame:
    """Earliest retained offset and log end (one past the last) per partition.

    ``records`` counts distinct offsets, ``missing`` the offsets absent inside
    the retained range.  Repeated deliveries count once.
    """
    stats = offset_stats(log, ["topic", "partition"])
    return stats.select("topic", "partition", F.col("min_offset").alias("earliest"),
                        (F.col("max_offset") + 1).alias("log_end"), "records",
                        (F.col("max_offset") + 1 - F.col("min_offset") - F.col("records"))
                        .alias("missing"))


def union_streams(*frames: DataFrame) -> DataFrame:
    """Merge record streams into one, keeping duplicates, in no order."""
    if not frames:
        raise ValueError("union_streams needs at least one input")
    return reduce(lambda a, b: a.unionByName(b), frames)


def preview(scan: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` records of a scan, in (topic, partition, offset) order.

    A top-k: each task keeps its own first ``n`` and only those are merged.
    """
    return scan.orderBy("topic", "partition", "offset").limit(n)
