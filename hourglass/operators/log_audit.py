"""Audits of the log itself: deliveries, gaps, lateness, skew, keys, sizes.

Unless said otherwise, a "record" is a distinct position (topic, partition,
offset); repeated deliveries are identical copies and count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourglass.operators import ordered
from hourglass.operators.common import offset_stats
from hourglass.operators.routing import distinct_positions
from hourglass.schemas import PARTITION, POSITION
from hourglass.sources.log import assign_partitions, read_partitions
from hourglass.sources.settings import assignments


def dedup_log(log: DataFrame) -> DataFrame:
    """One row per log position, removing repeated deliveries."""
    return log.dropDuplicates(POSITION).select(
        "topic", "partition", "offset", "timestamp", "timestamp_type", "key", "value")


def duplicate_deliveries(log: DataFrame) -> DataFrame:
    """Per partition: delivered rows, distinct records and repeated deliveries."""
    per_position = log.groupBy(*POSITION).agg(F.count(F.lit(1)).alias("n"))
    return (per_position.groupBy(*PARTITION)
            .agg(F.sum("n").alias("rows"),
                 F.count(F.lit(1)).alias("records"),
                 F.sum(F.col("n") - 1).alias("repeated"),
                 F.count(F.when(F.col("n") > 1, 1)).alias("repeated_records")))


def offset_gaps(log: DataFrame) -> DataFrame:
    """Ranges of missing offsets inside each partition's retained log."""
    return ordered.offset_gaps(log.select(*POSITION), PARTITION)


def late_records(log: DataFrame) -> DataFrame:
    """Records whose timestamp is earlier than some record of lower offset."""
    records = distinct_positions(log, ["timestamp"])
    with_prior = ordered.prior_max(records, PARTITION, "timestamp", "prior_max")
    return (with_prior.where(F.col("timestamp") < F.col("prior_max"))
            .select(*POSITION, "timestamp",
                    (F.unix_micros("prior_max") - F.unix_micros("timestamp")).alias("lateness_us")))


def partition_skew(log: DataFrame) -> DataFrame:
    """Records per partition, its share of the topic and ratio to the topic mean."""
    per_part = offset_stats(log, PARTITION).select(*PARTITION, "records")
    per_topic = per_part.groupBy("topic").agg(F.sum("records").alias("total"),
                                              F.count(F.lit(1)).alias("parts"))
    return (per_part.join(per_topic, "topic")
            .select("topic", "partition", "records",
                    (F.col("records") / F.col("total")).alias("share"),
                    (F.col("records") / (F.col("total") / F.col("parts"))).alias("ratio_to_mean")))


def top_keys(log: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` keys with most distinct records per topic, with their share.

    Ties go to the smaller key (unsigned bytes).  The rank filter lets Spark
    keep only each task's top ``k`` per topic before the final sort.
    """
    records = distinct_positions(log, ["key"])
    totals = records.groupBy("topic").agg(F.count(F.lit(1)).alias("total"))
    per_key = (records.where(F.col("key").isNotNull())
               .groupBy("topic", "key").agg(F.count(F.lit(1)).alias("records")))
    w = Window.partitionBy("topic").orderBy(F.desc("records"), F.asc("key"))
    ranked = per_key.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return (ranked.join(totals, "topic")
            .select("topic", F.col("rank").cast("int").alias("rank"), "key", "records",
                    (F.col("records") / F.col("total")).alias("share")))


def compacted_view(log: DataFrame) -> DataFrame:
    """Latest value per (topic, partition, key); a null latest value deletes the key.

    Aggregated partially on each task, so a hot key sends one candidate per
    task to the final merge.
    """
    latest = F.max_by(F.struct("offset", "value"), "offset")
    return (log.where(F.col("key").isNotNull())
            .groupBy("topic", "partition", "key").agg(latest.alias("r"))
            .where(F.col("r.value").isNotNull())
            .select("topic", "partition", "key", "r.offset", "r.value"))


def approx_distinct_keys(log: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct keys and exact records per topic and UTC day.

    Uses an HLL sketch (relative standard error about 0.8% at the default
    size, exact coupon lists for small counts) merged across tasks.
    """
    records = distinct_positions(log.where(F.col("key").isNotNull()), ["timestamp", "key"])
    return (records.withColumn("day", F.to_date("timestamp"))
            .groupBy("topic", "day")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("key", lg_config_k)).alias("keys_approx"),
                 F.count(F.lit(1)).alias("records")))


def payload_size_quantiles(log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 payload size per topic, exact max and count.

    ``percentile_approx`` keeps a bounded summary per task; its rank error is
    at most ``n / accuracy``.
    """
    sizes = log.where(F.col("value").isNotNull()).withColumn("value_size", F.length("value"))
    records = distinct_positions(sizes, ["value_size"])
    q = F.percentile_approx(F.col("value_size"), [0.5, 0.9, 0.99], accuracy)
    return (records.groupBy("topic")
            .agg(q.alias("q"), F.max("value_size").alias("max_size"),
                 F.count(F.lit(1)).alias("records"))
            .select("topic", F.col("q")[0].cast("bigint").alias("p50"),
                    F.col("q")[1].cast("bigint").alias("p90"),
                    F.col("q")[2].cast("bigint").alias("p99"),
                    F.col("max_size").cast("bigint").alias("max_size"), "records"))


def heavy_keys(log: DataFrame, share: float = 0.01) -> DataFrame:
    """Keys holding at least ``share`` of their topic's keyed records.

    Counts are exact: per-key counts are combined on each task before the
    shuffle, so memory per task stays bounded (and spills) however many keys
    exist, and a hot key costs one row per task.
    """
    records = distinct_positions(log.where(F.col("key").isNotNull()), ["key"])
    per_key = records.groupBy("topic", "key").agg(F.count(F.lit(1)).alias("count_approx"))
    totals = records.groupBy("topic").agg(F.count(F.lit(1)).alias("n"))
    return (per_key.join(totals, "topic")
            .where(F.col("count_approx") >= F.lit(share) * F.col("n"))
            .select("topic", "key", "count_approx"))


def oversized_records(scan: DataFrame, budgets: DataFrame) -> DataFrame:
    """Distinct scanned records whose payload exceeds the client's fetch budget.

    ``budgets`` holds client_id and fetch_size_bytes (one row per client).
    """
    sized = scan.select("client_id", *POSITION, F.length("payload").cast("bigint").alias("size"))
    return (sized.join(budgets, "client_id")
            .where(F.col("size") > F.col("fetch_size_bytes"))
            .dropDuplicates(["client_id", *POSITION])
            .select("client_id", *POSITION, "size",
                    F.col("fetch_size_bytes").cast("int").alias("budget")))


def partition_assignment(log: DataFrame, settings: DataFrame) -> DataFrame:
    """Per consumer and read partition: distinct records, first and last time.

    Partition statistics are computed once and then given to each consumer
    that reads the partition.
    """
    stats = offset_stats(read_partitions(log, settings), PARTITION,
                         extra={"first_ts": ("min", "timestamp"), "last_ts": ("max", "timestamp")})
    return assign_partitions(stats, settings).select(
        "client_id", *PARTITION, "records", "first_ts", "last_ts")


def fetched_offsets(log: DataFrame, settings: DataFrame) -> DataFrame:
    """Per consumer and read partition: the highest offset and delivered rows."""
    per = (read_partitions(log, settings).groupBy(*PARTITION)
           .agg(F.max("offset").alias("fetched"), F.count(F.lit(1)).alias("rows")))
    return assign_partitions(per, settings).select("client_id", *PARTITION, "fetched", "rows")


def record_sizes(log: DataFrame, settings: DataFrame) -> DataFrame:
    """Distinct records of read partitions with their payload size (null is 0)."""
    return (read_partitions(log, settings)
            .select(*POSITION, F.coalesce(F.length("value"), F.lit(0)).cast("bigint")
                    .alias("size"))
            .dropDuplicates(POSITION))


def bounded_fetch(log: DataFrame, settings: DataFrame) -> DataFrame:
    """The first size-bounded fetch of each read partition, per consumer.

    Distinct records in offset order from the lowest; keeps the longest
    prefix whose total payload bytes (null counts 0) stay within the
    consumer's fetch size, and always the first record.  Running totals are
    computed once per partition, only as far as the largest fetch size
    reaches, and then cut at each consumer's own size.
    """
    sizes = record_sizes(log, settings)
    widest = assignments(settings).agg(F.max("fetch_size_bytes")).collect()[0][0] or 0
    summed = ordered.running_sum(sizes, PARTITION, "size", "running_bytes",
                                 stop_above=F.lit(max(int(widest), 0)))
    firsts = sizes.groupBy(*PARTITION).agg(F.min("offset").alias("_first"))
    budget = F.greatest(F.col("fetch_size_bytes").cast("bigint"), F.lit(0))
    return (assign_partitions(summed.join(firsts, PARTITION), settings)
            .where((F.col("running_bytes") <= budget) | (F.col("offset") == F.col("_first")))
            .select("client_id", *PARTITION, "offset", "size", "running_bytes"))
