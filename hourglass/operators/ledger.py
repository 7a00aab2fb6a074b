"""The offset ledger: reading the offset store's history, resume rules, audits.

``offset_writes`` is the history of writes to the offset store: one row per
write, with the node path, the JSON document (null when the node was deleted)
and the store's transaction id.  A node's current value is its write with the
highest transaction id.  All tables here are sized by partitions and writes,
not by records; joins against the log use the log's per-partition bounds or
broadcast the small side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourglass.functions.offset_store import (FETCHED, PROCESSED, node_path, offset_doc,
                                              parse_node_path, parse_offset_doc)
from hourglass.operators.common import offset_stats
from hourglass.operators.ordered import BUCKET_BITS, bucket_of
from hourglass.schemas import PARTITION, POSITION
from hourglass.sources.log import assign_partitions, read_partitions

NODE = ["client_id", "topic", "kind", "partition"]
LEDGER_KEY = ["client_id", "topic", "partition"]


def parsed_writes(writes: DataFrame) -> DataFrame:
    """Every write with its parsed path (``p``) and document (``d``)."""
    return writes.select("txn_id", "node_path", "doc", "written_at",
                         parse_node_path("node_path").alias("p"),
                         parse_offset_doc("doc").alias("d"))


def offset_paths(writes: DataFrame) -> DataFrame:
    """Each distinct node path parsed into base, client, topic, kind, partition."""
    return (writes.select("node_path").distinct()
            .select("node_path", parse_node_path("node_path").alias("p"))
            .select("node_path", "p.base", "p.client_id", "p.topic", "p.kind", "p.partition",
                    "p.parsed"))


def offset_json_import(writes: DataFrame) -> DataFrame:
    """Every write's document as typed columns; ``valid`` when usable."""
    d = writes.select("txn_id", parse_offset_doc("doc").alias("d"))
    return d.select("txn_id", "d.consumer_id", "d.offset", "d.partition", "d.broker_host",
                    "d.broker_port", "d.topic",
                    (F.col("d.is_object") & F.col("d.offset").isNotNull()).alias("valid"))


def node_writes(writes: DataFrame) -> DataFrame:
    """Writes to parseable nodes: NODE columns, txn_id, offset (usable or null), doc fields."""
    return (parsed_writes(writes).where(F.col("p.parsed"))
            .select("txn_id", "p.base", "p.client_id", "p.topic", "p.kind", "p.partition",
                    F.col("d.offset").alias("offset"),
                    F.col("d.broker_host").alias("broker_host"),
                    F.col("d.broker_port").alias("broker_port")))


def current_nodes(writes: DataFrame) -> DataFrame:
    """Each node's current write: NODE columns, base, offset, broker host and port."""
    latest = F.max_by(F.struct("base", "offset", "broker_host", "broker_port"), "txn_id")
    return (node_writes(writes).groupBy(*NODE).agg(latest.alias("c"))
            .select(*NODE, "c.base", "c.offset", "c.broker_host", "c.broker_port"))


def ledger_scan(writes: DataFrame) -> DataFrame:
    """Current fetched and processed offset per (client, topic, partition)."""
    return (current_nodes(writes).groupBy(*LEDGER_KEY)
            .agg(F.max(F.when(F.col("kind") == FETCHED, F.col("offset"))).alias("fetched"),
                 F.max(F.when(F.col("kind") == PROCESSED, F.col("offset"))).alias("processed")))


def _with_previous(nodes: DataFrame) -> DataFrame:
    """Usable writes with the usable offset of the node's previous usable write."""
    w = Window.partitionBy(*NODE).orderBy("txn_id")
    return (nodes.where(F.col("offset").isNotNull())
            .withColumn("previous", F.lag("offset").over(w)))


def record_fetched(writes: DataFrame) -> DataFrame:
    """Per fetched node: current offset, highest offset, writes and rewinds."""
    nodes = node_writes(writes).where(F.col("kind") == FETCHED)
    stats = nodes.groupBy(*LEDGER_KEY).agg(
        F.max_by(F.struct("offset"), "txn_id")["offset"].alias("current"),
        F.max("offset").alias("highest"),
        F.count(F.lit(1)).alias("writes"))
    rewinds = (_with_previous(nodes).groupBy(*LEDGER_KEY)
               .agg(F.count(F.when(F.col("offset") < F.col("previous"), 1)).alias("rewinds")))
    return (stats.join(rewinds, LEDGER_KEY, "left")
            .select(*LEDGER_KEY, "current", "highest", "writes",
                    F.coalesce("rewinds", F.lit(0)).alias("rewinds")))


def processed_regressions(writes: DataFrame) -> DataFrame:
    """Processed-offset writes that moved their node backward."""
    nodes = node_writes(writes).where(F.col("kind") == PROCESSED)
    return (_with_previous(nodes).where(F.col("offset") < F.col("previous"))
            .select("txn_id", "client_id", "topic", "partition", "previous", "offset",
                    (F.col("previous") - F.col("offset")).alias("drop")))


def store_history(writes: DataFrame, bits: int = BUCKET_BITS) -> DataFrame:
    """Every write with its place in its node's history, the step in offsets and the time since the last write.

    A node written very often is cut into buckets of transaction ids; each
    bucket takes its predecessors' count, last usable offset and last time.
    """
    w = writes.select("txn_id", F.regexp_replace("node_path", r"/\z", "").alias("node"),
                      parse_offset_doc("doc")["offset"].alias("offset"), "written_at",
                      bucket_of("txn_id", bits).alias("_bucket"))
    buckets = w.groupBy("node", "_bucket").agg(
        F.count(F.lit(1)).alias("_n"), F.max_by("written_at", "txn_id").alias("_at"),
        F.max_by("offset", F.when(F.col("offset").isNotNull(), F.col("txn_id"))).alias("_offset"))
    before = Window.partitionBy("node").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = buckets.select("node", "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_n"),
                             F.last("_at").over(before).alias("_at"),
                             F.last("_offset", ignorenulls=True).over(before).alias("_offset"))
    inside = Window.partitionBy("node", "_bucket").orderBy("txn_id")
    earlier = inside.rowsBetween(Window.unboundedPreceding, -1)
    return (w.withColumn("_place", F.row_number().over(inside))
            .withColumn("_last_offset", F.last("offset", ignorenulls=True).over(earlier))
            .withColumn("_last_at", F.lag("written_at").over(inside))
            .join(carried, ["node", "_bucket"])
            .select("txn_id", "node", (F.col("_n") + F.col("_place")).alias("seq"), "offset", "written_at",
                    (F.col("offset") - F.coalesce("_last_offset", "_offset")).alias("advance"),
                    (F.unix_micros("written_at") - F.unix_micros(F.coalesce("_last_at", "_at"))).alias("gap_us")))


def quarantine_offset_docs(writes: DataFrame) -> DataFrame:
    """Writes that cannot be trusted, with the first reason that applies."""
    w = parsed_writes(writes)
    d, p = F.col("d"), F.col("p")
    mismatch = ~(d["topic"].eqNullSafe(p["topic"]) & d["partition"].eqNullSafe(p["partition"])
                 & d["consumer_id"].eqNullSafe(p["client_id"]))
    reason = (F.when(F.col("doc").isNull(), "deleted")
              .when(~d["is_object"], "malformed")
              .when(~d["has_offset"], "no_offset")
              .when(d["offset"].isNull(), "bad_offset")
              .when(~p["parsed"], "bad_path")
              .when(mismatch, "mismatch"))
    return (w.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("txn_id", "node_path", "reason"))


def offset_json_export(writes: DataFrame) -> DataFrame:
    """Current positions as documents at their node paths."""
    nodes = current_nodes(writes).where(F.col("offset").isNotNull())
    bases = (node_writes(writes).groupBy("client_id")
             .agg(F.min("base").alias("client_base")))
    return (nodes.join(bases, "client_id")
            .select(*LEDGER_KEY, "kind",
                    node_path("client_base", "client_id", "topic", "kind", "partition")
                    .alias("node_path"),
                    offset_doc("client_id", "offset", "partition", "broker_host", "broker_port",
                               "topic").alias("doc")))


def partition_firsts(log: DataFrame) -> DataFrame:
    """Lowest offset and log end per partition present in the log.

    One row per partition, so it is materialised once (size-checked) and
    reused: every rule below joins against it without another pass over the
    log.
    """
    return (log.groupBy(*PARTITION).agg(F.min("offset").alias("earliest"),
                                                   (F.max("offset") + 1).alias("log_end")))


def resume_offsets(ledger: DataFrame, bounds: DataFrame, assigned: DataFrame) -> DataFrame:
    """Start offset per client partition for a new run, under two rules.

    ``assigned`` holds client_id, topic and partition_count (cleaned lists).
    Rows: each assigned (topic, partition < partition_count) that has log
    records or a ledger row for the client.  ``inclusive_start``: earliest
    without a fetched offset, fetched without a processed one, else the lower
    of the two (restarting at the last record seen, so one record repeats).
    ``next_start``: processed + 1, else earliest.
    """
    a = (assigned.select("client_id", "topic", "partition_count"))
    from_log = (bounds.select(*PARTITION).join(a, "topic")
                .where(F.col("partition") < F.col("partition_count"))
                .select("client_id", *PARTITION))
    from_ledger = (ledger.select(*LEDGER_KEY).join(a, ["client_id", "topic"])
                   .where(F.col("partition") < F.col("partition_count"))
                   .select(*LEDGER_KEY))
    keys = from_log.unionByName(from_ledger).distinct()
    f, p, e = F.col("fetched"), F.col("processed"), F.col("earliest")
    return (keys.join(ledger, LEDGER_KEY, "left").join(bounds.select(*PARTITION, "earliest"),
                                                       PARTITION, "left")
            .select(*LEDGER_KEY, "earliest", "fetched", "processed",
                    F.when(f.isNull(), e).when(p.isNull(), f).otherwise(F.least(f, p))
                    .alias("inclusive_start"),
                    F.when(p.isNotNull(), p + 1).otherwise(e).alias("next_start")))


def reset_out_of_range(resume: DataFrame, bounds: DataFrame, positions: DataFrame) -> DataFrame:
    """Check resume positions against the retained log and apply reset policies.

    ``positions`` holds the log's (topic, partition, offset) rows; ``skipped``
    counts distinct offsets a reset to the log end jumps over.
    """
    b = bounds.select(*PARTITION, "earliest", "log_end")
    r = resume.select(*LEDGER_KEY, "next_start").join(b, PARTITION, "left")
    ns, lo, hi = F.col("next_start"), F.col("earliest"), F.col("log_end")
    in_range = F.when(lo.isNotNull() & ns.isNotNull(), (ns >= lo) & (ns <= hi))
    r = (r.withColumn("in_range", in_range)
         .withColumn("start_latest", F.when(F.col("in_range") == F.lit(False), hi).otherwise(ns))
         .withColumn("start_earliest", F.when(F.col("in_range") == F.lit(False), lo).otherwise(ns))
         .withColumn("fail", F.col("in_range") == F.lit(False)))
    jumps = (r.where(F.col("start_latest") > ns)
                        .select(*LEDGER_KEY, F.col("next_start").alias("_from"),
                                F.col("start_latest").alias("_to")))
    in_jump = (positions.select(*POSITION).join(jumps, PARTITION)
               .where((F.col("offset") >= F.col("_from")) & (F.col("offset") < F.col("_to"))))
    skipped = offset_stats(in_jump, LEDGER_KEY).select(*LEDGER_KEY,
                                                       F.col("records").alias("skipped"))
    return (r.join(skipped, LEDGER_KEY, "left")
            .select(*LEDGER_KEY, "next_start", "earliest", "log_end", "in_range",
                    "start_latest", "start_earliest",
                    F.coalesce("skipped", F.lit(0)).cast("bigint").alias("skipped"), "fail"))


def advance_processed(stored: DataFrame, batch_max: DataFrame, client_id: str) -> DataFrame:
    """Move processed offsets forward to a batch's highest routed offsets.

    ``stored`` holds topic, partition, processed; ``batch_max`` holds topic,
    partition, batch_max.  Never moves backward; a tie keeps the old value.
    """
    s, m = F.col("stored"), F.col("batch_max")
    return (stored.where(F.col("processed").isNotNull())
            .select(*PARTITION, F.col("processed").alias("stored"))
            .join(batch_max, PARTITION, "full")
            .select(F.lit(client_id).alias("client_id"), *PARTITION, "stored", "batch_max",
                    F.greatest(s, m).alias("new_processed"),
                    F.coalesce(m > s, s.isNull() & m.isNotNull()).alias("replaced")))


def consumer_lag(ledger: DataFrame, log: DataFrame, bounds: DataFrame | None = None) -> DataFrame:
    """Records after each consumer's processed position and the oldest of them."""
    bounds = partition_firsts(log) if bounds is None else bounds
    rows = ledger.join(bounds, PARTITION)
    cuts = (rows.select(*LEDGER_KEY, "processed"))
    after = (log.select(*POSITION, "timestamp").join(cuts, PARTITION)
             .where(F.col("processed").isNull() | (F.col("offset") > F.col("processed"))))
    behind = (offset_stats(after, LEDGER_KEY,
                           extra={"oldest_unprocessed": ("min", "timestamp")})
              .select(*LEDGER_KEY, F.col("records").alias("lag_records"),
                      "oldest_unprocessed"))
    return (rows.join(behind, LEDGER_KEY, "left")
            .select(*LEDGER_KEY, "processed", "log_end",
                    F.coalesce("lag_records", F.lit(0)).cast("bigint").alias("lag_records"),
                    "oldest_unprocessed"))


def replay_window(ledger: DataFrame, log: DataFrame, bounds: DataFrame | None = None) -> DataFrame:
    """Records fetched but not processed, which a restart must redeliver."""
    bounds = partition_firsts(log) if bounds is None else bounds
    rows = (ledger.where(F.col("fetched").isNotNull())
            .join(bounds.select(*PARTITION, "earliest"), PARTITION, "left")
            .withColumn("replay_from", F.when(F.col("processed").isNotNull(),
                                              F.col("processed") + 1)
                        .otherwise(F.col("earliest"))))
    windows = (rows.where(F.col("fetched") >= F.col("replay_from"))
                          .select(*LEDGER_KEY, F.col("replay_from").alias("_from"),
                                  F.col("fetched").alias("_to")))
    inside = (log.select(*POSITION).join(windows, PARTITION)
              .where((F.col("offset") >= F.col("_from")) & (F.col("offset") <= F.col("_to"))))
    counted = offset_stats(inside, LEDGER_KEY).select(*LEDGER_KEY,
                                                      F.col("records").alias("replay_records"))
    return (rows.join(counted, LEDGER_KEY, "left")
            .select(*LEDGER_KEY, "fetched", "processed", "replay_from",
                    F.coalesce("replay_records", F.lit(0)).cast("bigint").alias("replay_records")))


def orphan_nodes(ledger: DataFrame, log: DataFrame) -> DataFrame:
    """Ledger rows for partitions the log has no records of."""
    present = log.select(*PARTITION).distinct()
    return ledger.join(present, PARTITION, "left_anti").select(
        *LEDGER_KEY, "fetched", "processed")


def unassigned_partitions(log: DataFrame, settings: DataFrame, ledger: DataFrame) -> DataFrame:
    """Read partitions with records but no stored fetched offset, per consumer."""
    per = offset_stats(read_partitions(log, settings), PARTITION).select(*PARTITION, "records")
    pairs = assign_partitions(per, settings).select(*LEDGER_KEY, "records")
    has_fetched = ledger.where(F.col("fetched").isNotNull()).select(*LEDGER_KEY)
    return pairs.join(has_fetched, LEDGER_KEY, "left_anti")


def offsets_beyond_log_end(ledger: DataFrame, bounds: DataFrame) -> DataFrame:
    """Stored positions beyond the log end or below its earliest record."""
    kinds = ledger.select(*LEDGER_KEY, F.explode(F.array(
        F.struct(F.lit(FETCHED).alias("kind"), F.col("fetched").alias("offset")),
        F.struct(F.lit(PROCESSED).alias("kind"), F.col("processed").alias("offset")))).alias("k"))
    rows = (kinds.select(*LEDGER_KEY, "k.kind", "k.offset").where(F.col("offset").isNotNull())
            .join(bounds.select(*PARTITION, "earliest", "log_end"), PARTITION))
    problem = (F.when(F.col("offset") + 1 > F.col("log_end"), "beyond")
               .when(F.col("offset") + 1 < F.col("earliest"), "expired"))
    return (rows.withColumn("problem", problem).where(F.col("problem").isNotNull())
            .select(*LEDGER_KEY, "kind", "offset", "earliest", "log_end", "problem"))


def read_from_offsets(scan: DataFrame, starts: DataFrame) -> DataFrame:
    """Scan rows at or after each partition's start offset (inclusive).

    ``starts`` holds topic, partition and start (one row per partition);
    partitions without a start row are read whole.
    """
    s = (starts.select(F.col("topic").alias("_t"), F.col("partition").alias("_p"),
                                  "start"))
    return (scan.join(s, (F.col("topic") == F.col("_t")) & (F.col("partition") == F.col("_p")),
                      "left")
            .where(F.col("start").isNull() | (F.col("offset") >= F.col("start")))
            .drop("_t", "_p"))


def offset_store_load(writes: DataFrame) -> DataFrame:
    """Per client and UTC day: writes, nodes written, deletions and untrusted writes.

    Writes whose path does not parse count under a null client.
    """
    reasons = quarantine_offset_docs(writes).select("txn_id", F.lit(True).alias("_bad"))
    w = parsed_writes(writes).join(reasons, "txn_id", "left")
    return (w.groupBy(F.col("p.client_id").alias("client_id"),
                      F.to_date("written_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("writes"),
                 F.count_distinct("node_path").alias("nodes"),
                 F.count(F.when(F.col("doc").isNull(), 1)).alias("deletes"),
                 F.count(F.when(F.col("_bad"), 1)).alias("untrusted")))
