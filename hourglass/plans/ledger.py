"""Queries on the offset store: current positions, resume rules and audits.

Every query takes ``(spark, data_dir)`` and reads the tables under
``data_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.operators import ledger as G
from hourglass.operators import routing as R
from hourglass.session import new_work_dir
from hourglass.sinks.ledger_store import FETCHED, PROCESSED, LedgerStore
from hourglass.sources.log import log_scan
from hourglass.sources.settings import assignments, routes_of
from hourglass.sources.tables import (CONSUMER_SETTINGS, LOG_RECORDS, OFFSET_WRITES,
                                      read_table)

INGEST_CLIENT = "ingest-hourly"


def _writes(spark, data_dir):
    return read_table(spark, data_dir, OFFSET_WRITES)


def _log(spark, data_dir):
    return read_table(spark, data_dir, LOG_RECORDS)


def _settings(spark, data_dir):
    return read_table(spark, data_dir, CONSUMER_SETTINGS)


def _ledger(spark, data_dir):
    """Current positions, one row per client partition, materialised once."""
    return G.ledger_scan(_writes(spark, data_dir))


def ledger_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ledger(spark, data_dir)


def offset_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.offset_paths(_writes(spark, data_dir))


def offset_json_import(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.offset_json_import(_writes(spark, data_dir))


def offset_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.offset_json_export(_writes(spark, data_dir))


def quarantine_offset_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Untrusted offset-store writes with their reason, kept in a side table.

    The writes are stored whole (document included) below the checkpoint
    root and the report is read back from there.
    """
    writes = _writes(spark, data_dir)
    bad = G.quarantine_offset_docs(writes).join(writes.select("txn_id", "doc", "written_at"),
                                                "txn_id")
    side_table = new_work_dir(spark, "quarantined-offset-docs")
    bad.write.mode("errorifexists").parquet(side_table)
    return spark.read.parquet(side_table).select("txn_id", "node_path", "reason")


def record_fetched(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Each partition's fetched offset, with its history, stored in a ledger below ``work``.

    Every client gets one entry per partition: the last write, also where it
    moved back.
    """
    work = work or new_work_dir(spark, "fetched-ledger")
    G.record_fetched(_writes(spark, data_dir)).write.parquet(f"{work}/report")
    report = spark.read.parquet(f"{work}/report")
    entries: dict[str, list[dict]] = {}
    for r in report.where(F.col("current").isNotNull()).collect():  # one row per client partition
        entries.setdefault(r["client_id"], []).append(
            {"kind": FETCHED, "topic": r["topic"], "partition": r["partition"], "offset": r["current"]})
    for client_id, own in entries.items():
        LedgerStore(spark, f"{work}/ledger", client_id).put(0, 0, "fetched", own)
    return report


def processed_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.processed_regressions(_writes(spark, data_dir))


def offset_store_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every offset-store write in its node's order, to spot consumers that stall or rewind."""
    return G.store_history(_writes(spark, data_dir))


def resume_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    log = _log(spark, data_dir)
    assigned = assignments(_settings(spark, data_dir))
    return G.resume_offsets(_ledger(spark, data_dir), G.partition_firsts(log), assigned)


def reset_out_of_range(spark: SparkSession, data_dir: str) -> DataFrame:
    log = _log(spark, data_dir)
    bounds = G.partition_firsts(log)
    assigned = assignments(_settings(spark, data_dir))
    resume = G.resume_offsets(_ledger(spark, data_dir), bounds, assigned)
    return G.reset_out_of_range(resume, bounds, log)


def advance_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored processed offsets of the ingestion client moved to a whole-log batch."""
    settings = _settings(spark, data_dir)
    scan = log_scan(_log(spark, data_dir), settings, INGEST_CLIENT)
    routed = R.route_events(scan, routes_of(settings, INGEST_CLIENT), "payload").routed
    batch_max = routed.groupBy("topic", "partition").agg(F.max("offset").alias("batch_max"))
    stored = _ledger(spark, data_dir).where(F.col("client_id") == INGEST_CLIENT)
    advanced = G.advance_processed(stored, batch_max, INGEST_CLIENT)
    # The moved offsets go to a ledger below the checkpoint root, as the job stores
    # them, and the report is read back from there: the log is decoded once.
    path = new_work_dir(spark, "advanced-ledger")
    advanced.write.parquet(f"{path}/report")
    advanced = spark.read.schema(advanced.schema).parquet(f"{path}/report")
    LedgerStore(spark, path, INGEST_CLIENT).put(0, 0, "processed", [
        {"kind": PROCESSED, "topic": r["topic"], "partition": r["partition"], "offset": r["new_processed"]}
        for r in advanced.where(F.col("replaced")).collect()])
    return advanced


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.consumer_lag(_ledger(spark, data_dir), _log(spark, data_dir))


def replay_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.replay_window(_ledger(spark, data_dir), _log(spark, data_dir))


def orphan_ledger_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.orphan_nodes(_ledger(spark, data_dir), _log(spark, data_dir))


def unassigned_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.unassigned_partitions(_log(spark, data_dir), _settings(spark, data_dir),
                                   _ledger(spark, data_dir))


def offsets_beyond_log_end(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.offsets_beyond_log_end(_ledger(spark, data_dir),
                                    G.partition_firsts(_log(spark, data_dir)))


def _client_starts(spark, data_dir, client_id):
    """Scan of a client and its per-partition start (next_start, else lowest offset)."""
    log = _log(spark, data_dir)
    settings = _settings(spark, data_dir)
    bounds = G.partition_firsts(log)
    resume = G.resume_offsets(_ledger(spark, data_dir), bounds,
                              assignments(settings, client_id))
    starts = resume.select("topic", "partition",
                           F.coalesce("next_start", "earliest").alias("start"))
    return log_scan(log, settings, client_id), starts


def log_scan_from_offset(spark: SparkSession, data_dir: str,
                         client_id: str = INGEST_CLIENT) -> DataFrame:
    """The client's scan read from each partition's resume position."""
    scan, starts = _client_starts(spark, data_dir, client_id)
    return G.read_from_offsets(scan, starts).select(
        "topic", "partition", "offset", "key", "payload", "start")


def drop_stale(spark: SparkSession, data_dir: str, client_id: str = INGEST_CLIENT) -> DataFrame:
    """The client's scan from its resume positions, each position once."""
    scan, starts = _client_starts(spark, data_dir, client_id)
    return (G.read_from_offsets(scan, starts)
            .dropDuplicates(["topic", "partition", "offset"])
            .select("topic", "partition", "offset", "timestamp", "key", "payload"))


def offset_store_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per client and day: offset-store writes, nodes, deletions, untrusted writes."""
    return G.offset_store_load(_writes(spark, data_dir))
