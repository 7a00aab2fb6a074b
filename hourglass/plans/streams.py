"""Streaming and sink queries: the ingestion job end to end, and its relatives.

Each query takes ``(spark, data_dir)``, runs its job over the tables under
``data_dir`` in a fresh folder below the session's checkpoint root, and
returns what the job left behind, read back from storage.  Streams read the
log where it lies.
"""

from __future__ import annotations

import uuid
from dataclasses import replace

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.functions.avro import PERMISSIVE
from hourglass.operators import output_tree as O
from hourglass.operators.ledger import advance_processed, ledger_scan
from hourglass.operators.output_audit import audit_output, missing_records, write_latency, written_without_hole
from hourglass.operators.routing import (decode_payloads, distinct_positions, misspelt_route_of, routed_events,
                                         routed_records, with_summary)
from hourglass.schemas import LOG_SCHEMA, POSITION
from hourglass.session import new_work_dir
from hourglass.sinks import files
from hourglass.sinks.avro import payload_columns, positioned_schema, read_avro, write_avro, write_hourly_groups
from hourglass.sinks.ledger_store import COMMIT, FETCHED, PROCESSED, LedgerStore
from hourglass.sources.log import log_scan, preview
from hourglass.sources.settings import routes_of, settings_row, validate_settings
from hourglass.sources.tables import (BATCH_BYTES, CONSUMER_SETTINGS, LOG_RECORDS, OFFSET_WRITES,
                                      OUT_LISTING, WRITE_COMMITS, WRITE_FILES, WRITTEN_RECORDS, read_log_stream, read_table, table_path)
from hourglass.streaming.compaction import compact_hours
from hourglass.streaming.counts import current_route_counts, run_route_counts, run_stream_dedup
from hourglass.streaming.ingest import (STEPS, IngestConfig, IngestJob, StopRequested, read_committed,
                                         read_committed_hourly)
from hourglass.streaming.micro_batches import console_preview, run_micro_batches

INGEST_CLIENT = "ingest-hourly"

def _ingest_config(spark, data_dir, work, client_id=INGEST_CLIENT) -> IngestConfig:
    """The client's job configuration, after its settings pass validation."""
    settings = read_table(spark, data_dir, CONSUMER_SETTINGS)
    check = (validate_settings(settings.where(F.col("client_id") == client_id),
                               read_table(spark, data_dir, LOG_RECORDS)).collect())
    if not check or not check[0]["valid"]:
        raise ValueError(f"settings of {client_id} are invalid: {check}")
    row = settings_row(settings, client_id)
    return IngestConfig(
        client_id=client_id,
        routes=routes_of(settings, client_id),
        partition_count=row["partition_count"],
        output_root=f"{work}/output",
        ledger_root=f"{work}/ledger",
        checkpoint_location=f"{work}/checkpoint",
        quarantine_root=f"{work}/quarantine")


def run_ingest(spark: SparkSession, data_dir: str, stops=(), work: str | None = None,
               log_path: str | None = None, batch_bytes: int = BATCH_BYTES, **settings):
    """Run the ingestion job over the log, stopping it at each of ``stops``.

    ``stops`` lists (batch_id, step) points; at each the job is stopped and
    started again with the same output, ledger and checkpoint, until the
    whole log is consumed.  ``settings`` replace those of the job's
    configuration.  Returns (config, restarts).
    """
    work = work or new_work_dir(spark, "ingest")
    log_path = log_path or table_path(data_dir, LOG_RECORDS)
    config = replace(_ingest_config(spark, data_dir, work), **settings)
    pending = set(stops)

    def hook(batch_id: int, step: str) -> None:
        if (batch_id, step) in pending:
            pending.discard((batch_id, step))
            raise StopRequested(f"stopped after {step} of batch {batch_id}")

    restarts = 0
    while True:
        job = IngestJob(spark, config, lambda: read_log_stream(spark, log_path, batch_bytes), hook,
                        lambda: spark.read.schema(LOG_SCHEMA).parquet(log_path))
        job.sweep()
        still_pending = len(pending)
        try:
            job.run_available()
            return config, restarts
        except StreamingQueryException:
            if len(pending) == still_pending:  # not a stop that was asked for
                raise
            restarts += 1


def ingest_hourly_avro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingestion job and read its committed output back."""
    config, _ = run_ingest(spark, data_dir)
    return read_committed(spark, config.output_root, config.ledger_root, config.client_id)


def restart_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ingestion job stopped and restarted after every step; its committed output.

    A log of several files is read in several batches, and each of the first
    three is stopped.
    """
    log_path = table_path(data_dir, LOG_RECORDS)
    quarter = files.size(spark, log_path) // 4 + 1
    config, _ = run_ingest(spark, data_dir, [(batch, step) for batch in range(3) for step in STEPS],
                           batch_bytes=min(quarter, BATCH_BYTES))
    return read_committed(spark, config.output_root, config.ledger_root, config.client_id)


def resume_ingest(spark: SparkSession, data_dir: str, work: str | None = None,
                  reset_policy: str = "latest") -> DataFrame:
    """Start the ingestion job without a checkpoint, from the offset store; what it wrote, read back.

    The store's processed offsets count for partitions that the job's own
    ledger below ``work`` does not know.  The ledger's ``starts`` then tell
    where partitions began and how many retained records a reset skipped.  A
    further call with the same ``work`` finds nothing left to write.
    """
    work = work or new_work_dir(spark, "resume")
    log_path = table_path(data_dir, LOG_RECORDS)
    config = replace(_ingest_config(spark, data_dir, work), reset_policy=reset_policy,
                     checkpoint_location=new_work_dir(spark, "resume-checkpoint"))
    stored = (ledger_scan(read_table(spark, data_dir, OFFSET_WRITES)).where(F.col("client_id") == config.client_id)
              .select("topic", "partition", "processed"))
    job = IngestJob(spark, config, lambda: read_log_stream(spark, log_path),
                    log_table=lambda: read_table(spark, data_dir, LOG_RECORDS), stored=stored)
    job.sweep()
    job.run_available()
    return read_committed(spark, config.output_root, config.ledger_root, config.client_id)


def ingest_in_parts(spark: SparkSession, data_dir: str, parts: int, **settings) -> IngestConfig:
    """Ingest the log in several runs without a common checkpoint; returns the configuration.

    Each run sees more of every partition than the one before, as when records
    arrive out of order, and writes what is new.
    """
    work = new_work_dir(spark, "ingest")
    log_path = table_path(data_dir, LOG_RECORDS)
    config = replace(_ingest_config(spark, data_dir, work), **settings)
    for part in range(parts):
        def arrived(log: DataFrame, part: int = part) -> DataFrame:
            return log.where(F.pmod("offset", F.lit(parts)) <= part)
        config = replace(config, checkpoint_location=f"{work}/checkpoint-{part}")
        IngestJob(spark, config, lambda: arrived(read_log_stream(spark, log_path)),
                  log_table=lambda: arrived(read_table(spark, data_dir, LOG_RECORDS))).run_available()
    return config


def compact_hourly_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log ingested in two runs, then each route and hour merged into one write; read back."""
    config = ingest_in_parts(spark, data_dir, 2, layout="hourly")
    compact_hours(spark, config.output_root, config.ledger_root, config.client_id)
    return read_committed_hourly(spark, config.output_root, config.ledger_root, config.client_id)


def stream_ledger_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger the ingestion job leaves: fetched and processed per partition."""
    config, _ = run_ingest(spark, data_dir)
    return LedgerStore(spark, config.ledger_root, config.client_id).current().select(
        "client_id", "topic", "partition", "fetched", "processed")


def _client_stream(spark, data_dir, work, client_id=INGEST_CLIENT):
    settings = read_table(spark, data_dir, CONSUMER_SETTINGS)
    log_path = table_path(data_dir, LOG_RECORDS)
    stream = read_log_stream(spark, log_path)
    return log_scan(stream, settings, client_id), routes_of(settings, client_id)


def stream_route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running distinct routed records and last offsets per route, from a stream."""
    work = new_work_dir(spark, "route-counts")
    settings = read_table(spark, data_dir, CONSUMER_SETTINGS)
    log_path = table_path(data_dir, LOG_RECORDS)
    run_route_counts(spark, log_path, settings, INGEST_CLIENT,
                     routes_of(settings, INGEST_CLIENT), f"{work}/checkpoint", f"{work}/counts")
    return current_route_counts(spark, f"{work}/counts")


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each log position once, from a stream whose copies arrive in any batch."""
    work = new_work_dir(spark, "dedup")
    log_path = table_path(data_dir, LOG_RECORDS)
    run_stream_dedup(spark, log_path, f"{work}/checkpoint", f"{work}/positions")
    return spark.read.parquet(f"{work}/positions")


def preview_records(spark: SparkSession, data_dir: str, client_id: str = "receiver-preview",
                    rows: int = 10) -> DataFrame:
    """The receiver demo: print the first rows of each micro-batch of the
    client's stream, and return the first rows of the whole stream in log order."""
    work = new_work_dir(spark, "preview")
    scan, _ = _client_stream(spark, data_dir, work, client_id)
    console_preview(scan.select("topic", "partition", "offset", "key", "payload", "client_id"),
                    f"{work}/checkpoint", rows).awaitTermination()
    settings = read_table(spark, data_dir, CONSUMER_SETTINGS)
    table = log_scan(read_table(spark, data_dir, LOG_RECORDS), settings, client_id)
    return preview(table, rows).select("topic", "partition", "offset", "key", "payload",
                                       "client_id")


def micro_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per micro-batch of the log stream: rows, positions and offset range seen."""
    work = new_work_dir(spark, "micro-batches")
    log_path = table_path(data_dir, LOG_RECORDS)
    stream = read_log_stream(spark, log_path)
    out = f"{work}/batches"

    def action(batch: DataFrame, batch_id: int) -> None:
        (batch.agg(F.count(F.lit(1)).alias("rows"),
                   F.count_distinct("topic", "partition", "offset").alias("positions"),
                   F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"))
         .withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").parquet(f"{out}/batch={batch_id}"))
    run_micro_batches(stream, action, f"{work}/checkpoint")
    return spark.read.parquet(out).select("batch_id", "rows", "positions", "first_ts",
                                          "last_ts")


def avro_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routed payloads written as Snappy Avro per route, read back."""
    settings = read_table(spark, data_dir, CONSUMER_SETTINGS)
    scan = log_scan(read_table(spark, data_dir, LOG_RECORDS), settings, INGEST_CLIENT)
    events = routed_events(scan, routes_of(settings, INGEST_CLIENT), mode=PERMISSIVE)
    path = new_work_dir(spark, "avro-sink")
    write_avro(events.select(*payload_columns(events), "route"), path, partition_by=["route"])
    if not files.has_success_marker(spark, path):
        raise RuntimeError(f"write {path} has no _SUCCESS marker")
    return read_avro(spark, path).select("route", "eventType", "value")


def committable(marked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per partition, the highest written offset below any unwritten one, and the unwritten records.

    ``marked`` holds routed records with ``_done``, null where no complete write has them.
    """
    keys = ["topic", "partition"]
    pending = (marked.where(F.col("_done").isNull()).groupBy(*keys)
               .agg(F.count(F.lit(1)).alias("pending"), F.min("offset").alias("first_pending")))
    safe = (marked.where(F.col("_done")).join(pending, keys, "left")
            .where(F.col("first_pending").isNull() | (F.col("offset") < F.col("first_pending"))))
    return (safe.groupBy(*keys).agg(F.max("offset").alias("batch_max")),
            pending.drop("first_pending"))


def commit_on_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processed offsets the ingestion client may advance to, given its output.

    Routed records count as processed only where their (route, hour) has a
    complete write in the output tree; stored processed offsets then move
    forward to the highest such record below every unwritten one, never back.  ``pending`` counts
    routed records still waiting for a complete write.
    """
    settings = read_table(spark, data_dir, CONSUMER_SETTINGS)
    scan = log_scan(read_table(spark, data_dir, LOG_RECORDS), settings, INGEST_CLIENT)
    records = routed_records(scan, routes_of(settings, INGEST_CLIENT), ["timestamp"])
    records = records.withColumn("hour", F.date_format("timestamp", "yyyy/MM/dd/HH"))
    base = settings_row(settings, INGEST_CLIENT)["output_base"].rstrip("/")
    done = (O.write_directories(read_table(spark, data_dir, OUT_LISTING))
            .where(F.col("complete") & F.col("dir").startswith(base + "/")).select("route", "hour").distinct()
            .withColumn("_done", F.lit(True)))
    marked = records.join(done, ["route", "hour"], "left")
    batch_max, pending = committable(marked)
    stored = (ledger_scan(read_table(spark, data_dir, OFFSET_WRITES))
              .where(F.col("client_id") == INGEST_CLIENT))
    return (advance_processed(stored, batch_max, INGEST_CLIENT)
            .join(pending, ["topic", "partition"], "left")
            .withColumn("pending", F.coalesce("pending", F.lit(0)).cast("bigint")))


def reconcile_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route and hour: routed records expected against writes in the output tree.

    status: 'ok' (one complete write), 'missing' (records but no complete
    write), 'duplicate' (more than one complete write), 'unexpected' (a
    complete write for an hour with no routed record).
    """
    settings = read_table(spark, data_dir, CONSUMER_SETTINGS)
    scan = log_scan(read_table(spark, data_dir, LOG_RECORDS), settings, INGEST_CLIENT)
    base = settings_row(settings, INGEST_CLIENT)["output_base"].rstrip("/")
    records = routed_records(scan, routes_of(settings, INGEST_CLIENT), ["timestamp"])
    expected = (records.groupBy("route", F.date_format("timestamp", "yyyy/MM/dd/HH")
                                .alias("hour"))
                .agg(F.count(F.lit(1)).alias("records")))
    writes = (O.write_directories(read_table(spark, data_dir, OUT_LISTING))
              .where(F.col("dir").startswith(base + "/"))
              .groupBy("route", "hour")
              .agg(F.count(F.when(F.col("complete"), 1)).alias("complete_writes"),
                   F.count(F.when(~F.col("complete"), 1)).alias("incomplete_writes")))
    both = expected.join(writes, ["route", "hour"], "full")
    n = F.coalesce(F.col("complete_writes"), F.lit(0))
    status = (F.when(F.col("records").isNull() & (n > 0), "unexpected")
              .when(F.col("records").isNull(), "incomplete_only")
              .when(n == 0, "missing")
              .when(n > 1, "duplicate")
              .otherwise("ok"))
    return both.select("route", "hour",
                       F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
                       n.cast("bigint").alias("complete_writes"),
                       F.coalesce("incomplete_writes", F.lit(0)).cast("bigint")
                       .alias("incomplete_writes"),
                       status.alias("status"))


BACKFILL_CLIENT = "ingest-backfill"


def _backfill_tables(spark, data_dir) -> tuple:
    """The backfill client's scan and routes, and its output tree, ledger and file contents."""
    settings = read_table(spark, data_dir, CONSUMER_SETTINGS)
    scan = log_scan(read_table(spark, data_dir, LOG_RECORDS), settings, BACKFILL_CLIENT)
    return (scan, routes_of(settings, BACKFILL_CLIENT),
            *[read_table(spark, data_dir, t) for t in (WRITE_FILES, WRITE_COMMITS, WRITTEN_RECORDS)])


def hourly_output_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is unfinished, lost, repeated or foreign in the backfill client's output."""
    scan, routes, *output = _backfill_tables(spark, data_dir)
    return audit_output(routed_records(scan, routes, ["timestamp"]), *output)


def backfill_missing_output(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Write the records that the backfill client's completed writes lack; what was written, read back.

    New writes go below ``work`` with a ledger of their own, which a further
    call with the same ``work`` takes into account: it finds nothing to write.
    """
    work = work or new_work_dir(spark, "backfill")
    output, ledger = f"{work}/output", LedgerStore(spark, f"{work}/ledger", BACKFILL_CLIENT)
    scan, routes, *written = _backfill_tables(spark, data_dir)
    position = ["topic", "partition", "offset"]
    missing = missing_records(routed_records(scan, routes, []).select(*position), *written)
    missing = missing.join(read_committed_hourly(spark, output, ledger.root, BACKFILL_CLIENT), position, "left_anti")
    # Only the missing records' payloads are shuffled and decoded in full.
    rows = routed_events(scan.join(missing, position, "left_semi"), routes, ["timestamp"])
    rows = rows.select(*payload_columns(rows), *position, "route",
                       F.date_format("timestamp", "yyyy/MM/dd/HH").alias("hour_path")).repartition("route", "hour_path")
    return _add_to_output(rows, output, ledger)


def _add_to_output(rows: DataFrame, output: str, ledger: LedgerStore) -> DataFrame:
    """Write ``rows`` as new hourly writes, commit them in ``ledger`` and read all of its output back."""
    write_id = "b" + uuid.uuid4().hex
    if write_hourly_groups(rows, output, write_id, positioned_schema()):
        ledger.put(-1, -1, write_id, [{"kind": COMMIT, "output_write": write_id}])
    return read_committed_hourly(rows.sparkSession, output, ledger.root, ledger.client_id).drop("write_dir")


def recover_misspelt_types(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Write the records that ingestion dropped only for a misspelt event type to the route they meant.

    Writes go below ``work``, where a further call finds nothing left to write.
    The records keep their type as it was sent.
    """
    work = work or new_work_dir(spark, "recovered")
    output, ledger = f"{work}/output", LedgerStore(spark, f"{work}/ledger", INGEST_CLIENT)
    settings = read_table(spark, data_dir, CONSUMER_SETTINGS)
    scan = log_scan(read_table(spark, data_dir, LOG_RECORDS), settings, INGEST_CLIENT)
    route = misspelt_route_of(F.col("event_type"), routes_of(settings, INGEST_CLIENT))
    meant = with_summary(scan, "payload").withColumn("route", route).where(F.col("route").isNotNull())
    meant = meant.join(read_committed_hourly(spark, output, ledger.root, INGEST_CLIENT), POSITION, "left_anti")
    rows = decode_payloads(distinct_positions(meant, ["payload", "timestamp", "route"]), "payload")
    rows = rows.select("event.*", *POSITION, "route", F.date_format("timestamp", "yyyy/MM/dd/HH").alias("hour_path"))
    return _add_to_output(rows.repartition("route", "hour_path"), output, ledger)


def route_write_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long after its last record each route's hour was completely written by the backfill client."""
    _, _, *output = _backfill_tables(spark, data_dir)
    return write_latency(read_table(spark, data_dir, LOG_RECORDS), *output)


def rebuild_offset_store(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Offsets for the backfill client, whose own are lost, from what its output holds without a hole.

    They are stored in a ledger below ``work`` as both processed and fetched,
    so that a job started from it writes everything that is missing.
    """
    work = work or new_work_dir(spark, "rebuilt-offsets")
    scan, routes, *output = _backfill_tables(spark, data_dir)
    expected = routed_records(scan, routes, []).select(*POSITION)
    missing = missing_records(expected, *output).withColumn("missing", F.lit(True))
    (expected.join(missing, POSITION, "left").select(*POSITION, F.col("missing").isNull().alias("held"))
     .write.parquet(f"{work}/expected"))
    written_without_hole(scan, spark.read.parquet(f"{work}/expected")).write.parquet(f"{work}/report")
    report = spark.read.parquet(f"{work}/report")
    known = report.where(F.col("processed").isNotNull()).collect()  # one row per partition
    LedgerStore(spark, f"{work}/ledger", BACKFILL_CLIENT).put(0, 0, "rebuilt", [
        {"kind": kind, "topic": r["topic"], "partition": r["partition"], "offset": r["processed"]}
        for r in known for kind in (FETCHED, PROCESSED)])
    return report
