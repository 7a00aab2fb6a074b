"""Checking what a job wrote: its output tree, its ledger, its files' contents and the log.

``files`` lists the output tree, ``commits`` names the committed write
directories (``write_dir``), ``written`` has a row per record in a file
(``file_path`` and position), ``expected`` the distinct records that should be
there, with their ``route`` and ``timestamp``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourglass.operators.output_tree import write_directories
from hourglass.schemas import PARTITION, POSITION

_WRITE_OF_FILE = r"^(.*?/([^/]+)/hourly/([0-9]{4}/[0-9]{2}/[0-9]{2}/[0-9]{2})/[^/]+)/.+$"


def records_by_write(written: DataFrame) -> DataFrame:
    """Positions with ``write_dir``, ``write_route`` and ``write_hour`` of the write that holds them."""
    names = ["write_dir", "write_route", "write_hour"]
    return (written.where(F.col("file_path").rlike(_WRITE_OF_FILE))
            .select(*POSITION, *[F.regexp_extract("file_path", _WRITE_OF_FILE, i + 1).alias(n)
                                 for i, n in enumerate(names)]))


def completed_writes(files: DataFrame, commits: DataFrame) -> DataFrame:
    """``write_dir`` of the writes that are committed, listed and marked complete."""
    done = write_directories(files).where("complete").select(F.col("dir").alias("write_dir"))
    return done.join(commits, "write_dir", "left_semi")


def write_latency(log: DataFrame, files: DataFrame, commits: DataFrame, written: DataFrame) -> DataFrame:
    """Per route and hour: completed writes, and how long after its last record the hour was complete.

    A write counts from its first commit.  Records that the log no longer holds
    tell no time; without any, ``last_record`` and ``latency_us`` are null.
    """
    done = (write_directories(files).where("complete").select(F.col("dir").alias("write_dir"), "route", "hour")
            .join(commits.groupBy("write_dir").agg(F.min("committed_at").alias("committed_at")), "write_dir"))
    last = (records_by_write(written).join(log.select(*POSITION, "timestamp"), POSITION)
            .groupBy("write_dir").agg(F.max("timestamp").alias("last_record")))
    return (done.join(last, "write_dir", "left")
            .groupBy("route", F.try_to_timestamp("hour", F.lit("yyyy/MM/dd/HH")).alias("hour"))
            .agg(F.count(F.lit(1)).alias("writes"), F.max("last_record").alias("last_record"),
                 F.max("committed_at").alias("completed_at"))
            .withColumn("latency_us", F.unix_micros("completed_at") - F.unix_micros("last_record")))


def written_without_hole(log: DataFrame, expected: DataFrame) -> DataFrame:
    """How far each partition of ``log`` is written: a restart after ``processed`` loses nothing.

    ``expected`` holds distinct positions and whether each is ``held`` by a
    completed write.  ``first_missing`` is the lowest that is not, ``processed``
    the log's highest offset below it, ``already_written`` the expected records
    above that are held all the same.
    """
    missing = expected.where(~F.col("held")).groupBy(*PARTITION).agg(F.min("offset").alias("first_missing"))
    first = F.col("first_missing")
    below = (log.select(*PARTITION, "offset").join(missing, PARTITION, "left").groupBy(*PARTITION, "first_missing")
             .agg(F.max(F.when(first.isNull() | (F.col("offset") < first), F.col("offset"))).alias("processed")))
    above = (expected.where("held").join(missing, PARTITION).where(F.col("offset") > first)
             .groupBy(*PARTITION).agg(F.count(F.lit(1)).alias("already_written")))
    return below.join(above, PARTITION, "left").select(
        *PARTITION, "processed", "first_missing", F.coalesce("already_written", F.lit(0)).alias("already_written"))


def missing_records(expected: DataFrame, files: DataFrame, commits: DataFrame, written: DataFrame) -> DataFrame:
    """Expected records that no completed write holds."""
    held = records_by_write(written).join(completed_writes(files, commits), "write_dir", "left_semi")
    return expected.join(held, POSITION, "left_anti")


def audit_output(expected: DataFrame, files: DataFrame, commits: DataFrame, written: DataFrame) -> DataFrame:
    """One row per finding: ``finding``, ``write_dir`` and the record's position, where they apply.

    ``incomplete``: a committed write that is not listed or has no marker;
    ``uncommitted``: a listed write without a commit; ``missing``: an expected
    record in no committed write; ``repeated``: one that they hold more than
    once; ``misplaced``: one in a write of another route or hour;
    ``unexpected``: any other record in a committed write.  Records and their
    places are brought together in one grouping by position.
    """
    commits = commits.select("write_dir").distinct()
    writes = write_directories(files).select(F.col("dir").alias("write_dir"), "complete")
    of_writes = (commits.withColumn("committed", F.lit(True)).join(writes, "write_dir", "full")
                 .select(F.when(F.col("committed").isNull(), "uncommitted")
                         .when(~F.coalesce("complete", F.lit(False)), "incomplete").alias("finding"), "write_dir",
                         F.lit(None).cast("string").alias("topic"), F.lit(None).cast("int").alias("partition"),
                         F.lit(None).cast("bigint").alias("offset"))
                 .where(F.col("finding").isNotNull()))
    wanted = expected.select(*POSITION, F.struct("route", F.date_format("timestamp", "yyyy/MM/dd/HH").alias("hour"))
                             .alias("due"))
    held = (records_by_write(written).join(commits, "write_dir", "left_semi")
            .groupBy(*POSITION, "write_dir", "write_route", "write_hour").agg(F.count(F.lit(1)).alias("times"))
            .select(*POSITION, F.struct("write_dir", F.struct(F.col("write_route").alias("route"), F.col("write_hour")
                                                              .alias("hour")).alias("place"), "times").alias("found")))
    records = (wanted.unionByName(held, allowMissingColumns=True).groupBy(*POSITION)
               .agg(F.first("due", ignorenulls=True).alias("due"), F.collect_list("found").alias("found")))
    due, found = F.col("due"), F.col("found")
    times = F.aggregate(found, F.lit(0).cast("bigint"), lambda n, f: n + f["times"])

    def findings(name: str, places: Column) -> Column:
        return F.transform(places, lambda place: F.struct(F.lit(name).alias("finding"), place.alias("write_dir")))
    nowhere = F.array(F.lit(None).cast("string"))
    none = F.array().cast("array<string>")
    all_findings = F.concat(
        findings("missing", F.when(due.isNotNull() & (times == 0), nowhere).otherwise(none)),
        findings("repeated", F.when(due.isNotNull() & (times > 1), nowhere).otherwise(none)),
        findings("misplaced", F.when(due.isNotNull(), F.filter(found, lambda f: f["place"] != due)["write_dir"])
                 .otherwise(none)),
        findings("unexpected", F.when(due.isNull(), found["write_dir"]).otherwise(none)))
    of_records = records.select(F.explode(all_findings).alias("f"), *POSITION).select("f.*", *POSITION)
    return of_writes.unionByName(of_records)
