"""The hourly output tree: write directories, completion markers and debris.

Output lives at ``<base>/<route>/hourly/yyyy/MM/dd/HH/<write>/...``.  A write
directory is a directory directly below an hour directory; it is complete
when it has a direct child file whose name ends with ``_SUCCESS``.  Loose
files directly in an hour directory belong to no write.

Every listed path is parsed once into its hour directory, the entry directly
below it (``top``) and the remainder, so per-write facts are one aggregation
keyed by (hour directory, top) with no self-join, whatever the tree's size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# <base>/<route>/hourly/yyyy/MM/dd/HH/<top>[<rest>]; the base is matched
# lazily so the first hourly/yyyy/MM/dd/HH in a path is the hour directory.
_ENTRY = r"^(.*?)/([^/]+)/hourly/([0-9]{4}/[0-9]{2}/[0-9]{2}/[0-9]{2})/([^/]+)(/.*)?$"


def parse_entries(listing: DataFrame) -> DataFrame:
    """Listing rows below an hour directory, with base, route, hour, top and rest."""
    p = F.col("path")

    def g(i: int) -> Column:
        return F.regexp_extract(p, _ENTRY, i)
    return (listing.where(p.rlike(_ENTRY))
            .select("path", "is_file", "size_bytes", "modified_at",
                    g(1).alias("base"), g(2).alias("route"), g(3).alias("hour"),
                    F.concat(g(1), F.lit("/"), g(2), F.lit("/hourly/"), g(3)).alias("hour_dir"),
                    g(4).alias("top"), g(5).alias("rest")))


def write_directories(listing: DataFrame) -> DataFrame:
    """One row per write directory with completeness and what it holds.

    Columns: dir, route, hour ('yyyy/MM/dd/HH'), complete, entries (listed
    paths at or below it), data_files and data_bytes (``part-*.avro`` files
    directly in it), last_modified (over it and everything below).
    """
    e = parse_entries(listing)
    direct_file = F.col("rest").rlike("^/[^/]+$") & F.col("is_file")
    name = F.regexp_extract("rest", r"^/([^/]*)$", 1)
    marker = direct_file & name.endswith("_SUCCESS")
    data_file = direct_file & name.startswith("part-") & name.endswith(".avro")
    is_dir_itself = (F.col("rest") == "") & ~F.col("is_file")
    grouped = (e.groupBy("hour_dir", "top")
               .agg(F.first("route").alias("route"), F.first("hour").alias("hour"),
                    F.bool_or(is_dir_itself).alias("_is_write"),
                    F.bool_or(marker).alias("complete"),
                    F.count(F.lit(1)).alias("entries"),
                    F.count(F.when(data_file, 1)).alias("data_files"),
                    F.coalesce(F.sum(F.when(data_file, F.col("size_bytes"))), F.lit(0))
                    .cast("bigint").alias("data_bytes"),
                    F.max("modified_at").alias("last_modified")))
    return (grouped.where(F.col("_is_write"))
            .select(F.concat("hour_dir", F.lit("/"), "top").alias("dir"), "route", "hour",
                    F.coalesce("complete", F.lit(False)).alias("complete"), "entries",
                    "data_files", "data_bytes", "last_modified"))


def sweep_incomplete(listing: DataFrame) -> DataFrame:
    """Per write directory over all hours: complete, the action, entries."""
    return (write_directories(listing)
            .select("dir", "route", "hour", "complete",
                    F.when(F.col("complete"), "keep").otherwise("delete").alias("action"),
                    "entries"))


def output_hour_inventory(listing: DataFrame) -> DataFrame:
    """Complete and incomplete writes per route and hour, with complete data."""
    w = write_directories(listing)
    c = F.col("complete")
    return (w.groupBy("route", "hour")
            .agg(F.count(F.when(c, 1)).alias("complete_writes"),
                 F.count(F.when(~c, 1)).alias("incomplete_writes"),
                 F.coalesce(F.sum(F.when(c, F.col("data_files"))), F.lit(0)).cast("bigint")
                 .alias("data_files"),
                 F.coalesce(F.sum(F.when(c, F.col("data_bytes"))), F.lit(0)).cast("bigint")
                 .alias("data_bytes")))


def stray_files(listing: DataFrame) -> DataFrame:
    """Files lying directly in an hour directory, outside any write."""
    e = parse_entries(listing)
    return (e.where((F.col("rest") == "") & F.col("is_file"))
            .select("path", "route", "hour", "size_bytes"))


def late_writes(listing: DataFrame, min_delay_hours: int = 2) -> DataFrame:
    """Write directories last modified long after the start of their hour."""
    w = write_directories(listing)
    hour_start = F.to_timestamp("hour", "yyyy/MM/dd/HH")
    delay = F.unix_micros("last_modified") - F.unix_micros(hour_start)
    return (w.withColumn("delay_us", delay)
            .where(F.col("delay_us") >= F.lit(min_delay_hours * 3600 * 1_000_000))
            .select("dir", "route", "hour", "last_modified", "delay_us"))


def hour_dir(base: str, route: Column | str, ts: Column | str) -> Column:
    """The hour directory of a record: ``<base>/<route>/hourly/yyyy/MM/dd/HH`` (UTC)."""
    route = F.col(route) if isinstance(route, str) else route
    return F.concat(F.lit(base.rstrip("/")), F.lit("/"), route, F.lit("/hourly/"),
                    F.date_format(ts, "yyyy/MM/dd/HH"))


def hourly_layout(records: DataFrame, base: str) -> DataFrame:
    """Per (route, hour directory): the directory, the hour and its records."""
    return (records.withColumn("dir", hour_dir(base, "route", "timestamp"))
            .groupBy("dir", "route")
            .agg(F.min(F.date_trunc("hour", "timestamp")).alias("hour"),
                 F.count(F.lit(1)).alias("records"))
            .select("dir", "route", "hour", "records"))


def route_hour_grid(records: DataFrame, routes: list[str]) -> DataFrame:
    """Every (route, hour) from the first to the last routed hour; ``written``
    when a routed record falls there.

    The hour range is one aggregated row; the grid is routes x hours, the
    size of the answer itself.
    """
    spark = records.sparkSession
    hours = records.select(F.date_trunc("hour", "timestamp").alias("hour"))
    bounds = hours.agg(F.unix_micros(F.min("hour")).alias("lo"),
                       F.unix_micros(F.max("hour")).alias("hi")).collect()[0]
    routes_df = spark.createDataFrame([(r,) for r in routes], "route string")
    if bounds["lo"] is None:
        return routes_df.select("route", F.lit(None).cast("timestamp").alias("hour"),
                                F.lit(False).alias("written")).limit(0)
    grid = routes_df.select("route", F.explode(F.sequence(
        F.timestamp_micros(F.lit(bounds["lo"])), F.timestamp_micros(F.lit(bounds["hi"])),
        F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    used = (records.select("route", F.date_trunc("hour", "timestamp").alias("hour"))
            .distinct().withColumn("written", F.lit(True)))
    return (grid.join(used, ["route", "hour"], "left")
            .select("route", "hour", F.coalesce("written", F.lit(False)).alias("written")))


# Files below this size count as small: many of them slow down listing and reading.
SMALL_FILE_BYTES = 1 << 20


def output_file_sizes(listing: DataFrame, small_bytes: int = SMALL_FILE_BYTES) -> DataFrame:
    """Per route: complete writes, their data files, bytes and small files."""
    e = parse_entries(listing)
    files = (e.where(F.col("is_file") & F.col("rest").rlike(r"^/part-[^/]*\.avro$"))
             .select("hour_dir", "top", "size_bytes"))
    done = (write_directories(listing).where(F.col("complete"))
            .select(F.regexp_extract("dir", r"^(.*)/([^/]+)$", 1).alias("hour_dir"),
                    F.regexp_extract("dir", r"^(.*)/([^/]+)$", 2).alias("top"), "route"))
    per_route = (files.join(done, ["hour_dir", "top"])
                 .groupBy("route")
                 .agg(F.count_distinct("hour_dir", "top").alias("complete_writes"),
                      F.count(F.lit(1)).alias("data_files"),
                      F.sum("size_bytes").cast("bigint").alias("data_bytes"),
                      F.count(F.when(F.col("size_bytes") < small_bytes, 1)).alias("small_files")))
    return per_route.withColumn("avg_file_bytes",
                                (F.col("data_bytes") / F.col("data_files")).cast("double"))
