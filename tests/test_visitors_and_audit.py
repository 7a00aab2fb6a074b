"""Sessions, purchase attribution, and the audit and backfill of a job's output, against brute force."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from hourglass.operators.output_audit import audit_output
from hourglass.operators.visitors import last_before, visitor_sessions
from rows import multiset

START = dt.datetime(2026, 3, 2, tzinfo=dt.UTC)
COUNTED = {"page_views": "page-view-event", "baskets": "basket-event", "purchases": "purchase-event"}


def test_each_finding_of_the_audit(spark):
    hour, next_hour = "/o/r/hourly/2026/03/02/00", "/o/r/hourly/2026/03/02/01"
    files = []
    for write, marked in ((f"{hour}/ok", True), (f"{next_hour}/late", True), (f"{hour}/open", False), (f"{hour}/own", True)):
        files += [(write, False), (f"{write}/part-0.avro", True)] + [(f"{write}/_SUCCESS", True)] * marked
    listing = spark.createDataFrame([(*f, 1, START) for f in files],
                                    "path string, is_file boolean, size_bytes long, modified_at timestamp")
    commits = spark.createDataFrame([(w,) for w in (f"{hour}/ok", f"{hour}/ok", f"{next_hour}/late", f"{hour}/open",
                                                    f"{hour}/gone")], "write_dir string")
    held = [("ok", 1), ("ok", 2), ("ok", 2), ("open", 3), ("ok", 99), ("own", 4), ("ok", 5)]
    written = [(f"{hour}/{w}/part-0.avro", "t", 0, o) for w, o in held] + [(f"{next_hour}/late/part-0.avro", "t", 0, 5)]
    written = spark.createDataFrame(written, "file_path string, topic string, partition int, offset long")
    expected = spark.createDataFrame([("r", START, "t", 0, o) for o in (1, 2, 3, 4, 5)],
                                     "route string, timestamp timestamp, topic string, partition int, offset long")
    got = audit_output(expected, listing, commits, written).collect()
    assert multiset(got) == multiset([
        ("incomplete", f"{hour}/open", None, None, None), ("incomplete", f"{hour}/gone", None, None, None),
        ("uncommitted", f"{hour}/own", None, None, None), ("missing", None, "t", 0, 4),
        ("repeated", None, "t", 0, 2), ("repeated", None, "t", 0, 5),
        ("misplaced", f"{next_hour}/late", "t", 0, 5), ("unexpected", f"{hour}/ok", "t", 0, 99)])
