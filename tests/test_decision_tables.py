"""Resume, reset, forward-only progress and sweep rules on hand-built cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hourglass.operators.ledger import advance_processed, reset_out_of_range, resume_offsets
from hourglass.operators.output_tree import sweep_incomplete

# case: (earliest, log_end, fetched, processed, inclusive, after reset to the end, next)
RESUME_CASES = {
    "first run": (5, 100, None, None, 5, 5, 5),
    "processed only": (5, 100, None, 40, 5, 5, 41),
    "fetched only": (5, 100, 60, None, 60, 60, 5),
    "processing behind": (5, 100, 60, 40, 40, 40, 41),
    "caught up": (5, 100, 60, 60, 60, 60, 61),
    "processing ahead": (5, 100, 60, 70, 60, 60, 71),
    "position expired": (50, 100, 60, 40, 40, 100, 41),
    "log truncated": (5, 30, 60, 60, 60, 30, 61),
}


@pytest.fixture(scope="module")
def resumed(spark):
    names = sorted(RESUME_CASES)
    ledger = spark.createDataFrame(
        [("c", "t", i, RESUME_CASES[n][2], RESUME_CASES[n][3]) for i, n in enumerate(names)],
        "client_id string, topic string, partition int, fetched bigint, processed bigint")
    bounds = spark.createDataFrame(
        [("t", i, RESUME_CASES[n][0], RESUME_CASES[n][1]) for i, n in enumerate(names)],
        "topic string, partition int, earliest bigint, log_end bigint")
    assigned = spark.createDataFrame([("c", "t", 100)],
                                     "client_id string, topic string, partition_count int")
    positions = spark.createDataFrame(
        [("t", i, o) for i, n in enumerate(names)
         for o in range(RESUME_CASES[n][0], RESUME_CASES[n][1])],
        "topic string, partition int, offset bigint")
    resume = resume_offsets(ledger, bounds, assigned)
    rows = {r["partition"]: r for r in resume.collect()}
    # the reset policies apply to the inclusive start here
    inclusive = resume.withColumn("next_start", F.col("inclusive_start"))
    reset = {r["partition"]: r for r in reset_out_of_range(inclusive, bounds, positions).collect()}
    return names, rows, reset


def test_resume_rules(resumed):
    names, rows, _ = resumed
    for i, name in enumerate(names):
        *_, inclusive, _, nxt = RESUME_CASES[name]
        assert rows[i]["inclusive_start"] == inclusive, name
        assert rows[i]["next_start"] == nxt, name


def test_reset_to_log_end(resumed):
    names, _, reset = resumed
    for i, name in enumerate(names):
        earliest, log_end, _, _, inclusive, after, _ = RESUME_CASES[name]
        r = reset[i]
        assert r["start_latest"] == after, name
        assert r["fail"] == (after != inclusive), name
        skipped = max(0, min(after, log_end) - max(inclusive, earliest)) if after > inclusive else 0
        assert r["skipped"] == skipped, name


# (stored, batch maximum, new value, replaced)
PROGRESS_CASES = [(None, 7, 7, True), (None, 0, 0, True), (7, 9, 9, True), (7, 7, 7, False),
                  (9, 7, 9, False), (9, None, 9, False)]


def test_forward_only_progress(spark):
    stored = spark.createDataFrame([("t", i, s) for i, (s, *_) in enumerate(PROGRESS_CASES)],
                                   "topic string, partition int, processed bigint")
    batch = spark.createDataFrame([("t", i, b) for i, (_, b, *_) in enumerate(PROGRESS_CASES)
                                   if b is not None],
                                  "topic string, partition int, batch_max bigint")
    got = {r["partition"]: r for r in advance_processed(stored, batch, "c").collect()}
    for i, (_, _, new, replaced) in enumerate(PROGRESS_CASES):
        assert got[i]["new_processed"] == new
        assert got[i]["replaced"] == replaced


def test_sweep_decisions(spark):
    # a made-up output tree for the test
    hour = "/out/r/hourly/2026/03/05/07"
    other = "/out/r/hourly/2026/03/04/01"
    entries = [
        (f"{hour}/a", False), (f"{hour}/a/part-00000.avro", True), (f"{hour}/a/_SUCCESS", True),
        (f"{hour}/b", False), (f"{hour}/b/x_SUCCESS", True),
        (f"{hour}/c", False), (f"{hour}/c/part-00000.avro", True),
        (f"{hour}/c/._SUCCESS.crc", True),
        (f"{hour}/d", False),
        (f"{hour}/e", False), (f"{hour}/e/_temporary", False),
        (f"{hour}/e/_temporary/_SUCCESS", True),
        (f"{hour}/f", False), (f"{hour}/f/_SUCCESS", False),
        (f"{hour}/stray-1.avro", True),
        (f"{other}/g", False), (f"{other}/g/part-00000.avro", True),
    ]
    ts = dt.datetime(2026, 3, 5, 7, 30)
    listing = spark.createDataFrame([(p, f, 1 if f else None, ts) for p, f in entries],
                                    "path string, is_file boolean, size_bytes bigint, "
                                    "modified_at timestamp")
    got = {r["dir"].rsplit("/", 1)[-1]: r for r in sweep_incomplete(listing).collect()}
    assert {k: v["action"] for k, v in got.items()} == {
        "a": "keep", "b": "keep", "c": "delete", "d": "delete", "e": "delete", "f": "delete",
        "g": "delete"}
    assert got["a"]["entries"] == 3 and got["e"]["entries"] == 3
    assert got["g"]["hour"] == "2026/03/04/01"
