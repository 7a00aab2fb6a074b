"""The ingestion job, its restarts, and the other streaming and sink jobs."""

from __future__ import annotations

import json
import os
import shutil
from dataclasses import replace

import pytest

from hourglass.plans import log_audit as log_q
from hourglass.plans import routing as routing_q
from hourglass.plans import streams as stream_q
from hourglass.session import new_work_dir
from hourglass.sources.tables import read_table
from rows import multiset, write_log_segments


def segmented(spark, data_dir):
    """The log in four segments, so that a stream takes several batches."""
    return write_log_segments(read_table(spark, data_dir, "log_records"), f"{new_work_dir(spark, 'log')}", 4)


def expected_output(m):
    return [(r["route"], r["timestamp"].replace(minute=0, second=0, microsecond=0), r["topic"],
             r["partition"], r["offset"], r["event"][0], [list(i) for i in r["event"][1]])
            for r in m.routed()]


def test_stream_dedup_equals_batch_dedup(spark, sf001):
    got = stream_q.stream_dedup(spark, sf001).collect()
    exp = log_q.dedup_log(spark, sf001).drop("timestamp_type").collect()
    assert multiset(got) == multiset(exp)


def test_commit_on_success_and_reconcile(spark, sf01):
    adv = stream_q.commit_on_success(spark, sf01).collect()
    assert all(r["new_processed"] is None or r["stored"] is None or
               r["new_processed"] >= r["stored"] for r in adv)
    rec = stream_q.reconcile_output(spark, sf01).collect()
    assert {r["status"] for r in rec} <= {"ok", "missing", "duplicate", "unexpected",
                                           "incomplete_only"}
    routed = sum(r["records"] for r in routing_q.route_counts(spark, sf01).collect())
    assert sum(r["records"] for r in rec) == routed
    for r in rec:
        if r["status"] == "ok":
            assert r["records"] > 0 and r["complete_writes"] == 1


def test_offset_json_export_round_trip(spark, sf01):
    from hourglass.plans import ledger as ledger_q
    exported = ledger_q.offset_json_export(spark, sf01).collect()
    current = {(r["client_id"], r["topic"], r["partition"]): r
               for r in ledger_q.ledger_scan(spark, sf01).collect()}
    assert exported
    for r in exported:
        doc = json.loads(r["doc"])
        assert doc["consumer"]["id"] == r["client_id"]
        assert doc["topic"] == r["topic"] and doc["partition"] == r["partition"]
        assert doc["offset"] == current[(r["client_id"], r["topic"], r["partition"])][r["kind"]]
        suffix = "/process" if r["kind"] == "processed" else ""
        assert r["node_path"].endswith(f"/{r['client_id']}/{r['topic']}{suffix}"
                                       f"/partition-{r['partition']}")


def test_offset_store_load_adds_up(spark, sf01):
    from hourglass.plans import ledger as ledger_q
    load = ledger_q.offset_store_load(spark, sf01).collect()
    writes = spark.read.parquet(f"{sf01}/offset_writes.parquet")
    assert sum(r["writes"] for r in load) == writes.count()
    assert sum(r["deletes"] for r in load) == writes.where("doc is null").count()
    assert sum(r["untrusted"] for r in load) == ledger_q.quarantine_offset_docs(spark, sf01).count()


def _listing(spark, root):
    """The output tree below ``root`` as a listing table (path, is_file, size, time)."""
    import datetime as dt
    import os
    rows = []
    for folder, dirs, names in os.walk(root):
        for d in dirs:
            p = os.path.join(folder, d)
            rows.append((p, False, None, dt.datetime.fromtimestamp(os.path.getmtime(p), dt.UTC).replace(tzinfo=None)))
        for n in names:
            p = os.path.join(folder, n)
            rows.append((p, True, os.path.getsize(p),
                         dt.datetime.fromtimestamp(os.path.getmtime(p), dt.UTC).replace(tzinfo=None)))
    return spark.createDataFrame(rows, "path string, is_file boolean, size_bytes bigint, "
                                       "modified_at timestamp")


@pytest.fixture(scope="module")
def short_log(sf01, tmp_path_factory):
    """The first six hours of the sf0.01 log with its consumer settings.

    The hourly layout writes once per route and hour, so a short span keeps
    the number of writes small.
    """
    import pyarrow.compute as pc
    import pyarrow.parquet as pq
    folder = tmp_path_factory.mktemp("short-log")
    log = pq.read_table(f"{sf01}/log_records.parquet")
    start = pc.min(log["timestamp"]).as_py()
    import datetime as dt
    import pyarrow as pa
    cut = pa.scalar(start + dt.timedelta(hours=6), type=log["timestamp"].type)
    log = log.filter(pc.less(log["timestamp"], cut))
    pq.write_table(log, f"{folder}/log_records.parquet")
    pq.write_table(pq.read_table(f"{sf01}/consumer_settings.parquet"),
                   f"{folder}/consumer_settings.parquet")
    return str(folder)


def test_no_commit_past_an_unwritten_record(spark):
    rows = [("t", 0, 1, True), ("t", 0, 2, None), ("t", 0, 3, True), ("t", 1, 5, True), ("t", 2, 7, None)]
    marked = spark.createDataFrame(rows, "topic string, partition int, offset long, _done boolean")
    highest, pending = stream_q.committable(marked)
    assert {r["partition"]: r["batch_max"] for r in highest.collect()} == {0: 1, 1: 5}
    assert {r["partition"]: r["pending"] for r in pending.collect()} == {0: 1, 2: 1}
