"""Edge cases of the column helpers and small operators, on hand-built rows."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from hypothesis import strategies as st

from hourglass.functions.offset_store import node_path, parse_node_path, parse_offset_doc
from hourglass.operators.leaders import attach_leader, leader_failovers
from hourglass.sources.settings import assignments, clean_topics

PATHS = {
    "/b/c/t/partition-3": ("/b", "c", "t", "fetched", 3, True),
    "/b/c/t/process/partition-3": ("/b", "c", "t", "processed", 3, True),
    "/b/c/t/partition-3/": ("/b", "c", "t", "fetched", 3, True),
    "/a/b/c/t/process/partition-0": ("/a/b", "c", "t", "processed", 0, True),
    "/b/c/t/partition-x": (None, None, None, None, None, False),
    "/b/c/t/partition--1": (None, None, None, None, None, False),
    "/b/c/t/Partition-1": (None, None, None, None, None, False),
    "/b/c/t/partition-99999999999": (None, None, None, None, None, False),
    "partition-1": (None, None, None, None, None, False),
    "/b/c/t/partition-1//": (None, None, None, None, None, False),
}


def test_node_paths(spark):
    df = spark.createDataFrame([(p,) for p in PATHS], "path string")
    got = {r["path"]: tuple(r["p"]) for r in df.select("path", parse_node_path("path")
                                                         .alias("p")).collect()}
    assert got == PATHS


def test_node_path_round_trip(spark):
    df = spark.createDataFrame([("/b", "c", "t", "processed", 7), ("/b", "c", "t", "fetched", 0)],
                               "base string, client string, topic string, kind string, p int")
    rows = df.select(parse_node_path(node_path("base", "client", "topic", "kind", "p"))
                     .alias("x")).collect()
    assert [tuple(r["x"]) for r in rows] == [("/b", "c", "t", "processed", 7, True),
                                             ("/b", "c", "t", "fetched", 0, True)]


# made-up offset-store documents for the test: (document, expected fields)
DOCS = [
    ('{"consumer":{"id":"c"},"offset":12,"partition":3,"broker":{"host":"h","port":9092},'
     '"topic":"t"}', (True, True, "c", 12, 3, "h", 9092, "t")),
    ('{ "topic" : "t" ,\n "offset" : 5 }', (True, True, None, 5, None, None, None, "t")),
    ('{"offset": "12"}', (True, True, None, None, None, None, None, None)),
    ('{"offset": 1.5}', (True, True, None, None, None, None, None, None)),
    ('{"offset": 123456789012345678901}', (True, True, None, None, None, None, None, None)),
    ('{"offset": null}', (True, True, None, None, None, None, None, None)),
    ('{"partition": 1}', (True, False, None, None, 1, None, None, None)),
    ('{"offset": 7', (False, False, None, None, None, None, None, None)),
    ('[1, 2]', (False, False, None, None, None, None, None, None)),
    (None, (False, False, None, None, None, None, None, None)),
    ('{"offset": 4, "partition": 4294967296, "consumer": {"id": 5}}',
     (True, True, None, 4, None, None, None, None)),
]


def test_offset_documents(spark):
    df = spark.createDataFrame([(i, d) for i, (d, _) in enumerate(DOCS)], "i int, doc string")
    got = {r["i"]: tuple(r["d"]) for r in df.select("i", parse_offset_doc("doc").alias("d"))
           .collect()}
    for i, (_, expected) in enumerate(DOCS):
        assert got[i] == expected, DOCS[i][0]


def test_topic_list_cleaning(spark):
    rows = [("a", " x, y,,x , Y ,", 2), ("b", None, 3), ("c", "x", 0), ("d", ",,", 1)]
    df = spark.createDataFrame(rows, "client_id string, topics string, partition_count int")
    cleaned = {r["client_id"]: r["t"] for r in df.select("client_id", clean_topics("topics")
                                                         .alias("t")).collect()}
    assert cleaned == {"a": ["x", "y", "Y"], "b": None, "c": ["x"], "d": []}
    got = sorted((r["client_id"], r["topic"]) for r in
                 assignments(df.withColumn("fetch_size_bytes", df["partition_count"])).collect())
    assert got == [("a", "Y"), ("a", "x"), ("a", "y")]


offset_sets = st.lists(st.lists(st.integers(0, 60), max_size=25), min_size=1, max_size=6)


def test_leader_intervals_with_ties_and_gaps(spark):
    t = dt.datetime
    changes = spark.createDataFrame([
        (1, "t", 0, "a", 1, t(2026, 3, 1)),
        (2, "t", 0, None, None, t(2026, 3, 3)),
        (3, "t", 0, "b", 1, t(2026, 3, 5)),
        (4, "t", 0, "c", 1, t(2026, 3, 5)),   # same instant: the higher change id holds
    ], "change_id long, topic string, partition int, broker_host string, broker_port int, "
       "elected_at timestamp")
    records = spark.createDataFrame([
        ("t", 0, t(2026, 2, 28)), ("t", 0, t(2026, 3, 2, 12)), ("t", 0, t(2026, 3, 4)),
        ("t", 0, t(2026, 3, 5)), ("t", 0, t(2026, 3, 20)), ("t", 1, t(2026, 3, 4))],
        "topic string, partition int, timestamp timestamp")
    got = sorted((r["partition"], r["timestamp"], r["broker_host"])
                 for r in attach_leader(records, changes).collect())
    assert got == [(0, t(2026, 2, 28), None), (0, t(2026, 3, 2, 12), "a"),
                   (0, t(2026, 3, 4), None), (0, t(2026, 3, 5), "c"),
                   (0, t(2026, 3, 20), "c"), (1, t(2026, 3, 4), None)]
    f = leader_failovers(changes, "2026-03-02 00:00:00", "2026-03-16 00:00:00").collect()[0]
    assert f["changes"] == 3
    assert f["leaderless_us"] == 2 * 86400 * 1_000_000
    assert f["hosts"] == 2


@pytest.mark.parametrize("bad", [0, -1])
def test_invalid_partition_counts_read_nothing(spark, bad):
    df = spark.createDataFrame([("a", "x", bad, 10)],
                               "client_id string, topics string, partition_count int, "
                               "fetch_size_bytes int")
    assert assignments(df).count() == 0


def test_kafka_source_options():
    import json
    from hourglass.sources.tables import kafka_options
    opts = kafka_options("b1:9092,b2:9092", {"t": [1, 0]}, {"t": {0: 5, 1: 7}}, 1000, 800000)
    assert opts["kafka.bootstrap.servers"] == "b1:9092,b2:9092"
    assert json.loads(opts["assign"]) == {"t": [0, 1]}
    assert json.loads(opts["startingOffsets"]) == {"t": {"0": 5, "1": 7}}
    assert opts["maxOffsetsPerTrigger"] == "1000"
    assert opts["kafka.max.partition.fetch.bytes"] == "800000"


def test_kafka_clients_without_positions_begin_at_the_earliest_record():
    import json
    from hourglass.sources.tables import kafka_options
    assert kafka_options("b", {"t": [0]})["startingOffsets"] == "earliest"
    partly = kafka_options("b", {"t": [0, 1]}, {"t": {0: 5}})
    assert json.loads(partly["startingOffsets"]) == {"t": {"0": 5, "1": -2}}


def test_a_process_segment_is_no_topic(spark):
    paths = ["/x/process/partition-1", "/b/c/process/partition-1", "/b/c/t/process/partition-1", "/b/c/t/partition-1"]
    rows = spark.createDataFrame([(i, p) for i, p in enumerate(paths)], "i int, path string").orderBy("i")
    got = [tuple(r) for r in rows.select(parse_node_path("path").alias("p")).select(
        "p.parsed", "p.client_id", "p.topic", "p.kind").collect()]
    assert got == [(False, None, None, None), (True, "b", "c", "processed"), (True, "c", "t", "processed"),
                   (True, "c", "t", "fetched")]
