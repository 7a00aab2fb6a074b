"""Size-bounded fetch planning, bucketed ordering and approximate aggregates."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hourglass.operators.fetch_plan import fetch_plan
from rows import multiset


def greedy(records):
    """Brute-force fetches: records are (key, offset, size, budget)."""
    by_key = defaultdict(list)
    for key, offset, size, budget in records:
        by_key[key].append((offset, size, budget))
    out = []
    for key, rs in by_key.items():
        rs.sort()
        i, no = 0, 0
        while i < len(rs):
            budget, total, j = rs[i][2], rs[i][1], i + 1
            while j < len(rs) and total + rs[j][1] <= budget:
                total += rs[j][1]
                j += 1
            no += 1
            out.append((*key, no, rs[i][0], rs[j - 1][0], j - i, total))
            i = j
    return out


sizes = st.sampled_from([0, 0, 1, 2, 3, 5, 8, 13, 40])
partition_rows = st.lists(st.tuples(st.integers(0, 300), sizes), min_size=1, max_size=80,
                          unique_by=lambda t: t[0])


@settings(max_examples=12, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 2), st.integers(0, 20),
                          partition_rows), min_size=1, max_size=4,
                unique_by=lambda t: (t[0], t[1])),
       st.sampled_from([1, 2, 20]))
def test_fetch_plan_matches_greedy(spark, parts, bits):
    records = []
    for client, partition, budget, rows in parts:
        # one budget per client, as a consumer has one fetch size
        budget = {"a": 10, "b": 3}[client] if budget % 2 else budget
        records += [((client, "t", partition), o, s, budget) for o, s in rows]
    budgets = {}
    rows = []
    for (c, t, p), o, s, b in records:
        b = budgets.setdefault(c, b)
        rows.append((c, t, p, o, s, b))
    df = spark.createDataFrame(rows, "client_id string, topic string, partition int, "
                                     "offset bigint, size bigint, budget bigint")
    got = fetch_plan(df, bits).select("client_id", "topic", "partition", "fetch_no",
                                      "first_offset", "last_offset", "records", "bytes")
    exp = greedy([((c, t, p), o, s, b) for c, t, p, o, s, b in rows])
    assert multiset(got.collect()) == multiset(exp)


def _distinct_keyed(m):
    seen = {}
    for r in m.log:
        seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
    return list(seen.values())
