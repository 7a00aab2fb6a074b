"""Splitting each partition into successive size-bounded fetches.

A consumer with fetch size ``B`` reads a partition greedily: fetch 1 starts
at the lowest offset and takes the longest run of records whose payload
bytes total at most ``B`` (always at least one record); the next fetch starts
after it.  Fetch boundaries depend on everything before them, and a single
partition may be huge, so the partition is never handed to one task.
Instead, records are cut into buckets of consecutive offsets and:

1. Each bucket (a bounded group) computes, with vectorised prefix sums and
   pointer doubling, how it transforms the state of the fetch open when it
   starts -- the bytes already in it, ``c`` -- into the state at its end and
   the number of fetches started inside.  That transfer is piecewise
   constant in ``c``; only its pieces are kept.
2. Per partition, a sequential pass over the bucket pieces (a few rows per
   bucket, not records) fixes each bucket's true entry state.
3. Each bucket again emits its parts of fetches given its entry state, and a
   group-by merges parts of fetches that span buckets.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.operators.ordered import BUCKET_BITS, bucket_of

# Executors receive these functions by value, so they need not import this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NEG = -(1 << 62)
KEYS = ["client_id", "topic", "partition"]


def chains(sizes: np.ndarray, budget: int):
    """Greedy fetch chains inside one run of records.

    Returns (q, nxt, last, count): ``q`` the exclusive prefix sums (length
    n + 1); ``nxt[i]`` the start of the fetch after one starting at ``i``;
    ``last[i]`` the last fetch start on the chain from ``i`` before the run
    ends; ``count[i]`` the number of fetches started on that chain.
    """
    n = sizes.size
    q = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    reach = np.searchsorted(q, q[:n] + budget, side="right") - 1
    nxt = np.maximum(np.arange(1, n + 1), reach)
    idx = np.arange(n)
    jump = np.where(nxt < n, nxt, idx)
    steps = (nxt < n).astype(np.int64)
    while True:
        ahead = jump[jump]
        if np.array_equal(ahead, jump):
            break
        steps = steps + steps[jump]
        jump = ahead
    return q, nxt, jump, steps + 1


def _pieces(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("offset")
    sizes = pdf["size"].to_numpy(dtype=np.int64)
    budget = int(pdf["budget"].iloc[0])
    n = sizes.size
    q, _, last, count = chains(sizes, budget)
    # Entry state c maps to the first boundary k = #{i : q[i+1] <= budget - c};
    # boundaries beyond the first ones fitting in one budget never occur.
    kmax = min(int(np.searchsorted(q[1:], budget, side="right")), n - 1)
    ks = np.arange(kmax + 1)
    key = np.stack([last[ks], count[ks]], axis=1)
    change = np.concatenate([[True], np.any(key[1:] != key[:-1], axis=1)])
    lo = ks[change]
    hi = np.concatenate([lo[1:] - 1, [kmax]])
    head = pdf.iloc[0]
    return pd.DataFrame({
        "client_id": head["client_id"], "topic": head["topic"],
        "partition": head["partition"], "bucket": head["bucket"],
        "q_lo": np.where(lo == 0, _NEG, q[lo]), "q_hi": q[hi + 1],
        "starts": count[lo], "exit_bytes": q[n] - q[last[lo]],
        "total": q[n], "budget": budget,
    })


_PIECES = ("client_id string, topic string, partition int, bucket bigint, q_lo bigint, "
           "q_hi bigint, starts bigint, exit_bytes bigint, total bigint, budget bigint")


def _stitch(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values(["bucket", "q_lo"])
    rows = []
    fresh, open_bytes, started = True, 0, 0
    for bucket, g in pdf.groupby("bucket", sort=True):
        budget = int(g["budget"].iloc[0])
        total = int(g["total"].iloc[0])
        entry_bytes, before = open_bytes, started
        if fresh:
            piece = g.iloc[0]
        else:
            x = budget - open_bytes
            if x >= total:
                rows.append((bucket, False, entry_bytes, before))
                open_bytes += total
                continue
            piece = g[(g["q_lo"] <= x) & (x < g["q_hi"])].iloc[0]
        rows.append((bucket, fresh, entry_bytes, before))
        started += int(piece["starts"])
        open_bytes = int(piece["exit_bytes"])
        fresh = False
    head = pdf.iloc[0]
    out = pd.DataFrame(rows, columns=["bucket", "fresh", "entry_bytes", "started_before"])
    out.insert(0, "partition", head["partition"])
    out.insert(0, "topic", head["topic"])
    out.insert(0, "client_id", head["client_id"])
    return out


_ENTRIES = ("client_id string, topic string, partition int, bucket bigint, fresh boolean, "
            "entry_bytes bigint, started_before bigint")


def _parts(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("offset")
    sizes = pdf["size"].to_numpy(dtype=np.int64)
    offsets = pdf["offset"].to_numpy(dtype=np.int64)
    head = pdf.iloc[0]
    budget = int(head["budget"])
    n = sizes.size
    q, nxt, _, _ = chains(sizes, budget)
    fetch = int(head["started_before"])
    parts = []
    if bool(head["fresh"]):
        k = 0
    else:
        k = int(np.searchsorted(q[1:], budget - int(head["entry_bytes"]), side="right"))
        if k > 0:
            parts.append((fetch, offsets[0], offsets[k - 1], k, q[k]))
    i = k
    while i < n:
        j = int(nxt[i])
        fetch += 1
        parts.append((fetch, offsets[i], offsets[j - 1], j - i, q[j] - q[i]))
        i = j
    out = pd.DataFrame(parts, columns=["fetch_no", "first_offset", "last_offset", "records",
                                       "bytes"])
    out.insert(0, "partition", head["partition"])
    out.insert(0, "topic", head["topic"])
    out.insert(0, "client_id", head["client_id"])
    return out


_PARTS = ("client_id string, topic string, partition int, fetch_no bigint, first_offset bigint, "
          "last_offset bigint, records bigint, bytes bigint")


def fetch_plan(records: DataFrame, bits: int = BUCKET_BITS) -> DataFrame:
    """Successive size-bounded fetches per (client, topic, partition).

    ``records`` holds client_id, topic, partition, offset, size (one row per
    distinct offset, sizes >= 0) and budget (the client's fetch size).  One
    row per fetch: fetch_no (from 1), first_offset, last_offset, records,
    bytes.
    """
    keyed = records.withColumn("bucket", bucket_of("offset", bits))
    pieces = keyed.groupBy(*KEYS, "bucket").applyInPandas(_pieces, _PIECES)
    entries = pieces.groupBy(*KEYS).applyInPandas(_stitch, _ENTRIES)
    placed = keyed.join(entries, [*KEYS, "bucket"])
    parts = placed.groupBy(*KEYS, "bucket").applyInPandas(_parts, _PARTS)
    return (parts.groupBy(*KEYS, "fetch_no")
            .agg(F.min("first_offset").alias("first_offset"),
                 F.max("last_offset").alias("last_offset"),
                 F.sum("records").cast("bigint").alias("records"),
                 F.sum("bytes").cast("bigint").alias("bytes")))
