"""Decode and routing queries against a brute-force model of the log."""

from __future__ import annotations

import pytest

from hourglass.plans import routing as routing_q

FOLDERS = ["sf01", "odd"]


def items(event):
    return [(t, m) for t, m in event[1]]


def _flat(m):
    out = []
    for r in m.routed():
        for i, (t, msg) in enumerate(r["event"][1], start=1):
            out.append((r["topic"], r["partition"], r["offset"], r["route"], i, t, msg))
    return out


def test_failfast_decode_stops_on_the_log(spark, sf01):
    from pyspark.errors import PythonException
    with pytest.raises(PythonException):
        routing_q.decode_payloads_failfast(spark, sf01).write.format("noop").mode(
            "overwrite").save()
