"""Physical plan shapes the queries rely on at scale."""

from __future__ import annotations

import contextlib
import io

from hourglass.plans import log_audit as log_q
from hourglass.plans import routing as routing_q
from hourglass.sources.log import log_scan
from hourglass.sources.tables import read_table


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_consumer_assignment_reaches_the_scan(spark, sf01):
    scan = log_scan(read_table(spark, sf01, "log_records"),
                    read_table(spark, sf01, "consumer_settings"), "receiver-preview")
    plan = plan_text(scan)
    assert "EqualTo(topic,page-view-event)" in plan and "LessThan(partition,2)" in plan


def test_routing_decodes_once_and_reads_only_needed_columns(spark, sf01):
    plan = plan_text(routing_q.routed_last_offsets(spark, sf01))
    assert plan.count("ArrowEvalPython") == 1
    assert "timestamp" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_bounds_do_not_read_payloads(spark, sf01):
    plan = plan_text(log_q.log_bounds(spark, sf01))
    assert "value" not in plan.split("ReadSchema:")[1].split("\n")[0]
    assert "bitmap_construct_agg" in plan and "partial_bitmap_construct_agg" in plan


def test_top_keys_limit_before_the_shuffle(spark, sf01):
    plan = plan_text(log_q.top_keys_per_topic(spark, sf01))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_payload_sizes_are_taken_before_the_shuffle(spark, sf01):
    for query in (log_q.payload_size_quantiles, routing_q.hourly_route_volume):
        for line in plan_text(query(spark, sf01)).split("\n"):
            if "Aggregate" in line:
                assert "first(value#" not in line and "first(payload#" not in line
