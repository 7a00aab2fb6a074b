"""Sales, baskets, recovered records and rebuilt offsets, against brute force."""

from __future__ import annotations

import datetime as dt
import json
import random
import re
from decimal import Decimal

import pytest

from hourglass.operators.ledger import store_history
from hourglass.operators.sales import basket_steps, open_baskets
from rows import multiset

ROUTES = {"purchase-event", "basket-event"}
WRITE = re.compile(r"(.*?/([^/]+)/hourly/(\d{4}/\d\d/\d\d/\d\d)/[^/]+)/")


def message(text):
    try:
        found = json.loads(text)
    except (TypeError, ValueError):
        return {}
    return found if isinstance(found, dict) else {}


def items_of(model):
    return [{"route": r["route"], "key": r["key"], "timestamp": r["timestamp"], "topic": r["topic"],
             "partition": r["partition"], "offset": r["offset"], "position": i, "item_type": kind, "msg": msg}
            for r in model.routed() if r["route"] in ROUTES for i, (kind, msg) in enumerate(r["event"][1], 1)]


def plain_sales(items):
    days, aside = {}, []
    for i in items:
        if i["route"] != "purchase-event" or i["item_type"] not in ("pay", "refund"):
            continue
        m = message(i["msg"])
        cur, amount = m.get("cur"), m.get("amount")
        if isinstance(cur, str) and cur and isinstance(amount, str) and re.fullmatch(r"[0-9]{1,18}([.][0-9]{1,2})?", amount):
            day = days.setdefault((i["timestamp"].date(), cur), {"pay": [], "refund": []})
            day[i["item_type"]].append(Decimal(amount))
        else:
            aside.append((i["topic"], i["partition"], i["offset"], i["position"]))
    return [(*k, len(d["pay"]), Decimal(sum(d["pay"])), len(d["refund"]), Decimal(sum(d["refund"])),
             Decimal(sum(d["pay"]) - sum(d["refund"]))) for k, d in days.items()], aside


def plain_baskets(items):
    baskets = {}
    for i in sorted((i for i in items if i["key"] is not None),
                    key=lambda i: (i["timestamp"], i["topic"].encode(), i["partition"], i["offset"], i["position"])):
        basket, m, kind = baskets.setdefault(bytes(i["key"]), {}), message(i["msg"]), i["item_type"]
        sku, qty = m.get("sku"), m.get("qty")
        if (i["route"], kind) in (("basket-event", "clear"), ("purchase-event", "confirm")):
            basket.clear()
        elif i["route"] == "basket-event" and isinstance(sku, str):
            if kind == "remove":
                basket.pop(sku, None)
            elif kind in ("add", "update") and type(qty) is int and qty > 0:
                had = basket.get(sku, (0,))[0] if kind == "add" else 0
                basket[sku] = (had + qty, i["timestamp"])
    return [(key, sku, *held) for key, basket in baskets.items() for sku, held in basket.items()]


def test_history_of_a_node_cut_into_buckets(spark):
    at = dt.datetime(2026, 3, 2, tzinfo=dt.UTC)
    docs = [None, '{"offset": 5}', "broken", '{"offset": 5}', None, '{"offset": 3}', '{"offset": "9"}', '{"offset": 8}']
    writes = spark.createDataFrame([(n * 3, "/n/" if n % 2 else "/n", docs[n % 8], at + dt.timedelta(seconds=n * n % 11))
                                    for n in range(40)], "txn_id long, node_path string, doc string, written_at timestamp")
    whole, cut = (multiset(store_history(writes, bits).collect()) for bits in (20, 2))
    assert whole == cut and {r[2] for r in whole} == set(range(1, 41))
