"""What visitors paid and what their baskets hold, from the items of basket and purchase events.

``items`` holds a row per item of a record: its position in the log and in the
record, ``route``, ``item_type``, ``msg`` and the record's ``timestamp``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.functions.offset_store import json_object, typed_field

BASKET, PURCHASE = "basket-event", "purchase-event"
AMOUNT = r"^[0-9]{1,18}([.][0-9]{1,2})?\z"


def sales_items(items: DataFrame) -> DataFrame:
    """Payments and refunds with their ``day``, ``currency`` and ``amount``.

    ``usable`` is false where the message names no currency or no plain amount.
    """
    msg = json_object("msg")
    amount = typed_field(msg, "$.amount", "STRING", "string")
    sales = (items.where((F.col("route") == PURCHASE) & F.col("item_type").isin("pay", "refund"))
             .withColumn("day", F.to_date("timestamp"))
             .withColumn("currency", typed_field(msg, "$.cur", "STRING", "string"))
             .withColumn("amount", F.when(amount.rlike(AMOUNT), amount.try_cast("decimal(20,2)"))))
    return sales.drop("timestamp", "route").withColumn(
        "usable", F.coalesce(F.col("currency") != "", F.lit(False)) & F.col("amount").isNotNull())


def daily_sales(sales: DataFrame) -> DataFrame:
    """Payments, refunds and what remains of them, per day and currency."""
    def of(kind: str):
        return F.col("item_type") == kind

    def total(kind: str):
        return F.coalesce(F.sum(F.when(of(kind), F.col("amount"))), F.lit(0)).cast("decimal(38,2)")
    return (sales.groupBy("day", "currency")
            .agg(F.count_if(of("pay")).alias("payments"), total("pay").alias("paid"),
                 F.count_if(of("refund")).alias("refunds"), total("refund").alias("refunded"))
            .withColumn("net", (F.col("paid") - F.col("refunded")).cast("decimal(38,2)")))


def basket_steps(items: DataFrame) -> DataFrame:
    """What changes a basket: ``key``, ``sku``, ``step``, ``qty`` and ``at``, the item's place in time.

    ``step`` is add, update, remove or empty.  Items without a key, or without
    the sku or positive quantity that they need, change nothing.
    """
    msg = json_object("msg")
    kind, basket = F.col("item_type"), F.col("route") == BASKET
    sku, qty = F.col("sku"), F.col("qty")
    step = (F.when(basket & (kind == "clear") | (F.col("route") == PURCHASE) & (kind == "confirm"), "empty")
            .when(basket & (kind == "remove") & sku.isNotNull(), kind)
            .when(basket & kind.isin("add", "update") & sku.isNotNull() & (qty > 0), kind))
    return (items.where(F.col("key").isNotNull())
            .withColumn("sku", typed_field(msg, "$.sku", "STRING", "string"))
            .withColumn("qty", typed_field(msg, "$.qty", "BIGINT", "bigint"))
            .select("key", "sku", step.alias("step"), "qty",
                    F.struct("timestamp", "topic", "partition", "offset", "position").alias("at"))
            .where(F.col("step").isNotNull()))


def open_baskets(steps: DataFrame) -> DataFrame:
    """``quantity`` per key and sku after all steps, and when the sku was last added or updated.

    No basket is replayed item by item: a sku's quantity is what was added since
    the last step that fixed it, which maxima and sums tell in any order of
    arrival, however many steps one key has.
    """
    emptied = steps.where(F.col("step") == "empty").groupBy("key").agg(F.max("at").alias("emptied"))
    fixes = F.when(F.col("step").isin("update", "remove"), F.col("at"))
    since = (steps.where(F.col("step") != "empty").groupBy("key", "sku").agg(F.max(fixes).alias("fixed"))
             .join(emptied, "key", "left"))
    at, fixed = F.col("at"), F.col("fixed")
    return (steps.where(F.col("step").isin("add", "update")).join(since, ["key", "sku"])
            .where((fixed.isNull() | (at >= fixed)) & (F.col("emptied").isNull() | (at > F.col("emptied"))))
            .groupBy("key", "sku")
            .agg(F.sum("qty").alias("quantity"), F.max("at.timestamp").alias("changed_at")))
