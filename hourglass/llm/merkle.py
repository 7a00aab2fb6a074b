"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each.

Rows are the leaves of one tree per group, in order of a key; the groups'
roots, in order of the groups, are the leaves of a last tree.  A node is the
SHA-256 of its up to eight children's digests, written one after the other in
hexadecimal.

A leaf's rank, written in base eight, says where it stands at every level.
Ranks are cut into blocks of ``FAN ** DEPTH`` leaves.  Within a block the last
digit is grouped away, then the one before it, and so on, each time nesting
the children in their parent, until the block is one row.  The blocks' digests
are the leaves of the next, much smaller tier.  Walking back, every level is
exploded again with the digests beside it, so a leaf's proof needs no join;
joins only take one row per block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourglass.llm.batches import staged

FAN = 8
DEPTH = 4


def digest_of(*values: str | Column) -> Column:
    """SHA-256 (lowercase hex) of a row's values: ``-`` for null, else byte count, ``:`` and value."""
    parts = []
    for value in values:
        text = (F.col(value) if isinstance(value, str) else value).cast("string")
        size = F.octet_length(text).cast("string")
        parts.append(F.coalesce(F.concat(size, F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def refold(digest: str | Column, proof: str | Column) -> Column:
    """The root that a leaf's digest and a proof lead to."""
    return F.aggregate(proof, F.col(digest) if isinstance(digest, str) else digest,
                       lambda own, step: F.sha2(F.concat(step["before"], own, step["after"]), 256))


def proof_digest(proof: str | Column) -> Column:
    """SHA-256 of a proof's digests from leaf to root, each level from left to right."""
    return F.sha2(F.concat_ws("", F.transform(proof, lambda s: F.concat(s["before"], s["after"]))), 256)


def ranked(leaves: DataFrame) -> tuple[DataFrame, int]:
    """``leaves`` with ``rank`` in its ``tree`` and ``leaves``, the tree's size; and the largest size.

    Rows are range-partitioned by ``tree``, ``key`` and ``digest`` over all
    trees at once, so a tree of any size spreads over many tasks, repeated rows
    included; only counts per partition are summed in order.
    """
    order = ["tree", "key", "digest", "nth"]
    rows = (leaves.withColumn("nth", F.monotonically_increasing_id())
            .repartitionByRange(*order).sortWithinPartitions(*order).drop("nth")
            .withColumn("at", F.monotonically_increasing_id()))
    rows = staged(rows, "manifest-leaves").withColumn("part", F.shiftright("at", 33))
    before = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = (rows.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("at").alias("n"))
            .withColumn("skipped", F.coalesce(F.sum("n").over(before), F.lit(0)))
            .withColumn("leaves", F.sum("n").over(Window.partitionBy("tree"))))
    runs = staged(runs, "manifest-runs")
    rows = (rows.join(runs, ["tree", "part"])
            .withColumn("rank", F.col("at") - F.col("first") + F.col("skipped"))
            .select("tree", "leaves", "rank", "digest", "item"))
    return rows, runs.agg(F.max("leaves")).first()[0] or 0


def _block_rows(nodes: DataFrame, tier: int) -> DataFrame:
    """One row per block: ``tree``, ``rank`` among blocks, ``leaves``, ``digest`` and nested ``kids``.

    A level that its tree does not reach, because fewer nodes are left already,
    passes its only child's digest on.
    """
    digits = [f"digit{level}" for level in range(DEPTH)]
    rows = nodes.select("tree", "leaves", F.floor(F.col("rank") / FAN ** DEPTH).alias("rank"), "digest", "item",
                        *[F.floor(F.col("rank") / FAN ** level % FAN).alias(d) for level, d in enumerate(digits)])
    rows = rows.repartition("tree", "rank")
    for level, digit in enumerate(digits):
        kids = F.sort_array(F.collect_list(F.struct(digit, "digest", "item")))
        higher = digits[level + 1:]
        below = FAN ** (DEPTH * tier + level)
        rows = (rows.groupBy("tree", "rank", "leaves", *higher).agg(kids.alias("kids"))
                .withColumn("joined", F.array_join("kids.digest", ""))
                .select("tree", "rank", "leaves", *higher,
                        F.when(F.col("leaves") > below, F.sha2("joined", 256)).otherwise(F.col("joined"))
                        .alias("digest"), F.struct("kids").alias("item")))
    return rows


def _unfold_block(rows: DataFrame) -> DataFrame:
    """The nodes nested in block rows, each with the steps from itself up to the root."""
    kept = ["tree", "of_tree"]
    for _ in range(DEPTH):
        beside = F.transform("item.kids", lambda kid, i: F.struct(
            kid["digest"].alias("digest"), kid["item"].alias("item"), i.alias("place"),
            F.array_join(F.slice("item.kids.digest", F.lit(1), i), "").alias("before"),
            F.array_join(F.slice("item.kids.digest", i + 2, F.lit(FAN)), "").alias("after")))
        # Above a tree's root a lone node passes its digest on: that is no step.
        hashed = F.col("kid.digest") != F.col("digest")
        step = F.array(F.struct("kid.before", "kid.after"))
        rows = (rows.select(*kept, "rank", "proof", "digest", F.explode(beside).alias("kid"))
                .select(*kept, (F.col("rank") * FAN + F.col("kid.place")).alias("rank"), "kid.digest", "kid.item",
                        F.when(hashed, F.concat(step, "proof")).otherwise(F.col("proof")).alias("proof")))
    return rows


def grow(leaves: DataFrame) -> list[DataFrame]:
    """The tiers of blocks over ``leaves`` (``tree``, ``key``, ``digest``, ``item``); the last has one row per tree."""
    nodes, largest = ranked(leaves)
    tiers = [staged(_block_rows(nodes, 0), "manifest-blocks")]
    while largest > FAN ** (DEPTH * len(tiers)):
        nodes = tiers[-1].select("tree", "rank", "leaves", "digest", F.lit(None).cast("int").alias("item"))
        tiers.append(staged(_block_rows(nodes, len(tiers)), "manifest-blocks"))
    return tiers


def unfold(tiers: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Every leaf's ``digest``, ``item`` and ``proof``, which ends with its tree's ``proof`` in ``tops``.

    ``tops`` has one row per ``tree``, with a struct ``of_tree`` that every leaf gets.
    """
    rows = _unfold_block(tiers[-1].join(tops, "tree"))
    for blocks in reversed(tiers[:-1]):
        rows = _unfold_block(blocks.join(rows.drop("digest", "item"), ["tree", "rank"]))
    return rows


def manifest(rows: DataFrame, group: str, key: str, leaf: str) -> DataFrame:
    """Every row with its ``subroot``, the dataset's ``root`` and its ``proof`` under that root.

    ``leaf`` names the column of row digests (see ``digest_of``).  Leaves of a
    ``group`` ascend by ``key``, nulls first, then by digest; groups ascend by
    their UTF-8 bytes, the null group first.  Repeated rows are leaves of their
    own.  A dataset of one row has that row's digest as root and an empty
    proof; an empty one gives no rows.  Other columns are kept, but those named
    ``subroot``, ``root`` or ``proof`` are replaced.
    """
    kept = [c for c in rows.columns if c.lower() not in ("subroot", "root", "proof")]
    name = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    groups = grow(rows.select(name.alias("tree"), F.col(key).alias("key"), F.col(leaf).alias("digest"),
                              F.struct(*kept).alias("item")))
    subroots = groups[-1].select(F.lit("").alias("tree"), F.col("tree").alias("key"), "digest",
                                 F.col("tree").alias("item"))
    whole = grow(subroots)
    none = F.array().cast("array<struct<before:string,after:string>>")
    tops = unfold(whole, whole[-1].select("tree", F.struct(F.col("digest").alias("root")).alias("of_tree"),
                                          none.alias("proof")))
    tops = tops.select(F.col("item").alias("tree"), "proof",
                       F.struct(F.col("digest").alias("subroot"), "of_tree.root").alias("of_tree"))
    return unfold(groups, tops).select("item.*", "of_tree.*", "proof")
