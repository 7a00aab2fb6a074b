"""Exact Jaccard similarity join on word shingles, by vertical partitioning.

All shingles have one global order, that of their hashes, and the order is cut
into fragments that are matched separately.

1. Of every text, the first part of its shingles in that order goes to the
   fragments.  Similar texts share a known number of these, so texts that
   share fewer with all others are done.
2. The remaining texts meet at their rarest shingles.  Each is first compared
   with the most typical text it meets there, which joins most of a group of
   near copies without forming its pairs.
3. Texts that stay apart from the main group around them are compared with all
   texts there, in blocks.  A short bit map of each text bounds what two texts
   can share; only texts that may have a similar one in a block bring their
   shingles there.  Only what connects texts leaves a block.

Every comparison counts the overlap per fragment and sums the counts.

Equal shingle sets are one text throughout.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.llm.batches import raw_texts, slices, staged

cloudpickle.register_pickle_by_value(sys.modules[__name__])

WORDS = 5
PERCENT = 75
# Fragments of a text when two are compared, a power of two, and shingles of a fragment when blocks are.
PARTS = 4
PART_COLUMNS = 4096
STAR_ROUNDS = 2
BLOCK_TEXTS = 1024
# Bits of a text's map, a power of two.
BITS = 2048
MOST_WORDS = 1_000_000
# Slots in which shingles are counted to tell common ones; a power of two.
SLOTS = 1 << 22
SLOT_BLOCKS = 64
# Text whose shingles are dealt to the fragments together; each fragment gets one row of it.
DEALT_BYTES = 24 << 20


class Shingler:
    """Distinct hashed shingles of texts, in ascending order."""

    def __init__(self, words: int):
        self.words, self.known = words, {}

    def __call__(self, text: bytes) -> np.ndarray:
        from xxhash import xxh3_64_intdigest
        words = text.lower().split()
        known = self.known
        if len(known) > MOST_WORDS:
            known.clear()
        for w in set(words).difference(known):
            known[w] = xxh3_64_intdigest(w)
        codes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
        width = min(self.words, len(codes))
        if not width:
            return codes
        # A shorter text is one shingle; its width keeps it apart from parts of others.
        total = np.full(len(codes) - width + 1, width, np.uint64)
        for i in range(width):
            total = (total ^ codes[i:len(codes) - width + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
            total ^= total >> np.uint64(32)
        return np.unique(total * np.uint64(0xD6E8FEB86659FD93))


def set_key(hashes: np.ndarray) -> int | None:
    """Identifies a set of shingles; null for the empty one."""
    from xxhash import xxh3_64_intdigest
    return xxh3_64_intdigest(hashes.tobytes()) - (1 << 63) if len(hashes) else None


def shared_at_least(size, percent: int):
    """Shingles that a set of ``size`` shares with any similar one."""
    return -(-size * percent // 100)


def prefix_slack(size):
    """Shingles that a prefix is longer than needed to share one; similar texts share as many."""
    return -(-size // 8)


def text_sets(docs: DataFrame, text: str, words: int) -> DataFrame:
    """``doc_id`` with the ``size`` and ``key`` of its shingle set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = Shingler(words)
        for batch in slices(batches):
            sets = list(map(shingles, raw_texts(batch, text)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(map(len, sets), pa.int64()), pa.array(map(set_key, sets), pa.int64())],
                ["doc_id", "size", "key"])

    return docs.select("doc_id", text).mapInArrow(run, "doc_id long, size long, key long")


def with_neighbours(docs: DataFrame, text: str, words: int, percent: int, fragments: int) -> DataFrame:
    """``key`` of sets with the number of shingles, ``shared``, that their prefix has in common with other sets.

    What repeats within a task is counted there, and goes on once.  Fragments
    match 32 bits of a hash, and equal sets in different tasks count a shingle
    once per task: numbers may be too high, never too low.  A fragment returns
    the counts of texts dealt together in one row, and these rows are summed.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = Shingler(words)
        for batch in slices(batches, DEALT_BYTES):
            sets = {set_key(s): s for s in map(shingles, raw_texts(batch, text)) if len(s)}
            if not sets:
                continue
            keys, sizes = np.array(list(sets), np.int64), np.array([len(s) for s in sets.values()])
            length = np.minimum(sizes, sizes - shared_at_least(sizes, percent) + prefix_slack(sizes))
            hashes = np.concatenate([s[:n] for s, n in zip(sets.values(), length)])
            owner = np.repeat(np.arange(len(keys)), length)
            order = np.argsort(hashes)
            ordered = hashes[order]
            new = np.append(True, ordered[1:] != ordered[:-1])
            single = new & np.append(new[1:], True)
            local = np.bincount(owner[order[~single]], minlength=len(keys)).astype(np.uint32)
            again, alone = ordered[new & ~single], np.sort(order[single])
            hashes, owner = hashes[alone], owner[alone]
            part, part_again = hashes % np.uint64(fragments), again % np.uint64(fragments)
            order = np.argsort(part, kind="stable")
            hashes, owner, ends = hashes[order], owner[order], np.searchsorted(part[order], np.arange(fragments + 1))
            for f in range(fragments):
                own = slice(ends[f], ends[f + 1])
                columns = (short(hashes[own]), np.bincount(owner[own], minlength=len(keys)).astype(np.uint32),
                           short(again[part_again == f]), local if f == 0 else np.zeros_like(local), keys)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([f]), pa.array([set_key(keys)]), *(pa.array([c.tobytes()]) for c in columns)],
                    ["fragment", "slice", "alone", "held", "again", "local", "keys"])

    def match(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()

        def read(name: str, kind: type) -> list[np.ndarray]:
            return [np.frombuffer(r[name], kind) for r in rows]

        names, again = read("keys", np.int64), np.concatenate(read("again", np.uint32))
        owners = [np.repeat(np.arange(len(held)), held) for held in read("held", np.uint32)]
        # A shingle is shared if sets with different keys hold it, or several sets of one task.
        hashes = np.concatenate([*read("alone", np.uint32), again])
        keys = np.concatenate([*(k[o] for k, o in zip(names, owners)), np.zeros(len(again), np.int64)])
        if not len(hashes):
            hashes, keys = np.zeros(1, np.uint32), np.zeros(1, np.int64)
        order = np.argsort(hashes)
        starts = np.flatnonzero(np.append(True, np.diff(hashes[order]) != 0))
        several = np.minimum.reduceat(keys[order], starts) != np.maximum.reduceat(keys[order], starts)
        shared = np.empty(len(hashes), bool)
        shared[order] = np.repeat(several, np.diff(np.append(starts, len(hashes))))
        counts, at = [], 0
        for owner, local in zip(owners, read("local", np.uint32)):
            total = np.bincount(owner[shared[at:at + len(owner)]], minlength=len(local)) + local
            at += len(owner)
            counts.append(total.astype(np.uint8 if total.max() < 256 else np.uint32).tobytes())
        first = table["fragment"][0].as_py() == 0
        return pa.table([table["slice"], pa.array([r["keys"] if first else None for r in rows], pa.binary()),
                         pa.array(counts, pa.binary())], ["slice", "keys", "counts"])

    def add_up(table: pa.Table) -> pa.Table:
        keys = np.frombuffer(next(k for k in table["keys"].to_pylist() if k is not None), np.int64)
        total = np.zeros(len(keys), np.int64)
        for counts in table["counts"].to_pylist():
            total += np.frombuffer(counts, np.uint8 if len(counts) == len(keys) else np.uint32)
        return pa.table([keys[total > 0], total[total > 0]], ["key", "shared"])

    dealt = docs.select(text).mapInArrow(
        deal, "fragment long, slice long, alone binary, held binary, again binary, local binary, keys binary")
    return (dealt.groupBy("fragment").applyInArrow(match, "slice long, keys binary, counts binary")
            .groupBy("slice").applyInArrow(add_up, "key long, shared long")
            .groupBy("key").agg(F.sum("shared").alias("shared")))


def short(hashes: np.ndarray) -> np.ndarray:
    """32 bits of each hash that do not tell its fragment."""
    return (hashes >> np.uint64(16)).astype(np.uint32)


def shingle_sets(docs: DataFrame, text: str, words: int) -> DataFrame:
    """``key``, ``size`` and ``hashes`` of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = Shingler(words)
        for batch in slices(batches):
            sets = [s for s in map(shingles, raw_texts(batch, text)) if len(s)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(map(set_key, sets), pa.int64()), pa.array(map(len, sets), pa.int64()),
                 pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))], ["key", "size", "hashes"])

    return docs.select(text).mapInArrow(run, "key long, size long, hashes array<long>")


def slot_levels(sets: DataFrame) -> np.ndarray:
    """How common the shingles of each of ``SLOTS`` slots are, in eighths of a doubling.

    One byte a slot, whatever the number of texts.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOTS, np.uint32)
        for batch in batches:
            slots, n = np.unique(batch.column("hashes").flatten().to_numpy() & (SLOTS - 1), return_counts=True)
            total[slots] += n.astype(np.uint32)
        for block, counts in enumerate(np.split(total, SLOT_BLOCKS)):
            if counts.any():
                yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([counts.tobytes()])], ["block", "counts"])

    def add_up(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(c, np.uint32).astype(np.int64) for c in table["counts"].to_pylist())
        levels = np.minimum(8 * np.log2(1 + total), 255).astype(np.uint8)
        return pa.table([table["block"][:1], pa.array([levels.tobytes()])], ["block", "levels"])

    levels = np.zeros((SLOT_BLOCKS, SLOTS // SLOT_BLOCKS), np.uint8)
    for row in (sets.select("hashes").mapInArrow(count, "block long, counts binary")
                .groupBy("block").applyInArrow(add_up, "block long, levels binary").collect()):
        levels[row["block"]] = np.frombuffer(row["levels"], np.uint8)
    return levels.reshape(-1)


def rare_postings(sets: DataFrame, percent: int) -> DataFrame:
    """``hash``, ``key`` and ``weight`` for the rarest shingles of each set.

    Similar sets share at least one of them, as all sets order their shingles
    alike: by the level of a shingle's slot, then by hash.  Shingles that only
    one set has among its rarest are left out.  ``weight`` tells how common a
    set's shingles are.
    """
    levels = slot_levels(sets)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            hashes = batch.column("hashes").flatten().to_numpy()
            sizes, keys = batch.column("size").to_numpy(), batch.column("key").to_numpy()
            if not len(sizes):
                continue
            owner, starts = np.repeat(np.arange(len(sizes)), sizes), np.cumsum(sizes) - sizes
            n = levels[hashes & (SLOTS - 1)]
            weight = (np.add.reduceat(n.astype(np.int64), starts) // sizes).astype(np.int32)
            order = np.lexsort((hashes, n, owner))
            rare = np.arange(len(hashes)) - starts[owner] < (sizes - shared_at_least(sizes, percent) + 1)[owner]
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes[order[rare]]), pa.array(keys[owner[rare]]), pa.array(weight[owner[rare]])],
                ["hash", "key", "weight"])

    postings = staged(sets.mapInArrow(pick, "hash long, key long, weight int"), "similar-texts")
    common = postings.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash")
    return postings.join(common, "hash", "left_semi")


def similar_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose sets are similar: overlaps are counted per fragment and summed."""

    def in_parts(hashes: str):
        return F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(PARTS - 1)), lambda p: F.filter(
            hashes, lambda h: F.shiftrightunsigned(h, 65 - PARTS.bit_length()) == p)))

    a = sets.join(pairs.withColumnRenamed("a", "key"), "key").select(
        F.col("key").alias("a"), "b", F.col("size").alias("size_a"), in_parts("hashes").alias("part", "x"))
    b = sets.join(pairs.select(F.col("b").alias("key")), "key", "left_semi").select(
        F.col("key").alias("b"), F.col("size").alias("size_b"), in_parts("hashes").alias("part", "y"))
    total = F.col("size_a") + F.col("size_b")
    return (a.join(b, ["b", "part"])
            .groupBy("a", "b", "size_a", "size_b").agg(F.sum(F.size(F.array_intersect("x", "y"))).alias("overlap"))
            .where(F.col("overlap") * (100 + percent) >= total * percent).select("a", "b"))


def connected_in_block(left: list[np.ndarray], right: list[np.ndarray], percent: int) -> np.ndarray:
    """For each text of both lists the place of the first text it is connected to by similar pairs."""
    sizes = [np.array(list(map(len, side))) for side in (left, right)]
    flat = [np.concatenate(side) for side in (left, right)]
    common = np.intersect1d(*flat)
    overlap = np.zeros((len(left), len(right)), np.float32)
    for at in range(0, len(common), PART_COLUMNS):
        part, held = common[at:at + PART_COLUMNS], []
        for values, size in zip(flat, sizes):
            column = np.searchsorted(part, values).clip(max=len(part) - 1)
            found = part[column] == values
            rows = np.zeros((len(size), len(part)), np.float32)
            rows[np.repeat(np.arange(len(size)), size)[found], column[found]] = 1
            held.append(rows)
        overlap += held[0] @ held[1].T
    similar = overlap * (100 + percent) >= percent * np.add.outer(*sizes)
    first = np.arange(len(left) + len(right))
    while True:
        a, b = first[:len(left)], first[len(left):]
        near = np.concatenate([np.minimum(a, np.where(similar, b, len(first)).min(1)),
                               np.minimum(b, np.where(similar, a[:, None], len(first)).min(0))])
        if (near == first).all():
            return first
        first = near


def bit_maps(sets: DataFrame) -> DataFrame:
    """``key``, ``size`` and ``bits`` of each set: whether an odd number of its shingles falls on each of ``BITS``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            maps = [np.packbits(np.bincount(np.asarray(h.values) & (BITS - 1), minlength=BITS) % 2 == 1).tobytes()
                    for h in batch.column("hashes")]
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("size"), pa.array(maps, pa.binary())],
                                             ["key", "size", "bits"])

    return sets.select("key", "size", "hashes").mapInArrow(run, "key long, size long, bits binary")


def may_be_similar(left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray], percent: int) -> np.ndarray:
    """Which texts of two lists, given as sizes and bits, are not too different to be similar.

    Every differing bit takes at least one shingle that only one of both texts has.
    """
    (sizes, a), (other_sizes, b) = left, right
    differing = np.add.outer(a.sum(1), b.sum(1)) - 2 * (a @ b.T)
    total = np.add.outer(sizes, other_sizes)
    return (total - differing) * (100 + percent) >= 2 * percent * total


def links_in_blocks(apart: DataFrame, sets: DataFrame, labels: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a``, ``b`` that connect texts around each other whose labels still differ.

    ``apart`` links each text to another one near it.  Texts outside the largest
    group of a neighbourhood meet all its texts, a block of each at a time.
    """
    hoods = merge_labels(labels, apart).select("key", F.col("label").alias("hood")).join(labels, "key")
    groups = hoods.groupBy("hood", "label").agg(F.count("*").alias("n"))
    counts = (groups.groupBy("hood").agg(F.sum("n").alias("texts"), F.max(F.struct("n", "label")).alias("main"))
              .where("texts > main.n"))
    members = staged(hoods.join(counts, "hood").join(bit_maps(sets), "key"), "similar-texts")

    def blocks(texts):
        return F.ceil(texts / BLOCK_TEXTS).cast("int")

    inner, outer = blocks(F.col("texts")), blocks(F.col("texts") - F.col("main.n"))
    columns = ["hood", "key", "label", "size", "bits"]
    own, all_ = (F.pmod(F.xxhash64("key", F.lit(side)), n).cast("int") for side, n in enumerate((outer, inner)))
    left = members.where("label != main.label").select(
        *columns, F.lit(True).alias("outside"), own.alias("i"), F.explode(F.sequence(F.lit(0), inner - 1)).alias("j"))
    right = members.select(
        *columns, F.lit(False).alias("outside"), F.explode(F.sequence(F.lit(0), outer - 1)).alias("i"), all_.alias("j"))

    def two_sides(table: pa.Table) -> list[pa.Table]:
        return [table.filter(pyarrow.compute.equal(table["outside"], side)) for side in (True, False)]

    def find_near(table: pa.Table) -> pa.Table:
        sides = two_sides(table)
        kept = ["hood", "i", "j", "outside", "key"]
        if not all(s.num_rows for s in sides):
            return table.select(kept).slice(0, 0)
        maps = [(s["size"].to_numpy(), np.unpackbits(np.frombuffer(b"".join(s["bits"].to_pylist()), np.uint8))
                 .reshape(-1, BITS).astype(np.float32)) for s in sides]
        near = may_be_similar(*maps, percent) & np.not_equal.outer(*(s["label"].to_numpy() for s in sides))
        return pa.concat_tables([s.select(kept).filter(pa.array(near.any(1 - axis))) for axis, s in enumerate(sides)])

    def compare(table: pa.Table) -> pa.Table:
        sides = two_sides(table)
        keys = np.concatenate([s["key"].to_numpy() for s in sides])
        if not all(s.num_rows for s in sides):
            return pa.table([keys[:0], keys[:0]], ["a", "b"])
        hashes = [[np.asarray(h.values) for h in s["hashes"]] for s in sides]
        first = keys[connected_in_block(*hashes, percent)]
        return pa.table([keys[keys != first], first[keys != first]], ["a", "b"])

    near = staged(left.unionByName(right.select(left.columns)).groupBy("hood", "i", "j")
                  .applyInArrow(find_near, "hood long, i int, j int, outside boolean, key long"), "similar-texts")
    return near.join(sets.select("key", "hashes"), "key").groupBy("hood", "i", "j").applyInArrow(compare, "a long, b long")


def merge_labels(labels: DataFrame, links: DataFrame) -> DataFrame:
    """``labels`` (``key``, ``label``) after joining the groups that ``links`` connect.

    Each round gives every group the smallest label next to it and then that
    label's own, until none changes.
    """
    own = labels.select(F.col("key").alias("a"), F.col("label").alias("x"))
    other = labels.select(F.col("key").alias("b"), F.col("label").alias("y"))
    edges = links.join(own, "a").join(other, "b").where("x != y").select("x", "y").distinct()
    edges = staged(edges.unionAll(edges.select("y", "x")).distinct(), "similar-texts")
    least = staged(edges.groupBy("x").agg(F.min("y").alias("y")).select("x", F.least("x", "y").alias("to")), "similar-texts")
    while True:
        near = (edges.join(least.select(F.col("x").alias("y"), F.col("to").alias("via")), "y")
                .groupBy("x").agg(F.min("via").alias("via")))
        nearer = least.join(near, "x").select("x", F.least("to", "via").alias("new"), "to")
        jump = least.select(F.col("x").alias("new"), F.col("to").alias("further"))
        step = staged(nearer.join(jump, "new", "left").select(
            "x", F.least("new", "further").alias("to"), F.col("to").alias("before")), "similar-texts")
        least = step.select("x", "to")
        if step.where("to != before").isEmpty():
            break
    return staged(labels.join(least.withColumnRenamed("x", "label"), "label", "left")
                  .select("key", F.coalesce("to", "label").alias("label")), "similar-texts")


def group_sets(sets: DataFrame, percent: int) -> DataFrame:
    """``key`` and ``label`` of every set that may have a similar one; equal labels are connected."""
    postings = staged(rare_postings(sets, percent), "similar-texts")
    labels = staged(postings.select("key", F.col("key").alias("label")).distinct(), "similar-texts")
    for turn in range(STAR_ROUNDS + 1):
        labelled = (postings.select("hash", "key").join(labels, "key") if turn
                    else postings.withColumn("label", F.col("key")))
        # Shingles whose texts are still in different groups, and the group most of them are in.
        typical = F.col("weight") if turn == 0 else F.hash("key", F.lit(turn))
        crowd = labelled.groupBy("hash", "label").agg(
            F.count("*").alias("n"), F.max(F.struct(typical.alias("rank"), "key")).alias("hub"))
        main = (crowd.groupBy("hash").agg(F.count("*").alias("groups"), F.max(
            F.struct("n", "hub", "label")).alias("most")).where("groups > 1")
            .select("hash", F.col("most.label").alias("main"), F.col("most.hub.key").alias("hub")))
        unsettled = labelled.join(main, "hash")
        if 0 < turn < STAR_ROUNDS:
            # Groups only grow: a shingle whose texts are in one group is done with.
            unsettled = staged(unsettled, "similar-texts")
            postings = unsettled
        apart = unsettled.where("label != main")
        if turn == STAR_ROUNDS:
            near = staged(apart.select(F.col("key").alias("a"), F.col("hub").alias("b")).distinct(), "similar-texts")
            return merge_labels(labels, staged(links_in_blocks(near, sets, labels, percent), "similar-texts"))
        pairs = staged(apart.groupBy("key", "hub").count()
                       .groupBy("key").agg(F.max(F.struct("count", "hub")).alias("most"))
                       .select(F.col("key").alias("a"), F.col("most.hub").alias("b")), "similar-texts")
        labels = merge_labels(labels, similar_pairs(pairs, sets, percent))


def group_similar(docs: DataFrame, text: str = "text", words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Two documents are linked if their distinct shingles of ``words`` words
    (ASCII letters in lower case) have a Jaccard similarity of ``percent`` or
    more; a component is what links connect, named by its smallest ``doc_id``.
    A shorter text is one shingle.  Null and empty texts have none and stay
    alone; rows with a null ``doc_id`` take part but cannot name a component.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text)
    fragments = int(spark.conf.get("spark.sql.shuffle.partitions"))
    known = staged(text_sets(docs, text, words), "similar-texts")
    near = with_neighbours(docs, text, words, percent, fragments)
    size = F.col("size")
    least = F.least(F.ceil(size / 8), F.ceil(F.ceil(size * percent / 100) / 8))
    first = staged(known.where("key is not null").groupBy("key", "size").agg(F.min("doc_id").alias("doc_id"))
                   .join(near, "key").where(F.col("shared") >= least).select("doc_id"), "similar-texts")
    # Short numbers stand for the sets' keys from here on: they take less room in every shuffle.
    # Rows that share an id may bring equal sets, which are then joined like other similar ones.
    chosen = docs.join(first.withColumnRenamed("doc_id", "_id"), F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi")
    sets = staged(shingle_sets(chosen, text, words).select(F.monotonically_increasing_id().alias("key"), F.col("key").alias("name"),
                                                           "size", "hashes"), "similar-texts")
    names = sets.select("key", "name")
    labels = (group_sets(sets.drop("name"), percent).join(names, "key")
              .join(names.toDF("label", "label_name"), "label")
              .groupBy(F.col("name").alias("key")).agg(F.min("label_name").alias("label")))
    grouped = staged(known.join(labels, "key", "left").select(
        "doc_id", "size", "key", F.coalesce("label", "key").alias("label")), "similar-texts")
    names = staged(grouped.where("label is not null").groupBy("label").agg(F.min("doc_id").alias("component_id")),
                   "similar-texts")
    return (grouped.join(names, "label", "left")
            .select("doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")))
