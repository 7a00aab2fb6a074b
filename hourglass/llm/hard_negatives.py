"""Hard negatives: rows of another label that come close to a positive's score.

Every anchor is scored against all rows by integer inner product.  Anchors and
candidates are cut into tiles; a pair of tiles is multiplied by Strassen's
recursion, exact on 64-bit integers.  Each pair of tiles leaves only a few best
rows per anchor, and such short lists merge into the best of all tiles.  A
first pass finds the positives.  Their scores set the windows in which a
second pass looks for negatives.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourglass.llm.batches import staged

cloudpickle.register_pickle_by_value(sys.modules[__name__])

ANCHOR_ROWS = 512
CANDIDATE_ROWS = 8192
# Matrices with a side of this length or less are multiplied directly.
SMALLEST = 32

TILE = "ids array<long>, labels array<long>, data binary, known array<array<struct<id:long,score:long>>>"


def direct_product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b``; in floating point, which is much faster, where every sum stays exact."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if largest < 2 ** 53:
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
    return a @ b


def padded(a: np.ndarray) -> np.ndarray:
    """``a`` with a row and a column of zeros where its sides are odd."""
    return np.pad(a, [(0, side % 2) for side in a.shape])


def quarters(a: np.ndarray) -> tuple[np.ndarray, ...]:
    rows, columns = a.shape[0] // 2, a.shape[1] // 2
    return a[:rows, :columns], a[:rows, columns:], a[rows:, :columns], a[rows:, columns:]


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b`` of 64-bit integers by Strassen's seven products of quarters."""
    rows, columns = a.shape[0], b.shape[1]
    if min(rows, columns, a.shape[1]) <= SMALLEST:
        return direct_product(a, b)
    a11, a12, a21, a22 = quarters(padded(a))
    b11, b12, b21, b22 = quarters(padded(b))
    p1 = product(a11 + a22, b11 + b22)
    p2 = product(a21 + a22, b11)
    p3 = product(a11, b12 - b22)
    p4 = product(a22, b21 - b11)
    p5 = product(a11 + a12, b22)
    p6 = product(a21 - a11, b11 + b12)
    p7 = product(a12 - a22, b21 + b22)
    whole = np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])
    return whole[:rows, :columns]


def best(scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, highest first; the first of equal ones comes first."""
    if len(scores) > k:
        near = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[-k])
        return near[np.argsort(-scores[near], kind="stable")[:k]]
    return np.argsort(-scores, kind="stable")


def whole_vectors(rows: DataFrame, id_column: str, vector: str, label: str, scale: float) -> DataFrame:
    """``id``, ``label`` and ``v`` (floor of ``scale`` times each component) of the rows that take part."""
    parts = F.col(vector).cast("array<double>")
    usable = (F.col(id_column).isNotNull() & F.col(label).isNotNull() & (F.size(parts) > 0)
              & F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    return (rows.where(usable)
            .select(F.col(id_column).cast("long").alias("id"), F.col(label).cast("long").alias("label"),
                    F.transform(parts, lambda x: F.floor(x * F.lit(float(scale)))).alias("v"))
            .groupBy("id").agg(F.max(F.struct("label", "v")).alias("row")).select("id", "row.*"))


def tiles(vectors: DataFrame, count: int) -> DataFrame:
    """The vectors in ``count`` tiles, numbered from 0, each ascending by id."""

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by("id").combine_chunks()
        values = table["v"].combine_chunks().flatten().to_numpy()
        columns = [[table[c].to_pylist()] for c in ("id", "label", "known")]
        return pa.table({"block": pa.array([table["block"][0].as_py()], pa.int64()),
                         "ids": pa.array(columns[0], pa.list_(pa.int64())),
                         "labels": pa.array(columns[1], pa.list_(pa.int64())),
                         "data": pa.array([values.tobytes()], pa.binary()),
                         "known": pa.array(columns[2], pa.list_(table["known"].type))})

    return (vectors.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(count)).cast("long"))
            .groupBy("block").applyInArrow(pack, f"block long, {TILE}"))


def scored_pairs(batches, size: int):
    """Of each pair of tiles: the anchors' ids, labels and known positives, the candidates' ids and labels, scores."""
    for batch in batches:
        for row in batch.to_pylist():
            a = np.frombuffer(row["anchor_data"], np.int64).reshape(-1, size)
            b = np.frombuffer(row["data"], np.int64).reshape(-1, size)
            yield (row["anchor_ids"], row["anchor_labels"], row["anchor_known"], np.array(row["ids"]),
                   np.array(row["labels"]), product(a, b.T))


def table_of(found: list[tuple], names: list[str]) -> pa.RecordBatch:
    columns = zip(*found) if found else [[] for _ in names]
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)


def top(found: DataFrame, keys: list[str], other: str, score: str, k: int) -> DataFrame:
    """The ``k`` rows of highest ``score`` for each of ``keys``, ties to the smaller ``other``, with ``rank``."""
    order = Window.partitionBy(*keys).orderBy(F.desc(score), other)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(rows: DataFrame, is_anchor: str | Column, positives: int = 5, negatives: int = 5,
                   least_percent: int = 80, scale: float = 256.0, id_column: str = "vec_id",
                   vector: str = "embedding", label: str = "label") -> DataFrame:
    """For each anchor and each of its best positives, the best negatives in the positive's window.

    ``is_anchor`` is a condition on ``id``.  Positives are the ``positives``
    other rows of the anchor's label with the highest scores.  Negatives have
    another label and a score from ``least_percent`` per cent of the positive's
    up to the positive's own.  Ties go to the smaller id.  Returns
    ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``.

    Rows without an id or label, and vectors that are null, empty or hold a null
    or non-finite component, take no part.  Of several rows with one id, the one
    with the greatest label and vector counts.  All vectors must have the same
    length, else a ``ValueError`` is raised; scores must fit 64 bits.  Further
    columns are ignored.
    """
    vectors = staged(whole_vectors(rows, id_column, vector, label, scale), "negatives")
    shape = vectors.agg(F.count("id"), F.min(F.size("v")), F.max(F.size("v"))).first()
    if shape[1] != shape[2]:
        raise ValueError(f"vectors have {shape[1]} to {shape[2]} components")
    size = shape[1] or 1
    count = max(1, -(-shape[0] // CANDIDATE_ROWS))
    none = F.array().cast("array<struct<id:long,score:long>>")
    candidates = staged(tiles(vectors.withColumn("known", none), count).drop("known"), "negatives")
    anchors = vectors.where(is_anchor)
    anchor_tiles = max(1, -(-anchors.count() // ANCHOR_ROWS))

    def pairs(anchors: DataFrame) -> DataFrame:
        """Each tile of anchors with every tile of candidates.

        The copies of the anchors' tiles are many times their table, so they are never broadcast.
        """
        packed = tiles(anchors, anchor_tiles)
        packed = packed.select(*[F.col(c).alias(f"anchor_{c}") for c in ("ids", "labels", "data", "known")],
                               F.explode(F.sequence(F.lit(0), F.lit(count - 1)).cast("array<long>")).alias("block"))
        return packed.hint("merge").join(candidates, "block").drop("block")

    def find_positives(batches):
        names = ["anchor_id", "id", "score"]
        for ids, labels, _, others, other_labels, scores in scored_pairs(batches, size):
            found = []
            for own, kind, line in zip(ids, labels, scores):
                same = np.flatnonzero((other_labels == kind) & (others != own))
                found += [(own, others[i], line[i]) for i in same[best(line[same], positives)]]
            yield table_of(found, names)

    def find_negatives(batches):
        names = ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"]
        for ids, labels, known, others, other_labels, scores in scored_pairs(batches, size):
            found = []
            for own, kind, ranked, line in zip(ids, labels, known, scores):
                highest, lowest = ranked[0]["score"], ranked[-1]["score"]
                near = np.flatnonzero((other_labels != kind) & (line <= highest)
                                      & (100 * line >= least_percent * lowest))
                near = near[np.argsort(-line[near], kind="stable")]
                for positive in ranked:
                    at = np.searchsorted(-line[near], -positive["score"])
                    found += [(own, positive["id"], others[i], positive["score"], line[i])
                              for i in near[at:at + negatives]
                              if 100 * line[i] >= least_percent * positive["score"]]
            yield table_of(found, names)

    found = pairs(anchors.withColumn("known", none)).mapInArrow(find_positives, "anchor_id long, id long, score long")
    ranked = (top(found, ["anchor_id"], "id", "score", positives).groupBy(F.col("anchor_id").alias("id"))
              .agg(F.transform(F.sort_array(F.collect_list(F.struct("rank", "id", "score"))),
                               lambda p: F.struct(p["id"].alias("id"), p["score"].alias("score"))).alias("known")))
    ranked = staged(anchors.join(ranked, "id"), "negatives")
    found = pairs(ranked).mapInArrow(
        find_negatives, "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    return (top(found, ["anchor_id", "positive_id"], "negative_id", "negative_score", negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
