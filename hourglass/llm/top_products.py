"""Exact top-k search by inner product.

Vectors are scaled to integers, so scores are exact and ties are real.
Candidates are cut into blocks of descending length.  The first block gives
every query a score to beat; in the others a candidate is scored only if it
may reach that score: first by the product of lengths, then by the product of
the leading coordinates after an SVD rotation plus the Cauchy-Schwarz bound of
the rest.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourglass.llm.batches import staged

cloudpickle.register_pickle_by_value(sys.modules[__name__])

CANDIDATE_ROWS = 8192
QUERY_ROWS = 2048
LEADING = 16
# Relative slack of the floating-point bounds; exact integer scores decide.
SLACK = 1e-9


def scaled_vectors(vectors: DataFrame, id_column: str, vector: str, scale: float) -> DataFrame:
    """``id``, ``v`` (floor of ``scale`` times each component) and ``norm``.

    Rows without an id, and vectors that are null, empty or hold a null or
    non-finite component, take no part.
    """
    parts = F.col(vector).cast("array<double>")
    usable = parts.isNotNull() & (F.size(parts) > 0) & F.forall(
        parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(parts, lambda x: F.floor(x * F.lit(float(scale))).cast("double"))
    return (vectors.where(F.col(id_column).isNotNull() & F.coalesce(usable, F.lit(False)))
            .select(F.col(id_column).cast("long").alias("id"), whole.alias("v"))
            .withColumn("norm", F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x))))


def matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def rotation(vectors: DataFrame, size: int) -> np.ndarray:
    """Right singular vectors of all vectors, strongest first, from summed Gram matrices."""

    def gram(batches):
        total = np.zeros((size, size))
        for batch in batches:
            v = matrix(batch.column("v"))
            total += v.T @ v
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(size * size)), pa.array(total.ravel())], ["cell", "value"])

    cells = (vectors.select("v").mapInArrow(gram, "cell long, value double")
             .groupBy("cell").agg(F.sum("value").alias("value")).collect())
    total = np.zeros(size * size)
    for cell, value in cells:
        total[cell] = value
    return np.linalg.eigh(total.reshape(size, size))[1][:, ::-1]


def blocks(vectors: DataFrame, rows: int) -> tuple[DataFrame, int]:
    """About ``rows`` vectors per row, in descending length, and the number of blocks.

    Each has its number ``block`` (0 holds the longest vectors), ``ids``, ``data``
    and ``longest``.  Vectors of one length are spread by id.
    """

    def pack(batches):
        batches = [b for b in batches if b.num_rows]
        if batches:
            table = pa.Table.from_batches(batches)
            order = np.argsort(-table["norm"].to_numpy(), kind="stable")
            v = matrix(table["v"].combine_chunks())[order]
            yield pa.RecordBatch.from_arrays(
                [pa.array([table["id"].to_numpy()[order].tobytes()]), pa.array([v.tobytes()]),
                 pa.array([float(np.linalg.norm(v[0]))])], ["ids", "data", "longest"])

    count = max(1, -(-vectors.count() // rows))
    ranged = vectors.repartitionByRange(count, F.desc("norm"), F.xxhash64("id"))
    packed = ranged.mapInArrow(pack, "ids binary, data binary, longest double")
    return packed.withColumn("block", F.spark_partition_id().cast("long")), count


def best_in_block(queries: np.ndarray, query_ids: np.ndarray, floor: np.ndarray, candidates: np.ndarray,
                  ids: np.ndarray, turn: np.ndarray, k: int) -> list[tuple[np.ndarray, ...]]:
    """(query ids, ids, scores) of candidates that may be among the k best of a query."""
    exact = np.abs(queries).max(initial=0) * np.abs(candidates).max(initial=0) * queries.shape[1] < 2 ** 53
    q_head, c_head = queries @ turn[:, :LEADING], candidates @ turn[:, :LEADING]
    q_norm, c_norm = np.linalg.norm(queries, axis=1), np.linalg.norm(candidates, axis=1)
    q_rest = np.sqrt(np.maximum(q_norm ** 2 - (q_head ** 2).sum(1), 0))
    c_rest = np.sqrt(np.maximum(c_norm ** 2 - (c_head ** 2).sum(1), 0))
    found = []
    for at in range(0, len(ids), 1024):
        part = slice(at, at + 1024)
        slack = SLACK * q_norm * c_norm[at] + 1e-6
        live = np.flatnonzero(q_norm * c_norm[at] + slack >= floor)
        if not len(live):
            continue
        bound = q_head[live] @ c_head[part].T + np.outer(q_rest[live], c_rest[part])
        near = (bound + slack[live, None] >= floor[live, None]).any(0)
        own = ids[part][near]
        if not len(own):
            continue
        if exact:
            scores = (queries[live] @ candidates[part][near].T).astype(np.int64)
        else:
            scores = queries[live].astype(np.int64) @ candidates[part][near].astype(np.int64).T
        keep = (scores >= floor[live, None]) & (own[None, :] != query_ids[live, None])
        low = np.iinfo(np.int64).min
        if len(own) > k:
            # The k-th best of these candidates is a floor for the ones after them.
            kth = np.partition(np.where(keep, scores, low), len(own) - k, axis=1)[:, len(own) - k]
            keep &= scores >= kth[:, None]
            floor[live] = np.maximum(floor[live], np.where(kth > low, kth, -np.inf))
        row, column = np.nonzero(keep)
        found.append((query_ids[live][row], own[column], scores[row, column]))
    return found


def top_products(vectors: DataFrame, is_query, k: int, scale: float = 64.0,
                 id_column: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` other vectors with the highest inner product for every query.

    ``is_query`` is a condition on ``id``.  Components become
    ``floor(scale * x)``; scores must fit 64 bits.  Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller id, and
    queries with fewer than ``k`` partners get them all.  Vectors of another
    dimension than the most common one take no part.
    """
    usable = staged(scaled_vectors(vectors, id_column, vector, scale), "top-products")
    sizes = usable.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size = sizes["size"] if sizes else 1
    usable = usable.where(F.size("v") == size)
    turn = rotation(usable, size)
    candidates, count = blocks(usable, CANDIDATE_ROWS)
    candidates = staged(candidates, "top-products")
    queries = staged(blocks(usable.where(is_query), QUERY_ROWS)[0].select(
        F.col("block").alias("query_block"), F.col("ids").alias("query_ids"),
        F.col("data").alias("query_data")), "top-products")

    def searched(batches):
        """Each pair of blocks with the floors it began with, those it reached and what it found."""
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                ids, query_ids = (np.frombuffer(row[c], np.int64) for c in ("ids", "query_ids"))
                v, q = (np.frombuffer(row[c]).reshape(-1, size) for c in ("data", "query_data"))
                floor = (np.frombuffer(row["floors"]).copy() if row.get("floors")
                         else np.full(len(q), -np.inf))
                yield row, q, floor, best_in_block(q, query_ids, floor, v, ids, turn, k)

    def floors(batches):
        for row, q, floor, _ in searched(batches):
            # The shortest candidate that can still reach a floor.
            need = float(np.min(floor / np.maximum(np.linalg.norm(q, axis=1), 1e-300))) * (1 - SLACK) - 1e-6
            yield pa.RecordBatch.from_arrays(
                [pa.array([row["query_block"]]), pa.array([floor.tobytes()]), pa.array([need])],
                ["query_block", "floors", "need"])

    def search(batches):
        for *_, found in searched(batches):
            for part in found:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in part], ["query_id", "vec_id", "score"])

    data = ["ids", "data", "query_ids", "query_data"]
    known = staged(queries.withColumn("block", F.lit(0).cast("long")).join(candidates, "block")
                   .select("query_block", *data)
                   .mapInArrow(floors, "query_block long, floors binary, need double"), "top-products")
    # Pairs are formed from block numbers; the vectors join those that lengths leave.
    pairs = (known.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(count - 1)).cast("array<long>")))
             .join(candidates.select("block", "longest"), "block").where("longest >= need")
             .select("block", "query_block", "floors"))
    found = (pairs.join(queries, "query_block").join(candidates, "block").select(*data, "floors")
             .mapInArrow(search, "query_id long, vec_id long, score long"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
