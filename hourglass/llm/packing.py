"""Packing tokenized documents into training sequences of a fixed capacity.

Hierarchical best fit: groups of pieces are packed on their own (best fit,
longest first), nearly full sequences are done, and the underfull ones go on
as single items to fewer, newly mixed groups until merging no longer helps.
No task holds more than one group.
"""

from __future__ import annotations

import bisect
import os
import sys
import zlib
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from hourglass.llm.batches import raw_texts, slices, staged
from hourglass.llm.words import WordIds, kept, lower_case_words, packed

cloudpickle.register_pickle_by_value(sys.modules[__name__])

CAPACITY = 4096
END_ID = 1
# A word that stands between others when they are encoded as one text, and how many these are.
BETWEEN = "\x01"
JOINED_WORDS = 64
# Items packed together in one task, and the filling at which a sequence is done.
GROUP_ITEMS = 8192
FULL = 0.995

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def encode_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY,
                  end_id: int = END_ID) -> DataFrame:
    """Token pieces of every document: its ids, then ``end_id``, cut at ``capacity``.

    ``docs`` has ``doc_id`` and ``text``; ``tokenizer`` is the path of a
    lower-casing tokenizer file.  One row per piece, with the ids' CRC-32; a
    null or empty text is one piece that holds the end id.
    """
    with open(tokenizer, encoding="utf-8") as f:
        model = f.read()

    def start():
        import tokenizers
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = tokenizers.Tokenizer.from_str(model)
        return encoder, WordIds(lambda words: encode_words(encoder, words))

    def run(batches):
        import tokenizers
        encoder, known = kept(tokenizers, ("packing", zlib.crc32(model.encode())), start)
        end = np.uint32(end_id).tobytes()
        for batch in slices(batches):
            texts = raw_texts(batch, "text")
            # Special tokens are matched before lower-casing, so such texts are encoded as they are.
            words = [None if b"<|" in t else lower_case_words(t) for t in texts]
            known.learn([w for w in words if w is not None])
            rows = []
            for doc_id, text, own in zip(batch.column("doc_id").to_pylist(), texts, words):
                ids = known.pack(own) if own is not None else packed(
                    encoder.encode(text.decode(), add_special_tokens=False).ids)
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PIECES)


def encode_words(encoder, words: list[str]) -> list[bytes]:
    """Packed ids of every word, encoded many in one text, which costs less than one by one."""
    def encode(texts: list[str]) -> list[bytes]:
        return [packed(e.ids) for e in encoder.encode_batch_fast(texts, add_special_tokens=False)]

    mark = encode([BETWEEN])[0]
    if len(mark) != 4:
        return encode(words)
    groups = [words[at:at + JOINED_WORDS] for at in range(0, len(words), JOINED_WORDS)]
    found = []
    for group, ids in zip(groups, encode([f" {BETWEEN} ".join(group) for group in groups])):
        ends = np.flatnonzero(np.frombuffer(ids, "<u4") == np.frombuffer(mark, "<u4")).tolist()
        if len(ends) == len(group) - 1:
            found += [ids[4 * start:4 * end] for start, end in zip([0, *(e + 1 for e in ends)], [*ends, len(ids) // 4])]
        else:  # a word holds the mark itself
            found += encode(group)
    return found


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each item: longest first, each to the fullest bin with room."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    room: list[tuple[int, int]] = []
    count = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        at = bisect.bisect_left(room, (length, -1))
        if at < len(room):
            left, own = room.pop(at)
        else:
            left, own = capacity, count
            count += 1
        bins[i], offsets[i] = own, capacity - left
        if left > length:
            bisect.insort(room, (left - length, own))
    return bins, offsets


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY, group_items: int = GROUP_ITEMS) -> DataFrame:
    """``pieces`` with the ``sequence_id`` each one goes to and its ``offset`` there.

    ``pieces`` has a ``length`` from 1 to ``capacity``.  Offsets run without
    gaps from 0.  An empty table stays empty.
    """
    names = [c for c in pieces.columns if c.lower() not in ("sequence_id", "offset", "_load")]
    level = staged(pieces.select(*names, F.monotonically_increasing_id().alias("sequence_id"),
                                 F.lit(0).cast("long").alias("offset"),
                                 F.col("length").cast("long").alias("_load")), "packing")
    grouped = StructType([*level.schema.fields, StructField("_group", LongType())])

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        items = rows.drop_duplicates("sequence_id").sort_values("sequence_id")
        ids, loads = items["sequence_id"].to_numpy(), items["_load"].to_numpy()
        bins, offsets = best_fit(loads, capacity)
        names = np.full(bins.max() + 1, np.iinfo(np.int64).max)
        np.minimum.at(names, bins, ids)
        item = np.searchsorted(ids, rows["sequence_id"].to_numpy())
        return rows.assign(sequence_id=names[bins[item]], offset=rows["offset"].to_numpy() + offsets[item],
                           _load=np.bincount(bins, loads).astype(np.int64)[bins[item]])

    done, round_, groups = [], 0, -(-level.count() // group_items)
    while groups:
        key = F.pmod(F.xxhash64("sequence_id", F.lit(round_)), F.lit(groups))
        level = staged(level.withColumn("_group", key).groupBy("_group")
                       .applyInPandas(merge, grouped).drop("_group"), "packing")
        if groups == 1:
            break
        underfull = F.col("_load") < FULL * capacity
        following = -(-level.where(underfull & (F.col("offset") == 0)).count() // group_items)
        if following >= groups:
            # Most are underfull for good: two that are over half full never fit together, and
            # each group leaves at most one that is not.
            underfull = F.col("_load") <= capacity // 2
            following = -(-groups // group_items)
        done.append(level.where(~underfull))
        level, groups, round_ = level.where(underfull), following, round_ + 1
    return reduce(DataFrame.unionAll, [*done, level]).drop("_load")
