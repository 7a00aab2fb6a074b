"""Toxicity scores from the nearest labelled examples.

A text is compared with labelled examples by the cosine of their TF-IDF
vectors.  Only words that tell toxic from clean examples beyond chance have a
coordinate: in a long text a few insults would drown among all others.  The
nearest examples vote on the score, each with its similarity, and are returned
as evidence.

The examples stand in an inverted index cut into blocks.  Every word keeps its
highest weight in each block, which bounds what a block's examples can reach;
blocks are visited by falling bound until no other can hold a nearer example.
"""

from __future__ import annotations

import re
import sys
import zlib
from collections import Counter

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.llm.batches import staged, texts, with_results

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Labelled texts that the index is built from at most: a sample by hashed id.
EXAMPLES = 20_000
NEIGHBOURS = 20
BLOCK = 64
# How much similarity the share of toxic examples counts for, beside the neighbours' votes.
PRIOR = 0.5

_WORD = re.compile(r"[^\W\d_]+")


def word_counts(text: str) -> Counter:
    return Counter(_WORD.findall(text.lower()))


def kind_of(text: str) -> int:
    """A mark that near copies mostly share: the least checksum of any five words in a row."""
    words = _WORD.findall(text.lower())
    return min((zlib.crc32(" ".join(words[i:i + 5]).encode()) for i in range(max(1, len(words) - 4))), default=0)


class Examples:
    """Labelled examples in a block-max index.

    ``rows`` lists (id, toxic, words, counts) of examples with a telling word;
    ``frequency`` gives the share of examples that hold each telling word, and
    ``rate`` the share of toxic ones among examples without any.
    """

    def __init__(self, rows: list[tuple], frequency: dict[str, float], rate: float):
        self.rate = rate
        self.words = {w: i for i, w in enumerate(sorted(frequency))}
        self.rarity = np.array([np.log(1 + 1 / frequency[w]) for w in self.words])
        vectors = [(*self.vector(dict(zip(words, counts))), i, toxic) for i, toxic, words, counts in rows]
        # Examples with the same strongest word stand together, so that few blocks have high bounds for it.
        vectors.sort(key=lambda v: (v[0][np.argmax(v[1])], v[2]))
        self.ids = [v[2] for v in vectors]
        self.toxic = np.array([v[3] for v in vectors], dtype=float)
        self.blocks = -(-len(vectors) // BLOCK)
        word = np.concatenate([v[0] for v in vectors]) if vectors else np.zeros(0, int)
        weight = np.concatenate([v[1] for v in vectors]) if vectors else np.zeros(0)
        example = np.repeat(np.arange(len(vectors)), [len(v[0]) for v in vectors])
        order = np.lexsort((example, word))
        self.example, self.weight = example[order], weight[order]
        cell = word[order] * self.blocks + self.example // BLOCK
        self.starts = np.searchsorted(cell, np.arange(len(self.words) * self.blocks + 1))
        self.highest = np.zeros(len(self.words) * self.blocks)
        np.maximum.at(self.highest, cell, self.weight)
        self.highest = self.highest.reshape(len(self.words), self.blocks)

    def vector(self, counts: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and weights of a text's telling words; the weights have length one."""
        known = sorted((self.words[w], n) for w, n in counts.items() if w in self.words)
        words = np.array([w for w, _ in known], dtype=int)
        weights = (1 + np.log([n for _, n in known])) * self.rarity[words]
        return words, weights / np.linalg.norm(weights) if known else weights

    def nearest(self, words: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and similarities of the ``k`` nearest examples that share a word, nearest first."""
        bounds = weights @ self.highest[words]
        places, found = np.zeros(0, int), np.zeros(0)
        for block in np.argsort(-bounds, kind="stable"):
            if bounds[block] <= (found[-1] if len(found) == k else 0):
                break
            scores = np.zeros(BLOCK)
            for word, weight in zip(words, weights):
                cell = word * self.blocks + block
                part = slice(self.starts[cell], self.starts[cell + 1])
                scores[self.example[part] - block * BLOCK] += weight * self.weight[part]
            held = np.flatnonzero(scores)
            places = np.concatenate([places, held + block * BLOCK])
            found = np.concatenate([found, scores[held]])
            order = np.lexsort((places, -found))[:k]
            places, found = places[order], found[order]
        return places, found

    def judge(self, text: str) -> tuple[float, list[tuple]]:
        """The score of a text and the examples that it rests on: (id, toxic, similarity)."""
        words, weights = self.vector(word_counts(text))
        if not len(words):
            return self.rate, []
        places, near = self.nearest(words, weights, NEIGHBOURS)
        votes = (near @ self.toxic[places] + PRIOR * self.rate) / (near.sum() + PRIOR)
        return float(min(votes, 1.0)), [(self.ids[p], int(self.toxic[p]), float(s)) for p, s in zip(places, near)]


def learn_examples(docs: DataFrame, labels: DataFrame, examples: int = EXAMPLES) -> Examples:
    """An index of at most ``examples`` labelled texts, one of each group of near copies.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); rows with a null in either
    are ignored, and labels without a document too.  A word is telling if its
    link to the label is stronger (by the likelihood ratio) than chance gives
    any of the words tested, with a probability of 99 %.
    """
    chosen = (labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").select("doc_id", "toxic")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(examples))

    def read(batch):
        rows = []
        for text in texts(batch, "text"):
            counts = word_counts(text)
            rows.append({"kind": kind_of(text), "words": list(counts), "counts": list(counts.values())})
        return [rows]

    # The chosen labels are few by the limit above, so the texts need not be shuffled.
    read_texts = with_results(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"),
                              "found struct<kind:long,words:array<string>,counts:array<int>>", read)
    rows = staged(read_texts.groupBy("found.kind").agg(F.min(F.struct("doc_id", "toxic", "found")).alias("row"))
                  .select("row.doc_id", "row.toxic", "row.found.*"), "toxicity-examples")
    total, toxic = rows.agg(F.count("toxic"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    held = (rows.select("toxic", F.explode("words").alias("word")).groupBy("word")
            .agg(F.count("toxic").alias("n"), F.sum("toxic").alias("bad")))
    held = staged(held, "toxicity-words")

    def surprise(seen, expected):
        return F.when(seen > 0, 2 * seen * F.log(seen / expected)).otherwise(0.0)

    n, bad = F.col("n"), F.col("bad")
    share = toxic / total if total else 0.0
    ratio = (surprise(bad, n * share) + surprise(n - bad, n * (1 - share))
             + surprise(toxic - bad, (total - n) * share) + surprise(total - toxic - n + bad, (total - n) * (1 - share)))
    limit = 2 * np.log(100 * max(1, held.count()))
    frequency = {r.word: r.n / total for r in held.where(ratio > float(limit)).collect()}
    telling = F.array(*[F.lit(w) for w in frequency]) if frequency else F.array().cast("array<string>")
    with_word = F.arrays_overlap("words", telling)
    clean = rows.where(~with_word).agg(F.count("toxic"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    pairs = F.filter(F.arrays_zip("words", "counts"), lambda p: F.array_contains(telling, p["words"]))
    kept = rows.where(with_word).select("doc_id", "toxic", pairs.alias("pairs"))
    return Examples([(r.doc_id, r.toxic, [p["words"] for p in r.pairs], [p["counts"] for p in r.pairs])
                     for r in kept.orderBy("doc_id").collect()], frequency, clean[1] / (clean[0] + 1))


def score_toxicity(docs: DataFrame, examples: Examples) -> DataFrame:
    """``docs`` with ``score`` from 0 to 1, ``predicted`` (1 from 0.5 on) and ``evidence``.

    ``evidence`` lists the nearest examples with their label and similarity.  A
    text without a telling word, null and empty ones included, gets the share of
    toxic texts among such examples and no evidence.  Input columns with the
    names of results are replaced.
    """
    def judge(batch):
        judged = [examples.judge(text) for text in texts(batch, "text")]
        return [[score for score, _ in judged], [int(score >= 0.5) for score, _ in judged],
                [[dict(zip(("doc_id", "toxic", "similarity"), e)) for e in evidence] for _, evidence in judged]]

    return with_results(docs, "score double, predicted int, "
                              "evidence array<struct<doc_id:long,toxic:int,similarity:double>>", judge)
