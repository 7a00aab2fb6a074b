"""Language identification by mixture inference.

A document is a mixture of languages: each word was drawn from one of them,
with the probability that the language's letter trigrams give it.
Expectation-maximisation estimates the document's proportions, and languages
leave the set while the likelihood, penalised per language, does not suffer.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.llm.batches import slices, texts, with_results

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Trigrams are counted in this many buckets, so a model has a fixed size per language.
BUCKETS = 1 << 16
ROUNDS, FURTHER_ROUNDS = 6, 3
SMOOTHING = 0.5
# Share of a document that counts as noise in any language, per word.
FLOOR = 1e-12
SLICE_BYTES = 4 << 20

UNKNOWN = "und"


def word_trigrams(pages: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Trigram buckets of all words, the words' first trigrams and the documents of the words.

    Words are runs of letters in lower case with a space on either side;
    everything else separates them.
    """
    joined = " \n".join(["", *pages, ""]).lower()
    codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    letter = _letters(codes)
    document = np.cumsum(codes == 10) - 1
    codes = np.where(letter, codes, 32).astype(np.uint64)
    middle = np.flatnonzero(letter)
    middle = middle[(middle > 0) & (middle < len(codes) - 1)]
    grams = (codes[middle - 1] << np.uint64(42)) ^ (codes[middle] << np.uint64(21)) ^ codes[middle + 1]
    grams = ((grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)).astype(np.int64) % BUCKETS
    first = np.flatnonzero(~letter[middle - 1])
    return grams, first, document[middle[first]]


def _letters(codes: np.ndarray) -> np.ndarray:
    known = np.zeros(0x110000, bool) if codes.max(initial=0) > 0xFFFF else np.zeros(0x10000, bool)
    present = np.unique(codes)
    known[present] = [chr(c).isalpha() for c in present.tolist()]
    return known[codes]


def _plain(pages: list[str]) -> list[str]:
    return [p.replace("\n", " ") for p in pages]


def learn_languages(docs: DataFrame, text: str = "text", language: str = "lang") -> tuple[list[str], np.ndarray]:
    """The languages of ``docs`` and the log-probability of each trigram bucket in each.

    Every row with a language counts.  Counts are summed on each task before
    they are shuffled; the model has ``BUCKETS`` numbers per language.
    """

    def count(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in slices(batches, SLICE_BYTES):
            grams, first, document = word_trigrams(_plain(texts(batch, text)))
            names, code = np.unique(np.array(batch.column(language).to_pylist(), dtype=object), return_inverse=True)
            owner = np.repeat(code[document], np.diff(np.append(first, len(grams))))
            table = np.bincount(owner * BUCKETS + grams, minlength=len(names) * BUCKETS).reshape(-1, BUCKETS)
            for name, row in zip(names.tolist(), table):
                totals[name] = totals.get(name, 0) + row
        for name, row in totals.items():
            used = np.flatnonzero(row)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(used), pa.string()), pa.array(used), pa.array(row[used])],
                ["language", "bucket", "n"])

    rows = (docs.where(F.col(language).isNotNull()).select(text, language)
            .mapInArrow(count, "language string, bucket long, n long")
            .groupBy("language", "bucket").agg(F.sum("n").alias("n"))
            .groupBy("language").agg(F.collect_list("bucket").alias("b"), F.collect_list("n").alias("n"))
            .orderBy("language").collect())
    counts = np.full((len(rows), BUCKETS), SMOOTHING)
    for i, row in enumerate(rows):
        counts[i, row["b"]] += row["n"]
    return [r["language"] for r in rows], np.log(counts / counts.sum(1, keepdims=True)).astype(np.float32)


def mixtures(likelihood: np.ndarray, document: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Proportions of each document's languages, and which of them its set keeps.

    ``likelihood`` has a row per word, scaled to 1 for its best language.
    The weakest language leaves a document's set if the log-likelihood loses
    less than half the logarithm of its number of words.
    """
    starts = np.flatnonzero(np.diff(document, prepend=-1))
    present = document[starts]
    own = np.repeat(np.arange(len(present)), np.diff(np.append(starts, len(document))))
    words = np.bincount(own, minlength=len(present)).astype(float)
    languages = likelihood.shape[1]

    def fit(members: np.ndarray, share: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray]:
        share = (share + 1e-6) * members
        share /= share.sum(1, keepdims=True)
        for _ in range(rounds):
            weighted = likelihood * share[own]
            weighted /= weighted.sum(1, keepdims=True) + FLOOR
            share = np.add.reduceat(weighted, starts) + np.float32(1e-9) * members
            share /= share.sum(1, keepdims=True)
        total = np.log((likelihood * share[own]).sum(1) + FLOOR)
        return share, np.add.reduceat(total, starts)

    result, kept = np.zeros((size, languages)), np.zeros((size, languages), bool)
    if not len(present):
        return result, kept
    members = np.ones((len(present), languages), np.float32)
    share, score = fit(members, members, ROUNDS)
    for _ in range(languages - 1):
        fewer = members.copy()
        fewer[np.arange(len(present)), np.where(members > 0, share, np.inf).argmin(1)] = 0
        single = members.sum(1) < 2
        fewer[single] = members[single]
        next_share, next_score = fit(fewer, share, FURTHER_ROUNDS)
        better = ~single & (next_score + 0.5 * np.log(words + 1) >= score)
        if not better.any():
            break
        members[better], share[better], score[better] = fewer[better], next_share[better], next_score[better]
    result[present], kept[present] = share, members > 0
    return result, kept


def identify_language(docs: DataFrame, model: tuple[list[str], np.ndarray], text: str = "text") -> DataFrame:
    """``docs`` with the main language of each row's whole text.

    Adds ``lang_pred`` (``und`` for null texts, texts without a letter and an
    empty model), ``score`` (the language's share of the words, 0 to 1) and
    ``languages``, the document's language set by descending share.
    """
    names, table = model
    shared = docs.sparkSession.sparkContext.broadcast(np.ascontiguousarray(table.T))

    def identify(batch: pa.RecordBatch) -> list:
        pages = _plain(texts(batch, text))
        results: list[tuple] = []
        at = 0
        while at < len(pages):
            upto, size = at, 0
            while upto < len(pages) and (upto == at or size + len(pages[upto]) <= SLICE_BYTES):
                size += len(pages[upto])
                upto += 1
            results += guesses(pages[at:upto])
            at = upto
        return list(zip(*results))

    def guesses(pages: list[str]) -> list[tuple]:
        grams, first, document = word_trigrams(pages)
        if not names or not len(first):
            return [(UNKNOWN, 0.0, [])] * len(pages)
        logs = np.add.reduceat(shared.value[grams], first)
        share, kept = mixtures(np.exp(logs - logs.max(1, keepdims=True)), document, len(pages))
        return [(names[int(s.argmax())], min(float(s.max()), 1.0), [names[i] for i in np.argsort(-s) if k[i]])
                if k.any() else (UNKNOWN, 0.0, []) for s, k in zip(share, kept)]

    return with_results(docs, "lang_pred string, score double, languages array<string>", identify)
