"""The dataset manifest, hard negatives and toxicity scores, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from hourglass.llm import hard_negatives, merkle, toxicity


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root over ``leaves`` and each one's proof, level by level."""
    proofs, below, level = [[] for _ in leaves], [[i] for i in range(len(leaves))], leaves
    while len(level) > 1:
        for at in range(0, len(level), 8):
            run = level[at:at + 8]
            for place in range(len(run)):
                for leaf in below[at + place]:
                    proofs[leaf].append(("".join(run[:place]), "".join(run[place + 1:])))
        below = [sum(below[at:at + 8], []) for at in range(0, len(level), 8)]
        level = [sha(*level[at:at + 8]) for at in range(0, len(level), 8)]
    return level[0], proofs


@pytest.mark.parametrize("depth", [1, 4])
def test_manifest_equals_a_plain_tree(spark, monkeypatch, depth):
    monkeypatch.setattr(merkle, "DEPTH", depth)  # with 1, a few rows already take several tiers
    rows = [(i, "en", f"text {i}", 1.5) for i in range(150)] + [(i, "é", "Über", None) for i in range(200, 209)]
    rows += [(300, None, None, 0.0), (None, "de", "", 2.0), (7, "de", "same", 3.0), (7, "de", "same", 3.0)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string, root double").repartition(5)
    got = merkle.manifest(docs.withColumn("leaf", merkle.digest_of("doc_id", "text")), "lang", "doc_id", "leaf")
    got = got.withColumn("back", merkle.refold("leaf", "proof")).collect()

    def leaf(row):
        return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row[0], row[2])])
    groups = {}
    for row in sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0] is not None, r[0] or 0)):
        groups.setdefault(row[1], []).append(leaf(row))
    subtrees = {lang: plain_tree(leaves) for lang, leaves in groups.items()}
    root, tops = plain_tree([subroot for subroot, _ in subtrees.values()])
    expected = sorted((digest, subtrees[lang][0], str(proof + top)) for (lang, leaves), top in zip(groups.items(), tops)
                      for digest, proof in zip(leaves, subtrees[lang][1]))
    assert sorted((r.leaf, r.subroot, str([tuple(s) for s in r.proof])) for r in got) == expected
    assert {(r.root, r.back) for r in got} == {(root, root)}


def test_manifest_of_one_row_and_of_none(spark):
    one = spark.createDataFrame([(1, None, "x")], "doc_id long, lang string, leaf string")
    row = merkle.manifest(one, "lang", "doc_id", "leaf").first()
    assert (row.subroot, row.root, row.proof) == ("x", "x", [])
    assert merkle.manifest(one.where("doc_id = 2"), "lang", "doc_id", "leaf").count() == 0


def test_strassen_products_are_exact(monkeypatch):
    monkeypatch.setattr(hard_negatives, "SMALLEST", 2)
    rng = np.random.default_rng(3)
    for shape in [(1, 1, 1), (5, 7, 9), (16, 16, 16), (33, 6, 21)]:
        for limit in (300, 2 ** 29):
            a = rng.integers(-limit, limit, shape[:2])
            b = rng.integers(-limit, limit, shape[1:])
            assert (hard_negatives.product(a, b) == a @ b).all()


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "CANDIDATE_ROWS", 60)
    monkeypatch.setattr(hard_negatives, "ANCHOR_ROWS", 4)
    rng = np.random.default_rng(8)
    rows = [(i, i % 3, [float(x) for x in rng.normal(size=5)]) for i in range(200)]
    rows += [(i, i % 2, rows[20][2]) for i in range(200, 230)]  # ties across labels
    odd = [(300, None, [1.0] * 5), (301, 1, None), (302, 1, [1.0] * 4 + [float("inf")]), (303, 1, [None] * 5),
           (None, 1, [1.0] * 5), (304, 1, []), rows[20]]
    df = spark.createDataFrame(rows + odd, "vec_id long, label int, embedding array<double>")
    got = hard_negatives.hard_negatives(df.withColumn("score", F.lit("x")), "id % 20 = 0", positives=4, negatives=3)
    whole = np.floor(np.array([r[2] for r in rows]) * 256).astype(np.int64)
    expected = []
    for anchor in range(0, 230, 20):
        scores = whole @ whole[anchor]
        order = sorted((i for i in range(230) if i != anchor), key=lambda i: (-scores[i], i))
        for positive in [i for i in order if rows[i][1] == rows[anchor][1]][:4]:
            near = [i for i in order if rows[i][1] != rows[anchor][1]
                    and 80 * scores[positive] <= 100 * scores[i] <= 100 * scores[positive]][:3]
            expected += [(anchor, positive, n + 1, i, int(scores[positive]), int(scores[i])) for n, i in enumerate(near)]
    assert sorted(tuple(r) for r in got.collect()) == sorted(expected)
    assert hard_negatives.hard_negatives(df.where("vec_id > 299"), "id > 0").count() == 0
    with pytest.raises(ValueError):
        hard_negatives.hard_negatives(df.unionByName(df.where("vec_id = 1").selectExpr(
            "9999L AS vec_id", "label", "array(1D) AS embedding")), "id > 0")


def test_copies_of_anchors_are_not_broadcast(spark):
    df = spark.createDataFrame([(i, i % 3, [float(i % 7), 1.0]) for i in range(40)],
                               "vec_id long, label int, embedding array<double>")
    got = hard_negatives.hard_negatives(df, "id % 20 = 0")
    assert "BroadcastHashJoin" not in got._jdf.queryExecution().executedPlan().toString()


# Invented words and insults, made up for the test.
CALM = ["river", "stone", "maple", "window", "carpet", "lantern", "harbour", "meadow", "copper", "violin"]
RUDE = ["blorfhead", "snivelnose", "gruntbag"]


def made_up_text(seed: int, toxic: bool) -> str:
    draw = random.Random(seed)
    words = draw.choices(CALM, k=draw.randint(5, 60))
    if toxic:
        for word in draw.choices(RUDE, k=2):
            words.insert(draw.randint(0, len(words)), word.upper())
    return " ".join(words)


def test_toxicity_of_held_out_texts(spark):
    rows = [(i, made_up_text(i, i % 5 == 0), "kept") for i in range(600)]
    odd = [(900, None, "a"), (901, "", "b"), (902, "GRUNTBAG! " * 50_000, "c"), (None, "gruntbag", "d")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(400)] + [(401, None), (None, 1), (5000, 1)],
                                   "doc_id long, toxic int")
    examples = toxicity.learn_examples(docs, labels)
    assert set(examples.words) == set(RUDE)
    got = {r.doc_id: r for r in toxicity.score_toxicity(docs, examples).collect()}
    assert len(got) == 604
    assert all(got[i].predicted == int(i % 5 == 0) and 0 <= got[i].score <= 1 for i in range(400, 600))
    assert [got[i].predicted for i in (900, 901, 902, None)] == [0, 0, 1, 1]
    assert got[900].evidence == [] and all(e.toxic for e in got[902].evidence)
    unlearned = toxicity.learn_examples(docs, labels.where("doc_id < 0"))
    assert {r.score for r in toxicity.score_toxicity(docs, unlearned).collect()} == {0.0}
    assert toxicity.score_toxicity(docs.where("doc_id < 0"), examples).count() == 0


def test_nearest_examples_equal_all_cosines():
    draw = random.Random(4)
    words = [f"w{c}" for c in "abcdefghijkl"]
    rows = []
    for i in range(1000):
        held = draw.sample(words, draw.randint(1, 6))
        rows.append((i, i % 2, held, [draw.randint(1, 9) for _ in held]))
    examples = toxicity.Examples(rows, {w: (n + 1) / 20 for n, w in enumerate(words)}, 0.0)
    vectors = np.zeros((1000, len(words)))
    for i, _, held, counts in rows:
        at, weights = examples.vector(dict(zip(held, counts)))
        vectors[i, at] = weights
    for i in range(0, 1000, 50):
        at = np.flatnonzero(vectors[i])
        _, near = examples.nearest(at, vectors[i, at], 10)
        assert np.allclose(near, np.sort(vectors @ vectors[i])[::-1][:10])
