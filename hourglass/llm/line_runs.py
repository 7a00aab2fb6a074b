"""Removing passages of whole lines that a corpus has shown before.

Every line gets an id, and prefix doubling ranks the runs of 1, 2, 4, ... lines
that begin at each line: runs of 2h lines are equal if their two halves are.
Ranks are only compared for equality, so a hash of the halves' ranks serves,
and a document is ranked where it lies.  From the doubled ranks comes, for
every line, the shortest run of enough words that begins there, and the one
that ends there; lines whose runs share a rank form one interval of suffixes
with that common prefix.  The first run of an interval stays and the lines of
the others are deleted; together these runs cover each maximal repeated run.

Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourglass.llm.batches import staged

MIN_WORDS = 50


def shortest_runs(docs: DataFrame, text: str, min_words: int) -> DataFrame:
    """The shortest runs with ``min_words`` words from and up to each line.

    ``docs`` has ``doc`` and the text.  Returns ``rank``, ``doc``, ``start`` and
    ``end`` (line numbers, end included).  Lines without a word are passed over.
    """
    df = docs.select("doc", F.filter(
        F.transform(F.split(text, "\n"), lambda line, i: F.struct(
            i.alias("at"), F.xxhash64(line).alias("id"),
            F.size(F.filter(F.split(line, "[ \t\x0b\f\r]+"), lambda w: w != "")).alias("words"))),
        lambda line: line["words"] > 0).alias("lines"))
    found = []
    for backward in (False, True):
        side = df.withColumn("lines", F.reverse("lines")) if backward else df
        side = side.select("doc", F.col("lines.at").alias("at"), F.col("lines.id").alias("r0"),
                           F.col("lines.words").alias("w0"))
        level = 0
        while 2 << level <= min_words:
            half, r, w = 1 << level, f"r{level}", f"w{level}"
            side = side.select(
                "*", F.transform(r, lambda x, i: F.xxhash64(x, F.get(r, i + half))).alias(f"r{level + 1}"),
                F.transform(w, lambda x, i: x + F.get(w, i + half)).alias(f"w{level + 1}"))
            level += 1
        # Binary descent: take the longest doubled run that still leaves the words short of the minimum.
        side = side.withColumn("runs", F.transform("r0", lambda _, i: F.struct(
            i.alias("next"), F.lit(0).alias("words"), F.lit(0).cast("long").alias("rank"))))
        for k in range(level, -1, -1):
            side = side.withColumn("runs", F.transform("runs", _longer(k, min_words)))
        # One more line completes the run, unless the document ends before it.
        runs = F.filter(F.transform("runs", lambda run, i: F.struct(
            F.xxhash64(run["rank"], F.get("r0", run["next"]), F.lit(backward)).alias("rank"),
            F.get("at", i).alias("from"), F.get("at", run["next"]).alias("to"))), lambda r: r["to"].isNotNull())
        found.append(side.select("doc", F.explode(runs).alias("run")).select(
            "run.rank", "doc", F.least("run.from", "run.to").alias("start"),
            F.greatest("run.from", "run.to").alias("end")))
    return found[0].unionAll(found[1])


def _longer(k: int, min_words: int):
    """A run longer by 2**k lines if its words then still fall short of the minimum."""

    def longer(run: Column) -> Column:
        words = run["words"] + F.get(f"w{k}", run["next"])
        return F.when(words < min_words, F.struct(
            (run["next"] + (1 << k)).alias("next"), words.alias("words"),
            F.xxhash64(run["rank"], F.get(f"r{k}", run["next"])).alias("rank"))).otherwise(run)
    return longer


def remove_repeated_lines(docs: DataFrame, text: str = "text", key: str = "doc_id",
                          min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` without the lines that lie in a run seen before.

    A run is a sequence of whole lines with at least ``min_words`` words; it was
    seen before if it also begins earlier in the order of ``key`` and line.
    Adds ``n_lines`` and ``n_removed``.  Rows with the same key and text count
    as one document and lose the same lines; rows with a null key come first.
    A null or empty text stays as it is.
    """
    name = next(c for c in docs.columns if c.lower() == text.lower())
    doc = F.struct(F.col(key).alias("key"), F.hash(text).alias("text"))
    runs = staged(shortest_runs(docs.withColumn("doc", doc).select("doc", text), text, min_words), "line-runs")
    place = F.struct("doc", "start")
    first = staged(runs.groupBy("rank").agg(F.min(place).alias("first"), F.max(place).alias("last"))
                   .where("first < last").select("rank", "first"), "line-runs")
    removed = (runs.join(first, "rank").where(place > F.col("first"))
               .groupBy("doc").agg(F.collect_set(F.struct("start", "end")).alias("runs"))
               .select(F.col("doc.key").alias("_key"), F.col("doc.text").alias("_text"), F.array_distinct(F.flatten(
                   F.transform("runs", lambda r: F.sequence(r["start"], r["end"])))).alias("_removed")))
    columns = [c for c in docs.columns if c.lower() not in ("n_lines", "n_removed")]
    lines = F.split(name, "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "_removed")
    edited = F.when(F.col("_removed").isNull(), F.col(name)).otherwise(
        F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n"))
    return (docs.select(*columns).join(removed, F.col(key).eqNullSafe(F.col("_key"))
                                       & (F.hash(text) == F.col("_text")), "left")
            .select(*[edited.alias(c) if c == name else c for c in columns],
                    F.when(F.col(name).isNull(), 0).otherwise(F.size(lines)).cast("long").alias("n_lines"),
                    F.coalesce(F.size("_removed"), F.lit(0)).cast("long").alias("n_removed")))
