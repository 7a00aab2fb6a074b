"""Scoring texts with a hierarchical Pitman-Yor language model.

A word's probability depends on the word before it.  Every preceding word has
its restaurant, where the occurrences of the words after it sit at tables; the
tables of all these are customers of one parent restaurant, whose own tables
are spelled by byte trigrams that back off to bigrams, bytes and chance.
Several seatings are drawn side by side by Gibbs sweeps, each given the totals
of the sweep before.  The tables of contexts, those of pairs and the parent's
probabilities are each averaged over the seatings, so a prediction combines
every seating of a context with every one of the parent.  All words that were
not learned are one more word, with what the spellings of the learned ones leave.

A pair of words seen once has one table in every seating, so only pairs seen
again are redrawn; the others follow from the counts of their words.

Texts are kept as slices of numbered words.  Words and pairs are dealt to
fragments by hash.  A slice sends each fragment a list of its words or pairs
once; the fragment keeps their places in its own table, and later answers with
what the model has there, in the same order.  Lists travel as packed columns.
The model grows with its input and no task or driver ever holds it.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.llm.batches import discard, raw_texts, slices, staged

cloudpickle.register_pickle_by_value(sys.modules[__name__])

DISCOUNT, STRENGTH = 0.7, 1.0
SWEEPS = 3
SEATINGS = 4
# Customers beyond this many are seated in groups of a 32nd of those before them.
ONE_BY_ONE = 64
END = b""
# Text in a slice: a task holds one slice with all that is looked up for it.
SLICE_BYTES = 2 << 20
# Tokens for each fragment, which a task holds as a whole, unless there are more shuffle partitions anyway.
FRAGMENT_TOKENS = 1 << 22


def squeezed(data: bytes) -> bytes:
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def restored(data: bytes) -> bytes:
    return pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)


def packed(*columns: np.ndarray) -> bytes:
    """Columns of whole numbers, lowest bytes of all values first: the mostly empty high ones then take no room."""
    values = np.stack(columns).astype(np.int64, copy=False)
    return squeezed(values.view(np.uint8).reshape(*values.shape, 8).transpose(0, 2, 1).tobytes())


def unpacked(data: bytes, width: int) -> np.ndarray:
    """The columns given to ``packed``, of which there were ``width``."""
    planes = np.frombuffer(restored(data), np.uint8).reshape(width, 8, -1)
    return planes.transpose(0, 2, 1).copy().view(np.int64)[:, :, 0]


def as_whole(values: np.ndarray) -> np.ndarray:
    """Fractions as whole numbers with the same bits, to the precision of 32-bit floats."""
    return values.astype(np.float32).astype(np.float64).view(np.int64)


def rows_of(schema: str, rows: list[tuple]) -> pa.Table:
    """A table of ``rows`` with long and binary columns, as in ``"a long, b binary"``."""
    names, kinds = zip(*(c.split() for c in schema.split(", ")))
    columns = zip(*rows) if rows else [[] for _ in names]
    kind = {"long": pa.int64(), "binary": pa.binary()}
    return pa.table([pa.array(c, kind[k]) for c, k in zip(columns, kinds)], list(names))


def dealt(part: np.ndarray, fragments: int) -> tuple[np.ndarray, np.ndarray]:
    """The order that puts values by fragment, else as they were, and where the fragments begin and end in it."""
    order = np.argsort(part.astype(np.uint16 if fragments <= 1 << 16 else np.int64), kind="stable")
    return order, np.append(0, np.cumsum(np.bincount(part.astype(np.int64), minlength=fragments)))


def lists(part: np.ndarray, fragments: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each fragment that gets values, with their places."""
    order, ends = dealt(part, fragments)
    for f in np.flatnonzero(np.diff(ends)):
        yield int(f), order[ends[f]:ends[f + 1]]


def in_order(answers: list[dict], width: int, part: np.ndarray, fragments: int) -> np.ndarray:
    """What the fragments answered to ``lists``, in the order of the values there."""
    out = np.empty((width, len(part)), np.int64)
    if answers:
        found = [unpacked(r["data"], width) for r in sorted(answers, key=lambda r: r["fragment"])]
        out[:, dealt(part, fragments)[0]] = np.concatenate(found, 1)
    return out


class Numbers(dict):
    """Numbers words in the order in which they are first looked up."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


SLICES = "docs binary, sizes binary, held binary, names binary, codes binary, tokens long"


def number_words(docs: DataFrame, text: str) -> DataFrame:
    """Slices of documents: ``docs`` (ids), ``sizes`` (tokens), ``held`` (held out), ``names`` and ``codes``.

    ``names`` are the slice's distinct words, frequent ones first, and ``codes``
    the places there of all ``tokens``.  Every text ends with one ``END``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, SLICE_BYTES):
            codes = Numbers({END: 0})
            parts = []
            for text_ in raw_texts(batch, text):
                words = text_.lower().split()
                words.append(END)
                parts.append(np.fromiter(map(codes.__getitem__, words), np.uint32, len(words)))
            if not parts:
                continue
            tokens, names = np.concatenate(parts), list(codes)
            order = np.argsort(-np.bincount(tokens, minlength=len(names)), kind="stable")
            place = np.empty(len(names), np.uint32)
            place[order] = np.arange(len(names))
            row = (batch.column("doc_id").to_numpy(zero_copy_only=False).astype(np.int64).tobytes(),
                   np.fromiter(map(len, parts), np.int64, len(parts)).tobytes(),
                   np.array(batch.column("held_out").to_pylist(), bool).tobytes(),
                   squeezed(b" ".join([names[i] for i in order])), packed(place[tokens]), len(tokens))
            yield from rows_of(SLICES, [row]).to_batches()

    return docs.select("doc_id", text, "held_out").mapInArrow(run, SLICES)


def parts_of_words(names: list[bytes], fragments: int) -> np.ndarray:
    from xxhash import xxh3_64_intdigest
    return np.fromiter(map(xxh3_64_intdigest, names), np.uint64, len(names)) % np.uint64(fragments)


def parts_of_pairs(pairs: np.ndarray, fragments: int) -> np.ndarray:
    mixed = pairs.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return (mixed >> np.uint64(32)) % np.uint64(fragments)


def pack_pairs(pairs: np.ndarray, *columns: np.ndarray) -> bytes:
    """Ascending pairs, each as its step from the context before and its word, with further columns."""
    return packed(np.diff(pairs >> 32, prepend=0), pairs & 0xFFFFFFFF, *columns)


def unpack_pairs(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    steps, word, n = unpacked(data, 3)
    return (np.cumsum(steps) << 32) | word, n


class Slice:
    """A slice's tokens and its distinct pairs: ``pairs`` ascend, and ``where`` has each token's place there.

    A pair is the number of the word before in the upper 32 bits and that of
    the word in the lower ones; ``context`` and ``word`` are their places in ``ids``.
    """

    def __init__(self, row: dict):
        self.sizes, self.learned = sizes_and_learned(row)
        self.ids, self.codes = unpacked(row["ids"], 1)[0], unpacked(row["codes"], 1)[0]
        before = np.append(self.codes[-1], self.codes[:-1])  # the last token is an END
        self.pairs, self.where = np.unique((self.ids[before] << 32) | self.ids[self.codes], return_inverse=True)
        self.context, self.word = np.empty((2, len(self.pairs)), np.int64)
        self.context[self.where], self.word[self.where] = before, self.codes


def sizes_and_learned(row: dict) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of each text, and for every token whether it is learned from."""
    sizes = np.frombuffer(row["sizes"], np.int64)
    return sizes, ~np.repeat(np.frombuffer(row["held"], bool), sizes)


def one_by_one(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """The rows of all batches, with no more than one in memory beside its batch."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


LISTED = "fragment long, slice long, data binary"


def listed_words(texts: DataFrame, fragments: int) -> DataFrame:
    """Words by fragment: one row for every slice, and one without a slice for the fragment's own table.

    The table has ``names`` of its distinct words, frequent ones first, their
    learned occurrences as ``data``, and how many ``tokens`` and ``kinds`` were
    learned.  A slice's ``data`` are the places there of its words.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in one_by_one(batches):
            names = restored(row["names"]).split(b" ")
            n = np.bincount(unpacked(row["codes"], 1)[0][sizes_and_learned(row)[1]], minlength=len(names))
            yield from rows_of(LISTED + ", names binary", [
                (f, row["slice"], packed(n[own]), squeezed(b" ".join([names[i] for i in own])))
                for f, own in lists(parts_of_words(names, fragments), fragments)]).to_batches()

    def number(table: pa.Table) -> pa.Table:
        rows = table.select(["slice", "fragment"]).to_pylist()
        known: dict[bytes, int] = {}
        places = []
        for names in table["names"]:
            words = restored(names.as_py()).split(b" ")
            places.append(np.fromiter([known.setdefault(w, len(known)) for w in words], np.int64, len(words)))
        n = np.bincount(np.concatenate(places), np.concatenate([unpacked(d.as_py(), 1)[0] for d in table["data"]]))
        names = sorted(known)
        old = np.fromiter(map(known.__getitem__, names), np.int64, len(names))
        order = np.argsort(-n[old], kind="stable")
        place = np.empty(len(names), np.int64)
        place[old[order]] = np.arange(len(names))
        own = (rows[0]["fragment"], None, packed(n[old[order]]), squeezed(b" ".join([names[i] for i in order])),
               int(n.sum()), int((n > 0).sum()))
        return rows_of(LISTED + ", names binary, tokens long, kinds long", [
            own, *((r["fragment"], r["slice"], packed(place[p]), None, None, None) for r, p in zip(rows, places))])

    return (texts.mapInArrow(deal, LISTED + ", names binary").groupBy("fragment")
            .applyInArrow(number, LISTED + ", names binary, tokens long, kinds long"))


def with_ids(texts: DataFrame, listed: DataFrame, fragments: int) -> DataFrame:
    """Slices with ``ids`` in place of ``names``: a word's place in its fragment times the fragments, plus its fragment.

    So frequent words have small numbers.  They fit 32 bits up to four billion distinct words.
    """

    def run(texts: pa.Table, found: pa.Table) -> pa.Table:
        row = texts.to_pylist()[0]
        part = parts_of_words(restored(row["names"]).split(b" "), fragments)
        ids = in_order(found.to_pylist(), 1, part, fragments)[0] * fragments + part.astype(np.int64)
        if ids.max() >= 1 << 32:
            raise OverflowError("too many distinct words")
        return rows_of(CODED, [(row["slice"], row["docs"], row["sizes"], row["held"], packed(ids), row["codes"])])

    return (texts.groupBy("slice").cogroup(listed.where("slice is not null").select("fragment", "slice", "data")
                                           .groupBy("slice")).applyInArrow(run, CODED))


CODED = "slice long, docs binary, sizes binary, held binary, ids binary, codes binary"


def listed_pairs(coded: DataFrame, fragments: int) -> DataFrame:
    """Pairs by fragment: one row for every slice, and one without a slice for the fragment's own table.

    The table has the pairs that were learned twice or more, with their
    occurrences.  A slice's ``data`` are for each of its pairs 0 if it was never
    learned, 1 if once, else 2 and its place in the table.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in one_by_one(batches):
            own = Slice(row)
            n = np.bincount(own.where, own.learned, minlength=len(own.pairs)).astype(np.int64)
            yield from rows_of(LISTED, [
                (f, row["slice"], pack_pairs(own.pairs[mine], n[mine]))
                for f, mine in lists(parts_of_pairs(own.pairs, fragments), fragments)]).to_batches()

    def count(table: pa.Table) -> pa.Table:
        rows = table.select(["slice", "fragment"]).to_pylist()
        pairs, n = zip(*((p, n.astype(np.uint32)) for p, n in (unpack_pairs(d.as_py()) for d in table["data"])))
        ends = np.cumsum([len(p) for p in pairs])[:-1]
        pairs, where = np.unique(np.concatenate(pairs), return_inverse=True)
        n = np.bincount(where, np.concatenate(n)).astype(np.int64)
        again = n > 1
        place = np.where(again, np.cumsum(again) + 1, n)
        return rows_of(LISTED, [
            (rows[0]["fragment"], None, pack_pairs(pairs[again], n[again])),
            *((r["fragment"], r["slice"], packed(place[own])) for r, own in zip(rows, np.split(where, ends)))])

    return coded.mapInArrow(deal, LISTED).groupBy("fragment").applyInArrow(count, LISTED)


def trigrams(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Byte trigrams that spell each word and its end, as 24-bit codes, and where each word's begin."""
    codes = np.frombuffer(b"".join(b"  %b " % w for w in words), np.uint8).astype(np.int64)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 3
    starts = np.append(0, np.cumsum(sizes)[:-1])
    last = np.ones(len(codes), bool)
    last[starts] = last[starts + 1] = False
    at = np.flatnonzero(last)
    return (codes[at - 2] << 16) | (codes[at - 1] << 8) | codes[at], starts - 2 * np.arange(len(words))


class Spelling:
    """Probability of a word's spelling, by trigrams that share shorter contexts as parents."""

    def __init__(self, codes: np.ndarray, counts: np.ndarray):
        self.levels = []
        parent = np.full(256, 1 / 256)
        for bits in (8, 16, 24):
            keys, where = np.unique(codes & ((1 << bits) - 1), return_inverse=True)
            n = np.bincount(where, counts, minlength=len(keys))
            context, inside = np.unique(keys >> 8, return_inverse=True)
            total, kinds = np.bincount(inside, n), np.bincount(inside)
            self.levels.append((keys, n - DISCOUNT, context, total + STRENGTH, STRENGTH + DISCOUNT * kinds))
        self.parent = parent

    def __call__(self, codes: np.ndarray) -> np.ndarray:
        p = self.parent[codes & 255]
        for bits, (keys, seen, context, total, spare) in zip((8, 16, 24), self.levels):
            if not len(keys):
                return p
            own = codes & ((1 << bits) - 1)
            at = np.searchsorted(keys, own).clip(max=len(keys) - 1)
            c = np.searchsorted(context, own >> 8).clip(max=len(context) - 1)
            direct = np.where(keys[at] == own, seen[at], 0.0)
            p = np.where(context[c] == own >> 8, (direct + spare[c] * p) / total[c], p)
        return p

    def words(self, words: list[bytes]) -> np.ndarray:
        if not words:
            return np.zeros(0)
        codes, starts = trigrams(words)
        return np.exp(np.add.reduceat(np.log(self(codes)), starts))


def draw_tables(customers: np.ndarray, pull: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Tables at which each word's customers sit when they come one after another.

    ``pull`` is the weight of a new table.  The first customer opens one.
    """
    order = np.argsort(-customers)
    most, pull = customers[order], pull[order]
    seats = (most > 0).astype(float)
    less = -most
    seated, live = 1, int(np.searchsorted(less, -1))
    while live:
        group = 1 if seated < ONE_BY_ONE else seated // 32
        own = seats[:live]
        new = pull[:live] / (pull[:live] + seated - DISCOUNT * own)
        if group == 1:
            own += rng.random(live) < new
        else:
            own += rng.binomial(np.minimum(group, most[:live] - seated).astype(np.int64), new.clip(0, 1))
        seated += group
        live = int(np.searchsorted(less, -seated))
    tables = np.empty(len(seats))
    tables[order] = seats
    return tables


def learn_spelling(words: DataFrame) -> Spelling:
    """Trigram counts over the distinct learned words: at most 2**24 numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in one_by_one(batches):
            if row["kinds"]:
                codes, counts = np.unique(trigrams(restored(row["names"]).split(b" ")[:row["kinds"]])[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(codes), pa.array(counts)], ["code", "n"])

    rows = (words.select("names", "kinds").mapInArrow(run, "code long, n long")
            .groupBy("code").agg(F.sum("n").alias("n")).toPandas())
    return Spelling(rows["code"].to_numpy(np.int64), rows["n"].to_numpy(float))


def spelled_words(words: DataFrame, spelling: Spelling) -> DataFrame:
    """Each fragment's words: occurrences and the probability of the spelling (0 if not learned), and its sum ``known``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in one_by_one(batches):
            n = unpacked(row["data"], 1)[0]
            spelled = np.zeros(len(n))
            spelled[:row["kinds"]] = spelling.words(restored(row["names"]).split(b" ")[:row["kinds"]])
            yield pa.RecordBatch.from_arrays(
                [pa.array([row["fragment"]]), pa.array([packed(n, as_whole(spelled))], pa.binary()), pa.array([spelled.sum()])],
                ["fragment", "data", "known"])

    return words.select("fragment", "data", "names", "kinds").mapInArrow(run, "fragment long, data binary, known double")


class Parent:
    """Totals of the parent restaurant in each seating: customers and tables."""

    def __init__(self, customers: np.ndarray, tables: np.ndarray):
        self.customers, self.tables = customers[:, None], tables[:, None]

    def probability(self, guests: np.ndarray, tables: np.ndarray, spelled: np.ndarray) -> np.ndarray:
        return ((guests - DISCOUNT * tables + (STRENGTH + DISCOUNT * self.tables) * spelled) / (STRENGTH + self.customers))


# What is known of a word: occurrences, bits of the spelling's probability, and for each seating its customers
# and tables in the parent restaurant and the tables in its own.
KNOWN = 2 + 3 * SEATINGS
SEATED = LISTED + ", " + ", ".join(f"{c}{k} long" for c in "gr" for k in range(SEATINGS))


def split_known(known: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    return known[0], np.ascontiguousarray(known[1]).view(np.float64), *np.split(known[2:], 3)


def seat_parent(words: DataFrame, joined: DataFrame, root_tables: np.ndarray, sweep: int) -> tuple[DataFrame, Parent]:
    """What is ``KNOWN`` of the words after the pairs were seated, and the parent restaurant.

    ``joined`` has, for each fragment of pairs (as ``slice``), places of words and
    how many occurrences joined a table that others had opened, by context and
    by word.  All other tokens have a table each.  There is a row of answers to each of
    these lists, and one without a ``slice`` for the fragment's whole table.
    """

    def run(words: pa.Table, joined: pa.Table) -> pa.Table:
        row = words.to_pylist()[0]
        n, spelled = unpacked(row["data"], 2)
        inside, guests = np.tile(n, (SEATINGS, 1)), np.tile(n, (SEATINGS, 1))
        asked = []
        for r in joined.to_pylist():
            own, *less = unpacked(r["data"], 1 + 2 * SEATINGS)
            inside[:, own] -= less[:SEATINGS]
            guests[:, own] -= less[SEATINGS:]
            asked.append((r["slice"], own))
        rng = np.random.default_rng([sweep, row["fragment"]])
        tables = np.stack([draw_tables(g, (STRENGTH + DISCOUNT * t) * spelled.view(np.float64), rng)
                           for g, t in zip(guests, root_tables)]).astype(np.int64)
        known = np.concatenate([[n, spelled], guests, tables, inside])
        sums = [*map(int, guests.sum(1)), *map(int, tables.sum(1))]
        return rows_of(SEATED, [(row["fragment"], None, packed(*known), *sums),
                                *((row["fragment"], s, packed(*known[:, own]), *[None] * len(sums)) for s, own in asked)])

    rooms = staged(words.select("fragment", "data").groupBy("fragment").cogroup(joined.groupBy("fragment"))
                   .applyInArrow(run, SEATED), "seating-model")
    sums = [x or 0 for x in rooms.agg(*[F.sum(c) for c in rooms.columns[3:]]).first()]
    return rooms, Parent(np.array(sums[:SEATINGS], float), np.array(sums[SEATINGS:], float))


def joined_tables(fragment: int, pairs: np.ndarray, less: np.ndarray, fragments: int) -> list[tuple]:
    """Lists for ``seat_parent``: occurrences of the pairs less their tables, summed by context and by word."""
    ids, where = ends_of(pairs)
    sums = [np.bincount(own, x, minlength=len(ids)).astype(np.int64) for own in where for x in less]
    return [(f, fragment, packed(ids[own] // fragments, *(x[own] for x in sums))) for f, own in lists(ids % fragments, fragments)]


def ends_of(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct words in pairs, and the places there of contexts and of words."""
    ids, where = np.unique(np.concatenate([pairs >> 32, pairs & 0xFFFFFFFF]), return_inverse=True)
    return ids, where.reshape(2, -1)


def seat_pairs(pairs: DataFrame, words: DataFrame, distinct: int, fragments: int) -> tuple[DataFrame, DataFrame, Parent]:
    """For each fragment's pairs the occurrences less the discount of their tables, the words and the parent."""

    def one_table(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in one_by_one(batches):
            own, n = unpack_pairs(row["data"])
            yield from rows_of(LISTED, joined_tables(
                row["fragment"], own, np.tile(n - 1, (SEATINGS, 1)), fragments)).to_batches()

    def drawn(parent: Parent, sweep: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
        def draw(pairs: pa.Table, found: pa.Table) -> pa.Table:
            row = pairs.to_pylist()[0]
            own, n = unpack_pairs(row["data"])
            ids, (context, word) = ends_of(own)
            _, spelled, guests, tables, inside = split_known(in_order(found.to_pylist(), KNOWN, ids % fragments, fragments))
            above = parent.probability(guests, tables, spelled)
            rng = np.random.default_rng([sweep, row["fragment"], 1])
            taken = np.stack([draw_tables(n, (STRENGTH + DISCOUNT * c[context]) * p[word], rng) for c, p in zip(inside, above)])
            return rows_of(LISTED, [(row["fragment"], None, packed(as_whole(n - DISCOUNT * taken.mean(0)))),
                                    *joined_tables(row["fragment"], own, n - taken, fragments)])
        return draw

    rooms, parent = seat_parent(words, pairs.mapInArrow(one_table, LISTED), np.full(SEATINGS, float(distinct)), 0)
    seated = None
    for sweep in range(1, SWEEPS + 1):
        before = [rooms, seated][:1 + (sweep > 1)]
        answers = rooms.where("slice is not null").select(F.col("slice").alias("to"), "fragment", "data")
        seated = staged(pairs.groupBy("fragment").cogroup(answers.groupBy("to"))
                        .applyInArrow(drawn(parent, sweep), LISTED), "seating-model")
        rooms, parent = seat_parent(words, seated.where("slice is not null"), parent.tables[:, 0], sweep)
        discard(*before)
    return seated, rooms, parent


def averaged(rooms: DataFrame, parent: Parent, rest: float) -> DataFrame:
    """Each fragment's words: occurrences, the sum of their own tables over the seatings, and the parent's mean probability."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in one_by_one(batches):
            n, spelled, guests, tables, inside = split_known(unpacked(row["data"], KNOWN))
            above = parent.probability(guests, tables, np.where(n > 0, spelled, rest)).mean(0)
            yield from rows_of(LISTED, [(row["fragment"], None, packed(n, inside.sum(0), as_whole(above)))]).to_batches()

    return rooms.where("slice is null").select("fragment", "data").mapInArrow(run, LISTED)


def answers(listed: DataFrame, tables: DataFrame, width: int, first: np.ndarray) -> DataFrame:
    """For each list of places in the fragments' ``tables`` the values there; ``first`` stand before the tables' own.

    In both, rows with a ``slice`` are lists and those without one are tables.
    """

    def run(asked: pa.Table, table: pa.Table) -> pa.Table:
        values = np.concatenate([first, *(unpacked(d.as_py(), width) for d in table["data"])], 1)
        return rows_of(LISTED, [(r["fragment"], r["slice"], packed(*values[:, unpacked(r["data"], 1)[0]]))
                                for r in asked.to_pylist()])

    return (listed.where("slice is not null").select("fragment", "slice", "data").groupBy("fragment")
            .cogroup(tables.where("slice is null").select("fragment", "data").groupBy("fragment")).applyInArrow(run, LISTED))


def score_texts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Log10 probabilities of whole texts.

    ``docs`` has ``doc_id``, the text and ``held_out``; the model learns from
    the rows where that is false or null.  Words are lower-cased (ASCII) and end
    with one more token per text, so a null or empty text has one token.
    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens that were learned),
    ``train_tokens``, ``base_score`` (learned word frequencies with one added
    to every count) and ``score`` (the model).  Rows without an id are left
    out; rows that share one are scored as one text.
    """
    docs = docs.where("doc_id is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), text, F.coalesce("held_out", F.lit(False)).alias("held_out"))
    texts = staged(number_words(docs, text).withColumn("slice", F.monotonically_increasing_id()), "seating-model")
    every = texts.agg(F.sum("tokens")).first()[0] or 0
    fragments = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-every // FRAGMENT_TOKENS))
    listed = staged(listed_words(texts, fragments), "seating-model")
    vocabulary = listed.where("slice is null")
    tokens, distinct = [x or 0 for x in vocabulary.agg(F.sum("tokens"), F.sum("kinds")).first()]
    coded = staged(with_ids(texts, listed, fragments), "seating-model")
    discard(texts)
    words = staged(spelled_words(vocabulary, learn_spelling(vocabulary)), "seating-model")
    rest = max(1 - (words.agg(F.sum("known")).first()[0] or 0.0), 1e-6)
    pairs = staged(listed_pairs(coded, fragments), "seating-model")
    seated, rooms, parent = seat_pairs(pairs.where("slice is null"), words, distinct, fragments)
    of_words = staged(answers(listed, averaged(rooms, parent, rest), 3, np.zeros((3, 0), np.int64)), "seating-model")
    discard(listed, words, rooms)
    of_pairs = staged(answers(pairs, seated, 1, as_whole(np.array([[0.0, 1 - DISCOUNT]]))), "seating-model")
    discard(pairs, seated)

    def score(rows: pa.Table, found: pa.Table) -> pa.Table:
        row, found = rows.to_pylist()[0], found.to_pylist()
        own = Slice(row)
        n, inside, above = in_order([r for r in found if not r["paired"]], 3, own.ids % fragments, fragments)
        seen = in_order([r for r in found if r["paired"]], 1, parts_of_pairs(own.pairs, fragments), fragments)[0]
        p = (seen.view(np.float64)
             + (STRENGTH + DISCOUNT * inside / SEATINGS)[own.context] * above.view(np.float64)[own.word])
        p = np.log10(np.maximum(p / (STRENGTH + n[own.context]), 1e-300))
        starts = np.cumsum(own.sizes) - own.sizes
        base = np.log10((n + 1) / (tokens + distinct + 1))
        return pa.table([np.frombuffer(row["docs"], np.int64), own.sizes,
                         np.add.reduceat((n > 0).astype(np.int64)[own.codes], starts),
                         np.add.reduceat(base[own.codes], starts), np.add.reduceat(p[own.where], starts)],
                        ["doc_id", "n_tokens", "n_known", "base_score", "score"])

    found = of_words.withColumn("paired", F.lit(False)).union(of_pairs.withColumn("paired", F.lit(True)))
    return (coded.groupBy("slice").cogroup(found.groupBy("slice"))
            .applyInArrow(score, "doc_id long, n_tokens long, n_known long, base_score double, score double")
            .groupBy("doc_id").agg(*[F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base_score", "score")])
            .withColumn("train_tokens", F.lit(tokens).cast("long")))
