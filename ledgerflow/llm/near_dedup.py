"""Near-duplicate groups of documents by MinHash with tensored banding.

Two documents are linked when their sets of five-word shingles have a Jaccard
similarity of at least 0.75; a group is a connected component of the links.

Banding needs many table keys to find nearly all links, each made of several
MinHash values.  Here each key joins one half from a left collection with one
half from a right collection: ``HALVES`` left and ``HALVES`` right halves give
``HALVES ** 2`` tables from ``2 * HALVES * ROWS`` MinHash values, where
separate tables would need ``HALVES ** 2 * 2 * ROWS``.  A pair of similarity s
meets in some table with probability ``(1 - (1 - s**ROWS)**HALVES) ** 2``,
0.9995 at 0.75.

Documents with equal sets are linked to their smallest ``doc_id`` first, and
only that one is searched.  Within a table key, documents are first compared
with two of its members only, so a key shared by a third of all documents adds
two pairs for each of them.  These are the smallest ``doc_id`` and the hub, which
shares most halves with others: copies of one text resemble it more than each
other.

Of these pairs the likeliest of each document is confirmed, then all that would
still join two groups.  Members of a key may resemble each other more than these
two, as texts made from one template do, so an exact search among all documents
that share a key then finds all pairs between the groups so far: with shingles
ordered from rare to frequent, two similar sets share one among their first.
What a template gives to all its texts comes last in that order.  Every pair is
confirmed on the full shingle sets before it links.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.components import connected_components
from ledgerflow.llm.hashing import SHINGLE_BITS, U64, mix, multipliers, shingle_sets, slices
from ledgerflow.llm.storage import settle

HALVES = 10
ROWS = 2
PERCENT = 75
#: Shingles are counted in this many slots; two in one slot only seem more frequent.
COUNT_BITS = 22
#: Bits of a set's parity sketch; more than that many shingles only weaken its bound.
PARITY_BITS = 4096


def _lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values.astype(np.int64)))


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    factors = multipliers(2 * HALVES * ROWS, seed=1)
    for batch in batches:
        for part in slices(batch.column("text")):
            ids, at = shingle_sets(part)
            size = np.diff(at)
            full = np.flatnonzero(size)
            halves = np.zeros((part.n, 2 * HALVES), np.uint64)
            prints = np.zeros((part.n, 2), np.uint64)
            if len(full):
                heads = at[:-1][full]
                for i, factor in enumerate(factors):
                    least = np.minimum.reduceat(ids * factor, heads)
                    halves[full, i // ROWS] = mix(halves[full, i // ROWS] * U64(3) + least)
                for i in range(2):
                    prints[full, i] = np.add.reduceat(mix(ids + U64(i + 1)), heads)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").slice(part.first, part.n),
                    pa.array(size.astype(np.int64)),
                    pa.array(prints[:, 0].view(np.int64)),
                    pa.array(prints[:, 1].view(np.int64)),
                    _lists(halves.ravel().view(np.int64), np.arange(part.n + 1) * 2 * HALVES),
                ],
                ["doc_id", "n_shingles", "print_a", "print_b", "halves"],
            )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch.column("text")):
            ids, at = shingle_sets(part)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(part.first, part.n), _lists(ids, at)], ["doc_id", "shingles"])


def _candidates(singles: DataFrame) -> DataFrame:
    """Pairs (a, b) of a document and the smallest member or hub of a table key it is in, with the number of such keys."""
    halves = settle(singles.select("doc_id", F.posexplode("halves").alias("i", "half")))
    # Two documents share a key only if they share both of its halves, so lone halves need no key.
    shared = settle(halves.groupBy("i", "half").agg(F.count("*").alias("n")).where("n > 1"))
    live = halves.join(shared, ["i", "half"]).groupBy("doc_id").agg(F.collect_list(F.struct("i", "half")).alias("h"), F.sum("n").alias("met"))
    left, right = (F.filter("h", lambda x: x["i"] < HALVES), F.filter("h", lambda x: x["i"] >= HALVES))
    keys = live.select("doc_id", "met", F.explode(left).alias("l"), right.alias("right")).select("doc_id", "met", "l", F.explode("right").alias("r"))
    keys = settle(keys.select("doc_id", "met", F.xxhash64("l.i", "r.i", "l.half", "r.half").alias("key")))
    hub = F.max_by("doc_id", F.struct("met", F.negative("doc_id"))).alias("hub")
    ends = settle(keys.groupBy("key").agg(F.min("doc_id").alias("low"), hub, F.count("*").alias("n")).where("n > 1"))
    pairs = keys.join(ends, "key").select("doc_id", F.explode(F.array("low", "hub")).alias("end")).where("doc_id <> end")
    return pairs.groupBy(F.greatest("doc_id", "end").alias("a"), F.least("doc_id", "end").alias("b")).agg(F.count("*").alias("keys"))


def _across(pairs: DataFrame, group: DataFrame) -> DataFrame:
    """The pairs whose documents are in different groups."""
    for side in "ab":
        pairs = pairs.join(group.select(F.col("node").alias(side), F.col("component").alias(f"of_{side}")), side, "left")
    return pairs.where(F.coalesce("of_a", "a") != F.coalesce("of_b", "b")).select("a", "b")


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    of = lambda side: sets.select(F.col("doc_id").alias(side), F.col("shingles").alias(f"set_{side}"))
    both = F.size(F.array_intersect("set_a", "set_b"))
    return pairs.join(of("a"), "a").join(of("b"), "b").where(100 * both >= PERCENT * (F.size("set_a") + F.size("set_b") - both)).select("a", "b")


def _slot(ids: np.ndarray) -> np.ndarray:
    return (ids >> U64(SHINGLE_BITS - COUNT_BITS)).astype(np.int64)


def _slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(slot, n): how many shingles of a partition fall into each slot."""
    counts = np.zeros(1 << COUNT_BITS, np.int64)
    for batch in batches:
        np.add.at(counts, _slot(batch.column("shingles").flatten().to_numpy().view(np.uint64)), 1)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["slot", "n"])


def _frequencies(sets: DataFrame) -> np.ndarray:
    found = sets.select("shingles").mapInArrow(_slots, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << COUNT_BITS, np.uint32)
    counts[found.column("slot").to_numpy()] = np.minimum(found.column("n").to_numpy(), (1 << 32) - 1)
    return counts


def _rarest(frequencies) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """(doc_id, part, size, rest, first, shingle) for the rarest shingles of each set.

    A set similar to one of at least its size shares a shingle marked ``first``
    with the rows of that one.  ``rest`` counts the shingles from this one on.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("shingles")
            ids, size = lists.flatten().to_numpy().view(np.uint64), lists.value_lengths().to_numpy().astype(np.int64)
            row, end = np.repeat(np.arange(len(size)), size), np.cumsum(size)
            n = frequencies.value[_slot(ids)]
            order = np.lexsort((ids, n, row))
            ids, n, size = ids[order], n[order], size[row]
            rest = end[row] - np.arange(len(row))
            use = (n > 1) & (100 * rest >= PERCENT * size)
            first = (100 + PERCENT) * rest >= 2 * PERCENT * size
            of = pa.array(row[use])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(of), batch.column("part").take(of), *(pa.array(x[use]) for x in (size, rest, first)), pa.array(ids[use].view(np.int64))],
                ["doc_id", "part", "size", "rest", "first", "shingle"],
            )

    return run


def _parities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, size, parity): each shingle flips one bit of its set's sketch."""
    for batch in batches:
        lists = batch.column("shingles")
        size = lists.value_lengths().to_numpy().astype(np.int64)
        bit = (mix(lists.flatten().to_numpy().view(np.uint64)) % U64(PARITY_BITS)).astype(np.int64)
        for first in range(0, len(size), 256):
            n, begin = size[first : first + 256], int(size[:first].sum())
            at = np.repeat(np.arange(len(n)), n) * PARITY_BITS + bit[begin : begin + int(n.sum())]
            odd = np.packbits(np.bincount(at, minlength=len(n) * PARITY_BITS).reshape(len(n), -1) & 1, axis=1)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, 256), pa.array(n), pa.array([x.tobytes() for x in odd], pa.binary())], ["doc_id", "size", "parity"])


def _near_enough(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Leave out pairs that differ in more bits, so in more shingles, than similar sets can."""
    for batch in batches:
        a, b = (np.frombuffer(b"".join(batch.column(f"parity_{x}").to_pylist()), np.uint64).reshape(-1, PARITY_BITS // 64) for x in "ab")
        size = batch.column("size_a").to_numpy() + batch.column("size_b").to_numpy()
        use = pa.array((100 + PERCENT) * np.bitwise_count(a ^ b).sum(axis=1, dtype=np.int64) <= (100 - PERCENT) * size)
        yield pa.RecordBatch.from_arrays([batch.column(x).filter(use) for x in "ab"], ["a", "b"])


def _promising(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose sketches do not rule them out."""
    parities = sets.mapInArrow(_parities, "doc_id long, size long, parity binary")
    of = lambda side: parities.select(F.col("doc_id").alias(side), F.col("size").alias(f"size_{side}"), F.col("parity").alias(f"parity_{side}"))
    return pairs.join(of("a"), "a").join(of("b"), "b").mapInArrow(_near_enough, "a long, b long")


def _between(sets: DataFrame, group: DataFrame) -> DataFrame:
    """All pairs (a, b) of different groups whose sets may be similar enough."""
    parts = sets.join(group.withColumnRenamed("node", "doc_id"), "doc_id", "left").select("doc_id", F.coalesce("component", "doc_id").alias("part"), "shingles")
    frequencies = sets.sparkSession.sparkContext.broadcast(_frequencies(sets))
    rows = settle(parts.mapInArrow(_rarest(frequencies), "doc_id long, part long, size long, rest long, first boolean, shingle long"))
    # Most rows of a frequent shingle belong to one group, within which no pair is wanted.
    main = rows.groupBy("shingle", "part").agg(F.count("*").alias("n")).groupBy("shingle").agg(F.max_by("part", "n").alias("main"), F.count("*").alias("parts"))
    others = rows.join(main.where("parts > 1"), "shingle").where("part <> main")
    x, y = others.alias("x"), rows.alias("y")
    met = (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.part") != F.col("y.part"))
    sided = F.expr("(x.size <= y.size and x.first) or (y.size <= x.size and y.first)")
    enough = (100 + PERCENT) * F.least("x.rest", "y.rest") >= PERCENT * (F.col("x.size") + F.col("y.size"))
    pairs = x.join(y, met & sided & enough).select(F.greatest("x.doc_id", "y.doc_id").alias("a"), F.least("x.doc_id", "y.doc_id").alias("b")).distinct()
    return settle(_promising(pairs, sets))


def near_duplicates(documents: DataFrame) -> DataFrame:
    """Assign every document to its group of near duplicates.

    ``documents`` has a unique ``doc_id`` and ``text``; other columns are
    ignored.  Words are runs of characters other than ASCII white space, with
    A-Z lower-cased; a text of fewer than five words has its whole sequence as
    its one shingle, and a null, empty or blank text links with nothing.

    Returns (doc_id, n_shingles, component_id, kept): the size of the shingle
    set, the smallest ``doc_id`` of the group and whether this is that
    document.  An empty table gives an empty result.
    """
    texts = documents.select("doc_id", "text")
    marks = settle(texts.mapInArrow(_signatures, "doc_id long, n_shingles long, print_a long, print_b long, halves array<long>"))
    same = ["n_shingles", "print_a", "print_b"]
    classes = settle(marks.where("n_shingles > 0").groupBy(*same).agg(F.min(F.struct("doc_id", "halves")).alias("first"), F.count("*").alias("n")))
    copies = marks.drop("halves").join(classes.where("n > 1").select(*same, F.col("first.doc_id").alias("b")), same)
    copies = settle(copies.select(F.col("doc_id").alias("a"), "b").where("a <> b"))

    pairs = settle(_candidates(classes.select("first.*")))
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = settle(texts.join(wanted, "doc_id").mapInArrow(_sets, "doc_id long, shingles array<long>"))
    # The pair that shares most keys is the likeliest link of a document; most others are then within one group.
    best = pairs.groupBy("a").agg(F.max_by("b", F.struct("keys", F.negative("b"))).alias("b"))
    links = settle(_confirmed(best, sets))
    group = settle(connected_components(links))
    # Groups that still belong together would meet in the search below with each of their members.
    links = links.unionByName(settle(_confirmed(_promising(_across(pairs, group), sets), sets)))
    group = settle(connected_components(links))
    more = _confirmed(_between(sets, group), sets)

    group = connected_components(copies.unionByName(links).unionByName(more))
    found = marks.select("doc_id", "n_shingles").join(group.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    label = F.coalesce("component", "doc_id")
    return found.select("doc_id", "n_shingles", label.alias("component_id"), (label == F.col("doc_id")).alias("kept"))
