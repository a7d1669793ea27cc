"""Near-duplicate groups of documents by SimHash, met in the middle.

Two fingerprints that differ in at most ``RADIUS`` bits have a value between
them that differs from each in at most half as many.  So every distinct
fingerprint emits all *variants* within ``HALF`` bits of itself, and two that
emit the same one are linked.  The reverse holds too: whatever shares a variant
is within ``RADIUS`` bits of each other.

A fingerprint has 2,081 variants, too many to shuffle one by one.  They are
dealt by their first bits, their *stem*, instead: one row for each stem among a
fingerprint's variants, from which a task makes the variants of that stem
itself.  A stem with more than ``MOST_VARIANTS`` of them is split by the next
bits, as often as it takes; as distinct fingerprints lie within ``HALF`` bits of
one value at most 2,081 times, every group of copies can be split that way.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ledgerflow.llm.components import connected_components
from ledgerflow.llm.hashing import U64
from ledgerflow.llm.storage import settle

SHINGLE_WORDS = 4
SEED = 42
BITS = 64
RADIUS = 4
HALF = RADIUS // 2
#: Bits by which a stem grows when it has too many variants for one task.
STEM_BITS = 7
MOST_VARIANTS = 1 << 24

_hash = partial(xxh64_intdigest, seed=SEED)


def fingerprint(text: bytes | None) -> int:
    """The SimHash of a UTF-8 text; 0 if it has no words.

    A bit is set if it is set in more than half of the shingles' hashes.
    """
    words = (text or b"").lower().split()  # both know only ASCII letters and white space
    n = max(len(words) - SHINGLE_WORDS + 1, min(len(words), 1))
    votes = np.zeros(BITS, np.int64)
    for first in range(0, n, 1 << 16):
        places = range(first, min(first + (1 << 16), n))
        hashes = np.fromiter((_hash(b" ".join(words[i : i + SHINGLE_WORDS])) for i in places), np.uint64, len(places))
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > n, bitorder="little").view(np.uint64)[0])


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text").cast(pa.large_binary())
        found = np.array([fingerprint(t.as_py()) for t in texts], np.uint64)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "print"])


def masks(bits: range, flips: int) -> np.ndarray:
    """All values with at most ``flips`` bits set, all of them among ``bits``."""
    return np.array([sum(1 << b for b in chosen) for n in range(flips + 1) for chosen in combinations(bits, n)], np.uint64)


def roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest of the nodes 0 to n - 1 that each one reaches over the edges (a, b)."""
    root = np.arange(n)
    while True:
        low, new = np.minimum(root[a], root[b]), root.copy()
        for end in (root[a], root[b]):
            np.minimum.at(new, end, low)
        while (new != new[new]).any():
            new = new[new]
        if (new == root).all():
            return root
        root = new


def _within_stem(free: int) -> Callable[[pa.Table], pa.Table]:
    """Links among the fingerprints of one stem, of which ``free`` bits are open.

    Gives each fingerprint that shares a variant with a smaller one a link to
    the smallest it is connected with here.
    """
    low = U64((1 << free) - 1)
    open_masks = [masks(range(free), left) for left in range(HALF + 1)]

    def run(rows: pa.Table) -> pa.Table:
        prints, flips = (rows.column(x).to_numpy() for x in ("print", "flips"))
        order = np.lexsort((prints, flips))
        prints, flips = prints[order].view(np.uint64), flips[order]
        of = [prints[flips == left] for left in range(HALF + 1)]
        variants = np.concatenate([((p & low)[:, None] ^ m).ravel() for p, m in zip(of, open_masks)])
        repeated = np.sort(variants)
        repeated = np.unique(repeated[1:][repeated[1:] == repeated[:-1]])
        # Few variants repeat, so most are put aside by a small table before the exact look-up.
        slot = lambda values: (values * U64(0x9E3779B97F4A7C15)) >> U64(BITS - 20)
        marked = np.zeros(1 << 20, bool)
        marked[slot(repeated)] = True
        at = np.flatnonzero(marked[slot(variants)])
        order = np.argsort(variants[at], kind="stable")
        at, value = at[order], variants[at[order]]
        emitted = np.cumsum([len(p) * len(m) for p, m in zip(of, open_masks)])
        group = np.searchsorted(emitted, at, "right")
        sizes, before = np.array([len(m) for m in open_masks]), np.cumsum([0, *map(len, of)])
        owner = before[group] + (at - np.concatenate([[0], emitted])[group]) // sizes[group]
        same = np.flatnonzero(value[1:] == value[:-1])
        a, b = owner[same], owner[same + 1]
        near = np.bitwise_count(prints[a] ^ prints[b]) <= RADIUS
        root = roots(len(prints), a[near], b[near])
        linked = np.flatnonzero(root != np.arange(len(root)))
        return pa.table({"a": prints[linked].view(np.int64), "b": prints[root[linked]].view(np.int64)})

    return run


def _links(prints: DataFrame) -> DataFrame:
    """Edges (a, b) that connect all fingerprints within ``RADIUS`` bits of each other."""
    links, depth = [], 0
    rows = prints.select("print", F.lit(0).cast("long").alias("stem"), F.lit(HALF).alias("flips"))
    while True:
        # The stems take on the next bits, unchanged or with as many flips as are left.
        depth += STEM_BITS
        free = BITS - depth
        step = range(free, free + STEM_BITS)
        signed = [(int(m.view(np.int64)), int(m).bit_count()) for m in masks(step, HALF)]
        choices = F.array(*[F.struct(F.lit(m).cast("long").alias("mask"), F.lit(n).alias("n")) for m, n in signed])
        own = F.col("print").bitwiseAND(int(np.uint64(sum(1 << b for b in step)).view(np.int64)))
        grown = rows.select("print", "stem", "flips", F.explode(choices).alias("c")).where("c.n <= flips")
        rows = grown.select("print", F.col("stem").bitwiseOR(own.bitwiseXOR(F.col("c.mask"))).alias("stem"), (F.col("flips") - F.col("c.n")).alias("flips"))

        n_variants = F.element_at(F.array(*[F.lit(len(masks(range(free), left))) for left in range(HALF + 1)]), F.col("flips") + 1)
        sizes = settle(rows.groupBy("stem").agg(F.count("*").alias("n"), F.sum(n_variants).alias("variants")).where("n > 1").drop("n"))
        fits = F.col("variants") <= MOST_VARIANTS
        ready = rows.join(sizes.where(fits), "stem").select("stem", "print", "flips")
        links.append(settle(ready.groupBy("stem").applyInArrow(_within_stem(free), "a long, b long")))
        if sizes.where(~fits).isEmpty():
            break
        rows = settle(rows.join(sizes.where(~fits), "stem").drop("variants"))
    found = links[0]
    for more in links[1:]:
        found = found.unionByName(more)
    return found


def simhash_groups(documents: DataFrame) -> DataFrame:
    """Assign every document to its group of similar fingerprints.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored.  Words
    are runs of characters other than ASCII white space, with A-Z lower-cased.
    Shingles are ``SHINGLE_WORDS`` words joined by a space, repeats included; a
    text of fewer words is one shingle.  Texts without words, null ones
    included, have the fingerprint 0 and are linked like any others.

    Returns (doc_id, print, component_id): the 64 bits of the fingerprint as a
    long, and the smallest ``doc_id`` of the group.  Rows of one text share a
    group even if their ``doc_id`` repeats or is null.
    """
    marks = settle(documents.select("doc_id", "text").mapInArrow(_fingerprints, "doc_id long, print long"))
    prints = settle(marks.groupBy("print").agg(F.min("doc_id").alias("first")))
    group = settle(connected_components(_links(prints)).withColumnRenamed("node", "print"))
    least = group.join(prints, "print").groupBy("component").agg(F.min("first").alias("least"))
    named = prints.join(group.join(least, "component"), "print", "left").select("print", F.coalesce("least", "first").alias("component_id"))
    return marks.join(named, "print").select("doc_id", "print", "component_id")
