"""Compress vectors to one byte for each of their parts (product quantisation).

Components become integers, so that results do not depend on the order in which
tasks add them up.  Every vector is cut into ``PARTS`` parts, and each part
position learns a codebook by k-means: a fixed number of rounds that assign all
parts to their nearest entries and move the entries to their means.

Each block of vectors builds a metric tree for each part position once, and all
rounds search these trees (see ``metric_tree``).  Only codebooks and their sums,
which have a fixed size, pass through the driver.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.metric_tree import build_tree, nearest_entries
from ledgerflow.llm.storage import settle

SCALE = 256
PARTS = 16
ENTRIES = 64
ROUNDS = 2
#: Vectors whose trees are built together.
BLOCK_VECTORS = 8192
#: Larger integers could overflow a squared distance.
MOST = 1 << 26


@dataclass
class VectorCodes:
    """``codes`` has (vec_id, label, code, error); ``codebooks[part][entry]`` are integer components."""

    codes: DataFrame
    codebooks: np.ndarray


def _integers(vectors: list, n: int) -> np.ndarray:
    """Scaled and rounded down, as (vector, part, position)."""
    found = np.floor(np.asarray(vectors, np.float64) * SCALE).reshape(n, PARTS, -1)
    if n and np.abs(found).max() > MOST:
        raise ValueError(f"components beyond {MOST // SCALE} cannot be compressed")
    return found.astype(np.int64)


def _plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(ids, labels, trees) of each block; ``trees`` has one metric tree for each part."""
    for batch in batches:
        for first in range(0, len(batch), BLOCK_VECTORS):
            block = batch.slice(first, BLOCK_VECTORS)
            n = len(block)
            parts = _integers(block.column("embedding").flatten().to_numpy(), n)
            trees = [build_tree(parts[:, i]) for i in range(PARTS)]
            lists = [pa.ListArray.from_arrays(pa.array([0, n], pa.int32()), block.column(x)) for x in ("vec_id", "label")]
            yield pa.RecordBatch.from_arrays([*lists, pa.array([pickle.dumps(trees)], pa.binary())], ["ids", "labels", "trees"])


def _trees(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, pa.Array, list]]:
    for batch in batches:
        for i in range(len(batch)):
            ids, labels = (batch.column(x)[i].values for x in ("ids", "labels"))
            yield ids, labels, pickle.loads(batch.column("trees")[i].as_py())


def _next_codebooks(blocks: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Assign all parts, then move every entry that has some to their mean, rounded down."""
    shared, size = blocks.sparkSession.sparkContext.broadcast(codebooks), codebooks.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros(size[:2], np.int64), np.zeros(size, np.int64)
        for _, _, trees in _trees(batches):
            for part, tree in enumerate(trees):
                _, n, s = nearest_entries(tree, shared.value[part])
                count[part] += n
                total[part] += s
        at = np.arange(total.size)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (at, np.repeat(count.ravel(), size[2]), total.ravel())], ["place", "n", "total"])

    exact = lambda c: F.sum(F.col(c).cast("decimal(38,0)")).alias(c)
    moved = codebooks.copy().ravel()
    for row in blocks.mapInArrow(sums, "place long, n long, total long").groupBy("place").agg(exact("n"), exact("total")).where("n > 0").collect():
        moved[row["place"]] = int(row["total"]) // int(row["n"])
    return moved.reshape(size)


def compress_vectors(vectors: DataFrame) -> VectorCodes:
    """Learn codebooks from all ``vectors`` and code every one of them.

    ``vectors`` has ``vec_id``, ``embedding`` (an array of numbers) and
    ``label``; other columns are ignored.  Rows whose embedding is null or holds
    null or non-finite components are left out.  The others have one length, a
    multiple of ``PARTS``.  Codebooks start with the parts of the ``ENTRIES``
    vectors of the smallest ids, of all vectors if there are fewer.

    In ``codes``, ``code`` has two hexadecimal digits for the entry of each part
    and ``error`` is the squared distance to these entries.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.select("vec_id", F.col("embedding").cast("array<double>"), F.col("label").cast("long")).where(finite)
    first = usable.orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(ENTRIES).collect()
    codebooks = np.swapaxes(_integers([r["embedding"] for r in first], len(first)), 0, 1) if first else np.zeros((PARTS, 0, 1), np.int64)
    blocks = settle(usable.mapInArrow(_plant, "ids array<long>, labels array<long>, trees binary"))
    for _ in range(ROUNDS):
        codebooks = _next_codebooks(blocks, codebooks)
    shared = vectors.sparkSession.sparkContext.broadcast(codebooks)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, labels, trees in _trees(batches):
            codes, error = np.zeros((len(ids), PARTS), np.uint8), np.zeros(len(ids), np.int64)
            for part, tree in enumerate(trees):
                entry, _, _ = nearest_entries(tree, shared.value[part])
                codes[tree.order, part] = entry
                error[tree.order] += ((tree.points - shared.value[part][entry]) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_arrays([ids, labels, pa.array([c.tobytes().hex() for c in codes]), pa.array(error)], ["vec_id", "label", "code", "error"])

    return VectorCodes(settle(blocks.mapInArrow(code, "vec_id long, label long, code string, error long")), codebooks)
