"""Toxicity scores learnt from confirmed toxic examples and unlabelled text.

Nobody labels text as harmless at scale, so the classifier learns from
positives (P) and unlabelled text (U), in which a known share ``prior`` of
texts is toxic too.  Its risk treats U as negative and takes back what the
positives within U add to that:

    prior * loss(P, +) + max(0, loss(U, -) - prior * loss(P, -))

The second part estimates a loss and so cannot be negative.  Where it would
be, the model has begun to learn single texts by heart and the step goes the
other way (non-negative positive-unlabelled learning).

A text is described by which of some informative byte sequences of length 4 to
6 it contains, so inflected and disguised forms of a word count as well.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.hashing import U64, Slice, multipliers, slices
from ledgerflow.llm.storage import settle

LENGTHS = (4, 5, 6)
SLOT_BITS = 21
#: Texts of each kind that the classifier is fitted on, and the sequences it may use.
MAX_TEXTS = 6000
MAX_FEATURES = 8192

_FACTORS = multipliers(max(LENGTHS), seed=3)
_CODES = multipliers(256, seed=4)
_CODES[65:91] = _CODES[97:123]
_CODES[[0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = _CODES[0x20]


@dataclass
class ToxicityModel:
    """``weights`` has a value for each slot of a byte sequence, mostly 0."""

    weights: np.ndarray
    bias: float


def _sequences(part: Slice, chosen: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, slot) of the byte sequences of a slice; with ``chosen``, only slots marked there."""
    codes = _CODES[part.data]
    total = np.zeros(len(codes), np.uint64)
    ends = part.offsets[1:]
    found = []
    for n in range(1, min(max(LENGTHS), len(codes)) + 1):
        total[: len(codes) - n + 1] += codes[n - 1 :] * _FACTORS[n - 1]
        if n in LENGTHS:
            slot = ((total[: len(codes) - n + 1] * U64(0x9E3779B97F4A7C15)) >> U64(64 - SLOT_BITS)).astype(np.int64)
            at = np.arange(len(slot)) if chosen is None else np.flatnonzero(chosen[slot])
            text = np.searchsorted(part.offsets, at, "right") - 1
            inside = at + n <= ends[text]
            found.append((text[inside] << SLOT_BITS) | slot[at[inside]])
    keys = np.unique(np.concatenate(found)) if found else np.zeros(0, np.int64)
    return keys >> SLOT_BITS, keys & ((1 << SLOT_BITS) - 1)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, 1 << SLOT_BITS), np.int32)
    for batch in batches:
        toxic = batch.column("toxic").to_numpy(zero_copy_only=False).astype(np.int64)
        for part in slices(batch.column("text")):
            text, slot = _sequences(part)
            kind = toxic[part.first + text]
            for k in (0, 1):
                counts[k] += np.bincount(slot[kind == k], minlength=1 << SLOT_BITS).astype(np.int32)
    slot = np.flatnonzero(counts.any(axis=0))
    yield pa.RecordBatch.from_arrays([pa.array(slot), pa.array(counts[0, slot].astype(np.int64)), pa.array(counts[1, slot].astype(np.int64))], ["slot", "n_u", "n_p"])


def _fit(x: list[np.ndarray], toxic: np.ndarray, n_features: int, prior: float, steps: int = 600, rate: float = 0.05) -> tuple[np.ndarray, float]:
    """Minimise the risk over all texts at once with Adam; ``x`` lists the features of each text."""
    row = np.repeat(np.arange(len(x)), [len(r) for r in x])
    col = np.concatenate(x) if x else np.zeros(0, np.int64)
    w, m, v = (np.zeros(n_features + 1) for _ in range(3))
    w[-1] = -1.0
    n_p, n_u = max(toxic.sum(), 1), max((~toxic).sum(), 1)
    for step in range(1, steps + 1):
        z = np.bincount(row, weights=w[col], minlength=len(x)) + w[-1]
        positive = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        loss_negative = np.logaddexp(0, z)  # of calling a text harmless; its slope is ``positive``
        rest = loss_negative[~toxic].sum() / n_u - prior * loss_negative[toxic].sum() / n_p
        slope = np.where(toxic, -prior * positive / n_p, positive / n_u)
        slope = -slope if rest < 0 else slope + np.where(toxic, prior * (positive - 1) / n_p, 0)
        grad = np.append(np.bincount(col, weights=slope[row], minlength=n_features), slope.sum())
        grad[:-1] += 1e-5 * w[:-1]
        m, v = 0.9 * m + 0.1 * grad, 0.999 * v + 0.001 * grad**2
        w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return w[:-1], float(w[-1])


def train_toxicity(positives: DataFrame, unlabelled: DataFrame, prior: float) -> ToxicityModel:
    """Fit the classifier.

    ``positives`` and ``unlabelled`` have ``doc_id`` and ``text``.  At most
    ``MAX_TEXTS`` of each are used, those with the smallest hashes of
    ``doc_id``, so the model does not depend on partitioning.  ``prior`` is the
    share of toxic texts among the unlabelled.  Without positives, every text
    scores low.
    """
    pick = lambda df, toxic: df.select("doc_id", "text", F.lit(toxic).alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_TEXTS)
    texts = settle(pick(positives, True).unionByName(pick(unlabelled, False)).repartition(24, "doc_id"))
    n = {r["toxic"]: r["n"] for r in texts.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    weights = np.zeros(1 << SLOT_BITS, np.float32)
    if not n.get(True):
        return ToxicityModel(weights, -5.0)
    share_p, share_u = F.col("n_p") / n[True], F.col("n_u") / max(n.get(False, 0), 1)
    # How many standard errors a sequence is more frequent among positives than in unlabelled text.
    pooled = (F.col("n_p") + F.col("n_u") + 1) / (n[True] + n.get(False, 0) + 1)
    excess = (share_p - share_u) / F.sqrt(pooled * (1 / n[True] + 1 / max(n.get(False, 0), 1)))
    counts = texts.mapInArrow(_count, "slot long, n_u long, n_p long").groupBy("slot").agg(F.sum("n_u").alias("n_u"), F.sum("n_p").alias("n_p"))
    best = counts.where((excess > 4) & (share_p > 2.5 * share_u)).orderBy(excess.desc(), "slot").limit(MAX_FEATURES)
    slots = np.sort(np.array([r[0] for r in best.select("slot").collect()], np.int64))
    if not len(slots):
        return ToxicityModel(weights, -5.0)
    chosen = np.zeros(1 << SLOT_BITS, bool)
    chosen[slots] = True

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("text")):
                text, slot = _sequences(part, chosen)
                at = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=part.n))]).astype(np.int32)
                features = pa.ListArray.from_arrays(pa.array(at), pa.array(np.searchsorted(slots, slot)))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(part.first, part.n), batch.column("toxic").slice(part.first, part.n), features], ["doc_id", "toxic", "features"])

    rows = texts.mapInArrow(describe, "doc_id long, toxic boolean, features array<long>").orderBy("toxic", "doc_id").toArrow()
    features = [np.array(x, np.int64) for x in rows.column("features").to_pylist()]
    weights[slots], bias = _fit(features, rows.column("toxic").to_numpy().astype(bool), len(slots), prior)
    return ToxicityModel(weights, bias)


def _scores(part: Slice, model: ToxicityModel) -> np.ndarray:
    text, slot = _sequences(part, model.weights != 0)
    z = np.bincount(text, weights=model.weights[slot], minlength=part.n) + model.bias
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def drop_toxic(documents: DataFrame, model: ToxicityModel, limit: float) -> DataFrame:
    """The documents that score under ``limit``, with all their columns."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("text")):
                yield batch.slice(part.first, part.n).filter(pa.array(_scores(part, shared.value) < limit))

    return documents.mapInArrow(run, documents.schema)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score every whole text: (doc_id, score), 0 to 1, higher for likelier toxic.

    A null or empty text scores as one without any informative sequence.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("text")):
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(part.first, part.n), pa.array(_scores(part, shared.value))], ["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")
