"""A quality classifier over document statistics: gradient-boosted trees on histograms.

Each tree has ``DEPTH`` levels and is stored level by level in flat arrays, so
scoring moves all texts of a batch down one level with a few array reads.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.hashing import slices
from ledgerflow.llm.statistics import text_counts

DEPTH = 4
TREES = 60
BINS = 64
RATE = 0.15
#: Labelled texts the trees are fitted on.
MAX_TEXTS = 30_000

FEATURES = ["log_words", "word_length", "distinct_words", "repeat_words", "dup_lines", "words_per_line", "symbols", "digits", "upper", "points", "loud", "other"]


@dataclass
class Trees:
    """Node i of a tree has the children 2i + 1 and 2i + 2; ``leaf`` has the values below the last level."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    start: float

    def predict(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of features."""
        total, rows = np.full(len(x), self.start), np.arange(len(x))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(x), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - (2**DEPTH - 1)]
        return 1 / (1 + np.exp(-total))


def fit_trees(x: np.ndarray, y: np.ndarray) -> Trees:
    """Boost ``TREES`` trees on the logistic loss.  With one kind of label only, every score is near that label."""
    n, width = x.shape
    share = np.clip(y.mean() if n else 0.5, 0.001, 0.999)
    nodes = 2**DEPTH - 1
    trees = Trees(np.zeros((TREES, nodes), np.int64), np.full((TREES, nodes), np.inf), np.zeros((TREES, nodes + 1)), float(np.log(share / (1 - share))))
    if not n:
        return trees
    edges = [np.unique(np.quantile(x[:, j], np.linspace(0, 1, BINS + 1)[1:-1])) for j in range(width)]
    binned = np.stack([np.searchsorted(e, x[:, j]) for j, e in enumerate(edges)], axis=1)
    total = np.full(n, trees.start)
    for t in range(TREES):
        p = 1 / (1 + np.exp(-total))
        slope, bend = p - y, p * (1 - p)
        node = np.zeros(n, np.int64)
        for level in range(DEPTH):
            first, count = 2**level - 1, 2**level
            best = np.full(count, 1e-6)
            for j in range(width):
                at = (node - first) * BINS + binned[:, j]
                g, h = (np.cumsum(np.bincount(at, weights=v, minlength=count * BINS).reshape(count, BINS), axis=1) for v in (slope, bend))
                gain = g**2 / (h + 1) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + 1) - g[:, -1:] ** 2 / (h[:, -1:] + 1)
                gain = gain[:, : len(edges[j])]
                if not gain.shape[1]:
                    continue
                cut = gain.argmax(axis=1)
                better = np.flatnonzero(gain[np.arange(count), cut] > best)
                best[better] = gain[better, cut[better]]
                trees.feature[t, first + better] = j
                trees.threshold[t, first + better] = edges[j][cut[better]]
            node = 2 * node + 1 + (x[np.arange(n), trees.feature[t, node]] > trees.threshold[t, node])
        end = node - nodes
        g, h = (np.bincount(end, weights=v, minlength=nodes + 1) for v in (slope, bend))
        trees.leaf[t] = -RATE * g / (h + 1)
        total += trees.leaf[t, end]
    return trees


def _features(counts: dict[str, np.ndarray]) -> np.ndarray:
    c = {k: v.astype(float) for k, v in counts.items()}
    words, chars, lines = (np.maximum(c[k], 1) for k in ("words", "word_chars", "lines"))
    letters = c["upper"] + c["lower"]
    other = c["word_chars"] - letters - c["digits"] - c["points"] - c["symbols"]
    columns = [np.log1p(c["words"]), c["word_chars"] / words, c["distinct_words"] / words, c["repeat_words"] / words, c["dup_lines"] / lines, c["words"] / lines]
    columns += [c["symbols"] / chars, c["digits"] / chars, c["upper"] / np.maximum(letters, 1), c["points"] / chars, c["loud"] / chars, other / chars]
    return np.stack(columns, axis=1)


def describe_texts(documents: DataFrame) -> DataFrame:
    """The statistics of every whole text: (doc_id, features); null texts count as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("text")):
                values = _features(text_counts(part)).astype(np.float32)
                at = pa.array(np.arange(part.n + 1, dtype=np.int32) * len(FEATURES))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(part.first, part.n), pa.ListArray.from_arrays(at, pa.array(values.ravel()))], ["doc_id", "features"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, features array<float>")


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(FEATURES)).astype(np.float64)


def train_quality(described: DataFrame, labels: DataFrame) -> Trees:
    """Fit trees to ``labels`` (doc_id, quality); null labels are left out.

    At most ``MAX_TEXTS`` rows are used, those with the smallest hashes of ``doc_id``.
    """
    known = described.join(labels.where("quality is not null").select("doc_id", "quality"), "doc_id")
    rows = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_TEXTS).select("features", F.col("quality").cast("double")).toArrow()
    return fit_trees(_matrix(rows.column("features")), rows.column("quality").to_numpy())


def score_quality(described: DataFrame, trees: Trees) -> DataFrame:
    """Score described texts: (doc_id, score), 0 to 1, higher for likelier good."""
    shared = described.sparkSession.sparkContext.broadcast(trees)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(shared.value.predict(_matrix(batch.column("features"))))], ["doc_id", "score"])

    return described.select("doc_id", "features").mapInArrow(run, "doc_id long, score double")
