"""Draw the documents that resemble a target text collection.

Each word falls into one of ``BUCKETS`` buckets.  A bucket's *gain* is the
logarithm of how much more frequent it is in the target than in the corpus, and
a document's weight is the mean gain of its words.  Adding Gumbel noise to the
weights and keeping the highest sums draws without replacement, in proportion
to the importance of each document.  The noise comes from ``doc_id`` alone, so a
draw can be repeated.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.radix_sort import radix_ranks
from ledgerflow.llm.storage import settle

BUCKETS = 10_000
#: Gains, weights and noise are whole thousandths.
UNIT = 1000
SEED = 2024
LEAST_WORDS = 20
PERCENT = 10

#: ASCII letters and digits and all characters beyond ASCII, in lower-cased UTF-8.
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


def _word_buckets(text: bytes | None) -> np.ndarray:
    words = _WORD.findall((text or b"").lower())
    return np.fromiter(map(crc32, words), np.int64, len(words)) % BUCKETS


def _texts(batch: pa.RecordBatch) -> Iterator[bytes | None]:
    return (t.as_py() for t in batch.column("text").cast(pa.large_binary()))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for text in _texts(batch):
            np.add.at(counts, _word_buckets(text), 1)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many words of the column ``text`` fall into each bucket."""
    counts = np.zeros(BUCKETS, np.int64)
    for row in texts.select("text").mapInArrow(_count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """The gain of each bucket from its counts in both collections."""
    all_s, all_t = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(UNIT * math.log((t + 1.0) * all_s / ((s + 1.0) * all_t))) for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def _noise(doc_id: int) -> int:
    h = int(hashlib.sha256(f"{SEED}:{doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-UNIT * math.log(-math.log((h + 0.5) / 4294967296)))


def resample(documents: DataFrame, target: DataFrame) -> DataFrame:
    """Score every document against ``target`` and draw ``PERCENT`` % of those with ``LEAST_WORDS`` words.

    ``documents`` has ``doc_id`` and ``text``, ``target`` has ``text``; other
    columns are ignored.  Words are runs of ASCII letters, digits and characters
    beyond ASCII, with A-Z lower-cased; a null text has none, and a text without
    words has the weight 0.

    Returns (doc_id, n_features, weight, score, rank) for every document:
    ``rank`` counts the drawn ones from 1, highest score first and ties by
    ``doc_id``, and is null for the others.  A document without ``doc_id`` has no
    score and is not drawn.
    """
    table = documents.sparkSession.sparkContext.broadcast(gains(bucket_counts(documents), bucket_counts(target)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_word_buckets(text) for text in _texts(batch)]
            size = [len(x) for x in found]
            weight = [int(table.value[x].sum()) // max(len(x), 1) for x in found]
            ids = batch.column("doc_id")
            sums = [None if i is None else w + _noise(i) for i, w in zip(ids.to_pylist(), weight)]
            yield pa.RecordBatch.from_arrays([ids, *(pa.array(x, pa.int64()) for x in (size, weight, sums))], ["doc_id", "n_features", "weight", "score"])

    scored = settle(documents.select("doc_id", "text").mapInArrow(score, "doc_id long, n_features long, weight long, score long"))
    long_enough = F.coalesce((F.col("n_features") >= LEAST_WORDS) & F.col("doc_id").isNotNull(), F.lit(False))
    ranked = radix_ranks(scored.where(long_enough), {"score": True, "doc_id": False})
    drawn = ranked.count() * PERCENT // 100
    rank = F.when(F.col("place") < drawn, F.col("place") + 1)
    others = scored.where(~long_enough).withColumn("rank", F.lit(None).cast("long"))
    return ranked.withColumn("rank", rank).drop("place").unionByName(others)
