"""Find benchmark items inside training documents.

An item of 40 shingles inside a document of 20,000 has a tiny Jaccard
similarity to the whole document, so MinHash of whole texts cannot find it.
Items are therefore partitioned by size: an item of up to ``2**c`` shingles is
compared with tiles of ``2**c`` consecutive shingles, which it fills or straddles.
Tile minima of one size class are minima of the class below, so all classes
together cost one pass over a document.  One shared MinHash value makes a
candidate.  With an item contained to 0.75, in one or two tiles, all
``HASHES`` values miss with a probability under one in a million.  Items of up
to ``FEW`` shingles are too small beside a tile for that; every document that
shares a shingle with one is a candidate.

Candidates are verified by counting the item's shingles in the whole document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.bit_filter import bit_filter, is_set
from ledgerflow.llm.hashing import U64, mix, multipliers, shingle_sets, shingles, slices
from ledgerflow.llm.storage import settle

HASHES = 48
SMALLEST = 4  # items of up to 16 shingles share the first size class
FEW = 8
PERCENT = 75

Batches = Iterator[pa.RecordBatch]


def _keys(values: np.ndarray, hash_number: int, size_class: int | np.ndarray) -> np.ndarray:
    return mix(values + np.asarray(size_class).astype(np.uint64) * U64(1_000_003) + U64(hash_number))


def _item_rows(batches: Batches) -> Batches:
    """(item_id, size, is_key, value): the MinHash keys and the shingles of each item."""
    factors = multipliers(HASHES, seed=2)
    for batch in batches:
        for part in slices(batch.column("text")):
            ids, at = shingle_sets(part)
            size = np.diff(at)
            full = np.flatnonzero(size)
            if not len(full):
                continue
            level = np.maximum(np.ceil(np.log2(size[full])).astype(np.int64), SMALLEST)
            keys = [_keys(np.minimum.reduceat(ids * f, at[:-1][full]), i, level) for i, f in enumerate(factors)]
            row = np.concatenate([np.tile(full, HASHES), np.repeat(np.arange(part.n), size)])
            values = np.concatenate([*keys, ids]).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("item_id").take(pa.array(row + part.first)), pa.array(size[row].astype(np.int64)), pa.array(np.arange(len(row)) < HASHES * len(full)), pa.array(values)],
                ["item_id", "size", "is_key", "value"],
            )


def _search(key_bits, shingle_bits, levels: list[int]) -> Callable[[Batches], Batches]:
    """(doc_id, is_key, value) for all tile keys and shingles that an item may have too."""

    def search(batches: Batches) -> Batches:
        factors = multipliers(HASHES, seed=2)
        for batch in batches:
            for part in slices(batch.column("text")):
                ids, text = shingles(part)
                known = is_set(shingle_bits.value, ids)
                # A document that shares no shingle with any item has no candidate.
                use = np.bincount(text[known], minlength=part.n) > 0
                ids, text, known = (x[use[text]] for x in (ids, text, known))
                if not len(ids):
                    continue
                size = np.bincount(text, minlength=part.n)
                begin = np.cumsum(size) - size
                place = np.arange(len(ids)) - begin[text]
                found = [(text[known], np.zeros(int(known.sum()), bool), ids[known])]
                for i, factor in enumerate(factors):
                    least, tile, owner = ids * factor, place, text
                    done = 0
                    for level in levels:
                        tile, done = tile >> (level - done), level
                        heads = np.flatnonzero(np.concatenate([[True], (tile[1:] != tile[:-1]) | (owner[1:] != owner[:-1])]))
                        least, tile, owner = np.minimum.reduceat(least, heads), tile[heads], owner[heads]
                        keys = _keys(least, i, level)
                        hit = is_set(key_bits.value, keys)
                        found.append((owner[hit], np.ones(int(hit.sum()), bool), keys[hit]))
                row, is_key, value = (np.concatenate(x) for x in zip(*found))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(row + part.first)), pa.array(is_key), pa.array(value.view(np.int64))], ["doc_id", "is_key", "value"]
                )

    return search


def find_contained(documents: DataFrame, items: DataFrame) -> DataFrame:
    """Find the items of which a document holds at least 75 % of the distinct shingles.

    ``documents`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``; other columns are ignored.  Shingles are five words with A-Z
    lower-cased.  An item of fewer than five words has its whole sequence as
    its one shingle, which only a document of just these words has.  Null,
    empty and blank texts match nothing; rows with a null ``item_id`` are
    left out, and items that repeat an id count as one item with all their
    shingles.

    Returns (doc_id, item_id, n_shared, n_item), one row for each pair found.
    """
    spark = documents.sparkSession
    index = settle(items.where("item_id is not null").select("item_id", "text").mapInArrow(_item_rows, "item_id long, size long, is_key boolean, value long"))
    of_item, keys = index.where("not is_key").select("item_id", "value").distinct(), index.where("is_key")
    longest = index.agg(F.max("size")).first()[0] or 1
    levels = list(range(SMALLEST, max(SMALLEST, (longest - 1).bit_length()) + 1))
    bits = [spark.sparkContext.broadcast(bit_filter(x)) for x in (keys, of_item)]
    found = settle(documents.select("doc_id", "text").mapInArrow(_search(*bits, levels), "doc_id long, is_key boolean, value long").distinct())

    candidates = found.where("is_key").join(keys.select("item_id", "value"), "value").select("doc_id", "item_id").distinct()
    shared = found.where("not is_key").join(of_item, "value").groupBy("doc_id", "item_id").agg(F.count("*").alias("n_shared"))
    sizes = of_item.groupBy("item_id").agg(F.count("*").alias("n_item"))
    held = shared.join(sizes, "item_id").where(100 * F.col("n_shared") >= PERCENT * F.col("n_item"))
    met = held.join(candidates.withColumn("met", F.lit(True)), ["doc_id", "item_id"], "left").where((F.col("n_item") <= FEW) | F.col("met"))
    return met.select("doc_id", "item_id", "n_shared", "n_item")
