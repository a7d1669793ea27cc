"""Remove every byte of a passage that already occurred earlier in the corpus.

A passage is any string of ``LENGTH`` bytes.  To compare all of them without
sending each one, strings are gathered by a key they carry within: the
smallest hash among their substrings of ``SEED`` bytes.  Equal strings have
equal keys, and neighbouring strings mostly share one, so a stretch of text
with one key is sent as a whole.  Stretches whose key occurs only once in the
corpus are never sent.  Each task first compares the stretches it has itself
and sends on only the first of equal strings.
"""

from __future__ import annotations


from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.bit_filter import bit_filter, is_set
from ledgerflow.llm.hashing import U64, Slice, mix, slices

LENGTH = 100
SEED = 32
#: Strings compared at once within a task.
AT_ONCE = 1_000_000

#: The low bits of a hash, in which its place is noted; places in one string differ by less.
_PLACE = U64((1 << 24) - 1)

Batches = Iterator[pa.RecordBatch]
_STRETCH = "doc_id long, key long, start long, text binary"


def _stretches(part: Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Key, first and last place of each run of strings that have their key at one place.

    Places are within the slice.  Of equal hashes the leftmost counts, so equal
    strings of a periodic text are in different runs and their key counts twice.
    """
    n = len(part.data)
    if n < LENGTH:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    at = np.arange(n - SEED + 1)
    seeds = mix(part.hashes(at, at + SEED))
    least = (seeds & ~_PLACE) | (at.astype(np.uint64) & _PLACE)
    wide = 1
    while wide * 2 <= LENGTH - SEED + 1:
        least, wide = np.minimum(least[:-wide], least[wide:]), wide * 2
    if rest := LENGTH - SEED + 1 - wide:
        least = np.minimum(least[:-rest], least[rest:])
    text = np.repeat(np.arange(part.n), np.diff(part.offsets))
    inside = np.flatnonzero(text[: len(least)] == text[LENGTH - 1 :])
    if not len(inside):
        return np.zeros(0, np.uint64), inside, inside
    breaks = (np.diff(inside) > 1) | (np.diff(least[inside]) != 0)
    heads = np.concatenate([[0], np.flatnonzero(breaks) + 1])
    first = inside[heads]
    ahead = (least[first] - first.astype(np.uint64)) & _PLACE
    return seeds[first + ahead.astype(np.int64)], first, inside[np.append(heads[1:], len(inside)) - 1]


def _keys(batches: Batches) -> Batches:
    for batch in batches:
        for part in slices(batch.column("text")):
            key, n = np.unique(_stretches(part)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(n)], ["value", "n"])


def _compare(rows: pa.Table) -> pa.RecordBatch:
    """Split stretches into those of first strings, with their text, and those of later ones, without.

    The last place of a stretch of later strings is given by ``key``.
    """
    rows = rows.sort_by([("doc_id", "ascending"), ("start", "ascending")]).combine_chunks()
    doc, key, start = (rows.column(x).to_numpy() for x in ("doc_id", "key", "start"))
    texts = rows.column("text").combine_chunks() if isinstance(rows.column("text"), pa.ChunkedArray) else rows.column("text")
    texts = texts.chunk(0) if isinstance(texts, pa.ChunkedArray) else texts
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    count = np.diff(offsets) - LENGTH + 1
    row = np.repeat(np.arange(len(count)), count)
    place = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    begin = offsets[row] + place
    value = Slice(0, data, offsets).hashes(begin, begin + LENGTH)
    order = np.argsort(value, kind="stable")
    later = np.zeros(len(value), bool)
    later[order[1:]] = value[order[1:]] == value[order[:-1]]
    heads = np.flatnonzero(np.concatenate([[True], (later[1:] != later[:-1]) | (row[1:] != row[:-1])]))
    ends = np.append(heads[1:], len(row)) - 1
    owner, again = row[heads], later[heads]
    first = start[owner] + place[heads]
    raw = data.tobytes()
    kept = [None if gone else raw[a : b + LENGTH] for gone, a, b in zip(again.tolist(), begin[heads].tolist(), begin[ends].tolist())]
    mark = np.where(again, first + ends - heads, key[owner])
    return pa.RecordBatch.from_arrays([pa.array(doc[owner]), pa.array(mark), pa.array(first), pa.array(kept, pa.binary())], ["doc_id", "key", "start", "text"])


def _repeated(bits) -> Callable[[Batches], Batches]:
    """The stretches of which the key repeats, compared with the others of the same task."""

    def run(batches: Batches) -> Batches:
        held, strings = [], 0
        for batch in batches:
            for part in slices(batch.column("text")):
                key, first, last = _stretches(part)
                use = is_set(bits.value, key)
                key, first, last = key[use], first[use], last[use]
                if not len(key):
                    continue
                text, raw = np.searchsorted(part.offsets, first, "right") - 1, part.data.tobytes()
                cut = [raw[a : b + LENGTH] for a, b in zip(first.tolist(), last.tolist())]
                ids = batch.column("doc_id").take(pa.array(text + part.first))
                held.append(pa.table({"doc_id": ids, "key": key.view(np.int64), "start": first - part.offsets[text], "text": pa.array(cut, pa.binary())}))
                strings += int((last - first + 1).sum())
                if strings >= AT_ONCE:
                    yield _compare(pa.concat_tables(held))
                    held, strings = [], 0
        if held:
            yield _compare(pa.concat_tables(held))

    return run


def _later(batches: Batches) -> Batches:
    """Compare stretches that come sorted by key, all of a key together; those without text pass."""
    held: list[pa.Table] = []
    size = 0
    for batch in batches:
        told = pc.is_null(batch.column("text"))
        yield batch.filter(told)
        table = pa.Table.from_batches([batch.filter(pc.invert(told))])
        if not len(table):
            continue
        if size >= AT_ONCE * 4:
            # The batch may go on with the last key, which then stays with it.
            key = table.column("key").to_numpy()
            split = int(np.searchsorted(key, key[0], "right"))
            if split < len(key):
                yield _compare(pa.concat_tables([*held, table.slice(0, split)]))
                held, size, table = [], 0, table.slice(split)
        held.append(table)
        size += table.nbytes
    if held and sum(map(len, held)):
        yield _compare(pa.concat_tables(held))


def _removed(batches: Batches) -> Batches:
    for batch in batches:
        rows = {"n_bytes": [], "n_removed": [], "n_spans": [], "kept": []}
        for text, spans in zip(batch.column("text"), batch.column("spans")):
            raw = (text.as_py() or "").encode()
            parts, at, removed, runs = [], 0, 0, 0
            end = -1
            for span in sorted((s["start"], s["last"] + LENGTH) for s in spans.as_py() or ()):
                if span[0] > end:
                    parts.append(raw[at : span[0]])
                    runs, end = runs + 1, span[0]
                if span[1] > end:
                    removed, end = removed + span[1] - end, span[1]
                    at = end
            parts.append(raw[at:])
            for name, value in zip(rows, (len(raw), removed, runs, b"".join(parts))):
                rows[name].append(value)
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(v, t) for v, t in zip(rows.values(), kinds))], ["doc_id", *rows])


def repeated_spans(documents: DataFrame) -> DataFrame:
    """Where strings of ``LENGTH`` bytes start that also start earlier: (doc_id, start, last).

    Earlier is a smaller ``doc_id``, or an earlier start in the same document.
    Places count UTF-8 bytes; spans may touch or overlap.
    """
    texts = documents.select("doc_id", "text")
    keys = texts.mapInArrow(_keys, "value long, n long").groupBy("value").agg(F.sum("n").alias("n")).where("n > 1")
    bits = documents.sparkSession.sparkContext.broadcast(bit_filter(keys))
    own = texts.mapInArrow(_repeated(bits), _STRETCH).repartition("key").sortWithinPartitions("key")
    return own.mapInArrow(_later, _STRETCH).where("text is null").select("doc_id", "start", F.col("key").alias("last"))


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """The bytes of each text that are no part of a repeated passage.

    ``doc_id`` is unique.  Returns (doc_id, n_bytes, n_removed, n_spans, kept);
    ``n_spans`` counts the maximal removed runs and ``kept`` joins the
    remaining bytes.  A null text is empty.
    """
    spans = repeated_spans(documents).groupBy("doc_id").agg(F.collect_list(F.struct("start", "last")).alias("spans"))
    joined = documents.select("doc_id", "text").join(spans, "doc_id", "left")
    return joined.mapInArrow(_removed, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
