"""Vectorised hashing of words, lines and shingles over Arrow text columns.

Texts arrive as Arrow batches and stay in their byte buffers: all functions
work on a *slice*, the concatenated UTF-8 bytes of some consecutive texts, so
that cost per text is a few array operations and memory is bounded by the
slice size (or by the longest single text, which is never cut).

A byte string ``b`` hashes to ``sum(TABLE[b[i]] * P**i) mod 2**64``, which one
running sum gives for every word or line of a slice at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U64 = np.uint64
SLICE_BYTES = 1 << 19
#: A slice holds fewer texts than this, so that (text, shingle) fits 64 bits.
SLICE_TEXTS = 1 << 14
SHINGLE_BITS = 50
SHINGLE_MASK = U64((1 << SHINGLE_BITS) - 1)

_RANDOM = np.random.Generator(np.random.PCG64(20240229))
_BYTES = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64)
_FOLDED = _BYTES.copy()
_FOLDED[65:91] = _BYTES[97:123]
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_ORDER = _RANDOM.integers(1, 1 << 63, 64, dtype=np.uint64) | U64(1)

#: Space, tab, line feed, vertical tab, form feed and carriage return.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(kind: str, n: int) -> np.ndarray:
    if len(_powers[kind]) < n:
        steps = np.full(max(n, SLICE_BYTES), _BASE if kind == "up" else _BASE_INVERSE, np.uint64)
        steps[0] = 1
        _powers[kind] = np.cumprod(steps, dtype=np.uint64)
    return _powers[kind][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> U64(33))
    x = x * U64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> U64(33))
    x = x * U64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> U64(33))


@dataclass
class Slice:
    """Consecutive texts ``first .. first + n`` of a batch; text i has the bytes ``offsets[i]:offsets[i + 1]``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def n(self) -> int:
        return len(self.offsets) - 1

    def spans(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and text of each maximal run of True that stays in one text."""
        if not len(inside):
            return (np.zeros(0, np.int64),) * 3
        opens = inside.copy()
        opens[1:] &= ~inside[:-1]
        closes = inside.copy()
        closes[:-1] &= ~inside[1:]
        at = self.offsets[:-1]
        at = at[at < len(inside)]
        opens[at] = inside[at]
        at = at[at > 0]
        closes[at - 1] = inside[at - 1]
        starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        return starts, ends, np.searchsorted(self.offsets, starts, "right") - 1

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and text of each word, a maximal run of bytes that are not white space."""
        return self.spans(~IS_SPACE[self.data])

    def hashes(self, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
        """One 64-bit hash for each byte range; ``fold_case`` reads A-Z as a-z."""
        n = len(self.data)
        total = np.zeros(n + 1, np.uint64)
        np.cumsum((_FOLDED if fold_case else _BYTES)[self.data] * _power("up", n), out=total[1:])
        return (total[ends] - total[starts]) * _power("down", n + 1)[starts]


def slices(texts: pa.Array) -> Iterator[Slice]:
    """Cut a text column into slices; null texts are empty."""
    if not len(texts):
        return
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    wide = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    ends = np.frombuffer(texts.buffers()[1], wide)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(ends, ends[first] + SLICE_BYTES, "right")) - 1
        last = min(max(last, first + 1), first + SLICE_TEXTS - 1, len(texts))
        yield Slice(first, data[ends[first] : ends[last]], ends[first : last + 1] - ends[first])
        first = last


def windows(word: np.ndarray, text: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each ``size`` consecutive words of one text, and the place of its first word."""
    found = np.zeros(max(len(word) - size + 1, 0), np.uint64)
    for j in range(size):
        found += word[j : j + len(found)] * _ORDER[j]
    whole = np.flatnonzero(text[: len(found)] == text[size - 1 :][: len(found)])
    return found[whole], whole


def shingles(part: Slice, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Shingle ids in reading order with the text of each.

    A shingle is ``size`` consecutive words with A-Z lower-cased.  A text of
    fewer words has one shingle, its whole sequence; one without words, none.
    """
    starts, ends, text = part.words()
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    word = mix(part.hashes(starts, ends, fold_case=True))
    count = np.bincount(text, minlength=part.n)
    begin = np.cumsum(count) - count
    ids, place = windows(word, text, size)
    owner = text[place]
    short = np.flatnonzero((count > 0) & (count < size))
    if len(short):
        few = count[short].astype(np.uint64) * _ORDER[size]
        for j in range(size - 1):
            at = np.minimum(begin[short] + j, len(word) - 1)
            few += np.where(j < count[short], word[at] * _ORDER[j], U64(0))
        order = np.argsort(np.concatenate([owner, short]), kind="stable")
        ids, owner = np.concatenate([ids, few])[order], np.concatenate([owner, short])[order]
    return mix(ids) & SHINGLE_MASK, owner


def shingle_sets(part: Slice, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle ids, sorted within each text, and the offset of each text's set."""
    ids, text = shingles(part, size)
    keys = np.sort((text.astype(np.uint64) << U64(SHINGLE_BITS)) | ids)
    if len(keys):
        keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])]
    sizes = np.bincount((keys >> U64(SHINGLE_BITS)).astype(np.int64), minlength=part.n)
    return keys & SHINGLE_MASK, np.concatenate([[0], np.cumsum(sizes)])


def multipliers(n: int, seed: int) -> np.ndarray:
    """Odd factors, one for each MinHash function: function i orders ids by ``id * factor[i] mod 2**64``."""
    return np.random.Generator(np.random.PCG64(seed)).integers(1, 1 << 63, n, dtype=np.uint64) * U64(2) + U64(1)
