"""Counts that describe the form of a text, for many texts at once."""

from __future__ import annotations

import numpy as np

from ledgerflow.llm.hashing import SHINGLE_BITS, SHINGLE_MASK, U64, Slice, mix, windows

WINDOW = 5


def _table(characters: str) -> np.ndarray:
    found = np.zeros(256, bool)
    found[list(characters.encode("latin-1"))] = True
    return found


_SYMBOL = _table("#*$%&|<>")
_DIGIT = _table("0123456789")
_UPPER = _table("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_LOWER = _table("abcdefghijklmnopqrstuvwxyz")
_POINT = _table(".,;:!?'\"()-")
_LOUD = _table("!?")
#: All bytes of a character but its first.
_FURTHER = np.zeros(256, bool)
_FURTHER[0x80:0xC0] = True


def _distinct(text: np.ndarray, value: np.ndarray, n: int) -> np.ndarray:
    keys = np.unique((text.astype(np.uint64) << U64(SHINGLE_BITS)) | (mix(value) & SHINGLE_MASK))
    return np.bincount((keys >> U64(SHINGLE_BITS)).astype(np.int64), minlength=n)


def text_counts(part: Slice) -> dict[str, np.ndarray]:
    """Integer counts for each text of a slice.

    ``chars`` and ``word_chars`` are code points, in all and within words;
    ``words`` are runs without ASCII white space and ``distinct_words`` those
    that differ; ``lines`` have a word, and ``dup_lines`` equal an earlier line
    of the text; ``repeat_words`` lie in a window of five words that the text
    has more than once.  The rest count characters of a kind.
    """
    n, data = part.n, part.data
    total = lambda mask: np.diff(np.concatenate([[0], np.cumsum(mask)])[part.offsets])
    starts, ends, text = part.words()
    size = np.concatenate([[0], np.cumsum(~_FURTHER[data])])
    word = part.hashes(starts, ends)
    out = {
        "chars": np.diff(size[part.offsets]),
        "words": np.bincount(text, minlength=n),
        "word_chars": np.bincount(text, weights=size[ends] - size[starts], minlength=n).astype(np.int64),
        "distinct_words": _distinct(text, word, n),
    }
    for name, kind in (("symbols", _SYMBOL), ("digits", _DIGIT), ("upper", _UPPER), ("lower", _LOWER), ("points", _POINT), ("loud", _LOUD)):
        out[name] = total(kind[data])

    begin, end, owner = part.spans(data != 0x0A)
    filled = np.searchsorted(starts, end) > np.searchsorted(starts, begin)
    begin, end, owner = begin[filled], end[filled], owner[filled]
    out["lines"] = np.bincount(owner, minlength=n)
    out["dup_lines"] = out["lines"] - _distinct(owner, part.hashes(begin, end), n)

    value, place = windows(mix(word), text, WINDOW)
    keys = (text[place].astype(np.uint64) << U64(SHINGLE_BITS)) | (mix(value) & SHINGLE_MASK)
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    again = np.zeros(len(keys) + 1, bool)
    again[1:-1] = same if len(keys) else False
    again[:-2] |= same
    first = place[order[again[:-1]]]
    cover = np.zeros(len(word) + 1, np.int64)
    np.add.at(cover, first, 1)
    np.subtract.at(cover, first + WINDOW, 1)
    out["repeat_words"] = np.bincount(text[np.cumsum(cover[:-1]) > 0], minlength=n)
    return out
