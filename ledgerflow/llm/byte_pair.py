"""Byte-level BPE encoding and decoding with a given rank file.

The ids equal those of merging byte pairs by rank, found in linear time.  An
Aho-Corasick automaton over the vocabulary (bytes mapped to Latin-1
characters) gives the tokens that start at each place of a piece.  Encoding
takes the longest one, and a shorter one or an earlier place when a token
cannot follow the one before it.  Two tokens can be neighbours if merging the
bytes of both gives exactly these two, which is remembered for each pair.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Callable, Iterator
from struct import pack

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

#: How texts are cut into pieces before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A worker remembers the ids of this many pieces, then starts anew.
REMEMBERED = 300_000
_NEVER = 1 << 60


class BytePairEncoder:
    """Encoder and decoder for ranks read from lines of base64 token and rank."""

    def __init__(self, lines: bytes):
        self.rank = {base64.b64decode(a): int(b) for a, b in (x.split() for x in lines.splitlines() if x.strip())}
        self.token = {rank: token for token, rank in self.rank.items()}
        self.finder = ahocorasick.Automaton()
        for token, rank in self.rank.items():
            self.finder.add_word(token.decode("latin-1"), (len(token), rank))
        self.finder.make_automaton()
        self.neighbours: dict[tuple[int, int], bool] = {}
        self.prefix: dict[int, tuple[int, int] | None] = {}
        self.known: dict[str, bytes] = {}
        self.chunks: dict[str, bytes] = {}

    def _can_follow(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both tokens ends with exactly these two.

        Merges inside either token come in the same order whatever stands
        around them, so a row of tokens of which each can follow the one
        before it is what merging the whole piece gives.
        """
        if (found := self.neighbours.get((left, right))) is None:
            a, b = self.token[left], self.token[right]
            border, ends = len(a), [*range(1, len(a) + len(b) + 1)]
            both, rank, found = a + b, self.rank, True
            ranks = [rank.get(both[i : i + 2], _NEVER) for i in range(len(both) - 1)]
            while found and (least := min(ranks)) < _NEVER:
                i = ranks.index(least)
                found = ends[i] != border
                del ends[i], ranks[i]
                begin = ends[i - 1] if i else 0
                if i < len(ranks):
                    ranks[i] = rank.get(both[begin : ends[i + 1]], _NEVER)
                if i:
                    ranks[i - 1] = rank.get(both[ends[i - 2] if i > 1 else 0 : ends[i]], _NEVER)
                if not ranks:
                    break
            if len(self.neighbours) >= REMEMBERED:
                self.neighbours.clear()
            self.neighbours[left, right] = found
        return found

    def _shorter(self, rank: int) -> tuple[int, int] | None:
        """Size and rank of the longest token that a token starts with, besides itself."""
        if rank not in self.prefix:
            token = self.token[rank]
            self.prefix[rank] = next(((n, self.rank[token[:n]]) for n in range(len(token) - 1, 0, -1) if token[:n] in self.rank), None)
        return self.prefix[rank]

    def _backtrack(self, piece: bytes) -> list[int]:
        """The ids of a piece that is no token itself."""
        end, follows, prefix = len(piece), self.neighbours, self.prefix
        best: list[tuple[int, int] | None] = [None] * end + [(0, 0)]  # what to try next at each place
        for last, found in self.finder.iter(piece.decode("latin-1")):
            best[last - found[0] + 1] = found  # longer ones come later
        ids: list[int] = []
        sizes: list[int] = []
        at = 0
        while at < end:
            while found := best[at]:
                size, rank = found
                best[at] = prefix[rank] if rank in prefix else self._shorter(rank)
                if best[at + size]:
                    if ids and not (follows[pair] if (pair := (ids[-1], rank)) in follows else self._can_follow(*pair)):
                        continue
                    ids.append(rank)
                    sizes.append(size)
                    at += size
                    break
            else:  # no way on from here, whatever comes before
                if not ids:
                    raise ValueError("the vocabulary lacks a single byte")
                ids.pop()
                at -= sizes.pop()
        return ids

    def piece(self, text: str) -> bytes:
        """The ids of one piece as little-endian unsigned 32-bit integers."""
        if (found := self.known.get(text)) is None:
            raw = text.encode()
            whole = self.rank.get(raw)
            ids = [whole] if whole is not None else self._backtrack(raw)
            found = pack(f"<{len(ids)}I", *ids)
            if len(self.known) >= REMEMBERED:
                self.known.clear()
            self.known[text] = found
        return found

    def chunk(self, text: str) -> bytes:
        """The ids of a text between two places where no piece can reach across."""
        found = b"".join([self.known.get(x) or self.piece(x) for x in _pieces(text)])
        if len(self.chunks) >= REMEMBERED:
            self.chunks.clear()
        self.chunks[text] = found
        return found

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        if _uneven_space(text):
            return b"".join([self.known.get(x) or self.piece(x) for x in _pieces(text)])
        # A piece starts at every single space, so texts can be cut there and each part remembered.
        first, *rest = text.split(" ")
        chunks = self.chunks
        return self.chunk(first) + b"".join([chunks.get(x) or self.chunk(x) for x in [" " + x for x in rest]])

    def decode(self, ids: bytes) -> bytes:
        return b"".join([self.token[x] for x in np.frombuffer(ids, "<u4").tolist()])


_uneven_space = re.compile(r" \s|\s ").search
_pieces = regex.compile(PATTERN).findall
_made: dict[str, BytePairEncoder] = {}


def _encoder(lines: bytes) -> BytePairEncoder:
    """One encoder for each worker process and rank file."""
    key = hashlib.sha256(lines).hexdigest()
    if key not in _made:
        _made[key] = BytePairEncoder(lines)
    return _made[key]


def _map_column(df: DataFrame, ranks_file: str, column: str, work: Callable[[BytePairEncoder, object], tuple], added: str) -> DataFrame:
    """Append the columns that ``work`` makes of ``column``, a few rows at a time."""
    with open(ranks_file, "rb") as f:
        lines = df.sparkSession.sparkContext.broadcast(f.read())
    names = [x.split()[0] for x in added.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(lines.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 128):
                part = batch.slice(at, 128)
                made = zip(*(work(encoder, x.as_py()) for x in part.column(column)))
                yield pa.RecordBatch.from_arrays([*part.columns, *(pa.array(x, pa.binary()) for x in made)], [*part.schema.names, *names])

    kinds = ", ".join(f"`{name}` {kind}" for name, kind in df.dtypes)
    return df.mapInArrow(run, f"{kinds}, {added}")


def encode_documents(documents: DataFrame, ranks_file: str, check: bool = False) -> DataFrame:
    """Encode every whole text: (doc_id, ids), ids as little-endian unsigned 32-bit integers.

    Each match of ``PATTERN`` is encoded separately, without special tokens.
    A null or empty text has no ids.  ``check`` adds ``decoded``, the bytes
    that the ids stand for.
    """
    def work(encoder: BytePairEncoder, text: str | None) -> tuple:
        ids = encoder.encode(text or "")
        return (ids, encoder.decode(ids)) if check else (ids,)

    found = _map_column(documents.select("doc_id", "text"), ranks_file, "text", work, "ids binary, decoded binary" if check else "ids binary")
    return found.drop("text")


def decode_documents(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """Append ``decoded``, the bytes that ``ids`` stand for; null ids give no bytes."""
    return _map_column(encoded, ranks_file, "ids", lambda encoder, ids: (encoder.decode(ids or b""),), "decoded binary")
