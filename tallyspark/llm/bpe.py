"""Byte-level BPE encoding and decoding with the ranks of a public vocabulary.

A text is cut into words by the vocabulary's split pattern. Each distinct word is encoded once per
task: its bytes are folded with the ranked merges, lowest rank first, until no neighbouring pieces
join. Words seen lately are remembered up to a fixed number, so memory stays bounded whatever the
corpus holds, and documents are never shuffled. Decoding concatenates the byte pieces of the ids.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Split pattern of the public rank files: contractions, letters, digits, other signs, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Encoded words that a task remembers at most.
REMEMBERED_WORDS = 500_000
_LONG_WORD = 64
_NEVER = 1 << 62


def read_ranks(path: str) -> dict[bytes, int]:
    """The rank of each byte piece, from a local file of ``base64 rank`` lines."""
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, filter(bytes.strip, lines))}


def fold_merges(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one word: join the neighbours of lowest rank, leftmost first, while any pair has a rank."""
    if (whole := ranks.get(word)) is not None:
        return [whole]
    if len(word) > _LONG_WORD:
        return _fold_long(word, ranks)
    parts, get = [word[i:i + 1] for i in range(len(word))], ranks.get
    joined = [get(word[i:i + 2], _NEVER) for i in range(len(word) - 1)]
    while joined and (best := min(joined)) < _NEVER:
        at = joined.index(best)
        piece = parts[at] + parts.pop(at + 1)
        parts[at] = piece
        del joined[at]
        if at:
            joined[at - 1] = get(parts[at - 1] + piece, _NEVER)
        if at < len(joined):
            joined[at] = get(piece + parts[at + 1], _NEVER)
    return [ranks[p] for p in parts]


def _fold_long(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The same fold with a queue of pairs, for words whose length would make rescans slow."""
    n = len(word)
    end, before = list(range(1, n + 1)), list(range(-1, n - 1))  # by the start of each piece; end 0: joined away
    queue = [(rank, i, i + 2) for i in range(n - 1) if (rank := ranks.get(word[i:i + 2])) is not None]
    heapq.heapify(queue)
    while queue:
        _, i, stop = heapq.heappop(queue)
        j = end[i]
        if not j or j >= n or end[j] != stop:
            continue  # one of the two has grown since
        end[i], end[j] = stop, 0
        if stop < n:
            before[stop] = i
            if (rank := ranks.get(word[i:end[stop]])) is not None:
                heapq.heappush(queue, (rank, i, end[stop]))
        if (h := before[i]) >= 0 and (rank := ranks.get(word[h:stop])) is not None:
            heapq.heappush(queue, (rank, h, stop))
    out, i = [], 0
    while i < n:
        out.append(ranks[word[i:end[i]]])
        i = end[i]
    return out


class Codec:
    """Encodes and decodes texts; ids are packed as little-endian unsigned 32-bit integers."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN, remember: int = REMEMBERED_WORDS):
        self.ranks, self.remember = ranks, remember
        self.pieces = {rank: piece for piece, rank in ranks.items()}
        self.words = regex.compile(pattern).findall
        self.known: dict[str, bytes] = {}

    def encode(self, text: str | None) -> bytes:
        known, found = self.known, self.words(text or "")
        new = {w for w in found if w not in known}
        if len(known) + len(new) > self.remember:
            known.clear()
            new = set(found)
        for w in new:
            known[w] = np.array(fold_merges(w.encode(), self.ranks), "<u4").tobytes()
        return b"".join(map(known.__getitem__, found))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.pieces.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encode(text: Column, ranks: dict[bytes, int], pattern: str = PATTERN) -> Column:
    """Packed ids of whole texts as binary; no ids for null and empty texts."""
    @F.pandas_udf("binary")
    def udf(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = Codec(ranks, pattern)
        for batch in batches:
            yield pd.Series([codec.encode(t) for t in batch], dtype=object)

    return udf(text)


def decode(ids: Column, ranks: dict[bytes, int]) -> Column:
    """The bytes that packed ids stand for; null stays null."""
    @F.pandas_udf("binary")
    def udf(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = Codec(ranks)
        for batch in batches:
            yield pd.Series([None if i is None else codec.decode(i) for i in batch], dtype=object)

    return udf(ids)


def round_trip_digests(text: Column, ranks: dict[bytes, int], pattern: str = PATTERN) -> Column:
    """Encode and decode whole texts; a struct of ``n_tokens, ids_sha256, decoded_sha256``.

    Only digests leave the task, so a check of a large corpus moves no ids.
    """
    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def udf(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = Codec(ranks, pattern)
        for batch in batches:
            rows = []
            for t in batch:
                ids = codec.encode(t)
                rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(codec.decode(ids)).hexdigest()))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return udf(text)
