"""Periodic runs of words in whole texts: loops, stuttered lines and other repetition that tells itself over and over.

A run is a stretch of consecutive words with a smallest period ``q`` (words ``q`` apart are equal) that cannot be
extended on either side. If a run starts at word ``i`` and is ``length`` words long, the text's suffixes from ``i`` and
from ``i + q`` share a prefix of ``length - q`` words, and no suffix between them shares as much with either. So runs show
when suffixes are united in the order of their longest common prefixes (LCP), longest first, as Kruskal's algorithm does:
each class keeps its positions in order, and two positions that become neighbours when classes are united, at a distance
within their LCP, are the seed of a run. Suffixes that share less than any run needs stay alone, which spares
most texts the sorting.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Multiplier that folds neighbouring word numbers into one 64-bit key.
_FOLD = np.uint64(0x9E3779B97F4A7C15)


def least_shared(min_length: int, min_repeats: int) -> int:
    """The fewest words that the suffixes at the start of a run and one period later can share."""
    return min(max(min_length, min_repeats * q) - q for q in range(1, min_length + 1))


def _repeated(ids: np.ndarray, width: int) -> np.ndarray:
    """Places whose ``width`` words occur elsewhere too (rarely also a few others), ascending."""
    if len(ids) <= width:
        return np.empty(0, np.int64)
    key = np.zeros(len(ids) - width + 1, np.uint64)
    for i in range(width):
        key = key * _FOLD + ids[i:i + len(key)].astype(np.uint64)
    order = np.argsort(key, kind="stable")
    same = key[order[1:]] == key[order[:-1]]
    return np.unique(np.concatenate([order[1:][same], order[:-1][same]]))


def suffix_neighbours(ids: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes that start at ``at`` in ascending order, and the LCP of each with the next one.

    Ranks of ever longer prefixes are doubled until they differ. Each level is kept as 32-bit numbers, for
    the LCPs are read off them afterwards.
    """
    n, span = len(ids), 1
    levels = [np.append(ids, 0).astype(np.int32)]  # the end of the text sorts before every word
    while len(np.unique(levels[-1][at])) < len(at):
        rank = levels[-1]
        ahead = np.zeros(n + 1, np.int64)
        ahead[:n + 1 - span] = rank[span:]
        key = rank.astype(np.int64) * (int(rank.max()) + 1) + ahead
        levels.append(np.unique(key, return_inverse=True)[1].astype(np.int32))
        span *= 2
    order = at[np.argsort(levels[-1][at], kind="stable")]
    a, b = order[:-1].copy(), order[1:].copy()
    lcp = np.zeros(len(a), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        step = np.where(levels[level][a] == levels[level][b], 1 << level, 0)
        lcp += step
        a, b = np.minimum(a + step, n), np.minimum(b + step, n)
    return order, lcp


def find_runs(ids: np.ndarray, min_length: int = 6, min_repeats: int = 4) -> list[tuple[int, int, int]]:
    """``start, length, period`` of every run of at least ``min_length`` words and ``min_repeats`` periods, in order.

    ``ids`` are positive numbers that stand for words.
    """
    least = least_shared(min_length, min_repeats)
    at = _repeated(ids, least)
    if not len(at):
        return []
    order, lcp = suffix_neighbours(ids, at)
    classes: list = [[i] for i in order.tolist()]  # a class lies at the slot of its root
    root = list(range(len(classes)))
    words, found = ids.tolist(), {}

    def top(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    for edge in np.argsort(-lcp, kind="stable").tolist():
        shared = int(lcp[edge])
        if shared < least:
            break
        big, small = top(edge), top(edge + 1)
        if len(classes[big]) < len(classes[small]):
            big, small = small, big
        places, last = classes[big], -1
        for x in classes[small]:
            k = bisect_left(places, x)
            # The neighbour before may be the last one moved, which was of the same class already.
            pairs = [(places[k - 1], x)] if k and places[k - 1] != last else []
            if k < len(places):
                pairs.append((x, places[k]))
            for i, j in pairs:
                q = j - i
                if (q * (min_repeats - 1) <= shared and q + shared >= min_length
                        and (i == 0 or words[i - 1] != words[j - 1])):
                    found[i, q + shared] = min(q, found.get((i, q + shared), q))
            places.insert(k, x)
            last = x
        classes[small], root[small] = None, big
    return sorted((start, length, q) for (start, length), q in found.items())


def collapse(n_words: int, runs: list[tuple[int, int, int]]) -> np.ndarray:
    """Which words stay when each run keeps only its first period; a word that any run drops is dropped."""
    edges = np.zeros(n_words + 1, np.int64)
    for start, length, q in runs:
        edges[start + q] += 1
        edges[start + length] -= 1
    return np.cumsum(edges[:-1]) == 0


def periodic_runs(text: Column, min_length: int = 6, min_repeats: int = 4) -> Column:
    """Runs of whole texts and the text without them, as a struct of ``runs`` and ``collapsed``.

    ``runs`` holds ``start, length, period`` in words, numbered from 0, by start. ``collapsed`` has the kept words with one
    space between them. Null, empty and blank texts have no runs and an empty ``collapsed``.
    """
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    @F.arrow_udf("runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")
    def udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            ends, rows, texts = [0], [], []
            for value in batch:
                words = (value.as_py() or b"").split()  # on bytes this splits at ASCII white space only
                numbers = dict(zip(dict.fromkeys(words), count(1)))
                if len(numbers) < len(words):
                    runs = find_runs(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)), min_length, min_repeats)
                    if runs:
                        words = [words[i] for i in np.flatnonzero(collapse(len(words), runs)).tolist()]
                        rows += runs
                ends.append(len(rows))
                texts.append(b" ".join(words))
            columns = [pa.array([r[i] for r in rows], pa.int64()) for i in range(3)]
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(columns, fields=list(run)))
            yield pa.StructArray.from_arrays([lists, pa.array(texts, pa.binary()).cast(pa.string())], ["runs", "collapsed"])

    return udf(text.cast("binary"))
