"""Exact top-k search by inner product with the threshold algorithm.

Candidates are dealt into blocks, and so are the queries; each pair of blocks is one group of rows. In a
group every dimension has its list of candidates sorted by value. The queries read the lists together, from the
ends that favour them and all to the same depth, and score what they meet in one matrix product. What they haven't met
can't score more than the sum of the values at that depth, so a query stops once its k-th result is above
that bound. The best k of each block are merged per query.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Bytes of vectors in a block of candidates, queries in a block, and candidates scored at a time.
BLOCK_BYTES, QUERIES, SCORED = 32 << 20, 4096, 4096
#: Smaller tables are cut into one block for each core, but not into smaller ones than this.
LEAST_ROWS = 2048


def _matrix(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    ids = rows["id"].combine_chunks().to_numpy(zero_copy_only=False)
    flat = rows["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return ids, flat.reshape(len(ids), -1)


def _keep_best(best: list[list[tuple[float, int]]], which: np.ndarray, own: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int) -> None:
    """Merge ``scores`` of candidates, whose ``ids`` ascend, into the best k of the queries ``which``."""
    first, last = np.searchsorted(ids, own, "left"), np.searchsorted(ids, own, "right")
    for row in np.flatnonzero(first < last):
        scores[row, first[row]:last[row]] = -np.inf
    least = np.partition(scores, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(which), -np.inf)
    least = np.maximum(least, [best[q][-1][0] if len(best[q]) == k else -np.inf for q in which])
    for row in np.flatnonzero(scores.max(1) >= least):
        line, q = scores[row], which[row]
        at = np.concatenate([np.flatnonzero(line > least[row]), np.flatnonzero(line == least[row])[:k]])
        found = [(s, i) for s, i in zip(line[at].tolist(), ids[at].tolist()) if s > -np.inf]
        best[q] = sorted(best[q] + found, key=lambda x: (-x[0], x[1]))[:k]


def threshold_search(own: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int,
                     first: int = 32) -> list[list[tuple[float, int]]]:
    """For each query, (score, id) of the k best candidates other than its ``own`` id, ties to the smaller id."""
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    lists = np.argsort(-vectors, axis=0, kind="stable")
    n, dims = vectors.shape
    up, down, every = np.maximum(queries, 0), np.minimum(queries, 0), np.arange(dims)
    seen, best, active, low, high = np.zeros(n, bool), [[] for _ in own], np.arange(len(own)), 0, first
    while len(active):
        high = min(high, n)
        read = np.zeros(n, bool)
        read[lists[low:high, up[active].any(0)]] = True
        read[lists[n - high:n - low, down[active].any(0)]] = True
        met = np.flatnonzero(~seen & (read | (high == n)))
        seen[met] = True
        for i in range(0, len(met), SCORED):
            part = met[i:i + SCORED]
            _keep_best(best, active, own[active], queries[active] @ vectors[part].T, ids[part], k)
        if high == n:
            break
        bound = up[active] @ vectors[lists[high - 1, every], every] + down[active] @ vectors[lists[n - high, every], every]
        kth = np.array([best[q][-1][0] if len(best[q]) == k else -np.inf for q in active])
        active, low, high = active[kth <= bound], high, high * 4
    return best


def _search_blocks(k: int):
    def search(candidates: pa.Table, queries: pa.Table) -> pa.Table:
        out: list[tuple[int, int, float]] = []
        if candidates.num_rows and queries.num_rows:
            own, asked = _matrix(queries)
            found = threshold_search(own, asked, *_matrix(candidates), k)
            out = [(q, i, s) for q, best in zip(own.tolist(), found) for s, i in best]
        columns = zip(*out, strict=True) if out else ([], [], [])
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()), strict=True)],
                        ["query_id", "id", "score"])

    return search


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``query_id, rank, id, score`` of the ``k`` largest inner products of each query with all other rows.

    Queries are the rows for which ``is_query`` holds. Rows with the query's own id are no candidates; ties go to
    the smaller id. Rows with a null id and vectors that are null, empty or hold a null or non-finite
    component take no part; vectors only meet vectors of their own length. Rows that repeat a query are one query.
    """
    vector = vectors[vector_col].cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = (vectors.where(vectors[id_col].isNotNull() & F.coalesce(finite, F.lit(False)) & (F.size(vector) > 0))
              .select(vectors[id_col].cast("long").alias("id"), vector.alias("vector"), F.size(vector).alias("dims"),
                      F.coalesce(is_query, F.lit(False)).alias("asks")))
    rows, asked, size = usable.agg(F.count("*"), F.count_if("asks"), F.coalesce(F.sum("dims") * 8, F.lit(0))).first()
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    blocks, asking = max(-(-size // BLOCK_BYTES), min(cores, rows // LEAST_ROWS), 1), -(-asked // QUERIES) or 1

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    block = F.pmod(F.xxhash64("id", "vector"), F.lit(blocks)).cast("int")
    candidates = usable.select("id", "vector", "dims", block.alias("block"), every(asking).alias("asking"))
    queries = (usable.where("asks").dropDuplicates(["id"])
               .select("id", "vector", "dims", F.pmod(F.xxhash64("id"), F.lit(asking)).cast("int").alias("asking"), every(blocks).alias("block")))
    keys = ["dims", "block", "asking"]
    near = (candidates.groupBy(*keys).cogroup(queries.groupBy(*keys))
            .applyInArrow(_search_blocks(k), "query_id long, id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
