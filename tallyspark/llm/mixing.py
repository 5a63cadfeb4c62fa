"""Mixing sources to target weights by balanced sampling (the cube method).

Every source gets a target number of words. Each of its documents is then taken a whole number
of times plus, with the same fractional probability, once more. The fractional part is decided by
the cube method: the vector of inclusion probabilities moves inside the unit cube along directions
that change neither the source's expected words nor its expected number of documents, until every
probability but a few has reached 0 or 1. The few that are left are the landing problem, settled by
the choice that comes nearest to the words still owed.

With two balancing totals three undecided documents always admit such a direction, so a block of
documents is worked through with three in hand. Sources are cut into blocks by a hash of the
document id; what the blocks leave undecided (two documents each at most) is dealt into fewer blocks
for the next pass, so no task ever holds a whole source however large that is.
"""

from __future__ import annotations

import random
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.llm.words import word_count
from tallyspark.session import require_checkpoint_dir

#: Documents of one source that a task works through together.
BLOCK_ROWS = 1000
#: The list of sources is a setting of the mix and is held on the driver; beyond this it is refused.
MAX_SOURCES = 100_000
_EPS = 1e-9


def source_targets(sizes: Sequence[tuple[str | None, int]], weights: Sequence[float] = (5, 2, 1),
                   share: float = 1.5, most: float = 2.0) -> list[tuple[str | None, int, float]]:
    """(source, size, target) for each source: ``share`` times all sizes, shared out by weight.

    Sources take the weights in turn, ordered by code point with null last. A target stops at
    ``most`` times its source's size and the excess goes to the others by weight.
    """
    ordered = sorted(sizes, key=lambda s: (s[0] is None, s[0] or ""))
    weight = [weights[i % len(weights)] for i in range(len(ordered))]
    cap = [most * size for _, size in ordered]
    target = [0.0] * len(ordered)
    left, open_ = share * sum(size for _, size in ordered), set(range(len(ordered)))
    while open_:
        unit = left / sum(weight[i] for i in open_)
        full = {i for i in open_ if weight[i] * unit > cap[i]}
        if not full:
            for i in open_:
                target[i] = weight[i] * unit
            break
        for i in full:
            target[i] = cap[i]
            left -= cap[i]
        open_ -= full
    return [(name, size, t) for (name, size), t in zip(ordered, target, strict=True)]


def _direction(sizes: list[int]) -> tuple[float, float, float]:
    """A move of three probabilities that keeps their sum and their size-weighted sum."""
    a, b, c = sizes
    if a == b == c:
        return 1.0, -1.0, 0.0
    scale = float(max(abs(b - c), abs(c - a), abs(a - b)))
    return (b - c) / scale, (c - a) / scale, (a - b) / scale


def fly(sizes: list[int], chance: list[float], draw: random.Random) -> list[float]:
    """Move probabilities to 0 or 1 until at most two of them are undecided."""
    chance, hand = list(chance), []
    for nxt in range(len(sizes)):
        if _EPS < chance[nxt] < 1 - _EPS:
            hand.append(nxt)
        while len(hand) == 3:
            move = _direction([sizes[i] for i in hand])
            up = min(((1 - chance[i]) if m > 0 else chance[i]) / abs(m) for i, m in zip(hand, move, strict=True) if m)
            down = min((chance[i] if m > 0 else (1 - chance[i])) / abs(m) for i, m in zip(hand, move, strict=True) if m)
            step = up if draw.random() * (up + down) < down else -down
            for i, m in zip(hand, move, strict=True):
                chance[i] = min(1.0, max(0.0, chance[i] + step * m))
                if chance[i] < _EPS or chance[i] > 1 - _EPS:
                    chance[i] = float(round(chance[i]))
            hand = [i for i in hand if 0.0 < chance[i] < 1.0]
    return [float(round(c)) if c < _EPS or c > 1 - _EPS else c for c in chance]


def land(sizes: list[int], chance: list[float], reopen: int = 10) -> list[float]:
    """Settle the undecided few by the choice nearest to the words, then documents, they owe.

    Two long documents can miss a small source's target by far, so up to ``reopen`` decided
    documents, spread over the sizes, may change their minds with them.
    """
    rest = [i for i, c in enumerate(chance) if 0.0 < c < 1.0]
    if not rest:
        return list(chance)
    others = sorted((i for i, c in enumerate(chance) if c in (0.0, 1.0) and sizes[i]), key=lambda i: (sizes[i], i))
    rest += others[::max(1, -(-len(others) // reopen))] if reopen else []
    size, now = np.array([sizes[i] for i in rest], float), np.array([chance[i] for i in rest])
    picks = np.arange(2 ** len(rest))[:, None] >> np.arange(len(rest)) & 1
    miss = np.abs(picks @ size - size @ now)
    best = np.lexsort((np.abs(picks.sum(1) - now.sum()), miss.round(6)))[0]
    out = list(chance)
    for i, x in zip(rest, picks[best], strict=True):
        out[i] = float(x)
    return out


def _settle_block(rows: pa.Table) -> pa.Table:
    rows = rows.drop_columns("block").sort_by([("order", "ascending"), ("size", "ascending")])
    sizes, last = rows["size"].to_pylist(), rows["blocks"][0].as_py() == 1
    chance = fly(sizes, rows["chance"].to_pylist(), random.Random(rows["order"][0].as_py()))
    chance = land(sizes, chance) if last else chance
    return rows.set_column(rows.column_names.index("chance"), "chance", pa.array(chance, pa.float64()))


def _by_source(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join the short list of sources (at most MAX_SOURCES rows) to the units."""
    return left.join(F.broadcast(right), left["source"].eqNullSafe(right["name"])).drop("name")


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                seed: int = 7) -> DataFrame:
    """How often the mix takes each document.

    Returns ``id, source, size, source_size, target, copies`` with one row per (id, source). ``size``
    counts words (0 for null or empty text); rows that repeat an id within a source count as one
    document of their joint size and are taken together. Null ids and null sources are values like
    any other. A source without words gets no copies. An empty table gives an empty result. The
    draw depends only on ids, sizes and ``seed``, never on how the table is partitioned.
    """
    spark = docs.sparkSession
    require_checkpoint_dir(spark)
    units = (docs.select(docs[id_col].alias("id"), docs[source_col].cast("string").alias("source"),
                         word_count(docs[text_col]).alias("size"))
             .groupBy("id", "source").agg(F.sum("size").alias("size")).checkpoint())
    totals = units.groupBy("source").agg(F.sum("size").alias("size")).limit(MAX_SOURCES + 1).collect()
    if len(totals) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources: group them before mixing")
    plan = []
    for name, size, target in source_targets([(r["source"], r["size"]) for r in totals], weights, share, most):
        rate = target / size if size else 0.0
        whole = int(rate + _EPS)
        plan.append((name, size, target, whole, max(0.0, rate - whole)))
    plan_df = spark.createDataFrame(
        plan, "name string, source_size long, target double, whole int, chance double")
    state = _by_source(units, plan_df).withColumn("order", F.xxhash64("id", F.lit(seed)))
    columns = state.columns
    schema = T.StructType([*state.schema.fields, T.StructField("blocks", T.LongType())])
    settled = []
    # Each pass leaves two undecided documents a block at most, so passes grow with the logarithm
    # of the largest source.
    while True:
        counts = state.groupBy("source").count().collect()
        blocks = spark.createDataFrame([(r["source"], -(-r["count"] // BLOCK_ROWS)) for r in counts],
                                       "name string, blocks long")
        dealt = (_by_source(state, blocks)
                 .withColumn("block", F.pmod(F.xxhash64("order", F.lit(len(settled))), F.col("blocks"))))
        done = (dealt.groupBy("source", "block")
                .applyInArrow(_settle_block, schema)
                .select(*columns).checkpoint())
        open_ = (F.col("chance") > 0) & (F.col("chance") < 1)
        settled.append(done.where(~open_))
        if all(r["count"] <= BLOCK_ROWS for r in counts):
            break
        state = done.where(open_)
    out = settled[0]
    for part in settled[1:]:
        out = out.unionByName(part)
    return out.select("id", "source", "size", "source_size", "target",
                      (F.col("whole") + F.col("chance").cast("int")).alias("copies"))


def take_mix(docs: DataFrame, mix: DataFrame, id_col: str = "doc_id", source_col: str = "source") -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as ``mix`` takes it, with the same columns."""
    taken = mix.where("copies > 0").select(F.col("id").alias("__id"), F.col("source").alias("__source"),
                                           F.col("copies").alias("__copies"))
    return (docs.join(taken, docs[id_col].eqNullSafe(taken["__id"])
                      & docs[source_col].cast("string").eqNullSafe(taken["__source"]))
            .withColumn("__copy", F.explode(F.expr("array_repeat(0, __copies)")))
            .drop("__id", "__source", "__copies", "__copy"))
