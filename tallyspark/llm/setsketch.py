"""Near-duplicate documents by word shingles, found through SetSketch registers.

A document is the set of its distinct shingles. Each register takes the least of one exponentially distributed number per
shingle and keeps only its place on a scale of steps that grow by a factor, cut off at both ends. The register of a union is
the larger one of its parts (:func:`merge`), and two sets agree in a register about as often as their
Jaccard similarity says.

Registers are read in bands of four; documents that agree in a whole band are candidates. At a similarity of 0.85 two sets
miss each other in all 30 bands about twice in ten billion times. A joint likelihood of the registers then sets aside
candidates that cannot be similar enough, and the full sets decide about the rest.

Large groups of similar texts are never compared pair by pair:

* equal sets are one entry, however many documents share them;
* shingles that no other candidate has bound the similarity of a document to any other, which rules out most;
* in each band, all others are first compared with one document, the one that meets most others anywhere. What this links
  is a component; only documents that stay outside are compared with the rest, each pair in the first band they share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.components import connected_components
from tallyspark.session import require_checkpoint_dir

BANDS, ROWS = 30, 4
#: The scale of the registers: steps grow by BASE, RATE sets where it begins, and it has LIMIT steps.
BASE, RATE, LIMIT = 1.001, 20.0, 65534
#: Candidates go on unless their similarity is less likely than the best guess by this log-likelihood.
LEAST_LIKELY = 16.0
#: Up to this many ids (8 bytes each) of candidates are sent to the scan that reads their texts again.
BROADCAST_IDS = 1_000_000

_draw = np.random.default_rng(11)
_FACTORS = _draw.integers(0, 1 << 63, BANDS * ROWS, np.uint64) * np.uint64(2) + np.uint64(1)
_MARKS = _draw.integers(-(1 << 63), (1 << 63) - 1, BANDS)  # keep keys of different bands apart
_MIX = np.uint64(0xD6E8FEB86659FD93)


def shingle_set(text: bytes | None, shingle: int) -> np.ndarray:
    """Hashes of the distinct shingles of a UTF-8 text, ascending; of the whole text if it has fewer words."""
    words = text.lower().split() if text else []  # on bytes both touch ASCII only
    if not words:
        return np.empty(0, np.uint64)
    each = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    width = min(shingle, len(words))
    mixed = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        mixed = (mixed ^ each[i:i + len(mixed)]) * _MIX
        mixed ^= mixed >> np.uint64(32)
    mixed.sort()  # several times faster than np.unique
    return mixed[np.append(True, mixed[1:] != mixed[:-1])]


def registers(hashes: np.ndarray) -> np.ndarray:
    """The registers of a set that is not empty, as 16-bit numbers."""
    least = np.full(len(_FACTORS), np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(hashes), 4096):  # a long text is worked on in parts
        np.minimum(least, (hashes[i:i + 4096, None] * _FACTORS).min(0), out=least)
    exponential = -np.log1p(-(least.astype(np.float64) + 0.5) / 2.0**64 * (1 - 2.0**-53)) / RATE
    return np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)), 0, LIMIT + 1).astype(np.uint16)


def merge(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Registers of the union of two sets."""
    return np.maximum(a, b)


def _step(x: np.ndarray) -> np.ndarray:
    """Chance that one register exceeds another one, given the share of shingles that only its set has."""
    return -np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / np.log(BASE)


def log_likelihood(higher: np.ndarray, lower: np.ndarray, n_a: np.ndarray, n_b: np.ndarray, similarity: np.ndarray) -> np.ndarray:
    """Log-likelihood of a Jaccard similarity, given set sizes and how many registers of the first set are higher and lower."""
    a = n_a / (n_a + n_b)
    up, down = _step(a - (1 - a) * similarity), _step(1 - a - a * similarity)
    equal = BANDS * ROWS - higher - lower
    tiny = 1e-12
    return higher * np.log(up + tiny) + lower * np.log(down + tiny) + equal * np.log(np.maximum(1 - up - down, 0) + tiny)


def may_reach(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray, threshold: float) -> np.ndarray:
    """Whether sets with these registers (one row each) and sizes may be as similar as ``threshold``."""
    higher, lower = (a > b).sum(1), (a < b).sum(1)
    most = np.minimum(n_a, n_b) / np.maximum(n_a, n_b)
    guesses = np.stack([log_likelihood(higher, lower, n_a, n_b, most * s) for s in np.linspace(0, 1, 51)])
    reached = np.stack([log_likelihood(higher, lower, n_a, n_b, threshold + (most - threshold) * s) for s in np.linspace(0, 1, 11)])
    return (most >= threshold) & (reached.max(0) >= guesses.max(0) - LEAST_LIKELY)


def _sketch_column(text: Column, shingle: int) -> Column:
    """Size of the set, a digest of it, and one key per band that holds the band's registers."""
    @F.pandas_udf("n long, digest binary, keys array<long>")
    def udf(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for t in batch:
                found = shingle_set(t, shingle)
                keys = registers(found).view(np.int64) ^ _MARKS if len(found) else None
                rows.append((len(found), xxhash.xxh3_128_digest(found), keys))
            yield pd.DataFrame(rows, columns=["n", "digest", "keys"])

    return udf(text.cast("binary"))


def _set_column(text: Column, shingle: int) -> Column:
    @F.arrow_udf("digest binary, shingles array<long>")
    def udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            sets = [shingle_set(t.as_py(), shingle) for t in batch]
            ends = np.cumsum([0, *map(len, sets)], dtype=np.int32)
            digests = pa.array(list(map(xxhash.xxh3_128_digest, sets)), pa.binary())
            values = np.concatenate(sets or [np.empty(0, np.uint64)]).view(np.int64)
            del sets
            yield pa.StructArray.from_arrays([digests, pa.ListArray.from_arrays(ends, values)], ["digest", "shingles"])

    return udf(text.cast("binary"))


def _likely(a: Column, b: Column, n_a: Column, n_b: Column, threshold: float) -> Column:
    @F.pandas_udf("boolean")
    def udf(a: pd.Series, b: pd.Series, n_a: pd.Series, n_b: pd.Series) -> pd.Series:
        if a.empty:
            return pd.Series([], dtype=bool)
        x, y = ((np.stack(keys.to_list()) ^ _MARKS).view(np.uint16) for keys in (a, b))
        return pd.Series(may_reach(x, y, n_a.to_numpy(), n_b.to_numpy(), threshold))

    return udf(a, b, n_a, n_b)


def _reaches(shared: Column, union: Column, percent: int) -> Column:
    return 100 * shared >= percent * union


def _sides(pairs: DataFrame, facts: DataFrame, columns: list[str]) -> DataFrame:
    """``pairs`` with columns of both ends, prefixed by ``a_`` and ``b_``."""
    for end in "ab":
        pairs = pairs.join(facts.select(F.col("node").alias(end), *[F.col(c).alias(f"{end}_{c}") for c in columns]), end)
    return pairs


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` that are similar enough: likely by their registers, then confirmed on the full sets.

    ``pairs`` has the ends' ``keys`` and ``n`` too, prefixed by ``a_`` and ``b_``.
    """
    likely = pairs.where(_likely(*map(F.col, ("a_keys", "b_keys", "a_n", "b_n")), percent / 100))
    both = _sides(likely.select("a", "b", "a_n", "b_n"), sets, ["shingles"])
    shared = both.select("a", "b", (F.col("a_n") + F.col("b_n")).alias("n"), F.size(F.array_intersect("a_shingles", "b_shingles")).alias("shared"))
    return shared.where(_reaches(F.col("shared"), F.col("n") - F.col("shared"), percent)).select("a", "b").checkpoint()


def _candidate_sets(docs: DataFrame, classes: DataFrame, shared: DataFrame, shingle: int) -> DataFrame:
    """``node, shingles`` of every candidate, from its text."""
    wanted = classes.join(shared.select("node").distinct(), "node", "left_semi").select("node", "low", "digest").checkpoint()
    lows = wanted.select("low").distinct()
    if wanted.count() <= BROADCAST_IDS:
        lows = F.broadcast(lows)
    return _read_sets(docs, wanted, lows, shingle).dropDuplicates(["node"]).checkpoint()


def _read_sets(docs: DataFrame, wanted: DataFrame, lows: DataFrame, shingle: int) -> DataFrame:
    """``node, shingles`` of the sets in ``wanted``, read from the texts whose ids are in ``lows``."""
    texts = docs.join(lows, docs["id"].eqNullSafe(lows["low"]), "left_semi")
    found = texts.select(_set_column(texts["text"], shingle).alias("s")).select("s.digest", "s.shingles")
    # A plain equality would have Spark look for null digests, and so take the sets of all texts, before the semi join.
    return wanted.join(found, wanted["digest"].eqNullSafe(found["digest"])).select("node", "shingles")


def _outside_pairs(shared: DataFrame, facts: DataFrame, components: DataFrame, percent: int) -> DataFrame:
    """Pairs of candidates in different components, each once, unless their own shingles rule them out.

    Of each band's documents, those outside its largest component are paired with all others.
    """
    placed = shared.join(facts.select("node"), "node", "left_semi").join(components, "node", "left").select(
        "key", "node", F.coalesce("component", "node").alias("component"))
    parts = placed.groupBy("key", "component").agg(F.count(F.lit(1)).alias("size"))
    main = parts.groupBy("key").agg(F.max_by("component", F.struct("size", "component")).alias("main"), F.count(F.lit(1)).alias("parts"))
    rows = placed.join(main.where("parts > 1"), "key").join(facts.select("node", "n", "own", "keys"), "node").checkpoint()
    a, b = rows.where("component <> main").alias("a"), rows.alias("b")
    fewer = F.least(F.expr("a.n - a.own"), F.expr("b.n - b.own"))
    more = F.greatest(F.expr("a.n + b.own"), F.expr("b.n + a.own"))
    first = F.array_intersect("a.keys", "b.keys")[0] == F.col("a.key")
    once = F.expr("a.component <> b.component AND (b.component = b.main OR a.node < b.node)")
    return a.join(b, (F.col("a.key") == F.col("b.key")) & once & _reaches(fewer, more, percent) & first).select(
        F.col("a.node").alias("a"), F.col("b.node").alias("b"), *[F.col(f"{end}.{c}").alias(f"{end}_{c}") for end in "ab" for c in ("keys", "n")])


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 85, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, n_shingles, component_id`` for every row of ``docs``.

    Documents are linked if at least ``percent`` in a hundred shingles of both are shared, which needs 80 or more here for
    the bands to find them. ``component_id`` is the smallest id that can be reached over links, the row's own included. Texts
    without words and null texts are linked with nothing. Rows that repeat an id are kept; a null id never names a
    component unless it has no other.
    """
    require_checkpoint_dir(docs.sparkSession)
    docs = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    sketches = docs.select("id", _sketch_column(docs["text"], shingle).alias("s")).select("id", "s.*").checkpoint()
    classes = (sketches.where("n > 0").groupBy("digest").agg(F.min("id").alias("low"), F.first("n").alias("n"), F.first("keys").alias("keys"))
               .withColumn("node", F.monotonically_increasing_id()).checkpoint())

    posts = classes.select("node", F.explode("keys").alias("key"))
    buckets = posts.groupBy("key").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    shared = posts.join(buckets, "key").checkpoint()
    sets = _candidate_sets(docs, classes, shared, shingle)
    own = (sets.select("node", F.explode("shingles").alias("s")).groupBy("s").agg(F.count(F.lit(1)).alias("n"), F.min("node").alias("node"))
           .where("n = 1").groupBy("node").agg(F.count(F.lit(1)).alias("own")))
    met = shared.groupBy("node").agg(F.sum("size").alias("met"))
    facts = (classes.join(met, "node").join(own, "node", "left").withColumn("own", F.coalesce("own", F.lit(0)))
             .where(_reaches(F.col("n") - F.col("own"), F.col("n"), percent)).select("node", "n", "own", "met", "keys").checkpoint())

    rows = shared.select("key", "node").join(facts.select("node", "met"), "node")
    middle = rows.groupBy("key").agg(F.max(F.struct("met", "node")).alias("m")).select("key", F.col("m.node").alias("a"))
    spokes = rows.join(middle, "key").where("a <> node").select("a", F.col("node").alias("b")).distinct()
    links = _links(_sides(spokes, facts, ["keys", "n"]), sets, percent)
    more = _links(_outside_pairs(shared, facts, connected_components(links), percent), sets, percent)
    groups = connected_components(links.unionByName(more))

    named = classes.select("node", "digest", "low").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    lowest = named.groupBy("component").agg(F.min("low").alias("component_id"))
    found = named.join(lowest, "component").select("digest", "component_id")
    return (sketches.where("n > 0").join(found, "digest").select("id", F.col("n").alias("n_shingles"), "component_id")
            .unionByName(sketches.where("n = 0").select("id", F.col("n").alias("n_shingles"), F.col("id").alias("component_id"))))
