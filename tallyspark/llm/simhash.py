"""Near-duplicate documents by SimHash, found through a byte-position inverted index.

A fingerprint has 64 bits, thus eight bytes. Two fingerprints that differ in at most ``max_bits`` bits
differ in at most that many bytes, so they share at least ``8 - max_bits`` bytes at the same positions.
The index posts every distinct fingerprint under each choice of that many positions together with
its bytes there. A pair that meets under a posting therefore has the guaranteed number of matches
already; its shared positional bytes are tallied once more over all eight positions and the pair is
kept if the bits verify. Postings of single bytes would hold one 256th of the corpus each.

Copies with equal fingerprints are one entry of the index, however many there are. Links are joined
into groups by ``components``.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.components import connected_components
from tallyspark.session import require_checkpoint_dir

SEED = 42
#: Row b holds the eight bits of the byte b, lowest first.
_BITS = np.arange(256)[:, None] >> np.arange(8) & 1


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """The fingerprint of one UTF-8 text as a signed 64-bit number; 0 when it has no word."""
    found = text.lower().split() if text else []  # on bytes both touch ASCII only
    if not found:
        return 0
    parts = map(b" ".join, zip(*(found[i:] for i in range(shingle)))) if len(found) >= shingle else [b" ".join(found)]
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=SEED), parts), np.uint64)
    by_byte = hashes.view(np.uint8).reshape(-1, 8)
    ones = np.stack([np.bincount(by_byte[:, i], minlength=256) @ _BITS for i in range(8)]).ravel()
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprint_column(text: Column, shingle: int = 3) -> Column:
    """SimHash of whole texts over ``shingle``-word shingles, as a long."""
    @F.pandas_udf("long")
    def udf(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([fingerprint(t, shingle) for t in batch], dtype="int64")

    return udf(text.cast("binary"))


def _mask(positions: tuple[int, ...]) -> int:
    mask = sum(0xFF << 8 * p for p in positions)
    return mask - (1 << 64) if mask >> 63 else mask


def _same_bytes(a: Column, b: Column) -> Column:
    """How many of the eight positional bytes two fingerprints share."""
    return reduce(lambda x, y: x + y, (
        (F.shiftrightunsigned(a.bitwiseXOR(b), 8 * i).bitwiseAND(F.lit(255)) == 0).cast("int") for i in range(8)))


def close_pairs(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Pairs ``a < b`` of distinct fingerprints (column ``fp``) that differ in at most ``max_bits`` bits."""
    share = 8 - max_bits
    masks = F.array(*[F.lit(_mask(p)) for p in combinations(range(8), share)])
    posted = (prints.select("fp", F.posexplode(masks).alias("at", "mask"))
              .select("fp", "at", F.col("fp").bitwiseAND(F.col("mask")).alias("bytes")))
    a, b = posted.withColumnRenamed("fp", "a"), posted.withColumnRenamed("fp", "b")
    return (a.join(b, ["at", "bytes"]).where("a < b")
            .where(_same_bytes(F.col("a"), F.col("b")) >= share)
            .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
            .select("a", "b").distinct())


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``id, fp, component_id, component`` for every row of ``docs``.

    ``component_id`` is the smallest id that can be reached over links, the row's own included. Null
    texts and texts without words have fingerprint 0 and are linked like any other. Rows that repeat an
    id are kept; a null id never names a component unless the component has no other. ``component`` is
    the smallest fingerprint of the group.
    """
    require_checkpoint_dir(docs.sparkSession)
    prints = docs.select(docs[id_col].alias("id"), fingerprint_column(docs[text_col], shingle).alias("fp")).checkpoint()
    distinct = prints.groupBy("fp").agg(F.min("id").alias("low")).checkpoint()
    groups = connected_components(close_pairs(distinct, max_bits))
    named = distinct.join(groups, distinct["fp"] == groups["node"], "left").select(
        "fp", "low", F.coalesce("component", "fp").alias("component"))
    lowest = named.groupBy("component").agg(F.min("low").alias("component_id"))
    return (prints.join(named.join(lowest, "component").select("fp", "component_id", "component"), "fp")
            .select("id", "fp", "component_id", "component"))


def keep_one(docs: DataFrame, shingle: int = 3, max_bits: int = 2, id_col: str = "doc_id",
             text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of near duplicates: the one with the smallest id.

    Columns stay as they are. Where that id is repeated within the group, or the whole group has null
    ids, one of those rows stays.
    """
    groups = near_duplicates(docs, shingle, max_bits, id_col, text_col).checkpoint()
    # Ids that name one row only are decided by id; the few others need their own fingerprint.
    unsure = groups.groupBy("id").count().where("count > 1 OR id IS NULL").select("id")
    gone = groups.where("NOT id <=> component_id").select("id").unionByName(unsure).distinct()
    plain = docs.join(gone, docs[id_col].eqNullSafe(gone["id"]), "left_anti")
    parts = groups.groupBy(F.col("fp").alias("__fp")).agg(F.first("component_id").alias("__low"),
                                                          F.first("component").alias("__group"))
    again = docs.join(unsure, docs[id_col].eqNullSafe(unsure["id"]), "left_semi").withColumn(
        "__fp", fingerprint_column(F.col(text_col), shingle))
    # A plain equality would have Spark look for null fingerprints, and so compute them, before the semi join.
    again = (again.join(parts.withColumnRenamed("__fp", "__part"), F.col("__fp").eqNullSafe(F.col("__part")))
             .where(F.col(id_col).eqNullSafe(F.col("__low"))))
    return plain.unionByName(again.dropDuplicates(["__group"]).select(*docs.columns))
