"""Quality rules: counted properties of a text and a likelihood ratio over hashed n-grams (words and word pairs).

Two multinomials over hashed n-grams are estimated: one from trusted documents, one from the whole
corpus. A document's score is the mean over its n-grams of the log ratio of the two, so length does not
matter. Documents that fail the counting rules or whose score is below a fixed threshold are rejected.

Everything is a DataFrame expression. Both multinomials are counted in one pass that sends one row per
bucket and task over the network; the ratios come back as a literal array with a fixed number of
buckets, so scoring documents needs no join.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.words import WORD

BUCKETS = 65_536
#: Up to this many trusted ids are sent to every task; more are joined by a shuffle.
BROADCAST_IDS = 200_000
#: Documents like the trusted ones score about 0; pairs too rare to tell pull every score towards it.
MIN_RATIO = -0.1
WINDOW = 8


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def split_words(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")


def repeated_window_words(hashes: Column, window: int = WINDOW) -> Column:
    """Words covered by windows of ``window`` words that occur twice or more, given the words' hashes."""
    starts = F.sequence(F.lit(1), F.size(hashes) - (window - 1))
    windows = F.transform(starts, lambda i: F.xxhash64(F.slice(hashes, i, window)))

    def covered(found: Column) -> Column:
        placed = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeated(rows: Column) -> Column:
            def beside(row: Column, at: Column, step: int) -> Column:
                return F.coalesce(F.get(rows, at + step)["h"] == row["h"], F.lit(False))

            marked = F.transform(rows, lambda row, at: F.when(beside(row, at, -1) | beside(row, at, 1), row["i"]))
            return F.sort_array(F.filter(marked, lambda i: i.isNotNull()))

        start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(-window).alias("last"))
        return F.aggregate(_let(placed, repeated), start, lambda acc, i: F.struct(
            (acc["n"] + F.least(F.lit(window), i - acc["last"])).alias("n"), i.alias("last")))["n"]

    none = F.lit(0).cast("long")
    return F.when(F.size(hashes) <= window, none).otherwise(
        _let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), none).otherwise(covered(w))))


def rule_counts(text: Column, words: Column, hashes: Column) -> dict[str, Column]:
    """Counted properties of a text; all 0 for null."""
    filled = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(filled, "\n"), lambda line: line.rlike(WORD))
    return {
        "n_words": F.size(words).cast("long"),
        "word_chars": F.length(F.array_join(words, "")).cast("long"),
        "n_symbols": F.regexp_count(filled, F.lit(r"[#*$%&|<>]")).cast("long"),
        "n_dup_lines": _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": repeated_window_words(hashes),
    }


def _word_hashes(words: Column) -> Column:
    return F.transform(words, lambda w: F.xxhash64(w))


def _gram_hashes(hashes: Column) -> Column:
    """Hashes of all single words and of all pairs of neighbours, given the words' hashes."""
    following = F.slice(hashes, 2, F.greatest(F.size(hashes) - 1, F.lit(0)))
    pairs = F.zip_with(F.slice(hashes, 1, F.size(following)), following, lambda a, b: F.xxhash64(a, b))
    return F.concat(hashes, pairs)


def _bucket(gram: Column, buckets: int) -> Column:
    return F.pmod(gram, F.lit(buckets)).cast("int")


def gram_ratios(docs: DataFrame, trusted_ids: DataFrame, buckets: int = BUCKETS, id_col: str = "doc_id",
                text_col: str = "text") -> list[float]:
    """Log ratio of trusted to raw probability for each bucket of hashed words and word pairs.

    ``trusted_ids`` has one column. Both multinomials are counted over all their documents. Each is smoothed in
    proportion to its size, so an n-gram too rare to tell counts as neutral. Without trusted documents all ratios are 0.
    """
    trusted = trusted_ids.toDF("__id").where("__id IS NOT NULL").distinct().withColumn("__trusted", F.lit(1))
    if trusted.limit(BROADCAST_IDS + 1).count() <= BROADCAST_IDS:
        trusted = F.broadcast(trusted)
    hashed = (docs.join(trusted, docs[id_col] == trusted["__id"], "left")
              .select(F.coalesce("__trusted", F.lit(0)).alias("t"), _word_hashes(split_words(docs[text_col])).alias("h")))
    grams = hashed.select("t", _gram_hashes(F.col("h")).alias("g")).select("t", F.explode("g").alias("g"))
    counts = (grams.groupBy(_bucket(F.col("g"), buckets).alias("bucket"))
              .agg(F.count("*").alias("raw"), F.sum("t").alias("trusted")).collect())
    raw, target = [0] * buckets, [0] * buckets
    for r in counts:
        raw[r["bucket"]], target[r["bucket"]] = r["raw"], r["trusted"]
    if not sum(target):
        return [0.0] * buckets
    share = sum(target) / sum(raw)
    return [math.log((t + 1) / (r * share + 1)) for t, r in zip(target, raw, strict=True)]


def apply_rules(docs: DataFrame, ratios: list[float], min_ratio: float = MIN_RATIO, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """``id``, the rule counts, ``base_failed``, ``ratio`` and ``kept`` for every row of ``docs``.

    The base rules fail texts under 20 words and texts in which over 30% of the words lie in repeated
    windows. Null and empty texts have no words, ratio 0 and fail.
    """
    table = F.split(F.lit(" ".join(f"{r:.6f}" for r in ratios)), " ").cast("array<double>")
    words = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"), split_words(docs[text_col]).alias("words"))
    hashed = words.withColumn("hashes", _word_hashes(F.col("words"))).withColumn("grams", _gram_hashes(F.col("hashes")))
    total = F.aggregate("grams", F.lit(0.0), lambda acc, h: acc + F.get(table, _bucket(h, len(ratios))))
    counted = hashed.select("id", *[c.alias(n) for n, c in rule_counts(F.col("text"), F.col("words"), F.col("hashes")).items()],
                            (total / F.greatest(F.size("grams"), F.lit(1))).alias("ratio"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (counted.withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("ratio") >= min_ratio)))
