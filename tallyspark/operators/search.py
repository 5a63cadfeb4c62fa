"""Search and term statistics over a term-frequency table ``tf(term, doc, freq)``.

Words are matched exactly as typed: the index holds lower-case terms, so 'The' finds nothing.
A query is split on runs of white space with empty words dropped; a list of words is used as
given. Every operator filters ``tf`` by the query's terms first, so a stored, term-sorted table
skips row groups at the scan; and the query side is broadcast, never the index.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions.text import (
    ASCII_TERM_DROP,
    ascii_lower_tokens,
    ascii_place_tokens,
    drop_joint,
    letter_piece_split,
    letter_terms,
    query_words,
    text_pieces,
)
from tallyspark.operators.ordering import number_rows
from tallyspark.sources.books import PIECE_CHARS


def query_frame(spark: SparkSession, query: str | Sequence[str]) -> DataFrame:
    """``pos int, term string``: the words of a query, 1-based, repeats kept.

    A string is split with the same expression the log jobs use; a list is taken verbatim.
    """
    if isinstance(query, str):
        one = spark.createDataFrame([(query,)], "q string")
        return one.select(F.posexplode(query_words("q")).alias("p", "term")).select(
            (F.col("p") + 1).cast("int").alias("pos"), "term")
    rows = [(i + 1, w) for i, w in enumerate(query)]
    return spark.createDataFrame(rows, "pos int, term string")


def _words(query: str | Sequence[str]) -> list[str]:
    """The query's words on the driver, for the scan's ``IN`` filter (same rule as ``query_words``)."""
    if isinstance(query, str):
        return [w for w in re.split(r"[ \t\n\x0b\f\r]+", query) if w]
    return list(query)


def keyword_lookup(tf: DataFrame, term: str) -> DataFrame:
    """``doc, freq, rank``: one term's postings, freq descending then doc ascending, from 1."""
    hits = tf.where(F.col("term") == term).select("doc", F.col("freq").cast("bigint").alias("freq"))
    return number_rows(hits, [F.col("freq").desc(), F.col("doc").asc()])


def search_scores(tf: DataFrame, query: str | Sequence[str]) -> DataFrame:
    """``doc, score``: summed counts of the query words per document holding any of them.

    Each occurrence of a word counts, so a repeated word adds its count again. The query is a
    handful of words: it is broadcast and also pushed into the scan as an ``IN`` filter.
    """
    spark = tf.sparkSession
    words = query_frame(spark, query).groupBy("term").agg(F.count(F.lit(1)).alias("times"))
    distinct = sorted(set(_words(query)))
    hits = tf.where(F.col("term").isin(distinct)).join(F.broadcast(words), "term")
    return hits.groupBy("doc").agg(
        F.sum(F.col("freq") * F.col("times")).cast("bigint").alias("score")).where("score > 0")


def ranked_search(tf: DataFrame, query: str | Sequence[str]) -> DataFrame:
    """``doc, score, rank``: documents holding any query word, by summed counts, ties by doc."""
    return number_rows(search_scores(tf, query), [F.col("score").desc(), F.col("doc").asc()])


def missing_terms(tf: DataFrame, query: str | Sequence[str]) -> DataFrame:
    """``pos, term``: query words the index does not hold, one row per occurrence."""
    spark = tf.sparkSession
    words = query_frame(spark, query)
    found = tf.where(F.col("term").isin(sorted(set(_words(query))))).select("term").distinct()
    return words.join(found, "term", "left_anti").select("pos", "term")


def index_dump(tf: DataFrame) -> DataFrame:
    """``term, doc, freq, line``: every entry as ``term -> doc: freq``, in no order."""
    return tf.select("term", "doc", F.col("freq").cast("bigint").alias("freq"),
                     F.format_string("%s -> %s: %d", "term", "doc", "freq").alias("line"))


def term_total(tf: DataFrame, term: str) -> DataFrame:
    """``term, total``: occurrences of ``term`` over all documents; 0 when unknown."""
    total = tf.where(F.col("term") == term).agg(F.sum("freq").alias("t"))
    return total.select(F.lit(term).alias("term"),
                        F.coalesce(F.col("t"), F.lit(0)).cast("bigint").alias("total"))


def corpus_total(tf: DataFrame, keep_empty: bool = True) -> DataFrame:
    """``total``: tokens in the corpus, the empty term included unless ``keep_empty=False``."""
    rows = tf if keep_empty else tf.where(F.col("term") != "")
    return rows.agg(F.coalesce(F.sum("freq"), F.lit(0)).cast("bigint").alias("total"))


def _share(freq: F.Column, total: F.Column) -> F.Column:
    """Percentage, dividing first as the console client did; null when total is 0."""
    return F.when(total != 0, freq.cast("double") / total.cast("double") * 100.0)


def term_corpus_share(tf: DataFrame, term: str) -> DataFrame:
    """``term, freq, total, pct``: one conditional aggregate in a single pass over ``tf``."""
    agg = tf.agg(
        F.sum(F.when(F.col("term") == term, F.col("freq")).otherwise(0)).alias("f"),
        F.sum("freq").alias("t"))
    freq = F.coalesce(F.col("f"), F.lit(0)).cast("bigint")
    total = F.coalesce(F.col("t"), F.lit(0)).cast("bigint")
    return agg.select(F.lit(term).alias("term"), freq.alias("freq"), total.alias("total"),
                      _share(freq, total).alias("pct"))


def document_lengths(tf: DataFrame, doc: str | None = None) -> DataFrame:
    """``doc, total``: tokens per document (empty term counted); only ``doc`` when given."""
    rows = tf if doc is None else tf.where(F.col("doc") == doc)
    return rows.groupBy("doc").agg(F.sum("freq").cast("bigint").alias("total"))


def term_document_share(tf: DataFrame, term: str, doc: str | None = None) -> DataFrame:
    """``doc, term, freq, total, pct``: the share of each document's tokens that are ``term``."""
    rows = tf if doc is None else tf.where(F.col("doc") == doc)
    agg = rows.groupBy("doc").agg(
        F.sum(F.when(F.col("term") == term, F.col("freq")).otherwise(0)).cast("bigint").alias("freq"),
        F.sum("freq").cast("bigint").alias("total"))
    return agg.select("doc", F.lit(term).alias("term"), "freq", "total",
                      _share(F.col("freq"), F.col("total")).alias("pct"))


def term_shares_all(tf: DataFrame) -> DataFrame:
    """``term, total, n_docs, pct``: every term's total and share of all tokens, in one job.

    The corpus total is a scalar subquery, computed once and shared by every row.
    """
    per_term = tf.groupBy("term").agg(F.sum("freq").cast("bigint").alias("total"),
                                      F.count(F.lit(1)).cast("bigint").alias("n_docs"))
    n = corpus_total(tf).scalar()
    return per_term.select("term", "total", "n_docs", _share(F.col("total"), n).alias("pct"))


def tokenizer_comparison(docs: DataFrame, doc_names: DataFrame) -> DataFrame:
    """Per document, token and term counts under both tokenizers and the terms they share.

    ``docs(doc, text)`` are whole documents, or pieces with a ``piece`` column; ``doc_names`` lists every document (so one without
    tokens still gets a row of zeros). Each text is read once: one generator emits its ASCII
    tokens followed by its letter terms, the position telling them apart, and one aggregate per
    (doc, term) counts both.
    """
    # Lists and their sizes are built before the generator: anything computed in the same select
    # as a generator is evaluated once per generated row.
    if "piece" in docs.columns:
        staged = docs.select("doc", ascii_lower_tokens("text").alias("a"),
                             letter_piece_split("text").alias("_split"), (F.col("piece") > 0).alias("_more"))
        lists = staged.select("doc", "a", drop_joint("_split", F.col("_more")).alias("l"))
    else:
        lists = docs.select("doc", ascii_lower_tokens("text").alias("a"), letter_terms("text").alias("l"))
    lists = lists.withColumn("na", F.size("a"))
    both = lists.select("doc", "na", F.posexplode(F.concat("a", "l")).alias("pos", "tok"))
    is_ascii = F.col("pos") < F.col("na")
    terms = both.select("doc", F.when(is_ascii, 1).otherwise(2).alias("k"),
                        F.when(is_ascii, F.regexp_replace("tok", ASCII_TERM_DROP, "")).otherwise(
                            F.col("tok")).alias("term"))
    per_term = terms.groupBy("doc", "term").agg(
        F.count_if(F.col("k") == 1).alias("fa"), F.count_if(F.col("k") == 2).alias("fb"))
    per_doc = per_term.groupBy("doc").agg(
        F.sum("fa").alias("ascii_tokens"), F.sum("fb").alias("letter_tokens"),
        F.count_if(F.col("fa") > 0).alias("ascii_terms"), F.count_if(F.col("fb") > 0).alias("letter_terms"),
        F.count_if((F.col("fa") > 0) & (F.col("fb") > 0)).alias("shared_terms"))
    names = doc_names.select("doc").distinct()
    cols = ["ascii_tokens", "letter_tokens", "ascii_terms", "letter_terms", "shared_terms"]
    return names.join(per_doc, "doc", "left").select(
        "doc", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])


def document_keywords(tf: DataFrame, k: int = 10) -> DataFrame:
    """``doc, term, freq, n_docs, score, rank``: the ``k`` terms that set each document apart.

    ``score`` is freq * ln(N / n_docs) over the N documents that hold a term; terms in every document score 0 and
    are left out. Scores that agree to ten digits rank by term. ``tf`` is read three times, so hand in a stored table.
    """
    n_docs = tf.groupBy("term").agg(F.count(F.lit(1)).alias("n_docs"))
    total = tf.agg(F.countDistinct("doc").alias("n")).scalar()
    score = F.col("freq") * F.ln(total / F.col("n_docs"))
    scored = tf.join(n_docs, "term").select("doc", "term", "freq", "n_docs", score.alias("score")).where("score > 0")
    best = Window.partitionBy("doc").orderBy(F.round(F.ln("score"), 10).desc(), "term")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def next_terms(texts: DataFrame, k: int = 5, piece_chars: int = PIECE_CHARS) -> DataFrame:
    """``term, next_term, occurrences, share, rank``: the ``k`` terms that most often follow each term.

    ``texts`` has whole files (``content``). A token without letters keeps its place, so the terms around it are no
    neighbours. Long texts are cut into pieces that each take along the first token of the next one.
    """
    clean = F.array_join(ascii_place_tokens("content"), " ")
    pieces = texts.select(clean.alias("clean")).select(text_pieces("clean", piece_chars).alias("own"))
    beside = pieces.select(F.explode(F.arrays_zip("own", F.slice("own", 2, F.size("own")).alias("next"))).alias("p"))
    ahead = F.regexp_extract(F.coalesce("p.next", F.lit("")), "^ ([^ ]+)", 1)
    tokens = beside.select(F.array_remove(F.split(F.concat_ws(" ", "p.own", ahead), " "), "").alias("a"))
    zipped = tokens.select("a", F.slice("a", 2, F.size("a")).alias("b")).select(F.explode(F.arrays_zip("a", "b")).alias("t"))
    pairs = zipped.select(*[F.replace(f"t.{c}", F.lit("0"), F.lit("")).alias(n) for c, n in (("a", "term"), ("b", "next_term"))])
    counts = pairs.where("term <> '' AND next_term <> ''").groupBy("term", "next_term").agg(F.count(F.lit(1)).alias("occurrences"))
    totals = counts.groupBy("term").agg(F.sum("occurrences").alias("total"))
    rank = F.row_number().over(Window.partitionBy("term").orderBy(F.desc("occurrences"), F.asc("next_term")))
    return counts.withColumn("rank", rank).where(F.col("rank") <= k).join(totals, "term").select(
        "term", "next_term", "occurrences", (F.col("occurrences") / F.col("total")).alias("share"), "rank")
