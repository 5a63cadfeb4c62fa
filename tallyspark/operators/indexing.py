"""Tokenizing and indexing: documents to term frequencies, postings and a catalog.

``tf`` (term, doc, freq) is the canonical index: one row per term and document. Posting lists
and posting text are derived from it for export; every query runs on the flat table, so no
single row ever has to hold a common term's whole posting list unless an export asks for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.text import (
    ASCII_TERM_DROP,
    ascii_lower_tokens,
    drop_joint,
    letter_piece_split,
    letter_terms,
)
from tallyspark.operators.ordering import number_rows
from tallyspark.sources.index_text import posting_text, unwritable_docs, writable

TF_COLUMNS = ["term", "doc", "freq"]


def tokenize_ascii(docs: DataFrame, keep_empty: bool = True, by: tuple[str, ...] = ("doc",)) -> DataFrame:
    """``doc, term`` per ASCII token of ``docs(doc, text)``; the empty term is kept by default.

    ``by`` names the columns that identify a document and are carried to every token.
    """
    tokens = docs.select(*by, F.explode(ascii_lower_tokens("text")).alias("tok"))
    out = tokens.select(*by, F.regexp_replace("tok", ASCII_TERM_DROP, "").alias("term"))
    return out if keep_empty else out.where(F.col("term") != "")


def tokenize_letters(docs: DataFrame, keep_empty: bool = True, by: tuple[str, ...] = ("doc",)) -> DataFrame:
    """``doc, term`` per letter token of whole documents ``docs(doc, text)``.

    Give it whole files, not lines: the tokenizer fuses words across line breaks. Files cut into
    pieces by ``text_pieces`` (a ``piece`` column numbering them from 0) are read as wholes.
    """
    if "piece" in docs.columns:
        staged = docs.select(*by, "piece", letter_piece_split("text").alias("_split"))
        out = staged.select(*by, F.explode(drop_joint("_split", F.col("piece") > 0)).alias("term"))
    else:
        out = docs.select(*by, F.explode(letter_terms("text")).alias("term"))
    return out if keep_empty else out.where(F.col("term") != "")


def term_frequencies(tokens: DataFrame, by: tuple[str, ...] = ("doc",)) -> DataFrame:
    """``term, doc, freq``: tokens counted per term and document (partial counts map-side)."""
    return tokens.groupBy("term", *by).agg(F.count(F.lit(1)).alias("freq"))


def inverted_index(tf: DataFrame, max_postings: int | None = None) -> DataFrame:
    """``term, postings, n_docs, total``: each term's postings, highest freq first, ties by doc.

    By default one row per term holds its whole posting list - an export form; queries use ``tf``.
    A term found in most documents makes that row as large as the corpus, so ``max_postings``
    splits a list into rows of at most that many postings: rows of a term are numbered by a
    ``chunk`` column (0, 1, ...) in posting order, every posting is kept, and ``n_docs`` and
    ``total`` then describe the row's own postings. Chunks are cut by a distributed numbering, so
    no step gathers a whole posting list.
    """
    rows, keys = tf, ["term"]
    if max_postings is not None:
        ranked = number_rows(tf.select("term", "doc", "freq"),
                             [F.col("freq").desc(), F.col("doc").asc()], by=["term"], name="_r", dtype="long")
        rows = ranked.withColumn("chunk", F.expr(f"(_r - 1) div {int(max_postings)}").cast("int"))
        keys = ["term", "chunk"]
    grouped = rows.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct((-F.col("freq")).alias("k"), "doc"))).alias("s"),
        F.sum("freq").cast("bigint").alias("total"))
    postings = F.transform("s", lambda p: F.struct(p["doc"].alias("doc"), (-p["k"]).alias("freq")))
    return grouped.select(*keys, postings.alias("postings"),
                          F.size("s").cast("bigint").alias("n_docs"), "total")


def index_lines(tf: DataFrame, max_postings: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Posting text per term, and the documents left out because their names hold white space.

    Returns ``(lines, left_out)``: ``lines`` has ``term, postings, line`` where ``postings`` is the
    text after the tab and ``line`` is ``term<TAB>postings``; ``left_out`` lists the documents
    that the text format cannot express. With ``max_postings`` a term may take several lines
    (``chunk`` column), which a loader sums back together.
    """
    bad = unwritable_docs(tf)
    idx = inverted_index(writable(tf), max_postings)
    keys = ["term"] if max_postings is None else ["term", "chunk"]
    text = posting_text(F.col("postings"))
    lines = idx.select(*keys, text.alias("postings")).select(
        *keys, "postings", F.concat("term", F.lit("\t"), "postings").alias("line"))
    return lines, bad


def union_indexes(*tfs: DataFrame, disjoint: bool = False) -> DataFrame:
    """Bag union of term-frequency tables: counts of a (term, doc) present in several add up.

    ``disjoint=True`` skips the re-aggregation; use it only when no (term, doc) repeats.
    """
    combined = tfs[0].select(*TF_COLUMNS)
    for other in tfs[1:]:
        combined = combined.unionByName(other.select(*TF_COLUMNS))
    if disjoint:
        return combined
    return combined.groupBy("term", "doc").agg(F.sum("freq").cast("bigint").alias("freq"))


def document_catalog(doc_names: DataFrame) -> DataFrame:
    """``ordinal, doc``: distinct documents numbered from 0 in ascending binary order of doc."""
    docs = doc_names.select("doc").distinct()
    return number_rows(docs, [F.col("doc").asc()], name="ordinal", start=0, dtype="long").select(
        "ordinal", "doc")


def resolve_ordinal(catalog: DataFrame, ordinal: int) -> DataFrame:
    """The document with a given ordinal; an unknown ordinal gives no row."""
    return catalog.where(F.col("ordinal") == ordinal).select("doc")
