"""Tokenizers, index text and the search operators on a three-file corpus."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyspark.functions.text import (
    ascii_term,
    ascii_tokens,
    letter_term,
    letter_terms,
    letter_tokens,
    text_pieces,
)
from tallyspark.operators import indexing, search

CORPUS = [
    ("a.txt", "The cat, the HAT.\nThe end"),
    ("b.txt", "cat  42 café don't cat "),
    ("c.txt", "hat\tcat Straße"),
]

EXPECTED_LINES = {
    "ascii": ["\tb.txt 1 ", "caf\tb.txt 1 ", "cat\tb.txt 2 a.txt 1 c.txt 1 ", "dont\tb.txt 1 ",
              "end\ta.txt 1 ", "hat\ta.txt 1 c.txt 1 ", "strae\tc.txt 1 ", "the\ta.txt 3 "],
    "letters": ["\tb.txt 2 ", "café\tb.txt 1 ", "cat\tb.txt 2 a.txt 1 ", "dont\tb.txt 1 ",
                "end\ta.txt 1 ", "hatcat\tc.txt 1 ", "hatthe\ta.txt 1 ", "straße\tc.txt 1 ",
                "the\ta.txt 2 "],
}


@pytest.fixture(scope="module")
def tfs(spark):
    docs = spark.createDataFrame(CORPUS, "doc string, text string")
    return {
        "ascii": indexing.term_frequencies(indexing.tokenize_ascii(docs)).cache(),
        "letters": indexing.term_frequencies(indexing.tokenize_letters(docs)).cache(),
    }


@pytest.mark.parametrize("kind", ["ascii", "letters"])
def test_index_lines(tfs, kind):
    lines, left_out = indexing.index_lines(tfs[kind])
    assert [r.line for r in lines.orderBy("term").collect()] == EXPECTED_LINES[kind]
    assert left_out.count() == 0


@pytest.mark.parametrize("text, ascii, letters", [
    ("", [], [""]),
    (" ", [], []),
    (" \n", [], ["", ""]),
    (" a  b  ", ["a", "b"], ["", "a", "", "b"]),
    ("a\u000bb", ["ab"], ["ab"]),
    ("a\U0001d400b", ["ab"], ["ab"]),
])
def test_tokenizer_edges(spark, text, ascii, letters):
    df = spark.createDataFrame([(text,)], "t string")
    row = df.select(
        F.transform(ascii_tokens("t"), lambda x: ascii_term(x)).alias("a"),
        F.transform(letter_tokens("t"), lambda x: letter_term(x)).alias("l"),
        letter_terms("t").alias("w")).first()
    assert row.a == ascii
    assert row.l == letters
    assert row.w == letters


def _pairs(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


@pytest.mark.parametrize("kind, term, expected", [
    ("ascii", "cat", [("b.txt", 2, 1), ("a.txt", 1, 2), ("c.txt", 1, 3)]),
    ("letters", "cat", [("b.txt", 2, 1), ("a.txt", 1, 2)]),
    ("ascii", "The", []),
    ("letters", "The", []),
])
def test_keyword_lookup(tfs, kind, term, expected):
    got = search.keyword_lookup(tfs[kind], term).orderBy("rank")
    assert _pairs(got, "doc", "freq", "rank") == expected


@pytest.mark.parametrize("kind, query, expected", [
    ("ascii", "the cat", [("a.txt", 4), ("b.txt", 2), ("c.txt", 1)]),
    ("letters", "the cat", [("a.txt", 3), ("b.txt", 2)]),
    ("ascii", "cat cat hat", [("b.txt", 4), ("a.txt", 3), ("c.txt", 3)]),
    ("letters", "cat cat hat", [("b.txt", 4), ("a.txt", 2)]),
    ("ascii", ["cat", "cat", "hat"], [("b.txt", 4), ("a.txt", 3), ("c.txt", 3)]),
    ("ascii", "  zz  ", []),
])
def test_ranked_search(tfs, kind, query, expected):
    got = search.ranked_search(tfs[kind], query).orderBy("rank").collect()
    assert [(r.doc, r.score) for r in got] == expected
    assert [r.rank for r in got] == list(range(1, len(expected) + 1))


@pytest.mark.parametrize("kind, expected", [
    ("ascii", [(3, "dog")]),
    ("letters", [(2, "hat"), (3, "dog")]),
])
def test_missing_terms(tfs, kind, expected):
    got = search.missing_terms(tfs[kind], "cat hat dog").orderBy("pos")
    assert _pairs(got, "pos", "term") == expected


@pytest.mark.parametrize("kind, cat, dog, total, total_no_empty, share_the, lengths, the_in_a", [
    ("ascii", 4, 0, 14, 13, 21.428571428571427, {"a.txt": 6, "b.txt": 5, "c.txt": 3}, 50.0),
    ("letters", 3, 0, 13, 11, 15.384615384615385, {"a.txt": 5, "b.txt": 6, "c.txt": 2}, 40.0),
])
def test_statistics(tfs, kind, cat, dog, total, total_no_empty, share_the, lengths, the_in_a):
    tf = tfs[kind]
    assert search.term_total(tf, "cat").first().total == cat
    assert search.term_total(tf, "dog").first().total == dog
    assert search.corpus_total(tf).first().total == total
    assert search.corpus_total(tf, keep_empty=False).first().total == total_no_empty
    assert search.term_corpus_share(tf, "the").first().pct == share_the
    assert {r.doc: r.total for r in search.document_lengths(tf).collect()} == lengths
    assert search.document_lengths(tf, "a.txt").count() == 1
    assert search.document_lengths(tf, "nope.txt").count() == 0
    row = search.term_document_share(tf, "the", "a.txt").first()
    assert row.pct == the_in_a


def test_unknown_term_share_is_zero_and_empty_corpus_null(spark, tfs):
    assert search.term_corpus_share(tfs["ascii"], "dog").first().pct == 0.0
    empty = spark.createDataFrame([], "term string, doc string, freq bigint")
    row = search.term_corpus_share(empty, "dog").first()
    assert (row.freq, row.total, row.pct) == (0, 0, None)


def test_index_dump_lines(tfs):
    lines = {r.line for r in search.index_dump(tfs["letters"]).collect()}
    assert "cat -> b.txt: 2" in lines and len(lines) == 9 + 1


def test_white_space_names_left_out(spark):
    tf = spark.createDataFrame([("cat", "my doc.txt", 2), ("cat", "b.txt", 1)],
                               "term string, doc string, freq bigint")
    lines, left_out = indexing.index_lines(tf)
    assert [r.line for r in lines.collect()] == ["cat\tb.txt 1 "]
    assert [r.doc for r in left_out.collect()] == ["my doc.txt"]


def test_union_and_catalog(spark, tfs):
    docs = spark.createDataFrame(CORPUS, "doc string, text string")
    first = indexing.term_frequencies(indexing.tokenize_ascii(docs.where("doc != 'c.txt'")))
    second = indexing.term_frequencies(indexing.tokenize_ascii(docs.where("doc = 'c.txt'")))
    both = indexing.union_indexes(first, second)
    assert sorted(both.collect()) == sorted(tfs["ascii"].collect())
    assert sorted(indexing.union_indexes(first, second, disjoint=True).collect()) == sorted(
        tfs["ascii"].collect())
    doubled = indexing.union_indexes(tfs["ascii"], tfs["ascii"])
    assert {r.freq for r in doubled.where("term = 'the'").collect()} == {6}
    names = spark.createDataFrame([("b.txt",), ("a.txt",), ("_z",), ("B",), ("a.txt",)], "doc string")
    cat = indexing.document_catalog(names)
    assert [(r.ordinal, r.doc) for r in cat.orderBy("ordinal").collect()] == [
        (0, "B"), (1, "_z"), (2, "a.txt"), (3, "b.txt")]
    assert [r.doc for r in indexing.resolve_ordinal(cat, 2).collect()] == ["a.txt"]
    assert indexing.resolve_ordinal(cat, 9).count() == 0


texts = st.text(alphabet=st.sampled_from(list("ab Zéß  \t\n\r\x0b.9") + ["\U0001d400"]),
                max_size=40)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batch=st.lists(texts, min_size=1, max_size=6), size=st.integers(1, 6))
def test_pieces_tokenize_like_whole_text(spark, batch, size):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(batch)], "i int, t string")
    pieces = df.select("i", F.posexplode(text_pieces("t", size)).alias("piece", "p"))
    joined = pieces.groupBy("i").agg(F.array_join(F.sort_array(F.collect_list(F.struct("piece", "p")))
                                                  .getField("p"), "").alias("back"))
    for r in joined.collect():
        assert r.back == batch[r.i].rstrip(" ")
    per_piece = pieces.select("i", "piece",
                              letter_terms("p", F.col("piece") > 0).alias("l"),
                              F.transform(ascii_tokens("p"), lambda x: ascii_term(x)).alias("a")).collect()
    whole = {r.i: r for r in df.select(
        "i", letter_terms("t").alias("l"),
        F.transform(ascii_tokens("t"), lambda x: ascii_term(x)).alias("a")).collect()}
    for i in range(len(batch)):
        rows = sorted((r for r in per_piece if r.i == i), key=lambda r: r.piece)
        assert [x for r in rows for x in r.l] == whole[i].l
        assert [x for r in rows for x in r.a] == whole[i].a


def test_null_text_gives_no_tokens(spark):
    docs = spark.createDataFrame([("n.txt", None), ("a.txt", "cat")], "doc string, text string")
    for tokenize in (indexing.tokenize_ascii, indexing.tokenize_letters):
        assert [(r.doc, r.term) for r in tokenize(docs).collect()] == [("a.txt", "cat")]
