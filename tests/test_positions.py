"""Phrases, passages and neighbours across the cuts of long texts. The texts are made up of few words, so that much repeats."""

import random
from collections import Counter

import pytest

from tallyspark.functions.text import text_pieces
from tallyspark.operators import search

WORDS = ["da", "ro", "Da,", "7", "mi\n", "mi", "\t", "ka"]


def _term(token):
    return "".join(c for c in token.lower() if "a" <= c <= "z")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    return {f"/{folder}/{name}": " ".join(rng.choices(WORDS, k=n)) for folder, name, n in
            (("x", "one", 400), ("y", "one", 300), ("x", "two", 9), ("x", "three", 0), ("z", "four", 60))}


LOG = "query_id long, command string, query_text string"


def test_neighbours_run_over_cuts(spark, texts):
    pairs = Counter()
    for text in texts.values():
        terms = [_term(t) for t in text.split()]
        pairs.update((a, b) for a, b in zip(terms, terms[1:]) if a and b)
    expected = {}
    for term in {a for a, _ in pairs}:
        after = sorted(((-n, b) for (a, b), n in pairs.items() if a == term))
        expected |= {(term, b): (-n, -n / -sum(n for n, _ in after), rank) for rank, (n, b) in enumerate(after[:2], 1)}
    df = spark.createDataFrame([*texts.items(), ("/w/none", None)], "path string, content string")
    found = search.next_terms(df, 2, piece_chars=7).collect()
    assert {(r["term"], r["next_term"]): (r["occurrences"], r["share"], r["rank"]) for r in found} == expected
