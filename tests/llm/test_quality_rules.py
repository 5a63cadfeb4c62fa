import random
import re

from tallyspark.llm import quality_rules

WORD = r"[^\x20\x09-\x0D]+"


def _expected(text):
    text = text or ""
    words, lines = re.findall(WORD, text), [x for x in text.split("\n") if re.search(WORD, x)]
    at = {}
    for i in range(len(words) - 7):
        at.setdefault(tuple(words[i:i + 8]), []).append(i)
    covered = {i + j for places in at.values() if len(places) > 1 for i in places for j in range(8)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))


def test_counts_and_verdicts(spark):
    draw = random.Random(9)
    rows = [(1, None), (2, ""), (3, " \n\t\n"), (4, "one two"), (4, "one two"), (None, "é😀 " * 30_000)]
    for i in range(5, 90):
        few = draw.choice((3, 200))
        rows.append((i, "".join(f"w{draw.randrange(few)}" + draw.choice([" ", " ", "\n", "\v", " # ", "\x85"]) for _ in range(draw.randrange(120)))))
    rows += [(1000 + i, " ".join(f"b{draw.randrange(40)}$%" for _ in range(60))) for i in range(20)]
    df = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, kept string")
    trusted = spark.createDataFrame([(i,) for i in range(5, 90)], "doc_id long")
    got = quality_rules.apply_rules(df, quality_rules.gram_ratios(df, trusted)).collect()
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert sorted((str(r["id"]), tuple(r[n] for n in names)) for r in got) == sorted((str(i), _expected(t)) for i, t in rows)
    for r in got:
        failed = r["n_words"] < 20 or 100 * r["n_repeat_words"] > 30 * r["n_words"]
        assert r["base_failed"] == failed and not (failed and r["kept"])
        assert failed or r["kept"] == (r["id"] is None or r["id"] < 1000) or r["id"] is None


def test_no_trusted_documents_and_empty_table(spark):
    df = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long")
    assert set(quality_rules.gram_ratios(df, none)) == {0.0}
    assert quality_rules.apply_rules(df.limit(0), quality_rules.gram_ratios(df.limit(0), none)).count() == 0


def test_word_order_counts_in_the_ratio(spark):
    # Both kinds use the same words equally often; only the order tells them apart.
    words = [f"w{i}" for i in range(40)]
    rows = [(i, " ".join(words if i < 30 else words[::-1])) for i in range(60)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    ratios = quality_rules.gram_ratios(df, df.where("doc_id < 30").select("doc_id"))
    kept = {r["id"]: r["kept"] for r in quality_rules.apply_rules(df, ratios).collect()}
    assert kept == {i: i < 30 for i in range(60)}
