import pickle
import random

from tallyspark.llm import toxicity

# Invented vocabulary: "grumblo..." and "snark" stand for insults in these tests.


def _texts():
    draw = random.Random(1)

    def prose(n):
        return [f"w{draw.randrange(2000):04d}x".translate(str.maketrans("0123456789", "abcdefghij")) for _ in range(n)]

    rows = [(" ".join(prose(60)), 0) for _ in range(300)]
    for i in range(60):
        words = prose(60)
        words[20] = "snark"
        words[40] = "grumblo" + "aeiou"[i % 5] * 2
        rows.append((" ".join(words), 1))
    return rows


def test_learns_words_and_beginnings_and_separates_labels():
    rows = _texts()
    model = toxicity.fit_toxicity(rows[::2])
    assert set(model.insults) == {"snark", "grumblo"}
    assert all((model.score(t) >= 0.5) == bool(y) for t, y in rows[1::2])
    assert model.score("a new ending: GRUMBLOXYZ, you grumblont") > 0.5
    assert pickle.loads(pickle.dumps(model)).score(rows[-1][0]) == model.score(rows[-1][0])


def test_clauses_weigh_context():
    model = toxicity.ToxicityModel({"snark": 1.0})

    def weight(text):
        return sum(w for _, _, w in model.clauses(text))

    assert weight("a snark.") == 1.0
    assert weight("you snark.") == 1.5
    assert weight("not a snark.") == 0.4
    assert weight("she said: nothing. he said snark.") == 0.5
    assert weight("the unsnark is no word") == 0
    assert weight("x " * 100_000 + "snark") == 1.0


def test_composition_multiplies_factors():
    one = toxicity.Transducer(2, {(0, "target"): (1, 1.0), (1, "insult"): (0, 3.0)})
    both = one.compose(one)
    state, factor = both.read(both.read(0, "target")[0], "insult")
    assert (state, factor) == (0, 9.0)


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, "snark " * 50_000), (3, "fine"), (None, "snark snark")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    model = toxicity.fit_toxicity([])
    model.insults["snark"] = 2.0
    model.__post_init__()
    scores = [r[0] for r in df.select(model.score_column(df["text"])).collect()]
    assert all(0 <= s <= 1 for s in scores) and scores[0] == scores[1] == scores[3] < scores[4] < scores[2]
    assert df.limit(0).select(model.score_column(df["text"])).count() == 0


def test_long_clauses_are_read_whole():
    model = toxicity.ToxicityModel({"snark": 2.0})
    far = "you " + "la " * 2_000
    assert model.clauses(far + "snark")[0][2] == model.clauses("you snark")[0][2] > model.clauses("snark")[0][2]
    for cut in range(380, 420):
        assert not model.clauses("x" * cut + " unsnark")
