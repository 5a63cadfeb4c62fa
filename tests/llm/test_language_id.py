import random

import numpy as np

from tallyspark.llm import language_id


def _rows():
    draw = random.Random(8)
    parts = {"aa": ["lo", "mi", "ran", "tu"], "bb": ["sch", "ent", "ung", "mi"], "cc": ["ção", "é", "ran", "que"]}
    return [(i, " ".join("".join(draw.choices(parts[lang], k=3)) for _ in range(draw.randrange(5, 60))), lang)
            for i in range(120) for lang in parts]


def test_held_out_texts_and_odd_rows(spark):
    rows = _rows()
    schema = "doc_id long, text string, lang string"
    learnt = language_id.language_prototypes(spark.createDataFrame([*rows[::2], (1, "lo", None), (2, None, "dd")], schema))
    assert sorted(learnt) == ["aa", "bb", "cc"]
    odd = [(1, None, "und"), (2, " 12 !?", "und"), (3, "", "und"), (4, "LOMI " * 60_000, "aa")]
    df = spark.createDataFrame([*rows[1::2], *odd], schema)
    got = df.select("lang", language_id.identify(df["text"], learnt).alias("r")).collect()
    assert all(r["lang"] == r["r"]["lang"] and 0 <= r["r"]["score"] <= 1 for r in got)
    assert df.limit(0).select(language_id.identify(df["text"], learnt)).count() == 0
    alone = df.select(language_id.identify(df["text"], {}).alias("r")).first()["r"]
    assert (alone["lang"], alone["score"]) == ("und", 0.0)


def test_profile_is_the_sum_of_bound_letters():
    profiler = language_id.Profiler(dimensions=64)
    a, b = (profiler.letters[ord(c)] for c in "ab")
    first, second, third = profiler.placed
    expected = first[0] * second[a] * third[b] + first[a] * second[b] * third[0]
    assert np.array_equal(profiler.profiles(["AB"])[0], expected)
