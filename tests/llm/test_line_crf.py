from itertools import product

import numpy as np

from tallyspark.llm import line_crf


def test_marginals_against_all_labellings():
    draw = np.random.default_rng(3)
    bias, link = draw.normal(size=(4, 6)), draw.normal(size=(2, 2))
    for row, got in zip(bias, line_crf.marginals(bias, link)[0]):
        total, good = 0.0, np.zeros(6)
        for labels in product((0, 1), repeat=6):
            weight = np.exp(sum(b for b, y in zip(row, labels) if y) + sum(link[a, b] for a, b in zip(labels, labels[1:])))
            total += weight
            good += weight * np.array(labels)
        assert np.allclose(got, good / total)
        assert np.allclose(line_crf._chain(np.exp(row).tolist(), np.exp(link).tolist()), good / total)


def _log_likelihood(x, lengths, y, weights, link):
    """By all labellings of each text; a text weighs one over its lines."""
    total = 0.0
    for lines, n, label in zip(x, lengths, y):
        odds = lines[:n] @ weights
        scores = {labels: sum(o for o, a in zip(odds, labels) if a) + sum(link[a, b] for a, b in zip(labels, labels[1:]))
                  for labels in product((0, 1), repeat=int(n))}
        total += (scores[(int(label),) * int(n)] - np.log(sum(map(np.exp, scores.values())))) / n
    return total


def test_slope_is_that_of_the_likelihood_and_padding_tells_nothing():
    draw = np.random.default_rng(8)
    lengths, y = np.array([1, 3, 5, 2]), np.array([1.0, 0.0, 1.0, 0.0])
    x, weights, link = draw.normal(size=(4, 5, 3)), draw.normal(size=3), draw.normal(size=(2, 2))
    share = (np.arange(5) < lengths[:, None]) / lengths[:, None]
    slope = line_crf.likelihood_slope(x, share, y, weights, link)
    at = np.concatenate([weights, link.ravel()])
    for i in range(len(at)):
        up, down = (at + step * np.eye(len(at))[i] for step in (1e-5, -1e-5))
        rise = [_log_likelihood(x, lengths, y, v[:3], v[3:].reshape(2, 2)) for v in (up, down)]
        assert abs((rise[0] - rise[1]) / 2e-5 - slope[i]) < 1e-6
    wider = np.concatenate([x, draw.normal(size=(4, 3, 3))], 1), np.hstack([share, np.zeros((4, 3))])
    assert np.allclose(line_crf.likelihood_slope(*wider, y, weights, link), slope)


def test_lines_in_blocks_give_the_same_figures():
    text = b"\n".join([b"Ab ab ab", b"", b"x $$ 1", b"Ab ab ab", b"\xc3\xa9 e", b"", b"x $$ 1", b"end."])
    whole, parts = (list(line_crf._line_blocks(text, n)) for n in (100, 3))
    assert len(parts) == 3
    for i in (0, 1):
        assert np.array_equal(np.concatenate([p[i] for p in parts]), whole[0][i])
    model = line_crf.QualityModel(np.random.default_rng(1).normal(size=1 + 3 * line_crf._FIGURES), np.array([[0.3, -1], [0.2, 0.9]]), 0.0, 1.0)
    x, size = line_crf.line_features(text)
    good = line_crf.marginals((x @ model.weights)[None], model.link)[0][0]
    assert abs(model.good_share(text) - np.average(good, weights=size)) < 1e-9


def test_separates_lines_of_signs_from_prose(spark):
    draw = np.random.default_rng(4)

    def text(good):
        word = "".join
        lines = []
        for _ in range(draw.integers(1, 9)):
            words = [word(draw.choice(list("abcdefgh"), draw.integers(1, 9))) for _ in range(draw.integers(3, 20))]
            lines.append(" ".join(w if good or draw.random() < 0.3 else w + "$$%" for w in words))
        return "\n".join(lines)

    rows = [(text(i % 3 > 0), int(i % 3 > 0)) for i in range(300)]
    model = line_crf.fit_quality(rows[:200])
    assert np.mean([(model.score(t.encode()) >= 0.5) == bool(y) for t, y in rows[200:]]) > 0.97
    df = spark.createDataFrame([(1, None), (2, ""), (3, "\n\n"), (3, "a b c\n" * 30_000), (None, "a")], "doc_id long, text string")
    scores = [r[0] for r in df.select(model.score_column(df["text"])).collect()]
    assert all(0 <= s <= 1 for s in scores) and scores[0] == scores[1]
    assert df.limit(0).select(model.score_column(df["text"])).count() == 0
    assert 0 <= line_crf.fit_quality([]).score(b"anything") <= 1
