"""Document quality from a linear-chain conditional random field over lines.

Every line is labelled good or bad. A line is described by what it is made of (letters, capitals, digits,
signs, repeats), and by the same figures of the lines before and after it; the chain adds what
neighbouring labels say about each other. A document's quality is the mean of its lines' marginal
probabilities of being good, weighted by their length, on a calibrated scale.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyspark.llm.labelled import fit_logistic

_CLASSES = 8
_FIGURES = _CLASSES + 7


def _byte_classes() -> np.ndarray:
    """Class of each UTF-8 byte: other, small letter, capital, digit, space, sentence sign, symbol, beyond ASCII."""
    out = np.zeros(256, np.int64)
    for number, chars in enumerate(("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789",
                                    " \t\v\f\r", ".,;:?'\"()-", "#*$%&|<>=+_{}[]\\/@^~`"), 1):
        out[[ord(c) for c in chars]] = number
    out[128:] = 7
    return out


_CLASS_OF = _byte_classes()


def _line_blocks(text: bytes, lines: int = 1 << 16) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The figures of ``lines`` lines at a time, with the lines' lengths in bytes (1 at least)."""
    all_ends = np.append(np.flatnonzero(np.frombuffer(text, np.uint8) == 10), len(text))
    seen: set[bytes] = set()
    begin = 0
    for at in range(0, len(all_ends), lines):
        ends = all_ends[at:at + lines] - begin
        part = text[begin:begin + int(ends[-1])]
        begin += int(ends[-1]) + 1
        sizes = np.diff(ends, prepend=-1)
        kinds = _CLASS_OF[np.frombuffer(part + b"\n", np.uint8)]
        kinds[ends] = 4
        line = np.repeat(np.arange(len(ends)), sizes)
        counts = np.bincount(line * _CLASSES + kinds, minlength=len(ends) * _CLASSES).reshape(-1, _CLASSES).astype(float)
        size = sizes - 1
        again, words, twice, kinds_of_word = np.zeros((4, len(ends)))
        for i, x in enumerate(part.split(b"\n")):
            again[i] = x in seen
            if x:
                seen.add(x)
                w = x.split()
                words[i], twice[i], kinds_of_word[i] = len(w), sum(map(eq, w, w[1:])), len(set(w))
        own = np.empty((len(ends), _FIGURES))
        own[:, :_CLASSES] = counts / np.maximum(size, 1)[:, None]
        own[:, _CLASSES] = np.log1p(size) / 5
        own[:, _CLASSES + 1] = size / np.maximum(words, 1) / 10
        own[:, _CLASSES + 2] = again
        own[:, _CLASSES + 3] = size == 0
        own[:, _CLASSES + 4] = np.minimum(1.0, (counts[:, 0] + counts[:, 6]) / np.maximum(words, 1))
        own[:, _CLASSES + 5] = twice / np.maximum(words, 1)
        own[:, _CLASSES + 6] = 1 - kinds_of_word / np.maximum(words, 1)
        yield np.minimum(own, 4.0), np.maximum(size, 1)


def line_features(text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    """One row of features per line, neighbours' included, and the lines' lengths in bytes (1 at least)."""
    own, size = map(np.concatenate, zip(*_line_blocks(text or b"")))
    padded = np.vstack([np.zeros(_FIGURES), own, np.zeros(_FIGURES)])
    return np.hstack([np.ones((len(own), 1)), own, padded[:-2], padded[2:]]), size


def marginals(bias: np.ndarray, link: np.ndarray, real: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Probability that each line is good, and of each pair of labels of a line and the next, by forward-backward.

    ``bias`` has the log odds of good for each line of several documents, one row per document; ``link`` the 2 x 2 log
    weights of neighbouring labels. ``real`` marks the places that hold lines; the others tell nothing about them.
    """
    n, length = bias.shape
    real = np.ones((n, length), bool) if real is None else real
    node = np.stack([np.zeros_like(bias), np.where(real, bias, 0.0)], 2)
    links = real[:, 1:, None, None] * link
    forward, backward = np.empty((n, length, 2)), np.zeros((n, length, 2))
    forward[:, 0] = node[:, 0]
    for t in range(1, length):
        step = forward[:, t - 1, :, None] + links[:, t - 1]
        forward[:, t] = node[:, t] + np.logaddexp(step[:, 0], step[:, 1])
        forward[:, t] -= forward[:, t].max(1, keepdims=True)
    for t in range(length - 2, -1, -1):
        step = (node[:, t + 1] + backward[:, t + 1])[:, None, :] + links[:, t]
        backward[:, t] = np.logaddexp(step[:, :, 0], step[:, :, 1])
        backward[:, t] -= backward[:, t].max(1, keepdims=True)
    both = forward + backward
    pairs = forward[:, :-1, :, None] + links + (node + backward)[:, 1:, None, :]
    pairs = np.exp(pairs - pairs.max((2, 3), keepdims=True))
    return 1 / (1 + np.exp(np.clip(both[:, :, 0] - both[:, :, 1], -50, 50))), pairs / pairs.sum((2, 3), keepdims=True)


def likelihood_slope(x: np.ndarray, share: np.ndarray, y: np.ndarray, weights: np.ndarray, link: np.ndarray) -> np.ndarray:
    """Slope of the log-likelihood by ``weights``, then by ``link``, of texts whose lines all have their text's label ``y``.

    ``share`` is what a text weighs, at each place that holds one of its lines, and 0 elsewhere.
    """
    good, pairs = marginals(x @ weights, link, share > 0)
    by_weight = np.einsum("nt,ntf->f", (y[:, None] - good) * share, x)
    told = np.zeros((len(y), 1, 2, 2))
    told[np.arange(len(y)), 0, y.astype(int), y.astype(int)] = 1
    return np.concatenate([by_weight, (share[:, 1:, None, None] * (told - pairs)).sum((0, 1)).ravel()])


def _chain(odds: array, link: list[list[float]]) -> array:
    """Probabilities of good for one document in plain numbers, as odds that stay in range."""
    (bb, bg), (gb, gg) = link
    n, ahead = len(odds), array("d", odds)
    f = odds[0]
    ahead[0] = f
    for t in range(1, n):  # ratio good : bad of the forward scores
        f = odds[t] * (bg + f * gg) / (bb + f * gb)
        ahead[t] = f = min(1e30, max(1e-30, f))
    b, out = 1.0, array("d", odds)
    for t in range(n - 1, -1, -1):
        ratio = ahead[t] * b
        out[t] = ratio / (1 + ratio)
        g = odds[t] * b
        b = min(1e30, max(1e-30, (gb + g * gg) / (bb + g * bg)))
    return out


@dataclass
class QualityModel:
    weights: np.ndarray
    link: np.ndarray
    bias: float
    slope: float

    def good_share(self, text: bytes | None) -> float:
        """Length-weighted mean of the marginal probabilities of good."""
        by_place = self.weights[1:].reshape(3, _FIGURES).T  # of the line itself, the one before it, the one after it
        told, size = map(np.concatenate, zip(*((own @ by_place, size) for own, size in _line_blocks(text or b""))))
        logits = self.weights[0] + told[:, 0]
        logits[1:] += told[:-1, 1]
        logits[:-1] += told[1:, 2]
        odds = array("d", np.exp(np.clip(logits, -30, 30)).tobytes())
        return float(np.average(np.frombuffer(_chain(odds, np.exp(self.link).tolist())), weights=size))

    def score(self, text: bytes | None) -> float:
        return 1 / (1 + math.exp(-(self.bias + self.slope * self.good_share(text))))

    def score_column(self, text: Column) -> Column:
        """Quality of whole texts from 0 to 1; null and empty texts are scored as one empty line."""
        model = self

        @F.pandas_udf("double")
        def udf(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for batch in batches:
                yield pd.Series([model.score(t) for t in batch], dtype="float64")

        return udf(text.cast("binary"))


def fit_quality(texts: Sequence[tuple[str, int]], steps: int = 120, rate: float = 0.1, prior: float = 1e-3) -> QualityModel:
    """Fit the field on texts whose lines take their text's label, then calibrate on whole texts.

    Without texts of both labels every text gets the share of good ones.
    """
    labels = np.array([y for _, y in texts], float)
    if len(set(labels)) < 2:
        share = labels.mean() if len(labels) else 0.5
        return QualityModel(np.zeros(1 + 3 * _FIGURES), np.zeros((2, 2)), math.log((share + 0.01) / (1.01 - share)), 0.0)
    data = sorted(((line_features(t.encode()), y) for t, y in texts), key=lambda d: len(d[0][1]))
    weights, link = np.zeros(1 + 3 * _FIGURES), np.zeros((2, 2))
    lines = np.concatenate([features for (features, _), _ in data])
    scale = 1 / np.maximum(lines.std(0), 0.02)
    scale[0] = 1.0
    del lines
    groups = []  # texts with about as many lines are worked on together
    for at in range(0, len(data), 256):
        some = data[at:at + 256]
        longest = len(some[-1][0][1])
        x = np.zeros((len(some), longest, len(weights)))
        mask = np.zeros((len(some), longest))
        for i, ((features, _), _) in enumerate(some):
            x[i, :len(features)] = features * scale
            mask[i, :len(features)] = 1 / len(features)  # each text weighs the same
        groups.append((x, mask, np.array([y for _, y in some], float)))
    moment, spread = np.zeros(len(weights) + 4), np.zeros(len(weights) + 4)
    for step in range(1, steps + 1):
        slope = np.zeros(len(weights) + 4)
        for x, mask, y in groups:
            slope += likelihood_slope(x, mask, y, weights, link)
        slope = slope / len(data) - prior * np.concatenate([weights, link.ravel()])
        moment, spread = 0.9 * moment + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        move = rate * (moment / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
        weights, link = weights + move[:-4], link + move[-4:].reshape(2, 2)
    model = QualityModel(weights * scale, link, 0.0, 1.0)
    model.bias, model.slope = fit_logistic(np.array([model.good_share(t.encode()) for t, _ in texts]), labels)
    return model
