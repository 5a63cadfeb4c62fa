"""Toxicity scores from a weighted finite-state pattern grammar.

Words are first mapped to symbols: insults by a lexicon of word beginnings that is learnt from
labelled texts, threats, targets, negations and reporting verbs by short lists. Four small transducers
read the symbols of a clause and weigh each insult and threat: a target nearby makes it heavier, a
negation before it or a reporting verb makes it lighter. They are composed into one machine, so a
clause is read once. A text's score is a calibrated function of its summed clause weights; a word
counts only through the clause that it stands in.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import product

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyspark.llm.labelled import fit_logistic

# Word lists in English, German, French and Spanish; edit them to suit the corpus.
THREATS = ("kill", "hurt", "destroy", "töten", "umbringen", "tuer", "frapper", "matar", "golpear")
TARGETS = ("you", "your", "they", "them", "du", "dich", "ihr", "tu", "toi", "vous", "tú", "ustedes")
NEGATIONS = ("not", "never", "no", "nicht", "kein", "keine", "pas", "jamais", "nunca", "jamás")
REPORTS = ("said", "says", "called", "wrote", "quoted", "sagte", "schrieb", "dit", "écrit", "dijo", "escribió")

WORD = re.compile(r"[^\W\d_]+")
#: What ends a clause.
CLAUSE_MARKS = ".!?;:\n"
CLAUSE_END = re.compile(f"[{CLAUSE_MARKS}]")
MIN_STEM = 3


@dataclass(frozen=True)
class Transducer:
    """States from 0; ``step[state, symbol]`` = (next state, factor). Pairs not listed stay put at factor 1."""

    states: int
    step: dict[tuple[int, str], tuple[int, float]] = field(default_factory=dict)

    def read(self, state: int, symbol: str) -> tuple[int, float]:
        return self.step.get((state, symbol), (state, 1.0))

    def compose(self, other: Transducer) -> Transducer:
        """The machine that runs both on the same symbols and multiplies their factors."""
        step = {}
        for (a, b), symbol in product(product(range(self.states), range(other.states)), SYMBOLS):
            (x, f), (y, g) = self.read(a, symbol), other.read(b, symbol)
            step[a * other.states + b, symbol] = (x * other.states + y, f * g)
        return Transducer(self.states * other.states, step)


SYMBOLS = ("insult", "threat", "target", "negation", "report", "other")
_HARM = ("insult", "threat")


def clause_grammar(aimed: float = 1.5, negated: float = 0.4, reported: float = 0.5) -> Transducer:
    """Composed machine for one clause: the factor it gives to each insult and threat it passes."""
    target = Transducer(2, {(0, "target"): (1, 1.0)} | {(1, s): (1, aimed) for s in _HARM})
    # A negation reaches over the next two words.
    negation = Transducer(3, {(s, "negation"): (1, 1.0) for s in range(3)}
                          | {(1, "other"): (2, 1.0), (2, "other"): (0, 1.0), (1, "target"): (2, 1.0), (2, "target"): (0, 1.0)}
                          | {(s, h): (0, negated) for s in (1, 2) for h in _HARM})
    report = Transducer(2, {(0, "report"): (1, 1.0)} | {(1, s): (1, reported) for s in _HARM})
    # A second insult or threat in the clause confirms the first.
    repeat = Transducer(2, {(0, s): (1, 1.0) for s in _HARM} | {(1, s): (1, 1.2) for s in _HARM})
    return target.compose(negation).compose(report).compose(repeat)


def _one_of_copies(texts: Sequence[tuple[str, int]]) -> list[tuple[str, int]]:
    """One text of each group of near copies, whose words would otherwise count once per copy."""
    seen: set[int] = set()
    out = []
    for text, label in texts:
        words = text.lower().encode().split()
        marks = [zlib.crc32(b" ".join(pair)) for pair in zip(words, words[1:])] or [zlib.crc32(text.encode())]
        ends = {min(marks), max(marks)}
        if not ends & seen:
            out.append((text, label))
        seen |= ends
    return out


def learn_insults(texts: Sequence[tuple[str, int]], least_texts: int = 4, least_share: float = 0.01,
                  least_gain: float = 15.0) -> dict[str, float]:
    """Word beginnings that mark label 1, with their weight (log odds, at most 5).

    A beginning is kept if ``least_texts`` texts and ``least_share`` of the texts with label 1 hold it, and if its
    log-likelihood ratio over labels reaches ``least_gain``; of beginnings that contain each other the one that
    tells most is kept, the longest if they tell the same.
    """
    texts = _one_of_copies(texts)
    toxic = [{w for w in WORD.findall(t.lower()) if len(w) >= MIN_STEM} for t, y in texts if y]
    clean = [{w for w in WORD.findall(t.lower()) if len(w) >= MIN_STEM} for t, y in texts if not y]

    def starts(word: str) -> set[str]:
        return {word[:n] for n in range(MIN_STEM, len(word) + 1)}

    seen = Counter(s for words in toxic for s in set().union(*map(starts, words)))
    seen = {s: n for s, n in seen.items() if n >= max(least_texts, least_share * len(toxic))}
    against: Counter[str] = Counter()
    for words in clean:
        against.update(set().union(*map(starts, words)) & seen.keys())
    p, q = len(toxic), len(clean)

    def gain(stem: str) -> float:
        a, b = seen[stem], against[stem]
        rate = (a + b) / (p + q)
        parts = ((a, p * rate), (b, q * rate), (p - a, p * (1 - rate)), (q - b, q * (1 - rate)))
        return 2 * sum(n * math.log(n / e) for n, e in parts if n and e)

    def odds(stem: str) -> float:
        return math.log((seen[stem] + 0.5) / (p + 1)) - math.log((against[stem] + 0.5) / (q + 1))

    kept: dict[str, float] = {}
    taken: set[str] = set()
    for stem in sorted(seen, key=lambda s: (-round(gain(s), 6), -len(s), s)):
        if gain(stem) < least_gain:
            break
        # One clean text in ten at most may hold the word, or it says nothing about a clause.
        if odds(stem) < 2.5 or stem in taken or starts(stem) & kept.keys():
            continue
        kept[stem] = min(5.0, odds(stem))
        taken |= starts(stem)
    return kept


@dataclass
class ToxicityModel:
    """Insult lexicon, clause grammar and calibration; small enough to travel with a task."""

    insults: dict[str, float]
    bias: float = -3.0
    slope: float = 2.0
    grammar: Transducer = field(default_factory=clause_grammar)

    def __post_init__(self) -> None:
        self.short = dict.fromkeys(TARGETS, "target") | dict.fromkeys(NEGATIONS, "negation") | dict.fromkeys(REPORTS, "report")
        self.harm = dict.fromkeys(THREATS, ("threat", 1.0)) | {s: ("insult", w) for s, w in self.insults.items()}
        self.finder = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"finder": None}

    def _find(self, text: str) -> list[int]:
        """Where words begin that may be insults or threats."""
        if self.finder is None:
            self.finder = ahocorasick.Automaton()
            for stem in self.harm:
                self.finder.add_word(stem, len(stem))
            self.finder.make_automaton()
        starts = (end - size + 1 for end, size in self.finder.iter(text))
        return [i for i in starts if not i or not text[i - 1].isalpha()]

    def _symbol(self, word: str) -> tuple[str, float]:
        for n in range(len(word), MIN_STEM - 1, -1):
            if (hit := self.harm.get(word[:n])) and (hit[0] == "insult" or n == len(word)):
                return hit
        return self.short.get(word, "other"), 0.0

    def clauses(self, text: str | None) -> list[tuple[int, int, float]]:
        """(start, end, weight) of each clause with an insult or a threat, in the lower-cased text."""
        text, out, done = (text or "").lower(), [], 0
        for at in sorted(self._find(text)):
            if at < done:
                continue
            start = max(done, *(text.rfind(mark, done, at) + 1 for mark in CLAUSE_MARKS))
            after = CLAUSE_END.search(text, at)
            done = after.start() if after else len(text)
            state, weight = 0, 0.0
            for word in WORD.finditer(text, start, done):
                symbol, value = self._symbol(word[0])
                state, factor = self.grammar.read(state, symbol)
                weight += value * factor
            if weight:
                out.append((start, done, weight))
        return out

    def evidence(self, text: str | None) -> float:
        return math.log1p(sum(w for _, _, w in self.clauses(text)))

    def score(self, text: str | None) -> float:
        return 1 / (1 + math.exp(-(self.bias + self.slope * self.evidence(text))))

    def score_column(self, text: Column) -> Column:
        """Scores of whole texts from 0 to 1; null and empty texts get the score of a text without patterns."""
        model = self

        @F.pandas_udf("double")
        def udf(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for batch in batches:
                yield pd.Series([model.score(t) for t in batch], dtype="float64")

        return udf(text)


def fit_toxicity(texts: Sequence[tuple[str, int]]) -> ToxicityModel:
    """Learn the insult lexicon and calibrate the score.

    Without texts of both labels the built-in lists and calibration are used alone.
    """
    if len({y for _, y in texts}) < 2:
        return ToxicityModel({})
    model = ToxicityModel(learn_insults(texts))
    evidence = np.array([model.evidence(t) for t, _ in texts])
    model.bias, model.slope = fit_logistic(evidence, np.array([y for _, y in texts], float))
    return model
