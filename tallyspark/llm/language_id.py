"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. An n-gram binds its letters: each letter's vector is
permuted by its place and the vectors are multiplied. A text's profile bundles (adds) the vectors of
all its n-grams, and a language's prototype bundles all texts of that language. A text gets the
language whose prototype has the largest cosine.

Letter vectors come from a seeded generator, so tasks build the same ones without sharing anything.
A text is reduced to counts of its distinct n-grams first, and the bundle is one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIMENSIONS = 1024
N = 3
#: Letters are dealt to this many vectors by code point; the scripts in use stay well apart.
_LETTERS = 2048
_SPACE = 0


def _letter_table() -> np.ndarray:
    """For each code point 0 (no letter) or the number of its lower-case letter's vector, from 1."""
    table = np.zeros(0x110000, np.int64)
    for code in range(0x110000):
        if chr(code).isalpha():
            low = chr(code).lower()
            table[code] = 1 + ord(low[0]) % (_LETTERS - 1)
    return table


@dataclass
class Profiler:
    """Turns texts into profile vectors."""

    dimensions: int = DIMENSIONS
    seed: int = 11
    letters: np.ndarray = field(default_factory=_letter_table)

    def __post_init__(self) -> None:
        signs = np.random.default_rng(self.seed).integers(0, 2, (_LETTERS, self.dimensions), np.int8) * 2 - 1
        self.placed = [np.roll(signs, place, axis=1) for place in range(N)]

    def grams(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and counts of the distinct letter n-grams; anything but letters counts as one space."""
        codes = self.letters[np.frombuffer((text or "").encode("utf-32-le", "replace"), np.uint32)]
        if not codes.any():
            return np.empty(0, np.int64), np.empty(0, np.int64)
        codes = np.concatenate(([_SPACE], codes, [_SPACE]))
        codes = codes[np.concatenate(([True], (codes[1:] != _SPACE) | (codes[:-1] != _SPACE)))]
        key = codes[:-2] * _LETTERS**2 + codes[1:-1] * _LETTERS + codes[2:]
        return np.unique(key, return_counts=True)

    def bind(self, keys: np.ndarray) -> np.ndarray:
        """The vector of each n-gram."""
        first, second, third = self.placed
        return (first[keys // _LETTERS**2] * second[keys // _LETTERS % _LETTERS] * third[keys % _LETTERS]).astype(np.float32)

    def profiles(self, texts: list[str | None], together: int = 64) -> np.ndarray:
        """One bundled vector per text; a zero vector for texts without letters."""
        out = np.zeros((len(texts), self.dimensions), np.float32)
        for at in range(0, len(texts), together):
            found = [self.grams(t) for t in texts[at:at + together]]
            keys, place = np.unique(np.concatenate([k for k, _ in found]), return_inverse=True)
            rows = np.repeat(np.arange(len(found)), [len(k) for k, _ in found])
            for low in range(0, len(keys), 8192):  # a bounded slice of n-grams at a time
                mine = (place >= low) & (place < low + 8192)
                counts = np.zeros((len(found), min(8192, len(keys) - low)), np.float32)
                counts[rows[mine], place[mine] - low] = np.concatenate([c for _, c in found])[mine]
                out[at:at + len(found)] += counts @ self.bind(keys[low:low + 8192])
        return out


def language_prototypes(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, np.ndarray]:
    """Unit vector of each non-null language, bundled over all rows of ``docs``.

    Each text weighs the same however long it is. Tasks add up their texts, so one vector per task and
    language is all that moves.
    """
    schema = "lang string, at int, value double"

    def bundle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        profiler, sums = Profiler(), {}
        for batch in batches:
            vectors = profiler.profiles(batch["text"].tolist())
            vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
            for lang, rows in batch.reset_index(drop=True).groupby("lang").indices.items():
                sums[lang] = sums.get(lang, 0) + vectors[rows].sum(0, dtype=np.float64)
        for lang, vector in sums.items():
            yield pd.DataFrame({"lang": lang, "at": np.arange(len(vector)), "value": vector})

    known = docs.where(docs[lang_col].isNotNull() & docs[text_col].isNotNull())
    summed = (known.select(docs[text_col].alias("text"), docs[lang_col].cast("string").alias("lang"))
              .mapInPandas(bundle, schema).groupBy("lang", "at").agg(F.sum("value").alias("value"))
              .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("at", "value"))).alias("v")).collect())
    vectors = {r["lang"]: np.array([x["value"] for x in r["v"]]) for r in summed}
    return {lang: v / n for lang, v in sorted(vectors.items()) if (n := np.linalg.norm(v))}


def identify(text: Column, prototypes: dict[str, np.ndarray], unknown: str = "und") -> Column:
    """Struct of ``lang`` and ``score`` (cosine, 0 to 1) for whole texts.

    Texts that are null or have no letter get ``unknown`` with score 0, as does every text when there are no
    prototypes. Equal cosines go to the language that sorts first.
    """
    names = list(prototypes)
    matrix = np.stack([prototypes[n] for n in names]).astype(np.float32).T if names else np.zeros((DIMENSIONS, 0))

    @F.pandas_udf("lang string, score double")
    def udf(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        profiler = Profiler()
        for batch in batches:
            vectors = profiler.profiles(batch.tolist())
            size = np.linalg.norm(vectors, axis=1)
            if not names:
                size[:] = 0
                yield pd.DataFrame({"lang": unknown, "score": size.astype(float)})
                continue
            cosine = vectors @ matrix / np.maximum(size, 1e-9)[:, None]
            best, some = cosine.argmax(1), size > 0
            yield pd.DataFrame({"lang": np.where(some, np.array(names, object)[best], unknown),
                                "score": np.where(some, np.clip(cosine.max(1), 0, 1), 0.0).astype(float)})

    return udf(text)
