"""Bounded samples of labelled documents, for the models that are fitted on the driver."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Texts longer than this are scored like any other but not used to fit a model.
MAX_TRAINING_CHARS = 50_000


def fold_of(key: Column, folds: int) -> Column:
    """The fold of a row: CRC-32 of its key as text, modulo ``folds``; 0 for a null key."""
    return F.pmod(F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")), F.lit(folds)).cast("int")


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, rows: int, held_out: tuple[int, int] | None = None,
                   id_col: str = "doc_id", text_col: str = "text") -> list[tuple[str, int]]:
    """At most ``rows`` pairs of text and 0/1 label, the same ones on every run.

    ``held_out`` = (folds, fold) leaves out the rows of one fold. Rows with a null id, label or text are not used.
    """
    usable = labels.where(labels[id_col].isNotNull() & labels[label].isin(0, 1))
    if held_out:
        usable = usable.where(fold_of(usable[id_col], held_out[0]) != held_out[1])
    picked = (usable.select(usable[id_col].alias("__id"), usable[label].cast("int").alias("__label"))
              .dropDuplicates(["__id"]).orderBy(F.xxhash64("__id"), "__id").limit(rows))
    found = (docs.join(F.broadcast(picked), docs[id_col] == picked["__id"])  # at most `rows` ids and labels
             .where(F.length(docs[text_col]) <= MAX_TRAINING_CHARS)
             .select("__id", docs[text_col].alias("text"), "__label").collect())
    return [(r["text"], r["__label"]) for r in sorted(found, key=lambda r: (r["__id"], r["text"]))][:rows]


def fit_logistic(x: np.ndarray, y: np.ndarray, prior: float = 0.1) -> tuple[float, float]:
    """Bias and slope (0 at least) of a logistic regression of ``y`` on one feature, by Newton's steps."""
    design, w = np.stack([np.ones_like(x), x], 1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        curve = (design.T * (p * (1 - p) + 1e-9)) @ design + prior * np.eye(2)
        step = np.linalg.solve(curve, design.T @ (y - p) - prior * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return float(w[0]), max(0.0, float(w[1]))
