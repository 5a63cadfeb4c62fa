"""Token counts of documents under a unigram model, scored along shared prefixes.

Words are cut at ASCII white space. The distinct words of a batch are walked as a trie: in sorted
order, a word shares the forward scores of every prefix that it has in common with the word before it,
so each node of the trie is scored once. A word's end holds its number of tokens, and a document's count
is the sum over its words.

Public vocabularies list their pieces by rank and give no probabilities. By Zipf's law the piece of
rank r has a probability in proportion to 1 / r, which is the score used here.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pandas as pd
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Distinct words whose counts a task remembers at most.
REMEMBERED_WORDS = 1_000_000
#: Documents whose distinct words are scored as one trie.
TOGETHER = 2000
WORD_START = "▁"


@dataclass
class Unigrams:
    """Log probabilities of pieces. A character without a piece costs one token per UTF-8 byte."""

    scores: dict[str, float]
    byte_score: float

    def __post_init__(self) -> None:
        self.longest = max(map(len, self.scores), default=1)

    def count(self, words: Iterable[str]) -> dict[str, int]:
        """Tokens in the best segmentation of each word; of equally good ones, the one with fewest tokens."""
        get, longest, out = self.scores.get, self.longest, {}
        best, tokens, last = [0.0], [0], ""  # forward score and token count at each depth of the current path
        for word in sorted(words):
            n, shared = len(word), 0
            for a, b in zip(word, last):
                if a != b:
                    break
                shared += 1
            del best[shared + 1:], tokens[shared + 1:]
            for end in range(shared + 1, n + 1):
                size = len(word[end - 1].encode("utf-8", "replace"))
                top, few = best[end - 1] + size * self.byte_score, tokens[end - 1] + size
                for start in range(max(0, end - longest), end):
                    score = get(word[start:end])
                    if score is not None:
                        score += best[start]
                        if score > top or score == top and tokens[start] + 1 < few:
                            top, few = score, tokens[start] + 1
                best.append(top)
                tokens.append(few)
            out[word], last = tokens[n], word
        return out


def read_unigrams(path: str) -> Unigrams:
    """Pieces of a SentencePiece model file, weighted by their rank."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.vocab_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    total = math.log(sum(1 / r for r in range(1, len(pieces) + 1)))
    return Unigrams({p: -math.log(r) - total for r, p in enumerate(pieces, 1)}, -math.log(len(pieces) + 1) - total)


def count_tokens(text: Column, model: Unigrams, remember: int = REMEMBERED_WORDS) -> Column:
    """Tokens of whole texts as a long; 0 for null and for texts without words."""
    @F.pandas_udf("long")
    def udf(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known: dict[bytes, int] = {}
        for batch in batches:
            out: list[int] = []
            for at in range(0, len(batch), TOGETHER):
                split = [t.split() if t else [] for t in batch[at:at + TOGETHER]]  # bytes split at ASCII white space
                new = set().union(*split) - known.keys()
                if len(known) + len(new) > remember:
                    known.clear()
                    new = set().union(*split)
                counts = model.count({WORD_START + w.decode("utf-8", "replace") for w in new})
                known.update((w, counts[WORD_START + w.decode("utf-8", "replace")]) for w in new)
                out += [sum(map(known.__getitem__, words)) for words in split]
            yield pd.Series(out, dtype="int64")

    return udf(text.cast("binary"))
