"""Text expressions: document names, the two tokenizers and query splitting.

Two tokenizers exist because the two index builders cut text differently, and both index
formats are in use:

* ASCII (line indexer): tokens are maximal runs of characters other than space, tab, LF, CR and
  FF; a term is the token lower-cased with everything outside ``a-z`` deleted.
* letters (whole-file indexer): the file, with trailing spaces removed, is split at every single
  space; a term is the piece lower-cased with everything but letters of the Basic Multilingual
  Plane deleted, so words either side of a line break fuse.

A token that loses all its characters is the empty term, which is indexed like any other.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that separate ASCII-indexer tokens: space, tab, LF, CR, FF (not VT, not NBSP).
ASCII_TOKEN_SEPARATORS = "[ \\t\\n\\r\\f]+"
# What the ASCII tokenizer keeps of a lower-cased token.
ASCII_TERM_DROP = "[^a-z]"
# What the letter tokenizer drops: every non-letter, and every code point above U+FFFF
# (the indexer tested UTF-16 units, so supplementary letters never counted as letters).
LETTER_TERM_DROP = "[^\\p{L}]|[\\x{10000}-\\x{10FFFF}]"
# The same, applied to whole text: spaces survive so that the text still splits into tokens.
LETTER_TEXT_DROP = "[^\\p{L} ]|[\\x{10000}-\\x{10FFFF}]"
# White space for query words: space, tab, LF, VT, FF, CR.
QUERY_WHITE = "[ \\t\\n\\x0B\\f\\r]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def base_name(path: Column | str) -> Column:
    """The text after the last '/' of a path, unchanged (a document's name)."""
    return F.substring_index(_col(path), "/", -1)


def ascii_tokens(text: Column | str) -> Column:
    """Raw ASCII-indexer tokens of ``text`` as an array; null text gives null (no tokens).

    Splitting on runs of separators leaves empty strings only where the text starts or ends
    with a separator, and a token is never empty, so removing empty strings is exact.
    """
    return F.array_remove(F.split(_col(text), ASCII_TOKEN_SEPARATORS, -1), "")


def ascii_place_tokens(text: Column | str) -> Column:
    """ASCII tokens with ``0`` for every run of characters that their terms drop.

    Removing the zeros gives the terms, while a token without letters still keeps its place.
    """
    return ascii_tokens(F.regexp_replace(F.lower(_col(text)), "[^a-z \\t\\n\\r\\f]+", "0"))


def ascii_lower_tokens(text: Column | str) -> Column:
    """Tokens of the lower-cased ``text``: the same tokens as :func:`ascii_tokens`, lower-cased.

    Lower-casing never creates or removes a separator, and the characters it can turn into
    ``a-z`` do not depend on their neighbours, so one pass per text replaces one per token.
    """
    return ascii_tokens(F.lower(_col(text)))


def ascii_term(token: Column | str) -> Column:
    """A raw token as an ASCII term: lower-cased, everything outside a-z deleted."""
    return F.regexp_replace(F.lower(_col(token)), ASCII_TERM_DROP, "")


def letter_tokens(text: Column | str) -> Column:
    """Raw letter-indexer tokens: split at every single space after trailing spaces go.

    Text of spaces only gives no tokens; empty text gives one empty token.
    """
    t = _col(text)
    trimmed = F.rtrim(t)
    return F.when((t != "") & (trimmed == ""), F.array().cast("array<string>")).otherwise(
        F.split(trimmed, " ", -1))


def letter_term(token: Column | str) -> Column:
    """A raw token as a letter term: lower-cased, all but BMP letters deleted."""
    return F.regexp_replace(F.lower(_col(token)), LETTER_TERM_DROP, "")


def letter_terms(text: Column | str, continued: Column | None = None) -> Column:
    """All letter terms of ``text`` as an array, in one pass over the whole text.

    Equal to ``transform(letter_tokens(text), letter_term)``: removing characters never adds or
    removes a space, so cleaning the text before splitting it gives the same pieces, with one
    regular-expression pass per document instead of one per token.

    With ``continued`` the input is a piece cut by :func:`text_pieces` (already trimmed as a
    whole) and ``continued`` is true for every piece but the first: such a piece starts with the
    space that separated it from the previous one, so the empty string before it is no token.
    """
    t = _col(text)
    if continued is not None:
        return drop_joint(letter_piece_split(t), continued)
    trimmed = F.rtrim(t)
    cleaned = F.regexp_replace(F.lower(trimmed), LETTER_TEXT_DROP, "")
    return F.when((t != "") & (trimmed == ""), F.array().cast("array<string>")).otherwise(
        F.split(cleaned, " ", -1))


def letter_piece_split(text: Column | str) -> Column:
    """A piece's text lower-cased, non-letters removed, split at every space (no trimming)."""
    return F.split(F.regexp_replace(F.lower(_col(text)), LETTER_TEXT_DROP, ""), " ", -1)


def drop_joint(split: Column | str, continued: Column) -> Column:
    """Drop the leading empty string a continued piece's split starts with.

    Pass ``split`` as a column already computed (not an expression): it is used three times.
    """
    arr = _col(split)
    return F.when(continued, F.slice(arr, 2, F.size(arr))).otherwise(arr)


def text_pieces(text: Column | str, max_chars: int) -> Column:
    """``text`` cut into pieces of about ``max_chars`` characters, always before a space.

    Trailing spaces are dropped first (no tokenizer counts them). Every piece after the first
    starts with a space, and the pieces joined give the trimmed text back, so both tokenizers
    read the pieces exactly as they read the whole text (see :func:`letter_terms`). A piece has
    ``max_chars`` characters and whatever follows them up to the next space. Empty text is one
    empty piece; text of spaces only has none.
    """
    t = _col(text)
    trimmed = F.rtrim(t)
    # The possessive quantifier keeps no way back, so the matcher never recurses over a long text.
    pattern = f"(?s).{{1,{int(max_chars)}}}+[^ ]*+"
    return (F.when(t == "", F.array(F.lit("")))
            .when(trimmed == "", F.array().cast("array<string>"))
            .otherwise(F.regexp_extract_all(trimmed, F.lit(pattern), 0)))


def query_words(text: Column | str) -> Column:
    """Words of a typed query: split on runs of white space, empty words dropped, case kept."""
    return F.array_remove(F.split(_col(text), QUERY_WHITE + "+", -1), "")


def strip_white(text: Column | str) -> Column:
    """``text`` without leading and trailing white space; null stays null."""
    return F.regexp_replace(_col(text), "^" + QUERY_WHITE + "+|" + QUERY_WHITE + "+$", "")
