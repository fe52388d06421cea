"""Tokens, words and mentions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Word alphabet of the per-user word counts: ASCII letters.
LETTERS = "A-Za-z"
#: Word alphabet of the cohort averages: ASCII codes 48-57 and 65-122, i.e.
#: digits, letters and ``[ \ ] ^ _ `` `` (the range ``A-z`` spans them).
WIDE = "0-9A-z"

# Whitespace that separates tokens: space, tab, LF, CR and form feed.
_TOKEN = r"[^ \t\n\r\f]+"


def tokens(col: Column) -> Column:
    """Maximal runs of characters other than space, tab, LF, CR, form feed."""
    return F.regexp_extract_all(col, F.lit(_TOKEN), 0)


def count_words(text: Column, alphabet: str = LETTERS) -> Column:
    """Number of words of ``text`` over ``alphabet``.

    Apostrophes are deleted first (``don't`` is one word), then every character
    outside the alphabet separates words: ``red,green`` is one word only when
    the comma was already removed, ``café`` is two.
    """
    return F.regexp_count(F.translate(text, "'", ""), F.lit(f"[{alphabet}]+"))


def word_runs(text: Column, alphabet: str = "a-z") -> Column:
    """The words themselves: apostrophes deleted, maximal runs of ``alphabet``."""
    return F.regexp_extract_all(F.translate(text, "'", ""), F.lit(f"[{alphabet}]+"), 0)


def mentions(text: Column) -> Column:
    """Handles mentioned with ``@``: the maximal run of ``A-Za-z0-9_`` after
    each ``@``, case kept, one entry per mention."""
    return F.regexp_extract_all(text, F.lit(r"@([A-Za-z0-9_]+)"), 1)


def hashtags(text: Column) -> Column:
    """Tags as written after each ``#``: letters, combining marks, digits and ``_``."""
    return F.regexp_extract_all(text, F.lit(r"#([\p{L}\p{M}\p{Nd}_]+)"), 1)


def tag_names(text: Column) -> Column:
    """What stands between ``<`` and ``>`` without white space, as in ``<python><sql>``."""
    return F.regexp_extract_all(text, F.lit(r"(?U)<([^<>\s]+)>"), 1)


def sanitize_for_bin(line: Column) -> Column:
    """Delete everything except ASCII letters, digits, comma and space.

    Implemented as the kept runs joined together, which is several times
    faster than replacing the deleted characters one match at a time.
    """
    return F.array_join(F.regexp_extract_all(line, F.lit("[A-Za-z0-9, ]+"), 0), "")
