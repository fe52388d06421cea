"""Backslash escapes in profile locations and the location slug."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One piece per escape or literal run, left to right: a surrogate pair written
# as two \u escapes, a single \uXXXX, a backslash with the character after it
# (or alone at the end), or a run without backslashes.
_PIECES = (r"(?s)\\u[dD][89abAB][0-9a-fA-F]{2}\\u[dD][c-fC-F][0-9a-fA-F]{2}"
           r"|\\u[0-9a-fA-F]{4}|\\.?|[^\\]+")

# Single-letter escapes that stand for control characters.
_CONTROL_ESCAPES = {"n": "\n", "t": "\t", "r": "\r", "f": "\f", "b": "\b"}


def _decode_piece(p: Column) -> Column:
    plen = F.length(p)
    starts_escape = p.startswith("\\")
    unit = F.conv(F.substring(p, 3, 4), 16, 10).cast("int")
    lone_surrogate = (unit >= 0xD800) & (unit <= 0xDFFF)
    second = F.substring(p, 2, 1)
    control = F.lit(None).cast("string")
    for letter, char in _CONTROL_ESCAPES.items():
        control = F.when(second == letter, F.lit(char)).otherwise(control)
    return (
        F.when(~starts_escape, p)
        .when(plen == 12, F.decode(F.unhex(F.concat(F.substring(p, 3, 4),
                                                    F.substring(p, 9, 4))),
                                   "UTF-16BE"))
        .when((plen == 6) & p.startswith("\\u") & lone_surrogate,
              F.lit("\ufffd"))
        .when((plen == 6) & p.startswith("\\u"),
              F.decode(F.unhex(F.substring(p, 3, 4)), "UTF-16BE"))
        .when(control.isNotNull(), control)
        .otherwise(F.substring(p, 2, 1))
    )


def _decode_pieces(pieces: Column) -> Column:
    return F.array_join(F.transform(pieces, _decode_piece), "")


def unescape_backslashes(col: Column) -> Column:
    """Decode backslash escapes once.

    ``\\uXXXX`` is a UTF-16 code unit (a high and low surrogate written as two
    escapes form one character; a lone surrogate becomes U+FFFD); ``\\n``,
    ``\\t``, ``\\r``, ``\\f`` and ``\\b`` are control characters; any other
    backslash is dropped and the next character kept.  A ``\\u`` without four
    hex digits after it makes the result null.  Strings without a backslash
    skip the work.  Inside a larger pipeline prefer :func:`with_location`,
    which computes the pieces once.
    """
    pieces = F.regexp_extract_all(col, F.lit(_PIECES), 0)
    bad = F.exists(pieces, lambda p: p == F.lit("\\u"))
    return (F.when(F.instr(col, "\\") == 0, col)
            .when(bad, F.lit(None).cast("string"))
            .otherwise(_decode_pieces(pieces)))


def has_bad_escape(col: Column) -> Column:
    """True when ``col`` holds a ``\\u`` without four hex digits after it."""
    pieces = F.regexp_extract_all(col, F.lit(_PIECES), 0)
    return (F.instr(col, "\\") > 0) & F.exists(pieces, lambda p: p == F.lit("\\u"))


def _slug(decoded: Column) -> Column:
    s = F.translate(decoded, '"', "")
    s = F.trim(F.regexp_replace(s, "[^A-Za-z]", " "))
    return F.translate(s, " ", "_")


def normalize_location(raw: Column) -> Column:
    """The location slug of a raw profile location.

    Decode backslash escapes, delete ``"``, turn every character other than an
    ASCII letter into a space, trim, and turn each space into ``_`` (runs are
    kept: ``St. Louis, MO`` gives ``St__Louis_MO``).  The empty string is a
    valid location; a bad escape gives null.
    """
    return _slug(unescape_backslashes(raw))


def with_location(df: DataFrame, raw: str = "location_raw", out: str = "location") -> DataFrame:
    """Add ``out``, the slug of ``raw`` (see :func:`normalize_location`).

    The escape pieces are computed once per row, in their own projection,
    and only for values that contain a backslash.
    """
    col = F.col(raw)
    staged = df.withColumn(
        "_pieces", F.when(F.instr(col, "\\") > 0,
                          F.regexp_extract_all(col, F.lit(_PIECES), 0)))
    pieces = F.col("_pieces")
    decoded = (F.when(pieces.isNull(), col)
               .when(F.exists(pieces, lambda p: p == F.lit("\\u")), F.lit(None).cast("string"))
               .otherwise(_decode_pieces(pieces)))
    return staged.withColumn(out, _slug(decoded)).drop("_pieces")
