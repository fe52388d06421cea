"""Comma-field parsing of the CSV exports.

The exports do not escape commas inside text or quote fields consistently, so
Spark's CSV reader (which honours quotes and counts from the left) would read
the wrong columns.  A line is instead split on *every* comma, keeping empty
fields, and the columns are anchored on one leading field and the last four
fields (tweets) or counted from the right (profile locations).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INT32_PATTERN = r"^[+-]?[0-9]+\z"


def comma_fields(line: Column) -> Column:
    """``line`` split at every comma, empty fields kept (``f0 .. f(n-1)``)."""
    return F.split(line, ",", -1)


def with_comma_fields(df: DataFrame, *keep: str, line: str = "line",
                      out: str = "_f") -> DataFrame:
    """Select ``keep`` plus ``out``, the comma fields of ``line``, split once.

    The split is bound by exploding a one-element array: later columns read
    the bound array, and the optimizer cannot push a filter on them below the
    split and re-split the line for every field the filter tests.  The
    ``Generate`` stays inside whole-stage code generation.
    """
    return df.select(*keep, F.explode(F.array(comma_fields(F.col(line)))).alias(out))


def first_field(fields: Column) -> Column:
    """``f0``: the handle of a tweet or profile line, exactly as written."""
    return F.element_at(fields, 1)


def tweet_text(fields: Column) -> Column:
    """Tweet text: ``f1 .. f(n-5)`` joined with nothing between when ``n >= 6``.

    Commas inside the text therefore vanish, so ``red,green`` becomes one word.
    Shorter lines have the empty text.
    """
    n = F.size(fields)
    return (F.when(n >= 6, F.array_join(F.slice(fields, 2, n - 5), ""))
            .otherwise(F.lit("")))


def tweet_favs_raw(fields: Column) -> Column:
    """Favourites as written: ``f(n-3)`` for six or more fields, ``f2`` for
    three to five fields, null for shorter lines."""
    n = F.size(fields)
    return (F.when(n >= 6, F.try_element_at(fields, n - 2))
            .when(n >= 3, F.try_element_at(fields, F.lit(3))))


def tweet_posted_raw(fields: Column) -> Column:
    """Time as written: ``f(n-2)``, null for lines of fewer than six fields."""
    n = F.size(fields)
    return F.when(n >= 6, F.try_element_at(fields, F.greatest(n - 1, F.lit(1))))


def parse_int32(raw: Column) -> Column:
    """A signed 32-bit integer when ``raw`` is an optional sign and digits only.

    ``' 7'``, ``'1.2K'``, ``''`` and values outside the int range give null.
    """
    return F.when(raw.rlike(INT32_PATTERN), raw.try_cast("int"))


def location_raw(fields: Column) -> Column:
    """A profile's raw location: ``f(n-4)`` followed by ``f(n-3)``.

    This fits the usual quoted ``"Town, ST"`` followed by two columns, read
    from the right because names may hold commas too.  Null below 4 fields.
    """
    n = F.size(fields)
    return F.when(n >= 4, F.concat(F.try_element_at(fields, n - 3),
                                   F.try_element_at(fields, n - 2)))
