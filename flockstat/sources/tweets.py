"""Ingest of the tweet CSV export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flockstat.functions.fields import (
    first_field, parse_int32, tweet_favs_raw, tweet_text, with_comma_fields)


def tweet_fields(lines: DataFrame, *keep: str) -> DataFrame:
    """Add ``handle``, ``text``, ``favs_raw`` and ``n_fields`` to a line table.

    Only the columns named in ``keep`` are carried through besides the parsed
    ones, so later projections prune the rest at the scan.
    """
    f = F.col("_f")
    return with_comma_fields(lines, *keep).select(
        *keep,
        first_field(f).alias("handle"),
        tweet_text(f).alias("text"),
        tweet_favs_raw(f).alias("favs_raw"),
        F.size(f).alias("n_fields"))


def ingest_tweets(lines: DataFrame) -> DataFrame:
    """Typed tweet table, one row per export line, nothing dropped.

    ``handle`` is the first comma field, ``text`` the fields between it and
    the last four joined with nothing between, ``favs_raw`` the favourites as
    written and ``favs`` their signed 32-bit value (null when unreadable).
    Quotes are not interpreted and nothing is trimmed or case-folded.
    """
    t = tweet_fields(lines, "line_no", "line")
    return t.select("line_no", "line", "handle", "text", "favs_raw",
                    parse_int32(F.col("favs_raw")).alias("favs"))
