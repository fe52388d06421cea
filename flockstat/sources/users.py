"""Ingest of the profile CSV export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flockstat.functions.escapes import with_location
from flockstat.functions.fields import first_field, location_raw, with_comma_fields


def user_fields(lines: DataFrame, *keep: str, locate: bool = True) -> DataFrame:
    """Add ``handle``, ``location_raw`` and (optionally) ``location``."""
    f = F.col("_f")
    cols = [*keep, first_field(f).alias("handle"),
            location_raw(f).alias("location_raw"),
            F.size(f).alias("n_fields")]
    out = with_comma_fields(lines, *keep).select(*cols)
    if locate:
        out = with_location(out, "location_raw", "location")
    return out


def ingest_users(lines: DataFrame) -> DataFrame:
    """Typed profile table, one row per export line, nothing dropped.

    ``location_raw`` joins the 4th and 3rd fields from the end (null below
    four fields); ``location`` is its slug (see
    :func:`flockstat.functions.normalize_location`), null when there is no raw
    location or it holds a bad ``\\u`` escape.
    """
    u = user_fields(lines, "line_no", "line")
    return u.select("line_no", "line", "handle", "location_raw", "location")
