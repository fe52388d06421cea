"""Timestamps of the post-history dump."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_POST_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{1,3}$"


def parse_post_time(raw: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss.f`` with 1-3 fraction digits, read as UTC.

    Strict: nothing before or after, a real calendar time (month 13 or
    February 30 give null), ``.5`` is 500 ms.  Independent of the session zone.
    """
    return F.when(raw.rlike(_POST_TIME),
                  F.try_to_timestamp(F.concat(raw, F.lit("Z")),
                                     F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSX")))


def parse_tweet_time(raw: Column, dates: bool = False) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` or ``yyyy-MM-ddTHH:mm:ssZ``, read as UTC.

    Strict, like :func:`parse_post_time`.  With ``dates``, ``yyyy-MM-dd`` alone
    is midnight; otherwise it gives null.
    """
    clock = "[0-9]{2}:[0-9]{2}:[0-9]{2}"
    shape = f"^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( {clock}|T{clock}Z){'?' if dates else ''}\\z"
    time = F.when(F.length(raw) == 10, F.lit("00:00:00")).otherwise(F.substring(raw, 12, 8))
    return F.when(raw.rlike(shape), F.try_to_timestamp(
        F.concat(F.substring(raw, 1, 10), F.lit("T"), time, F.lit("Z")), F.lit("yyyy-MM-dd'T'HH:mm:ssX")))


def utc_wall_clock(ts: Column) -> Column:
    """The UTC wall-clock time of ``ts`` as ``timestamp_ntz``.

    Formatting or taking the date of the result does not depend on the
    session time zone.
    """
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'").__add__(
        F.make_dt_interval(secs=(F.unix_micros(ts) / F.lit(1_000_000)).cast("decimal(18,6)")))


def utc_day(ts: Column) -> Column:
    """Calendar day of ``ts`` in UTC."""
    return utc_wall_clock(ts).cast("date")


def report_time(ts: Column) -> Column:
    """``EEE MMM dd HH:mm:ss zzz yyyy`` in UTC, as in ``Mon Jul 19 19:12:12 UTC 2010``."""
    return F.date_format(utc_wall_clock(ts), "EEE MMM dd HH:mm:ss 'UTC' yyyy")
