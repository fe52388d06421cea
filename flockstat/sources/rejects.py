"""Data-quality report: malformed lines of the three exports.

Lines that would break a naive parser are reported with a reason instead of
failing the job.  A line may have several reasons.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flockstat.functions.escapes import has_bad_escape
from flockstat.functions.fields import INT32_PATTERN, comma_fields, location_raw
from flockstat.functions.xml import xml_pair_count
from flockstat.sources.posts import post_fields
from flockstat.sources.tweets import tweet_fields

REJECT_COLUMNS = ("source", "line_no", "line", "reason")


def _explode_reasons(df: DataFrame, source: str, checks: dict) -> DataFrame:
    reasons = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in checks.items()]),
        lambda r: r.isNotNull())
    return (df.select(F.lit(source).alias("source"), "line_no", "line",
                      F.explode(reasons).alias("reason")))


def tweet_rejects(tweet_lines: DataFrame) -> DataFrame:
    """``short_tweet_line`` (under 3 fields) and ``bad_favs`` (favourites
    present, not empty, not the ``Favs`` header and not a 32-bit integer)."""
    t = tweet_fields(tweet_lines, "line_no", "line")
    raw = F.col("favs_raw")
    bad_favs = (raw.isNotNull() & (raw != "") & (raw != "Favs")
                & (~raw.rlike(INT32_PATTERN) | raw.try_cast("int").isNull()))
    return _explode_reasons(t, "tweets", {
        "short_tweet_line": F.col("n_fields") < 3,
        "bad_favs": bad_favs,
    })


def user_rejects(user_lines: DataFrame) -> DataFrame:
    """``short_user_line`` (under 4 fields) and ``bad_escape`` (a ``\\u``
    without four hex digits in the raw location)."""
    f = comma_fields(F.col("line"))
    u = user_lines.select("line_no", "line", F.size(f).alias("n"),
                          location_raw(f).alias("loc"))
    return _explode_reasons(u, "users", {
        "short_user_line": F.col("n") < 4,
        "bad_escape": F.coalesce(has_bad_escape(F.col("loc")), F.lit(False)),
    })


def post_rejects(post_lines: DataFrame) -> DataFrame:
    """``malformed_xml`` (a ``<row`` line without any ``name="value"`` pair)
    and ``bad_timestamp`` (a ``CreationDate`` that is not a strict time)."""
    p = post_fields(post_lines, "line_no", "line")
    return _explode_reasons(p, "posts", {
        "malformed_xml": F.col("line").rlike(r"^[\x00-\x20]*<row")
        & (xml_pair_count(F.col("line")) == 0),
        "bad_timestamp": F.col("creation_date_raw").isNotNull()
        & F.col("created_at").isNull(),
    })


def rejected_records(tweet_lines: DataFrame, user_lines: DataFrame,
                     post_lines: DataFrame) -> DataFrame:
    """One row per rejected line and reason: source, line_no, line, reason."""
    parts = [tweet_rejects(tweet_lines), user_rejects(user_lines),
             post_rejects(post_lines)]
    return reduce(DataFrame.unionByName, parts)


def rejection_counts(rejects: DataFrame) -> DataFrame:
    """Rejected lines per source and reason, with the first line number."""
    return (rejects.groupBy("source", "reason")
            .agg(F.count(F.lit(1)).alias("n"), F.min("line_no").alias("first_line_no")))
