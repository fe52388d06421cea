"""Derived inputs shared by several queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flockstat.functions.fields import parse_int32
from flockstat.functions.text import WIDE, count_words
from flockstat.operators.aggregates import first_row_per_key
from flockstat.sources.tables import line_table, read_table
from flockstat.sources.tweets import tweet_fields
from flockstat.sources.users import user_fields

TWEETS = "tweet_lines"
USERS = "user_lines"
POSTS = "post_history_lines"
HISTORY_TYPES = "history_types"


def tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    """The line tables ``names`` stored under ``root`` (``history_types`` as is)."""
    return [read_table(spark, root, n) if n == HISTORY_TYPES else line_table(spark, root, n)
            for n in names]


def ranked_tweets(tweet_lines: DataFrame) -> DataFrame:
    """Tweets that can be ranked by favourites.

    Handle, text and favourites are present and not the header words
    (``handle``, ``Tweet``, ``Favs``), and the favourites are a 32-bit
    integer.  Columns: line_no, line, handle, favs.
    """
    t = tweet_fields(tweet_lines, "line_no", "line")
    t = t.where((F.col("handle") != "") & (F.col("text") != "") & (F.col("favs_raw") != "")
                & (F.col("handle") != "handle") & (F.col("text") != "Tweet")
                & (F.col("favs_raw") != "Favs"))
    return (t.select("line_no", "line", "handle", parse_int32(F.col("favs_raw")).alias("favs"))
            .where(F.col("favs").isNotNull()))


def profile_locations(user_lines: DataFrame) -> DataFrame:
    """Location of every handle: from its first profile line (by line_no)
    that yields a location, ``Handle`` header lines dropped.

    Columns: handle, location, line_no.  One shuffle on handle with a partial
    ``min_by`` before it.
    """
    u = user_fields(user_lines, "line_no")
    u = u.where((F.col("handle") != "Handle") & F.col("location").isNotNull())
    return first_row_per_key(u, "handle", "line_no", "location").select(
        "handle", "location", "line_no")


def tweets_per_handle(tweet_lines: DataFrame) -> DataFrame:
    """Tweet lines per first comma field, pre-aggregated: handle, n_tweets,
    words (wide alphabet).  Every line counts."""
    t = tweet_fields(tweet_lines)
    return t.groupBy("handle").agg(
        F.count(F.lit(1)).alias("n_tweets"),
        F.sum(count_words(F.col("text"), WIDE)).cast("bigint").alias("words"))


def located_handles(tweet_lines: DataFrame, user_lines: DataFrame) -> DataFrame:
    """Per handle with a location and at least one tweet: location, n_tweets,
    words.  Tweets are aggregated per handle before the join, so a handle that
    writes a large share of all lines costs one row in the join."""
    return tweets_per_handle(tweet_lines).join(
        profile_locations(user_lines).select("handle", "location"), "handle")
