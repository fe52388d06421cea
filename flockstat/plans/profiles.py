"""Profile deduplication, locations and the ingest jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flockstat.functions.fields import comma_fields, first_field
from flockstat.operators.aggregates import first_row_per_key
from flockstat.plans.common import POSTS, TWEETS, USERS, profile_locations, tables
from flockstat.sources.posts import ingest_post_history
from flockstat.sources.rejects import rejected_records, rejection_counts
from flockstat.sources.tweets import ingest_tweets
from flockstat.sources.users import ingest_users


def user_profiles_first(user_lines: DataFrame) -> DataFrame:
    """First profile line (smallest line_no) of every handle; ``Handle``
    header lines dropped, blank lines kept (their handle is ``''``)."""
    u = user_lines.select("line_no", "line",
                          first_field(comma_fields(F.col("line"))).alias("handle"))
    u = u.where(F.col("handle") != "Handle")
    return first_row_per_key(u, "handle", "line_no", "line")


def user_locations(user_lines: DataFrame) -> DataFrame:
    """Location slug per handle from its first line that yields one."""
    return profile_locations(user_lines)


def profile_history(user_lines: DataFrame) -> DataFrame:
    """Every version of every profile with the lines from and to which it held.

    A line that differs from the handle's line before it starts a version; an
    equal one continues it.  ``''`` and ``Handle`` are no handles.
    """
    u = user_lines.select("line_no", "line", first_field(comma_fields(F.col("line"))).alias("handle"))
    u = u.where(~F.col("handle").isin("", "Handle"))
    order = Window.partitionBy("handle").orderBy("line_no")
    new = u.withColumn("_before", F.lag("line").over(order)).where(~F.col("line").eqNullSafe(F.col("_before")))
    until = F.lead("line_no").over(order)
    return new.select("handle", F.row_number().over(order).alias("version"), "line",
                      F.col("line_no").alias("from_line_no"), until.alias("to_line_no"),
                      until.isNull().alias("is_current"))


def run_user_profiles_first(spark: SparkSession, root: str) -> DataFrame:
    (users,) = tables(spark, root, USERS)
    return user_profiles_first(users)


def run_user_locations(spark: SparkSession, root: str) -> DataFrame:
    (users,) = tables(spark, root, USERS)
    return user_locations(users)


def run_ingest_tweets(spark: SparkSession, root: str) -> DataFrame:
    (tweets,) = tables(spark, root, TWEETS)
    return ingest_tweets(tweets)


def run_ingest_users(spark: SparkSession, root: str) -> DataFrame:
    (users,) = tables(spark, root, USERS)
    return ingest_users(users)


def run_ingest_post_history(spark: SparkSession, root: str) -> DataFrame:
    (posts,) = tables(spark, root, POSTS)
    return ingest_post_history(posts)


def run_rejected_records(spark: SparkSession, root: str) -> DataFrame:
    tweets, users, posts = tables(spark, root, TWEETS, USERS, POSTS)
    return rejected_records(tweets, users, posts)


def run_rejection_counts(spark: SparkSession, root: str) -> DataFrame:
    tweets, users, posts = tables(spark, root, TWEETS, USERS, POSTS)
    return rejection_counts(rejected_records(tweets, users, posts))
