"""Post history by period: length quantiles from daily summaries, and an activity cube."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flockstat.functions.html import clean_text_length
from flockstat.functions.times import utc_day
from flockstat.plans.common import POSTS, tables
from flockstat.session import store
from flockstat.sources.posts import post_fields

#: Size of a day's sketch.  Ranks are off by less than 0.25 % with it.
SKETCH_SIZE = 2000


def daily_post_lengths(lines: DataFrame) -> DataFrame:
    """The clean lengths of each day's posts as a KLL sketch of bounded size: day, lengths."""
    posts = post_fields(lines).where(F.col("text").isNotNull() & F.col("created_at").isNotNull())
    return posts.select(utc_day(F.col("created_at")).alias("day"), clean_text_length(F.col("text")).alias("length")).groupBy("day").agg(
        F.kll_sketch_agg_bigint("length", SKETCH_SIZE).alias("lengths"))


def post_length_quantiles(daily: DataFrame, period: str = "month") -> DataFrame:
    """Posts, median length and 99th percentile in each ``period`` (such as month or
    year), from what :func:`daily_post_lengths` gives."""
    merged = daily.groupBy(F.trunc("day", period).alias(period)).agg(F.kll_merge_agg_bigint("lengths", SKETCH_SIZE).alias("lengths"))
    return merged.select(period, F.kll_sketch_get_n_bigint("lengths").alias("n"), *[
        F.kll_sketch_get_quantile_bigint("lengths", F.lit(q)).alias(name)
        for name, q in (("median_length", 0.5), ("p99_length", 0.99))])


def activity_cube(lines: DataFrame) -> DataFrame:
    """Rows, posts and users by type, month and kind of user, with all subtotals.

    Null in one of the three stands for all its values together.  Rows are first
    counted for each post and user, so that a subtotal adds up those counts.
    """
    posts = post_fields(lines).where(F.col("post_history_type_id").isNotNull() & F.col("created_at").isNotNull())
    counts = posts.groupBy(
        F.col("post_history_type_id").alias("type"), F.trunc(utc_day(F.col("created_at")), "month").alias("month"),
        F.when(F.col("user_id").isNotNull(), "registered").otherwise("unregistered").alias("user_kind"),
        F.col("attrs").getItem("PostId").alias("post_id"), "user_id").agg(F.count(F.lit(1)).alias("n"))
    return counts.cube("type", "month", "user_kind").agg(
        F.sum("n").alias("n_rows"), F.count_distinct("post_id").alias("n_posts"), F.count_distinct("user_id").alias("n_users"))


def run_post_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    daily, _ = store(daily_post_lengths(*tables(spark, root, POSTS)), "post-lengths")
    return post_length_quantiles(daily)


def run_activity_cube(spark: SparkSession, root: str) -> DataFrame:
    return activity_cube(*tables(spark, root, POSTS))
