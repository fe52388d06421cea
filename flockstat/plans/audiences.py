"""How many different handles: over spans of days, and shared between tags.

Both jobs first write a summary that later questions are answered from, without
the tweets: exact bitmaps of handles for each day, and a sketch of bounded size
for each tag.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flockstat.functions.fields import first_field, tweet_text, with_comma_fields
from flockstat.functions.text import hashtags
from flockstat.functions.times import utc_day
from flockstat.plans.common import TWEETS, tables
from flockstat.plans.trends import timed_tweets
from flockstat.session import scratch_path, store

#: Base-2 logarithm of the handles that a tag's sketch holds at most.
SKETCH_SIZE = 14


def write_daily_handles(tweet_lines: DataFrame, path: str) -> None:
    """Write the handles that tweet on each day as bitmaps: day, bucket, handles.

    Every handle has a number, and a bucket is a run of 32,768 numbers, so a
    day takes at most one bit for each handle.
    """
    active, _ = store(timed_tweets(tweet_lines).where(F.col("handle") != "")
                      .select("handle", utc_day(F.col("posted")).alias("day")).distinct(), "active")
    # Stored, so that a handle keeps its number even if a task has to run again.
    numbers, _ = store(active.select("handle").distinct().withColumn("number", F.monotonically_increasing_id()), "numbers")
    bits = active.join(numbers, "handle").groupBy("day", F.bitmap_bucket_number("number").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("handles"))
    bits.write.mode("errorifexists").parquet(path)


def handles_between(daily: DataFrame, first: dt.date, last: dt.date) -> int:
    """Exact number of different handles that tweet from ``first`` to ``last``."""
    union = daily.where(F.col("day").between(first, last)).groupBy("bucket").agg(F.bitmap_or_agg("handles").alias("handles"))
    return union.agg(F.sum(F.bitmap_count("handles"))).first()[0] or 0


def rolling_active_handles(daily: DataFrame, days: int = 28) -> DataFrame:
    """Different handles on each day, and on it or one of the ``days`` - 1 before.

    Days with neither are left out.  Bitmaps of one bucket meet in a task, one
    for each day at most, and are counted there.
    """
    spans = daily.groupBy("bucket").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    spans = spans.join(F.broadcast(daily.agg(F.max("day").alias("end"))))
    until = F.least(F.date_add("last", days - 1), F.col("end"))
    # Each bucket also gets a row without handles for every day that its bitmaps can count on.
    every = spans.select(F.explode(F.sequence("first", until)).alias("day"), "bucket", F.lit(None).cast("binary").alias("handles"))
    rows = daily.select("day", "bucket", "handles").unionByName(every)
    order = Window.partitionBy("bucket").orderBy(F.unix_date("day"))
    counts = rows.select("day", F.col("handles").isNull().alias("is_day"), *[
        F.bitmap_count(F.bitmap_or_agg("handles").over(order.rangeBetween(1 - n, 0))).alias(name)
        for name, n in (("on_day", 1), ("in_span", days))])
    return counts.where("is_day").groupBy("day").agg(
        F.sum("on_day").alias("n_day"), F.sum("in_span").alias(f"n_{days}_days")).where(F.col(f"n_{days}_days") > 0)


def tag_audiences(tweet_lines: DataFrame) -> DataFrame:
    """Who uses each lower-cased #tag: tag, n_handles (exact) and audience (a theta sketch)."""
    f = F.col("_f")
    uses = with_comma_fields(tweet_lines).where(F.size(f) >= 6).select(
        first_field(f).alias("handle"), F.explode(hashtags(tweet_text(f))).alias("tag")).where(F.col("handle") != "")
    pairs = uses.select(F.lower("tag").alias("tag"), "handle").distinct()
    return pairs.groupBy("tag").agg(F.count(F.lit(1)).alias("n_handles"), F.theta_sketch_agg("handle", SKETCH_SIZE).alias("audience"))


def tag_audience_overlap(audiences: DataFrame, top: int = 100) -> DataFrame:
    """Handles shared by each two of the ``top`` most widely used tags.

    The estimate is off by less than 2 % of both audiences together in at least
    95 % of cases, and never negative or larger than either.
    """
    most = audiences.orderBy(F.desc("n_handles"), "tag").limit(top)
    a, b = (most.select(F.col("tag").alias(f"tag_{x}"), F.col("n_handles").alias(f"n_{x}"), F.col("audience").alias(f"audience_{x}"))
            for x in "ab")
    both = F.theta_sketch_estimate(F.theta_intersection("audience_a", "audience_b"))
    return a.join(F.broadcast(b), F.col("tag_a") < F.col("tag_b")).select(
        "tag_a", "tag_b", "n_a", "n_b", F.least(both, "n_a", "n_b").cast("bigint").alias("n_both_approx"))


def run_rolling_active_handles(spark: SparkSession, root: str) -> DataFrame:
    path = scratch_path(spark, "daily-handles")
    write_daily_handles(*tables(spark, root, TWEETS), path)
    return rolling_active_handles(spark.read.parquet(path))


def run_tag_audience_overlap(spark: SparkSession, root: str) -> DataFrame:
    audiences, _ = store(tag_audiences(*tables(spark, root, TWEETS)), "tag-audiences")
    return tag_audience_overlap(audiences)
