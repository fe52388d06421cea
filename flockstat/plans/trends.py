"""Tweets over time: tag trends, sessions and retention."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flockstat.functions.fields import first_field, tweet_posted_raw, tweet_text, with_comma_fields
from flockstat.functions.text import hashtags
from flockstat.functions.times import parse_tweet_time, utc_day
from flockstat.plans.common import TWEETS, tables

BURST = "tag string, burst_start date, burst_end date, n_lines bigint, strength double"


def timed_tweets(tweet_lines: DataFrame, dates: bool = True) -> DataFrame:
    """handle, text and posted of the lines with a readable time.  With
    ``dates``, a date alone is its midnight; otherwise such lines are skipped."""
    f = F.col("_f")
    t = with_comma_fields(tweet_lines).where(F.size(f) >= 6).select(
        first_field(f).alias("handle"), tweet_text(f).alias("text"),
        parse_tweet_time(tweet_posted_raw(f), dates).alias("posted"))
    return t.where(F.col("posted").isNotNull())


def _month(ts: Column) -> Column:
    return F.trunc(utc_day(ts), "month")


def hashtag_trends(tweet_lines: DataFrame) -> DataFrame:
    """Uses of every lower-cased #tag in each month, and the change since the
    month before.  A month without uses has a row when the one before had some,
    up to the last month with any use, so the changes of a tag add up."""
    tags = hashtags(F.col("text"))
    uses = (timed_tweets(tweet_lines).select(_month(F.col("posted")).alias("month"), F.explode(tags).alias("tag"))
            .groupBy(F.lower("tag").alias("tag"), "month").agg(F.count(F.lit(1)).alias("n")))
    # Reads n too, so that the counts above are shuffled once for all branches.
    last = uses.agg(F.max(F.when(F.col("n") > 0, F.col("month"))).alias("last"))
    none = F.lit(0).cast("bigint")
    both = uses.select("tag", "month", F.col("n").alias("now"), none.alias("then")).unionByName(
        uses.select("tag", F.add_months("month", 1).alias("month"), none.alias("now"), F.col("n").alias("then")))
    counts = both.groupBy("tag", "month").agg(F.sum("now").alias("n_uses"), F.sum("then").alias("n_previous"))
    return counts.join(F.broadcast(last), F.col("month") <= F.col("last")).select(
        "tag", "month", "n_uses", "n_previous", (F.col("n_uses") - F.col("n_previous")).alias("change"))


def _joined_spans(spans: DataFrame, gap: int, *keys: str) -> DataFrame:
    """Spans of each key with at most ``gap`` seconds between them, as one."""
    order = Window.partitionBy(*keys).orderBy("session_start")
    silence = F.unix_seconds("session_start") - F.unix_seconds(F.lag("session_end").over(order))
    starts = spans.withColumn("_new", F.coalesce(silence > gap, F.lit(False)).cast("int"))
    return (starts.withColumn("_session", F.sum("_new").over(order)).groupBy(*keys, "_session")
            .agg(F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
                 F.sum("n_tweets").alias("n_tweets")).drop("_session"))


def tweet_sessions(tweet_lines: DataFrame, gap: int = 1800) -> DataFrame:
    """Bursts of tweets of each handle, more than ``gap`` seconds apart.

    Sessions are found within each day first, then joined over midnight.  So a
    handle that writes a large share of all lines is spread over its days, and
    no task sorts more than a day's seconds or a few sessions for each day.
    """
    t = timed_tweets(tweet_lines, dates=False).where(F.col("handle") != "")
    seconds = t.groupBy("handle", F.col("posted").alias("session_start")).agg(F.count(F.lit(1)).alias("n_tweets"))
    seconds = seconds.select("*", F.col("session_start").alias("session_end"), utc_day(F.col("session_start")).alias("day"))
    sessions = _joined_spans(_joined_spans(seconds, gap, "handle", "day"), gap, "handle")
    length = F.unix_seconds("session_end") - F.unix_seconds("session_start")
    return sessions.select("handle", "session_start", "session_end", length.alias("length_s"), "n_tweets")


def monthly_retention(tweet_lines: DataFrame) -> DataFrame:
    """Of the handles that first tweeted in a month, the share active in each
    later month up to the last one with any tweet, quiet months included."""
    t = timed_tweets(tweet_lines).where(F.col("handle") != "")
    active = t.select("handle", _month(F.col("posted")).alias("month")).distinct()
    active = active.withColumn("cohort_month", F.min("month").over(Window.partitionBy("handle")))
    counts = active.groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("n"))

    def since(month: str) -> Column:
        return F.months_between(month, "cohort_month").cast("int")

    # One row for each month from here on.
    cohorts = counts.groupBy("cohort_month").agg(
        F.map_from_entries(F.collect_list(F.struct(since("month"), "n"))).alias("active"), F.max("month").alias("_last"))
    cohorts = cohorts.withColumn("last", F.max("_last").over(Window.partitionBy()))
    rows = cohorts.select("cohort_month", "active", F.explode(F.sequence(F.lit(0), since("last"))).alias("months_since"))
    n_active = F.coalesce(F.try_element_at("active", F.col("months_since")), F.lit(0))
    rows = rows.select("cohort_month", "months_since", F.try_element_at("active", F.lit(0)).alias("cohort_size"),
                       n_active.alias("n_active"))
    return rows.withColumn("retention", F.col("n_active") / F.col("cohort_size"))


def _best_bursts(days: list[dict], usual: float, factor: float, price: float) -> list[tuple]:
    """The separate runs of ``days`` with the greatest gain in total, each less ``price``.

    The best way to end up outside a burst, or in one, follows day by day from
    the day before.  Days between two of the list only count against a burst.
    """
    each = math.log(1 + (factor - 1) * usual)
    outside, inside, before = (0.0, None), None, None
    for day in days:
        gain = day["uses"] * math.log(factor) - day["lines"] * each
        start = (outside[0] - price + gain, (outside[1], day["day"], gain, day["uses"], day["day"]))
        if inside:
            total, (earlier, first, strength, uses, _) = inside
            more = gain - each * (day["ahead"] - before)
            inside = max(start, (total + more, (earlier, first, strength + more, uses + day["uses"], day["day"])), key=lambda x: x[0])
        else:
            inside = start
        before = day["ahead"] + day["lines"]
        outside = max(outside, inside, key=lambda x: x[0])
    bursts, last = [], outside[1]
    while last:
        last, first, strength, uses, end = last
        bursts.append((first, end, uses, strength - price))
    return bursts


def tag_bursts(tweet_lines: DataFrame, factor: float = 3.0, price: float = 3.0) -> DataFrame:
    """When each lower-cased #tag was used far more than usual.

    A day's gain says how much better odds of ``factor`` times the tag's usual
    ones explain its lines than the usual ones do.  A burst is a run of days
    with lines, and starting one costs ``price``.  Each tag's days, one row each,
    are solved in one pass.  Columns: tag, burst_start, burst_end, n_lines, strength.
    """
    tweets = timed_tweets(tweet_lines).select(
        utc_day(F.col("posted")).alias("day"), F.array_distinct(F.transform(hashtags(F.col("text")), F.lower)).alias("tags"))
    # One row for each day: its lines, those of the days before, and those of all days.
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = tweets.groupBy("day").agg(F.count(F.lit(1)).alias("lines")).select(
        "day", "lines", F.coalesce(F.sum("lines").over(earlier), F.lit(0)).alias("ahead"), F.sum("lines").over(Window.partitionBy()).alias("total"))
    uses = tweets.select("day", F.explode("tags").alias("tag")).groupBy("tag", "day").agg(F.count(F.lit(1)).alias("uses"))
    tags = uses.join(days, "day").groupBy("tag").agg(
        (F.sum("uses") / F.first("total")).alias("usual"), F.array_sort(F.collect_list(F.struct("day", "uses", "lines", "ahead"))).alias("days"))

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(tag, *burst) for tag, usual, some in zip(*[batch[c].to_pylist() for c in ("tag", "usual", "days")])
                    for burst in _best_bursts(some, usual, factor, price)]
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(list(c), kind) for c, kind in zip(
                columns, (pa.string(), pa.date32(), pa.date32(), pa.int64(), pa.float64()))], BURST.replace(",", "").split()[::2])

    return tags.mapInArrow(solve, BURST)


def run_tag_bursts(spark: SparkSession, root: str) -> DataFrame:
    return tag_bursts(*tables(spark, root, TWEETS))


def run_hashtag_trends(spark: SparkSession, root: str) -> DataFrame:
    return hashtag_trends(*tables(spark, root, TWEETS))


def run_tweet_sessions(spark: SparkSession, root: str) -> DataFrame:
    return tweet_sessions(*tables(spark, root, TWEETS))


def run_monthly_retention(spark: SparkSession, root: str) -> DataFrame:
    return monthly_retention(*tables(spark, root, TWEETS))
