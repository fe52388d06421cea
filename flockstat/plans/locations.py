"""Tweets binned and ranked by their author's profile location."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from flockstat.functions.fields import comma_fields, first_field
from flockstat.functions.text import sanitize_for_bin, word_runs
from flockstat.operators.topk import top_k_collapsed, top_k_rows
from flockstat.plans.common import TWEETS, USERS, profile_locations, tables
from flockstat.sources.tweets import tweet_fields


def _tweet_handles(tweet_lines: DataFrame, *keep: str) -> DataFrame:
    return tweet_lines.select(*keep, first_field(comma_fields(F.col("line"))).alias("handle"))


def location_counts(tweet_lines: DataFrame, user_lines: DataFrame) -> DataFrame:
    """Matched tweets and tweeting handles per location.

    Tweets are counted per handle before the join (one row per handle even
    for a handle that writes a large share of all lines), then joined to the
    first-profile locations (one row per handle), then summed per location.
    """
    per_handle = (_tweet_handles(tweet_lines).groupBy("handle")
                  .agg(F.count(F.lit(1)).alias("n")))
    joined = per_handle.join(profile_locations(user_lines).select("handle", "location"), "handle")
    return joined.groupBy("location").agg(F.sum("n").cast("bigint").alias("n_tweets"),
                                          F.count(F.lit(1)).alias("n_users"))


def matched_tweet_rows(tweet_lines: DataFrame, user_lines: DataFrame) -> DataFrame:
    """One row per matched tweet line: location, line_no, sanitised tweet.

    The join of tweet rows with the per-handle locations is an equi-join on
    the handle; adaptive execution splits a skewed handle's partition and
    replicates its single location row.
    """
    t = _tweet_handles(tweet_lines, "line_no", "line")
    joined = t.join(profile_locations(user_lines).select("handle", "location"), "handle")
    return joined.select("location", "line_no", sanitize_for_bin(F.col("line")).alias("tweet"))


def unlocated_profiles(user_lines: DataFrame) -> DataFrame:
    """One row, one column: profile lines (``Handle`` headers aside) skipped
    for a bad escape or too few fields, i.e. without a location."""
    from flockstat.sources.users import user_fields
    u = user_fields(user_lines).where(F.col("handle") != "Handle")
    return u.agg(F.count_if(F.col("location").isNull()).alias("skipped"))


def write_location_rows(rows: DataFrame, path: str) -> None:
    """Write :func:`matched_tweet_rows` as one folder per location.

    Folders are named ``at=:<location>``, so the empty location has a name
    too, and the location itself stays a column of the files.  Each folder
    gets a few files at most, however many tasks made the rows.
    """
    named = rows.withColumn("at", F.concat(F.lit(":"), "location"))
    (named.repartition("at", F.pmod("line_no", F.lit(8)))
     .write.mode("errorifexists").partitionBy("at").parquet(path))


def read_location_rows(spark: SparkSession, path: str) -> DataFrame:
    """Read rows written by :func:`write_location_rows`."""
    return spark.read.parquet(path).select("location", "line_no", "tweet")


def tweets_by_location(tweet_lines: DataFrame, user_lines: DataFrame) -> DataFrame:
    """Per location: matched tweets and all their sanitised lines, each
    prefixed by ``:`` and concatenated in ascending code-point order.

    Repeated lines are combined into (piece, copies) before the join.  The
    value of one location is a single string by definition; for locations
    too large for one value use :func:`matched_tweet_rows`.
    """
    t = _tweet_handles(tweet_lines, "line")
    pieces = (t.select("handle", F.concat(F.lit(":"), sanitize_for_bin(F.col("line"))).alias("piece"))
              .groupBy("handle", "piece").agg(F.count(F.lit(1)).alias("copies")))
    joined = pieces.join(profile_locations(user_lines).select("handle", "location"), "handle")
    ordered = F.array_sort(F.collect_list(F.struct("piece", "copies")))
    return joined.groupBy("location").agg(
        F.sum("copies").cast("bigint").alias("n_tweets"),
        F.array_join(F.transform(ordered, lambda e: F.repeat(e["piece"], e["copies"].cast("int"))),
                     "").alias("tweets"))


def top_locations(counts: DataFrame, k: int = 5, ties: str = "collapse") -> DataFrame:
    """Top ``k`` locations by tweets from :func:`location_counts`.

    ``ties="collapse"``: one location (the greatest name) for each of the
    ``k`` greatest distinct counts; ``ties="rows"``: the first ``k`` by count
    then name, both descending.  One global result.
    """
    if ties == "collapse":
        return top_k_collapsed(counts.select("location", "n_tweets"), "n_tweets",
                               "location", k).select("location", "n_tweets")
    return top_k_rows(counts.select("location", "n_tweets"),
                      [F.col("n_tweets").desc(), F.col("location").desc()], k)


def location_report(tweet_lines: DataFrame, user_lines: DataFrame, k: int = 5) -> DataFrame:
    """Both named outputs of the location job under one schema.

    ``bins`` rows are :func:`tweets_by_location`; ``Top5`` rows are the top
    ``k`` of :func:`location_counts`, which never touches the tweet texts.
    """
    return _report(tweets_by_location(tweet_lines, user_lines),
                   location_counts(tweet_lines, user_lines), k)


def report_from_bins(bins: DataFrame, k: int = 5) -> DataFrame:
    """``bins`` and ``Top5`` rows from per-location bins (location, n_tweets,
    tweets), with ``output`` naming the output of each row."""
    return _report(bins, bins, k)


def _report(bins: DataFrame, counts: DataFrame, k: int) -> DataFrame:
    top = top_k_collapsed(counts.select("location", "n_tweets"), "n_tweets", "location", k)
    return (bins.select(F.lit("bins").alias("output"), "location", "n_tweets", "tweets")
            .unionByName(top.select(F.lit("Top5").alias("output"), "location", "n_tweets",
                                    F.lit(None).cast("string").alias("tweets"))))


def approx_distinct_tweeters_by_location(tweet_lines: DataFrame, user_lines: DataFrame,
                                         rsd: float = 0.01) -> DataFrame:
    """Exact matched tweets and estimated distinct tweeting handles per location.

    Tweets are counted per handle before the join, so a handle that writes a
    large share of all lines is one row there.  The estimate is a HyperLogLog++
    sketch merged across tasks, so no task holds a location's handle set; it
    never exceeds the tweet count.
    """
    t = _tweet_handles(tweet_lines).groupBy("handle").agg(F.count(F.lit(1)).alias("n"))
    joined = t.join(profile_locations(user_lines).select("handle", "location"), "handle")
    agg = joined.groupBy("location").agg(F.sum("n").cast("bigint").alias("n_tweets"),
                                         F.approx_count_distinct("handle", rsd).alias("_u"))
    return agg.select("location", "n_tweets",
                      F.least(F.col("_u"), F.col("n_tweets")).cast("bigint").alias("n_users_approx"))


def top_words_by_location(tweet_lines: DataFrame, user_lines: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most frequent words per location (ties by word).

    Words are counted per (handle, word) before the join, then per
    (location, word); the per-location ranking keeps ``k`` rows per group.
    Spark applies that limit in every task before the shuffle on location
    (a partial window group limit), so a location holding a large share of
    the tweets sends at most ``k`` candidates per task.
    """
    t = tweet_fields(tweet_lines)
    words = (t.select("handle", F.explode(word_runs(F.lower(F.col("text")), "a-z")).alias("word"))
             .groupBy("handle", "word").agg(F.count(F.lit(1)).alias("n")))
    joined = words.join(profile_locations(user_lines).select("handle", "location"), "handle")
    per_loc = joined.groupBy("location", "word").agg(F.sum("n").cast("bigint").alias("n"))
    w = Window.partitionBy("location").orderBy(F.col("n").desc(), F.col("word"))
    return (per_loc.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k).select("location", "rank", "word", "n"))


def run_tweets_by_location(spark: SparkSession, root: str) -> DataFrame:
    tweets, users = tables(spark, root, TWEETS, USERS)
    return tweets_by_location(tweets, users)


def run_top_locations(spark: SparkSession, root: str) -> DataFrame:
    tweets, users = tables(spark, root, TWEETS, USERS)
    return top_locations(location_counts(tweets, users))


def run_top_locations_all_ties(spark: SparkSession, root: str) -> DataFrame:
    tweets, users = tables(spark, root, TWEETS, USERS)
    return top_locations(location_counts(tweets, users), ties="rows")


def run_location_report(spark: SparkSession, root: str) -> DataFrame:
    tweets, users = tables(spark, root, TWEETS, USERS)
    return location_report(tweets, users)


def run_tweets_by_location_rows(spark: SparkSession, root: str) -> DataFrame:
    tweets, users = tables(spark, root, TWEETS, USERS)
    return matched_tweet_rows(tweets, users)


def run_tweet_counts_by_location(spark: SparkSession, root: str) -> DataFrame:
    tweets, users = tables(spark, root, TWEETS, USERS)
    return location_counts(tweets, users)


def run_approx_distinct_tweeters_by_location(spark: SparkSession, root: str) -> DataFrame:
    tweets, users = tables(spark, root, TWEETS, USERS)
    return approx_distinct_tweeters_by_location(tweets, users)


def run_top_words_by_location(spark: SparkSession, root: str) -> DataFrame:
    tweets, users = tables(spark, root, TWEETS, USERS)
    return top_words_by_location(tweets, users)
