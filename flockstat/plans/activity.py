"""Per-user activity over tweets and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flockstat.functions.fields import comma_fields, first_field, parse_int32
from flockstat.functions.text import LETTERS, count_words
from flockstat.operators.aggregates import concat_sorted, first_row_per_key, repeated_hashes
from flockstat.operators.topk import top_k_rows
from flockstat.plans.common import TWEETS, USERS, profile_locations, ranked_tweets, tables
from flockstat.sources.tweets import tweet_fields

ABOVE = "abovetentweets"
BELOW = "belowtentweets"


def activity_bucket(count_col: str, threshold: int) -> F.Column:
    """``abovetentweets`` above the threshold, ``belowtentweets`` below it and
    null when equal."""
    c = F.col(count_col)
    return F.when(c > threshold, F.lit(ABOVE)).when(c < threshold, F.lit(BELOW))


def split_users_by_activity(tweet_lines: DataFrame, user_lines: DataFrame,
                            threshold: int = 10) -> DataFrame:
    """Tweet count and profile lines per handle, bucketed by the threshold.

    Tweets without handle or text and ``Handle`` headers are dropped, as are
    users without handle.  Both sides are aggregated per handle *before* the
    full outer join, so the join sees one row per handle and side however
    skewed the handles are.  A handle with exactly ``threshold`` tweets gives
    no row.
    """
    t = tweet_fields(tweet_lines)
    t = t.where((F.col("handle") != "") & (F.col("handle") != "Handle") & (F.col("text") != ""))
    counts = t.groupBy("handle").agg(F.count(F.lit(1)).alias("tweet_count"))
    u = user_lines.select(first_field(comma_fields(F.col("line"))).alias("handle"), "line")
    u = u.where((F.col("handle") != "") & (F.col("handle") != "Handle"))
    details = u.groupBy("handle").agg(concat_sorted(F.col("line")).alias("details"))
    joined = counts.join(details, "handle", "full")
    out = joined.select(
        "handle",
        F.coalesce("details", F.lit("")).alias("details"),
        F.coalesce("tweet_count", F.lit(0)).cast("bigint").alias("tweet_count"))
    return (out.withColumn("bucket", activity_bucket("tweet_count", threshold))
            .where(F.col("bucket").isNotNull()))


def activity_report_line(df: DataFrame) -> F.Column:
    """``Details <details> Count <n>``, the value written per handle."""
    return F.concat(F.lit("Details "), F.col("details"), F.lit(" Count "),
                    F.col("tweet_count").cast("string"))


def user_activity_profile(tweet_lines: DataFrame, user_lines: DataFrame) -> DataFrame:
    """One row per profile handle: location, tweets, words and favourites.

    Tweets (non-empty text) are aggregated per handle before the joins.
    """
    handles = (user_lines.select(first_field(comma_fields(F.col("line"))).alias("handle"))
               .where((F.col("handle") != "") & (F.col("handle") != "Handle")).distinct())
    t = tweet_fields(tweet_lines).where(F.col("text") != "")
    favs = parse_int32(F.col("favs_raw"))
    per_handle = t.groupBy("handle").agg(
        F.count(F.lit(1)).alias("n_tweets"),
        F.sum(count_words(F.col("text"), LETTERS)).cast("bigint").alias("n_words"),
        F.sum(favs.cast("bigint")).alias("total_favs"),
        F.max(favs).alias("max_favs"))
    locations = profile_locations(user_lines).select("handle", "location")
    out = handles.join(locations, "handle", "left").join(per_handle, "handle", "left")
    return out.select(
        "handle", "location",
        F.coalesce("n_tweets", F.lit(0)).cast("bigint").alias("n_tweets"),
        F.coalesce("n_words", F.lit(0)).cast("bigint").alias("n_words"),
        "total_favs", "max_favs")


def join_year_activity(tweet_lines: DataFrame, user_lines: DataFrame) -> DataFrame:
    """Tweeting activity by the year a profile joined.

    Profiles are the first line of each handle (other than ``''`` and
    ``Handle``); the join year comes from its last comma field when that is a
    real ``yyyy-MM-dd`` date, else null.  A profile's tweets are the tweet
    lines whose first comma field equals its handle, counted per handle
    before the join.  One row per join year: profiles, profiles that tweeted,
    their tweets, and tweets per tweeting profile (truncated).
    """
    u = user_lines.select("line_no", "line",
                          first_field(comma_fields(F.col("line"))).alias("handle"))
    u = u.where((F.col("handle") != "") & (F.col("handle") != "Handle"))
    first = first_row_per_key(u, "handle", "line_no", "line")
    joined = F.element_at(comma_fields(F.col("line")), -1)
    year = F.year(F.when(joined.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
                         F.try_to_date(joined, "yyyy-MM-dd")))
    profiles = first.select("handle", year.alias("join_year"))
    t = (tweet_lines.select(first_field(comma_fields(F.col("line"))).alias("handle"))
         .groupBy("handle").agg(F.count(F.lit(1)).alias("n")))
    per = profiles.join(t, "handle", "left")
    agg = per.groupBy("join_year").agg(
        F.count(F.lit(1)).alias("n_profiles"),
        F.count("n").alias("n_tweeters"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_tweets"))
    return agg.select("join_year", "n_profiles", "n_tweeters", "n_tweets",
                      F.expr("n_tweets div nullif(n_tweeters, 0)").alias("avg_tweets_per_tweeter"))


def top_users_by_favs(tweet_lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` handles with the most favourites in total (ties by handle)."""
    per = ranked_tweets(tweet_lines).groupBy("handle").agg(
        F.sum(F.col("favs").cast("bigint")).alias("total_favs"),
        F.count(F.lit(1)).alias("n_tweets"))
    return top_k_rows(per, [F.col("total_favs").desc(), F.col("handle")], k)


def duplicate_tweet_lines(tweet_lines: DataFrame) -> DataFrame:
    """Line values exported more than once, with their first and last line.

    Lines are first narrowed to those whose 64-bit hash repeats (only hashes
    shuffle); just those lines are grouped exactly, so collisions cannot
    create false copies.
    """
    candidates = (tweet_lines.withColumn("_h", F.xxhash64("line"))
                  .join(repeated_hashes(tweet_lines, "line"), "_h", "left_semi"))
    return (candidates.groupBy("line")
            .agg(F.count(F.lit(1)).alias("n_copies"),
                 F.min("line_no").alias("first_line_no"),
                 F.max("line_no").alias("last_line_no"))
            .where(F.col("n_copies") >= 2))


def run_split_users_by_activity(spark: SparkSession, root: str) -> DataFrame:
    tweets, users = tables(spark, root, TWEETS, USERS)
    return split_users_by_activity(tweets, users)


def run_user_activity_profile(spark: SparkSession, root: str) -> DataFrame:
    tweets, users = tables(spark, root, TWEETS, USERS)
    return user_activity_profile(tweets, users)


def run_join_year_activity(spark: SparkSession, root: str) -> DataFrame:
    tweets, users = tables(spark, root, TWEETS, USERS)
    return join_year_activity(tweets, users)


def run_top_users_by_favs(spark: SparkSession, root: str) -> DataFrame:
    (tweets,) = tables(spark, root, TWEETS)
    return top_users_by_favs(tweets)


def run_duplicate_tweet_lines(spark: SparkSession, root: str) -> DataFrame:
    (tweets,) = tables(spark, root, TWEETS)
    return duplicate_tweet_lines(tweets)
