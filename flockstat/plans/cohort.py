"""Regional cohort averages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flockstat.functions.fields import comma_fields, first_field
from flockstat.operators.aggregates import global_ratios, integer_division
from flockstat.plans.common import TWEETS, USERS, located_handles, tables, tweets_per_handle

#: Needles that put a profile line into the Georgia cohort (case-sensitive,
#: anywhere in the line).
GEORGIA = ("GA", "Georgia")


def select_cohort(user_lines: DataFrame, needles=GEORGIA) -> DataFrame:
    """Profile lines containing any needle anywhere: line_no, handle, line.

    The whole line is searched, so ``LAS VEGAS`` is in the ``GA`` cohort.
    """
    cond = F.lit(False)
    for needle in needles:
        cond = cond | (F.instr(F.col("line"), F.lit(needle)) > 0)
    return user_lines.where(cond).select(
        "line_no", first_field(comma_fields(F.col("line"))).alias("handle"), "line")


def _cohort_handles(user_lines: DataFrame, needles, distinct: bool) -> DataFrame:
    # One row per cohort handle with its multiplicity: a handle listed k times
    # counts its tweets k times unless ``distinct``.
    cohort = select_cohort(user_lines, needles).groupBy("handle").agg(
        F.count(F.lit(1)).alias("k"))
    return cohort.withColumn("k", F.lit(1).cast("bigint")) if distinct else cohort


def _matched(tweet_lines: DataFrame, user_lines: DataFrame, needles, distinct: bool) -> DataFrame:
    # Tweets are aggregated per handle first; the cohort side has one row per
    # handle, so the join is one row per handle on both sides.
    per = tweets_per_handle(tweet_lines).join(
        _cohort_handles(user_lines, needles, distinct), "handle")
    return per.select("handle", (F.col("n_tweets") * F.col("k")).alias("n_tweets"),
                      (F.col("words") * F.col("k")).alias("words"))


def cohort_tweet_averages(tweet_lines: DataFrame, user_lines: DataFrame,
                          needles=GEORGIA, distinct: bool = False) -> DataFrame:
    """Tweets per tweeting cohort user and words per tweet, both truncated.

    Words use the wide alphabet (digits, letters and ``[ \\ ] ^ _ ``
    ``).  No match gives one row of nulls.
    """
    return global_ratios(_matched(tweet_lines, user_lines, needles, distinct),
                         "n_tweets", "words")


def approx_cohort_tweet_averages(tweet_lines: DataFrame, user_lines: DataFrame,
                                 needles=GEORGIA, rsd: float = 0.007) -> DataFrame:
    """Cohort averages (each handle once) with the number of distinct matched
    handles estimated by HyperLogLog++, for cohorts too large to count.

    Tweets are counted per handle before the join with the cohort, so a handle
    with a large share of all lines is one row there; then every task sends one
    sketch.  At ``rsd=0.007`` a 2% error is 3.5 standard deviations.  The ratios
    are unrounded doubles.
    """
    cohort = select_cohort(user_lines, needles).select("handle")
    matched = tweets_per_handle(tweet_lines).join(cohort, "handle", "left_semi")
    totals = matched.agg(F.sum("n_tweets").alias("t"), F.sum("words").alias("w"),
                         F.approx_count_distinct("handle", rsd).alias("h"))
    return totals.select(
        (F.col("t") / F.nullif(F.col("h"), F.lit(0))).alias("avg_tweets_per_user"),
        (F.col("w") / F.nullif(F.col("t"), F.lit(0))).alias("avg_words_per_tweet"))


def cohort_tweet_averages_by_location(tweet_lines: DataFrame, user_lines: DataFrame) -> DataFrame:
    """The cohort averages for every profile location at once."""
    per = located_handles(tweet_lines, user_lines)
    agg = per.groupBy("location").agg(
        F.count(F.lit(1)).alias("n_users"), F.sum("n_tweets").alias("n_tweets"),
        F.sum("words").alias("_words"))
    return agg.select("location", "n_users", "n_tweets",
                      integer_division("n_tweets", "n_users").alias("avg_tweets_per_user"),
                      integer_division("_words", "n_tweets").alias("avg_words_per_tweet"))


def cohort_sentence() -> F.Column:
    """The report sentence of the cohort averages."""
    return F.format_string("Users from Georgia have tweeted an average of %d tweets and %d words",
                           F.col("avg_tweets_per_user"), F.col("avg_words_per_tweet"))


def run_cohort_tweet_averages(spark: SparkSession, root: str) -> DataFrame:
    tweets, users = tables(spark, root, TWEETS, USERS)
    return cohort_tweet_averages(tweets, users)


def run_cohort_tweet_averages_distinct(spark: SparkSession, root: str) -> DataFrame:
    tweets, users = tables(spark, root, TWEETS, USERS)
    return cohort_tweet_averages(tweets, users, distinct=True)


def run_approx_cohort_tweet_averages(spark: SparkSession, root: str) -> DataFrame:
    tweets, users = tables(spark, root, TWEETS, USERS)
    return approx_cohort_tweet_averages(tweets, users)


def run_cohort_tweet_averages_by_location(spark: SparkSession, root: str) -> DataFrame:
    tweets, users = tables(spark, root, TWEETS, USERS)
    return cohort_tweet_averages_by_location(tweets, users)


def run_georgia_cohort_users(spark: SparkSession, root: str) -> DataFrame:
    (users,) = tables(spark, root, USERS)
    return select_cohort(users)
