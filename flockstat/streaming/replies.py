"""How long mentioned handles take to answer, kept current as tweet files arrive.

A tweet that mentions somebody asks them; their next tweet that mentions the
asker within a day answers.  Tweets come in any order, and none is too late: a
batch adds its questions to the ``asked`` table and then works out anew, from
that table, the days that its tweets can change.  Those days replace the old ones
in the ``answers`` table, so a batch that was cut short can simply run again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flockstat.functions.fields import first_field, tweet_posted_raw, tweet_text, with_comma_fields
from flockstat.functions.text import mentions
from flockstat.functions.times import parse_tweet_time, utc_day
from flockstat.session import scratch_path
from flockstat.streaming.source import read_batches, run_available, table_stream, write_batch

DAY = 86_400
#: Files that a day's answers are spread over.
DAY_FILES = 4
ANSWER_SCHEMA = ("line_no bigint, asker string, asked string, asked_at timestamp, answer_line_no bigint, "
                 "answered_at timestamp, reply_s bigint, day date")


def questions(tweet_lines: DataFrame) -> DataFrame:
    """One row for each line and other handle that it mentions: line_no, asker, asked, asked_at, day."""
    f = F.col("_f")
    tweets = with_comma_fields(tweet_lines, "line_no").where(F.size(f) >= 6).select(
        "line_no", first_field(f).alias("asker"), parse_tweet_time(tweet_posted_raw(f)).alias("asked_at"),
        F.explode(F.array_distinct(mentions(tweet_text(f)))).alias("asked"))
    tweets = tweets.where((F.col("asker") != "") & (F.col("asker") != F.col("asked")) & F.col("asked_at").isNotNull())
    return tweets.select("line_no", "asker", "asked", "asked_at", utc_day(F.col("asked_at")).alias("day"))


def with_answers(asked: DataFrame) -> DataFrame:
    """The first answer to each of the questions ``asked``, null without one within a day.

    An answer is itself a question the other way.  It comes later on the same
    day or is the first of the next day, so two handles that write to each other
    all the time are spread over their days, with one row for each second.
    """
    tweet = F.struct(F.col("asked_at").alias("at"), "line_no")
    seconds = asked.groupBy("asker", "asked", "asked_at", "day").agg(F.min("line_no").alias("line_no"))
    # Both directions between two handles, latest first.
    later = (Window.partitionBy(F.least("asker", "asked"), F.greatest("asker", "asked"), "day")
             .orderBy(-F.unix_seconds("asked_at")).rangeBetween(Window.unboundedPreceding, -1))
    from_lower = F.col("asker") < F.col("asked")
    same_day = F.when(from_lower, F.min(F.when(~from_lower, tweet)).over(later)).otherwise(F.min(F.when(from_lower, tweet)).over(later))
    first = seconds.groupBy(F.col("asker").alias("asked"), F.col("asked").alias("asker"), F.date_sub("day", 1).alias("day")).agg(
        F.min(tweet).alias("next_day"))
    answers = seconds.withColumn("same_day", same_day).join(first, ["asker", "asked", "day"], "left").select(
        "asker", "asked", "asked_at", "day", F.coalesce("same_day", "next_day").alias("answer"))
    reply = F.unix_seconds("answer.at") - F.unix_seconds("asked_at")
    answers = answers.withColumn("answer", F.when(reply <= DAY, F.col("answer"))).withColumn("reply_s", reply)
    return asked.join(answers, ["asker", "asked", "asked_at", "day"]).select(
        "line_no", "asker", "asked", "asked_at", F.col("answer.line_no").alias("answer_line_no"),
        F.col("answer.at").alias("answered_at"), F.when(F.col("answer").isNotNull(), F.col("reply_s")).alias("reply_s"), "day")


def start_reply_times(lines: DataFrame, table: str, checkpoint: str):
    """Keep the answers under ``table`` current with the tweet lines of a stream."""
    spark = lines.sparkSession

    def update(batch: DataFrame, batch_id: int) -> None:
        write_batch(questions(batch), f"{table}/asked", batch_id)
        asked = read_batches(spark, f"{table}/asked").where(F.col("batch_id") <= batch_id)
        new = {r.day for r in asked.where(F.col("batch_id") == batch_id).select("day").distinct().collect()}
        # A tweet can answer questions of the day before.
        changed = new | {day - dt.timedelta(1) for day in new}
        needed = changed | {day + dt.timedelta(1) for day in changed}
        if changed:
            answers = with_answers(asked.where(F.col("day").isin(sorted(needed))).drop("batch_id"))
            # A few files for each day, however many tasks there are.
            part = F.pmod(F.xxhash64("asker"), F.lit(DAY_FILES))
            (answers.where(F.col("day").isin(sorted(changed))).repartition("day", part)
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(f"{table}/answers"))

    return lines.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint)


def reply_times(spark: SparkSession, table: str) -> DataFrame:
    """The answers as they stand: line_no, asker, asked, asked_at, answer_line_no, answered_at, reply_s."""
    return read_batches(spark, f"{table}/answers", ANSWER_SCHEMA).select(
        "line_no", "asker", "asked", "asked_at", "answer_line_no", "answered_at", "reply_s")


def run_reply_times(spark: SparkSession, root: str) -> DataFrame:
    base = scratch_path(spark, "replies")
    run_available(start_reply_times(table_stream(spark, root, "tweet_lines"), f"{base}/table", f"{base}/checkpoint"))
    return reply_times(spark, f"{base}/table")
