"""Streaming jobs over the three exports.

Each ``start_*`` function wires a stream to its sink and returns the
``DataStreamWriter`` (start it with any trigger); each ``*_result`` function
reads the job's current result.  ``run_*(spark, root)`` streams the line
table stored under ``root`` to completion in fresh folders under the
session's ``spark.checkpoint.dir`` and returns the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flockstat.functions.html import clean_text_length
from flockstat.functions.text import tokens
from flockstat.plans.activity import activity_bucket
from flockstat.plans.posts import TYPE_LABELS
from flockstat.session import scratch_path
from flockstat.sources.posts import ingest_post_history, post_fields
from flockstat.sources.rejects import post_rejects, tweet_rejects
from flockstat.sources.tweets import ingest_tweets, tweet_fields
from flockstat.streaming.source import (
    latest_per_key, read_batches, read_upserted, run_available,
    table_stream, upsert_batch, write_batch)

_HOUR_MICROS = 3_600_000_000
#: Line numbers that are summed up together.
_BLOCK = 1_000_000


def _sink(table: str):
    def write(df: DataFrame, batch_id: int) -> None:
        write_batch(df, table, batch_id)
    return write


def _writer(df: DataFrame, table: str, checkpoint: str, mode: str):
    return (df.writeStream.outputMode(mode).foreachBatch(_sink(table))
            .option("checkpointLocation", checkpoint))


# -- running word matches ----------------------------------------------------

def start_word_match_count(lines: DataFrame, table: str, checkpoint: str,
                           word: str = "go"):
    """Running number of tokens containing ``word`` (case-sensitive)."""
    m = F.size(F.filter(tokens(F.col("line")), lambda t: F.instr(t, F.lit(word)) > 0))
    total = lines.select(m.cast("bigint").alias("m")).agg(F.sum("m").alias("n"))
    return _writer(total, table, checkpoint, "complete")


def word_match_count_result(spark: SparkSession, table: str, word: str = "go") -> DataFrame:
    latest = latest_per_key(read_batches(spark, table, "n bigint"), [], "n")
    return latest.where(F.col("n") > 0).select(F.lit(word).alias("word"), "n")


# -- running post type counts ------------------------------------------------

def start_post_type_counts(lines: DataFrame, table: str, checkpoint: str):
    """Running Question and Response counts, updated rows per batch."""
    label = F.lit(None).cast("string")
    for code, name in TYPE_LABELS.items():
        label = F.when(F.col("post_history_type_id") == code, F.lit(name)).otherwise(label)
    counts = (post_fields(lines).select(label.alias("label")).where(F.col("label").isNotNull())
              .groupBy("label").agg(F.count(F.lit(1)).alias("n")))
    return _writer(counts, table, checkpoint, "update")


def post_type_counts_result(spark: SparkSession, table: str) -> DataFrame:
    return latest_per_key(read_batches(spark, table, "label string, n bigint"), ["label"], "n")


# -- running tweet counts per handle -----------------------------------------

def start_tweet_counts_by_handle(lines: DataFrame, table: str, checkpoint: str):
    """Running tweet count per handle (empty handles and texts and the
    ``Handle`` header dropped); changed handles are written each batch."""
    t = tweet_fields(lines).where((F.col("handle") != "") & (F.col("handle") != "Handle")
                                  & (F.col("text") != ""))
    counts = t.groupBy("handle").agg(F.count(F.lit(1)).alias("tweet_count"))
    return _writer(counts, table, checkpoint, "update")


def tweet_counts_by_handle_result(spark: SparkSession, table: str, threshold: int = 10) -> DataFrame:
    latest = latest_per_key(read_batches(spark, table, "handle string, tweet_count bigint"),
                            ["handle"], "tweet_count")
    return latest.withColumn("bucket", activity_bucket("tweet_count", threshold))


# -- running user post summary -----------------------------------------------

def start_user_post_summary(lines: DataFrame, table: str, checkpoint: str):
    """Running per-user summary; every batch upserts the users it changed.

    Late lines are never dropped: the state keeps min and max, so an older
    post still moves ``first_post``.  ``table`` holds one row per user: a batch
    merges its changes with the rows that the batch before it wrote.
    """
    p = post_fields(lines).where(F.col("user_id").isNotNull() & F.col("text").isNotNull()
                                 & F.col("created_at").isNotNull())
    agg = p.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_posts"), F.min("created_at").alias("first_post"),
        F.max("created_at").alias("last_post"),
        F.sum(clean_text_length(F.col("text"))).alias("total_length"))

    def write(changed: DataFrame, batch_id: int) -> None:
        upsert_batch(changed, table, batch_id, ["user_id"])
    return (agg.writeStream.outputMode("update").foreachBatch(write)
            .option("checkpointLocation", checkpoint))


def user_post_summary_result(spark: SparkSession, table: str) -> DataFrame:
    schema = ("user_id string, n_posts bigint, first_post timestamp, last_post timestamp, "
              "total_length bigint")
    return read_upserted(spark, table, schema).select(
        "user_id", "n_posts", "first_post", "last_post",
        F.expr("total_length div n_posts").alias("avg_length"))


# -- hourly post activity with bounded lateness ------------------------------

def start_windowed_post_counts(lines: DataFrame, table: str, checkpoint: str,
                               lateness_days: int = 30):
    """Hourly rows and users by event time, late lines accepted for
    ``lateness_days``.

    A line is too late when its time is more than ``lateness_days`` before
    the greatest valid time of the lines with smaller numbers, whichever file
    they come in and whenever that arrives.  So each batch keeps its ``lines``
    (number, user and time) and sums them up by ``blocks`` of numbers.  An hour
    goes to ``final`` once any line still to come would be too late for it:
    what counts for that are the lines from number 0 on without a gap.
    """
    spark, late = lines.sparkSession, lateness_days * 24 * _HOUR_MICROS

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(post_fields(batch, "line_no").select(
            "line_no", F.expr(f"line_no div {_BLOCK}").alias("block"), "user_id", F.unix_micros("created_at").alias("at")),
            f"{table}/lines", batch_id)
        seen = read_batches(spark, f"{table}/lines").where(F.col("batch_id") <= batch_id)
        write_batch(seen.where(F.col("batch_id") == batch_id).groupBy("block").agg(
            F.count(F.lit(1)).alias("n"), F.max("line_no").alias("last"), F.max("at").alias("latest")), f"{table}/blocks", batch_id)
        blocks = read_batches(spark, f"{table}/blocks").where(F.col("batch_id") <= batch_id)
        settled = _latest_settled(blocks)
        if settled is None:
            return
        write_batch(spark.range(1).select(F.lit(settled).cast("bigint").alias("latest")), f"{table}/settled", batch_id)
        before = read_batches(spark, f"{table}/settled").where(F.col("batch_id") < batch_id).agg(F.max("latest")).first()[0]
        # Hours that closed in this batch; only the blocks that hold their lines are read.
        closed = F.col("at") - F.pmod("at", F.lit(_HOUR_MICROS)) < settled - late - _HOUR_MICROS
        if before is not None:
            closed &= F.col("at") - F.pmod("at", F.lit(_HOUR_MICROS)) >= before - late - _HOUR_MICROS
        held = seen.join(seen.where(closed).select("block").distinct(), "block", "left_semi")
        write_batch(hourly_counts(_in_time(held, blocks, late).where(closed)), f"{table}/final", batch_id)

    return (lines.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint))


def _latest_settled(blocks: DataFrame) -> int | None:
    """The greatest time among the lines from number 0 on up to the first gap."""
    sizes = blocks.groupBy("block").agg(F.sum("n").alias("n"), F.max("last").alias("last"), F.max("latest").alias("latest"))
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    whole = F.coalesce(F.sum("n").over(earlier), F.lit(0)) == F.col("block") * _BLOCK
    no_gap = F.col("n") == F.col("last") - F.col("block") * _BLOCK + 1
    return sizes.withColumn("settled", whole & no_gap).where("settled").agg(F.max("latest")).first()[0]


def _in_time(lines: DataFrame, blocks: DataFrame, late: int) -> DataFrame:
    """Those of ``lines``, all lines of some blocks, that are not too late."""
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    ahead = blocks.groupBy("block").agg(F.max("latest").alias("latest")).select("block", F.max("latest").over(earlier).alias("ahead"))
    within = Window.partitionBy("block").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    before = F.greatest("ahead", F.max("at").over(within))
    rows = lines.join(ahead, "block").withColumn("before", before)
    return rows.where(F.col("at").isNotNull() & (F.col("before").isNull() | (F.col("at") >= F.col("before") - late)))


def windowed_post_counts_result(spark: SparkSession, table: str, lateness_days: int = 30) -> DataFrame:
    """All hours with a counted line so far: window_start, window_end,
    n_rows and distinct users."""
    lines = read_batches(spark, f"{table}/lines", "line_no bigint, block bigint, user_id string, at bigint")
    blocks = read_batches(spark, f"{table}/blocks", "block bigint, n bigint, last bigint, latest bigint")
    return hourly_counts(_in_time(lines, blocks, lateness_days * 24 * _HOUR_MICROS))


def hourly_counts(lines: DataFrame) -> DataFrame:
    """Hourly rows and distinct users of ``lines`` (at, user_id).

    Counted for each user first, so that a busy hour is spread over its users."""
    hour = F.timestamp_micros(F.col("at") - F.pmod("at", F.lit(_HOUR_MICROS)))
    users = lines.groupBy(hour.alias("window_start"), "user_id").agg(F.count(F.lit(1)).alias("n"))
    return (users.groupBy("window_start")
            .agg(F.sum("n").alias("n_rows"), F.count("user_id").alias("n_users"))
            .select("window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR"))
                    .alias("window_end"), "n_rows", "n_users"))


# -- incremental ingest ------------------------------------------------------

def start_tweet_ingest(lines: DataFrame, table: str, quarantine: str, checkpoint: str):
    """Append typed tweet rows per batch; bad lines also go to ``quarantine``."""
    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_batch(ingest_tweets(batch), table, batch_id)
        write_batch(tweet_rejects(batch), quarantine, batch_id)
        batch.unpersist()
    return lines.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)


def start_post_ingest(lines: DataFrame, table: str, quarantine: str, checkpoint: str):
    """Append typed post rows per batch; malformed lines and bad timestamps
    also go to ``quarantine``."""
    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_batch(ingest_post_history(batch), table, batch_id)
        write_batch(post_rejects(batch), quarantine, batch_id)
        batch.unpersist()
    return lines.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)


def ingested(spark: SparkSession, table: str) -> DataFrame:
    """The ingested table without the batch column."""
    return read_batches(spark, table).drop("batch_id")


# -- (spark, root) runners ---------------------------------------------------

def _run(spark: SparkSession, root: str, table_name: str, start, result, name: str):
    base = scratch_path(spark, name)
    lines = table_stream(spark, root, table_name)
    run_available(start(lines, f"{base}/out", f"{base}/checkpoint"))
    return result(spark, f"{base}/out")


def run_streaming_word_match_count(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root, "tweet_lines", start_word_match_count, word_match_count_result,
                "word-match")


def run_streaming_post_type_counts(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root, "post_history_lines", start_post_type_counts,
                post_type_counts_result, "post-types")


def run_streaming_tweet_counts_by_handle(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root, "tweet_lines", start_tweet_counts_by_handle,
                tweet_counts_by_handle_result, "tweet-counts")


def run_streaming_user_post_summary(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root, "post_history_lines", start_user_post_summary,
                user_post_summary_result, "post-summary")


def run_windowed_post_counts(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root, "post_history_lines", start_windowed_post_counts,
                windowed_post_counts_result, "hourly-posts")


def run_incremental_tweet_ingest(spark: SparkSession, root: str) -> DataFrame:
    base = scratch_path(spark, "tweet-ingest")
    lines = table_stream(spark, root, "tweet_lines")
    run_available(start_tweet_ingest(lines, f"{base}/table", f"{base}/quarantine",
                                     f"{base}/checkpoint"))
    return ingested(spark, f"{base}/table")


def run_incremental_post_ingest(spark: SparkSession, root: str) -> DataFrame:
    base = scratch_path(spark, "post-ingest")
    lines = table_stream(spark, root, "post_history_lines")
    run_available(start_post_ingest(lines, f"{base}/table", f"{base}/quarantine",
                                    f"{base}/checkpoint"))
    return ingested(spark, f"{base}/table")
