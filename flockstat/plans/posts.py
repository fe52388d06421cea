"""Queries over the post-history dump."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from flockstat.functions.html import clean_text_length, unescape_html
from flockstat.functions.times import report_time, utc_day
from flockstat.operators.aggregates import distinct_by_value, integer_division
from flockstat.plans.common import HISTORY_TYPES, POSTS, tables
from flockstat.sources.posts import post_fields

#: Post-history type codes that open a question and that answer one.
TYPE_LABELS = {"1": "Question", "2": "Response"}


def post_type_counts(lines: DataFrame) -> DataFrame:
    """Rows that open a question (``PostHistoryTypeId`` exactly ``1``) and that
    answer (exactly ``2``); other codes, ``01`` included, are dropped.

    One global aggregate with a count per label: every task sends one partial
    row, and no row is filtered before the aggregate.
    """
    p = post_fields(lines)
    counts = p.agg(*[F.count_if(F.col("post_history_type_id") == code).alias(name)
                     for code, name in TYPE_LABELS.items()])
    stacked = counts.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("label"), F.col(name).alias("n"))
        for name in TYPE_LABELS.values()])).alias("e"))
    return stacked.select("e.label", "e.n").where(F.col("n") > 0)


def post_type_distribution(lines: DataFrame, history_types: DataFrame) -> DataFrame:
    """Rows per history type, named from ``history_types``.

    Only ``<row`` elements with at least one attribute count, so the XML
    declaration and the root element don't.  The codes are counted
    first (one row per distinct code), then joined to the type table;
    adaptive execution broadcasts whichever side it measures small.  Missing
    or unmatched codes share one row with a null type.
    """
    rows = lines.where(F.col("line").rlike(r"^\s*<row"))
    p = post_fields(rows).where(F.size(F.map_keys("attrs")) > 0)
    per_code = p.groupBy("post_history_type_id").agg(F.count(F.lit(1)).alias("n"))
    types = history_types.select(F.col("type_id").cast("int").alias("type_id"), "name",
                                 F.col("type_id").cast("string").alias("_code"))
    joined = per_code.join(types, per_code["post_history_type_id"] == types["_code"], "left")
    return joined.groupBy("type_id", "name").agg(F.sum("n").cast("bigint").alias("n"))


def user_post_summary(lines: DataFrame, observation: Observation | None = None) -> DataFrame:
    """Per ``UserId``: posts, first and last post time, truncated mean clean
    length.

    A line counts when it has ``UserId``, ``Text`` and a strict
    ``CreationDate``.  Min, max, count and sum are combined partially in every
    task before the shuffle on the user, so a user with a large share of the
    rows sends one partial row per task; the result is the same however the
    rows are partitioned.  The validity test is folded into the aggregates so
    the attribute map is computed once per line.  ``observation`` receives
    ``SKIPPED_BAD_DATE``, the lines skipped for an invalid ``CreationDate``.
    """
    p = post_fields(lines)
    valid = (F.col("user_id").isNotNull() & F.col("text").isNotNull()
             & F.col("created_at").isNotNull())
    p = p.select("user_id", valid.alias("_ok"),
                 F.when(valid, F.col("created_at")).alias("_t"),
                 F.when(valid, clean_text_length(F.col("text"))).alias("_len"),
                 (F.col("creation_date_raw").isNotNull() & F.col("created_at").isNull())
                 .alias("_bad_date"))
    if observation is not None:
        p = p.observe(observation, F.count_if("_bad_date").alias("SKIPPED_BAD_DATE"))
    agg = p.groupBy("user_id").agg(
        F.count_if("_ok").alias("n_posts"),
        F.min("_t").alias("first_post"),
        F.max("_t").alias("last_post"),
        F.sum("_len").alias("_len"))
    return (agg.where(F.col("n_posts") > 0)
            .select("user_id", "n_posts", "first_post", "last_post",
                    integer_division("_len", "n_posts").alias("avg_length")))


def user_post_summary_dedup(lines: DataFrame) -> DataFrame:
    """:func:`user_post_summary` over the distinct line values (re-exported
    dumps repeat lines).  Only lines whose hash repeats are compared and
    shuffled in full (:func:`flockstat.operators.aggregates.distinct_by_value`)."""
    return user_post_summary(distinct_by_value(lines.select("line"), "line"))


def user_post_summary_report(summary: DataFrame) -> DataFrame:
    """The summary as report sentences, one per user."""
    line = F.concat(
        F.lit("User "), F.col("user_id"), F.lit("\t has posted "),
        F.col("n_posts").cast("string"), F.lit(" times, first post : "),
        report_time(F.col("first_post")), F.lit(", last post :  "),
        report_time(F.col("last_post")), F.lit(", average length : "),
        F.col("avg_length").cast("string"))
    return summary.select("user_id", line.alias("line"))


def post_text_unescaped(lines: DataFrame) -> DataFrame:
    """Every ``Text`` value with its HTML references decoded once."""
    p = post_fields(lines, "line_no").where(F.col("text").isNotNull())
    return p.select("line_no", F.col("text").alias("text_raw"),
                    unescape_html(F.col("text")).alias("text"))


def post_clean_lengths(lines: DataFrame) -> DataFrame:
    """Cleaned length of every ``Text`` value (the measure the summary averages)."""
    p = post_fields(lines, "line_no").where(F.col("text").isNotNull())
    return p.select("line_no", "user_id", clean_text_length(F.col("text")).alias("clean_length"))


def daily_post_activity(lines: DataFrame) -> DataFrame:
    """Rows, distinct users, questions and answers per UTC day."""
    p = post_fields(lines).where(F.col("created_at").isNotNull())
    return (p.groupBy(utc_day(F.col("created_at")).alias("day"))
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.countDistinct("user_id").alias("n_users"),
                 F.count_if(F.col("post_history_type_id") == "1").alias("n_questions"),
                 F.count_if(F.col("post_history_type_id") == "2").alias("n_responses")))


def run_post_type_counts(spark: SparkSession, root: str) -> DataFrame:
    (lines,) = tables(spark, root, POSTS)
    return post_type_counts(lines)


def run_post_type_distribution(spark: SparkSession, root: str) -> DataFrame:
    lines, types = tables(spark, root, POSTS, HISTORY_TYPES)
    return post_type_distribution(lines, types)


def run_user_post_summary(spark: SparkSession, root: str) -> DataFrame:
    (lines,) = tables(spark, root, POSTS)
    return user_post_summary(lines)


def run_user_post_summary_dedup(spark: SparkSession, root: str) -> DataFrame:
    (lines,) = tables(spark, root, POSTS)
    return user_post_summary_dedup(lines)


def run_user_post_summary_report(spark: SparkSession, root: str) -> DataFrame:
    (lines,) = tables(spark, root, POSTS)
    return user_post_summary_report(user_post_summary(lines))


def run_post_text_unescaped(spark: SparkSession, root: str) -> DataFrame:
    (lines,) = tables(spark, root, POSTS)
    return post_text_unescaped(lines)


def run_post_clean_lengths(spark: SparkSession, root: str) -> DataFrame:
    (lines,) = tables(spark, root, POSTS)
    return post_clean_lengths(lines)


def run_daily_post_activity(spark: SparkSession, root: str) -> DataFrame:
    (lines,) = tables(spark, root, POSTS)
    return daily_post_activity(lines)
