"""Word statistics over the tweet export."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from flockstat.functions.text import LETTERS, WIDE, count_words, tokens
from flockstat.plans.common import TWEETS, tables
from flockstat.sources.tweets import tweet_fields

_SEPARATORS = " \t\n\r\f"


def word_match_count(lines: DataFrame, word: str = "go", case_sensitive: bool = True,
                     observation: Observation | None = None) -> DataFrame:
    """Number of whitespace tokens that contain ``word``.

    Tokens are maximal runs of characters other than space, tab, LF, CR and
    form feed; a token counts once however often it holds the word, and every
    line counts (headers and repeats too).  In case-insensitive mode the lines
    are lower-cased but the search word is not, so a word with an upper-case
    letter never matches there.  One row ``(word, n)``, or none without a
    match.  The matches are counted inside each row (no explode), then summed
    with a partial aggregate.  ``observation`` receives the ``INPUT_WORDS``
    counter when the result is computed.
    """
    text = F.col("line") if case_sensitive else F.lower(F.col("line"))
    if any(c in word for c in _SEPARATORS) or word == "":
        matches = F.lit(0)
    else:
        matches = F.size(F.filter(tokens(text), lambda t: F.instr(t, F.lit(word)) > 0))
    per_line = lines.select(matches.cast("bigint").alias("m"))
    total = per_line.agg(F.sum("m").alias("n"))
    if observation is not None:
        total = total.observe(observation, F.sum("n").alias("INPUT_WORDS"))
    return total.where(F.col("n") > 0).select(F.lit(word).alias("word"), "n")


def word_frequencies(lines: DataFrame) -> DataFrame:
    """How often each lower-cased whitespace token occurs (classic word count).

    Punctuation stays on the token.  One partial aggregate per task, one
    shuffle on the word.
    """
    return (lines.select(F.explode(tokens(F.lower(F.col("line")))).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")))


def top_words(lines: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent lower-cased tokens with their counts and rank.

    Counts are exact, which is within any error bound asked of an estimate;
    the ranking is a ``TakeOrderedAndProject`` over the per-word counts, ties
    broken by word.
    """
    counts = word_frequencies(lines)
    top = counts.orderBy(F.col("n").desc(), F.col("word")).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.col("n").desc(), F.col("word")))
        .cast("int").alias("rank"),
        "word", F.col("n").alias("n_approx"))


def user_word_count(lines: DataFrame, handle: str) -> DataFrame:
    """Total letter-only words tweeted by one user.

    A line belongs to the user when its first comma field, with every ``"``
    deleted, equals ``handle`` exactly.  Words: apostrophes deleted, runs of
    ASCII letters.  One row ``(handle, n_words)``, none if the user has no
    line.
    """
    t = tweet_fields(lines)
    mine = t.where(F.translate("handle", '"', "") == F.lit(handle))
    return (mine.agg(F.count(F.lit(1)).alias("_lines"),
                     F.sum(count_words(F.col("text"), LETTERS)).cast("bigint").alias("n_words"))
            .where(F.col("_lines") > 0)
            .select(F.lit(handle).alias("handle"), "n_words"))


def word_counts_by_user(lines: DataFrame) -> DataFrame:
    """Letter-only word totals and line counts for every handle at once.

    The key is the first comma field with ``"`` deleted.
    """
    t = tweet_fields(lines)
    return (t.groupBy(F.translate("handle", '"', "").alias("handle"))
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.sum(count_words(F.col("text"), LETTERS)).cast("bigint").alias("n_words")))


def tweet_word_counts(lines: DataFrame) -> DataFrame:
    """Words of every tweet line under both alphabets (letters; digits,
    letters and ``[ \\ ] ^ _ `` ``)."""
    t = tweet_fields(lines, "line_no")
    return t.select("line_no", "handle",
                    count_words(F.col("text"), LETTERS).alias("words_letters"),
                    count_words(F.col("text"), WIDE).alias("words_wide"))


def run_word_match_count(spark: SparkSession, root: str) -> DataFrame:
    (lines,) = tables(spark, root, TWEETS)
    return word_match_count(lines, "go", True)


def run_word_match_count_ignore_case(spark: SparkSession, root: str) -> DataFrame:
    (lines,) = tables(spark, root, TWEETS)
    return word_match_count(lines, "go", False)


def run_word_frequencies(spark: SparkSession, root: str) -> DataFrame:
    (lines,) = tables(spark, root, TWEETS)
    return word_frequencies(lines)


def run_approx_top_words(spark: SparkSession, root: str) -> DataFrame:
    (lines,) = tables(spark, root, TWEETS)
    return top_words(lines, 20)


def run_user_word_count(spark: SparkSession, root: str) -> DataFrame:
    (lines,) = tables(spark, root, TWEETS)
    return user_word_count(lines, "kettlebird")


def run_word_counts_by_user(spark: SparkSession, root: str) -> DataFrame:
    (lines,) = tables(spark, root, TWEETS)
    return word_counts_by_user(lines)


def run_tweet_word_counts(spark: SparkSession, root: str) -> DataFrame:
    (lines,) = tables(spark, root, TWEETS)
    return tweet_word_counts(lines)
