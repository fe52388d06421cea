"""Aggregates used by several queries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def integer_division(num: str, den: str) -> Column:
    """``num div den`` on longs: exact truncating division, null when ``den``
    is 0 or null."""
    return F.expr(f"`{num}` div nullif(`{den}`, 0)")


def first_row_per_key(df: DataFrame, key: str, order: str, *cols: str) -> DataFrame:
    """For every ``key`` keep the values of ``cols`` from its row with the
    smallest ``order`` (export order: the first line wins).

    One shuffle on ``key``; ``min_by`` combines partially before it, so a key
    that holds many rows sends one candidate per task.
    """
    packed = F.struct(*[F.col(c) for c in (order, *cols)])
    return (df.groupBy(key)
            .agg(F.min_by(packed, F.col(order)).alias("_first"))
            .select(key, *[F.col("_first")[c].alias(c) for c in (order, *cols)]))


def concat_sorted(piece: Column) -> Column:
    """Aggregate: the group's strings concatenated in ascending code-point order."""
    return F.array_join(F.array_sort(F.collect_list(piece)), "")


def global_ratios(per_key: DataFrame, rows: str, measure: str) -> DataFrame:
    """One row: ``rows`` per key and ``measure`` per row, both truncated.

    ``per_key`` holds one row per key with its row count and measure total; an
    empty input gives one row of nulls.
    """
    totals = per_key.agg(F.sum(rows).alias("_rows"), F.sum(measure).alias("_measure"),
                         F.count(F.lit(1)).alias("_keys"))
    return totals.select(
        F.expr("_rows div nullif(_keys, 0)").alias("avg_tweets_per_user"),
        F.expr("_measure div nullif(_rows, 0)").alias("avg_words_per_tweet"))


def repeated_hashes(df: DataFrame, col: str) -> DataFrame:
    """64-bit hashes of ``col`` that occur more than once (``_h``).

    Only the 8-byte hashes shuffle, combined partially in every task.
    """
    return (df.select(F.xxhash64(col).alias("_h")).groupBy("_h")
            .agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select("_h"))


def distinct_by_value(df: DataFrame, col: str) -> DataFrame:
    """Rows of ``df`` with distinct ``col``, shuffling only what may repeat.

    A value whose hash occurs once is certainly unique and passes through
    where it is; only rows whose hash repeats (true copies and the rare
    collision) are compared exactly.  Adaptive execution broadcasts the set of
    repeated hashes when it is small, so unique rows never leave their task.
    """
    rep = repeated_hashes(df, col)
    hashed = df.withColumn("_h", F.xxhash64(col))
    unique = hashed.join(rep, "_h", "left_anti")
    copies = hashed.join(rep, "_h", "left_semi").dropDuplicates([col])
    return unique.unionByName(copies).drop("_h")
