"""Exact deduplication of whole texts that no group of copies can skew.

Copies are combined in three steps, and each step groups by the full text, the
digest only spreads the work:

1. every task reduces its own copies to one row (map-side aggregation),
2. digests that hold more than a thousandth of all rows are salted, and their
   rows merge per salt,
3. the few salt winners of such a digest merge into one.

Two texts are equal when they are identical after every run of ASCII white
space has become one space.  Only built-in functions run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flockstat.session import store

#: A digest is salted when it holds more than this share of all rows, so at
#: most its inverse of them can be, and that bounds what is broadcast.
HOT_SHARE = 0.001
SALTS = 64


def normalised(text: Column) -> Column:
    """``text`` with each run of ASCII white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def _merged(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(F.min("keep_id").alias("keep_id"), F.sum("n").alias("n"))


def exact_duplicates(docs: DataFrame, digest=sha256) -> DataFrame:
    """The group of equal texts that each row of ``docs`` (doc_id, text) is in.

    Returns one row per input row: doc_id, keep_id (smallest doc_id of the
    group), group_size, kept (``doc_id`` is ``keep_id``), text_sha256.

    A null text equals an empty one.  A null doc_id is never the smallest,
    unless the group has no other.  Rows that repeat a doc_id along with its
    text all count and are all marked alike.  Other columns are ignored.  The
    query fails, rather than merge them, if two texts share a digest.
    """
    texts = docs.select("doc_id", normalised(F.col("text")).alias("text"))
    texts = texts.withColumn("digest", digest(F.col("text")))
    prints, _ = store(texts.select("doc_id", "digest"), "digests")
    limit = HOT_SHARE * prints.count()
    hot = prints.groupBy("digest").count().where(F.col("count") > F.lit(max(limit, 1.0)))

    rows = texts.select("digest", "text", F.col("doc_id").alias("keep_id"), F.lit(1).alias("n"))
    plain = _merged(rows.join(F.broadcast(hot), "digest", "left_anti"), "digest", "text")
    salted = (rows.join(F.broadcast(hot), "digest", "left_semi")
              .withColumn("salt", F.spark_partition_id() % SALTS))
    winners = _merged(_merged(salted, "digest", "text", "salt"), "digest", "text")

    groups = (plain.unionByName(winners).groupBy("digest")
              .agg(F.count(F.lit(1)).alias("texts"), F.min("keep_id").alias("keep_id"),
                   F.sum("n").alias("group_size")))
    checked = F.when(F.col("texts") > 1, F.raise_error(F.lit("two texts share a digest")).cast("bigint"))
    groups = groups.withColumn("group_size", F.coalesce(checked, "group_size"))
    return prints.join(groups, "digest").select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"))
