"""Removal of lines that many sites share.

Lines are compared by their hash.  A HyperLogLog sketch of the sites of each
line is merged by aggregation; where its estimate is too close to the limit to
tell, the sites are counted exactly.  Lines on too many sites are boilerplate
and are taken out of every document.  Only built-in functions run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flockstat.session import store

#: Base-2 logarithm of the buckets of a sketch, and the share of the limit by
#: which an estimate may be off: ten standard errors of such a sketch.
SKETCH_BITS = 10
DOUBT = 0.3


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_hash(line: Column) -> Column:
    """Hash of a line without white space around it; null for a blank line."""
    bare = F.btrim(line, F.lit(" \t\n\x0b\f\r"))
    return F.when(bare != "", F.xxhash64(bare))


def shared_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """Hashes of the ``lines`` (hash, site) found on ``min_sites`` sites or more.

    A line that occurs less often than that cannot be, so only the others are
    sketched.  A null site counts as no site.
    """
    often = lines.groupBy("hash").count().where(F.col("count") >= min_sites).select("hash")
    rows = lines.where(F.col("site").isNotNull()).join(often, "hash", "left_semi")
    spread, _ = store(rows.groupBy("hash").agg(F.hll_sketch_estimate(
        F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites")), "line-sites")
    sure = spread.where(F.col("sites") > min_sites * (1 + DOUBT)).select("hash")
    doubt = spread.where(F.col("sites").between(min_sites * (1 - DOUBT), min_sites * (1 + DOUBT))).select("hash")
    exact = (rows.join(doubt, "hash", "left_semi").distinct().groupBy("hash").count()
             .where(F.col("count") >= min_sites).select("hash"))
    return store(sure.unionByName(exact), "boilerplate")[0]


def remove_shared_lines(docs: DataFrame, min_sites: int = 10) -> DataFrame:
    """``docs`` (doc_id, text, source) without the lines of ``min_sites`` sources or more.

    Returns one row per input row: doc_id, text, n_lines (before) and n_removed.
    Blank lines always stay.  A null text is empty, with one line.  Rows that
    repeat a doc_id are each cleaned alike.
    """
    lines = docs.select("doc_id", F.col("source").alias("site"), F.explode(_lines(F.col("text"))).alias("line"))
    # Stored, so that every text is split and hashed once for all the counts.
    lines, _ = store(lines.select("doc_id", "site", line_hash(F.col("line")).alias("hash")), "line-hashes")
    lines = lines.where(F.col("hash").isNotNull())
    shared = shared_lines(lines.select("hash", "site"), min_sites)
    found = lines.join(shared, "hash").groupBy("doc_id").agg(F.collect_set("hash").alias("shared"))
    found = found.withColumnRenamed("doc_id", "in_doc")
    split = (docs.select("doc_id", "text").join(found, F.col("doc_id").eqNullSafe(F.col("in_doc")), "left")
             .select("doc_id", "shared", _lines(F.col("text")).alias("lines")))
    kept = F.when(F.col("shared").isNull(), F.col("lines")).otherwise(F.filter(
        "lines", lambda x: ~F.coalesce(F.array_contains("shared", line_hash(x)), F.lit(False))))
    return (split.select("doc_id", "lines", kept.alias("kept"))
            .select("doc_id", F.array_join("kept", "\n").alias("text"), F.size("lines").alias("n_lines"),
                    (F.size("lines") - F.size("kept")).alias("n_removed")))
