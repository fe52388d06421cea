"""What each edit changed in a post."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flockstat.functions.html import unescape_html
from flockstat.functions.text import tag_names, tokens
from flockstat.operators.sequence_diff import removed_and_added
from flockstat.plans.common import POSTS, tables
from flockstat.plans.post_states import post_events
from flockstat.session import store

#: History types that hold a new version of each field.
FIELDS = {"title": ("1", "4", "7"), "body": ("2", "5", "8"), "tags": ("3", "6", "9")}
#: Changed words that a task holds at once.
WORDS = 200_000


def _changes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    words = pa.list_(pa.string())
    for batch in batches:
        rows, size = [], 0
        for k, line_no in enumerate(batch["line_no"].to_pylist(), 1):
            rows.append((line_no, *removed_and_added(batch["old"][k - 1].as_py(), batch["new"][k - 1].as_py())))
            size += len(rows[-1][1]) + len(rows[-1][2])
            if size > WORDS or k == batch.num_rows:
                yield pa.RecordBatch.from_arrays([pa.array(list(c), kind) for c, kind in zip(zip(*rows), (pa.int64(), words, words))],
                                                 ["line_no", "removed", "added"])
                rows, size = [], 0


def post_versions(lines: DataFrame) -> DataFrame:
    """Every version of every post's title, body and tags: line_no, post_id, field, created_at, words.

    Identical lines are one version, at the smallest line_no.  The words of
    ``tags`` are its tags.
    """
    field = F.coalesce(*[F.when(F.col("type").isin(*types), name) for name, types in FIELDS.items()])
    events = post_events(lines, "line").where(F.col("text").isNotNull()).withColumn("field", field).where(F.col("field").isNotNull())
    text = unescape_html(F.col("text"))
    events, _ = store(events.select(
        "line_no", "post_id", "field", "created_at", F.sha2("line", 256).alias("digest"),
        F.when(F.col("field") == "tags", tag_names(text)).otherwise(tokens(text)).alias("words")), "versions")
    first = events.groupBy("digest").agg(F.min("line_no").alias("line_no"))
    return events.join(first, ["digest", "line_no"], "left_semi").drop("digest")


def edit_diffs(lines: DataFrame) -> DataFrame:
    """Words removed and added by each version of a field after its first.

    Versions are put in order without their texts, which are then looked up by
    line.  So a post with very many edits is compared in many tasks.
    """
    versions, _ = store(post_versions(lines), "distinct-versions")
    order = Window.partitionBy("post_id", "field").orderBy("created_at", "line_no")
    edits = versions.select("post_id", "field", "line_no", F.row_number().over(order).alias("version"),
                            F.lag("line_no").over(order).alias("before")).where(F.col("before").isNotNull())
    old = versions.select(F.col("line_no").alias("before"), F.col("words").alias("old"))
    pairs = edits.join(old, "before").join(versions.select("line_no", F.col("words").alias("new")), "line_no")
    same = F.col("old") == F.col("new")
    none = F.array().cast("array<string>")
    changed = pairs.where(~same).select("line_no", "old", "new").mapInArrow(
        _changes, "line_no long, removed array<string>, added array<string>")
    return edits.join(changed, "line_no", "left").select(
        "post_id", "field", "version", "line_no", *[F.coalesce(F.size(F.coalesce(c, none)), F.lit(0)).cast("bigint").alias(f"n_{c}")
                                                    for c in ("removed", "added")],
        *[F.coalesce(c, none).alias(c) for c in ("removed", "added")])


def run_edit_diffs(spark: SparkSession, root: str) -> DataFrame:
    return edit_diffs(*tables(spark, root, POSTS))
