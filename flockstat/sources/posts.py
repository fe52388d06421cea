"""Ingest of the post-history XML dump (one element per line)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flockstat.functions.times import parse_post_time
from flockstat.functions.xml import xml_attributes


def post_fields(lines: DataFrame, *keep: str) -> DataFrame:
    """Add ``attrs`` and the post columns to a line table.

    The map is bound by exploding a one-element array, so filters on the
    columns don't build it again for every line.
    """
    with_attrs = lines.select(*keep, F.explode(F.array(xml_attributes(F.col("line")))).alias("attrs"))
    return with_attrs.select(
        *keep, "attrs",
        F.col("attrs").getItem("PostHistoryTypeId").alias("post_history_type_id"),
        F.col("attrs").getItem("UserId").alias("user_id"),
        F.col("attrs").getItem("Text").alias("text"),
        F.col("attrs").getItem("CreationDate").alias("creation_date_raw"),
        parse_post_time(F.col("attrs").getItem("CreationDate")).alias("created_at"))


def ingest_post_history(lines: DataFrame) -> DataFrame:
    """Typed post-history table, one row per dump line, nothing dropped.

    Declaration, root and repeated lines stay.  Attribute values stay
    entity-escaped; ``created_at`` is the strict UTC reading of
    ``CreationDate`` (null when invalid).
    """
    p = post_fields(lines, "line_no", "line")
    return p.select("line_no", "line", "attrs", "post_history_type_id",
                    "user_id", "text", "created_at")
