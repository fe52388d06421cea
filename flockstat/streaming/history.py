"""Every version of every profile, in a table that new export files are merged into.

The table has two parts.  ``closed`` holds the versions that a later line
replaced; a merge adds the ones it closes and never touches the others.
``current`` holds the one open version of each handle, in two copies that take
turns: a merge reads the last one and writes the other.  A merge counts once it
stands in ``log``, so one that was cut short is simply done again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from flockstat.functions.fields import comma_fields, first_field
from flockstat.session import scratch_path
from flockstat.sources.tables import line_table

VERSION = "handle string, version int, line string, from_line_no bigint, to_line_no bigint"
LOG = "file string, last_line_no bigint, merge_id int"


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def merge_profile_history(user_lines: DataFrame, table: str) -> None:
    """Merge the export files of ``user_lines`` (line_no, file, line) that ``table`` doesn't hold yet.

    All new files are merged in one pass.  Files come in the order of their
    lines: one that belongs before lines already merged is an error.
    """
    spark = user_lines.sparkSession
    log = _read(spark, f"{table}/log", LOG)
    merged, last = log.agg(F.max("merge_id"), F.max("last_line_no")).first()
    new = user_lines.join(log.select("file"), "file", "left_anti")
    files = new.groupBy("file").agg(F.max("line_no").alias("last_line_no"), F.min("line_no").alias("first"))
    first = files.agg(F.min("first")).first()[0]
    if first is None:
        return
    if last is not None and first <= last:
        raise ValueError(f"line {first} comes too late: lines up to {last} are merged already")
    merge_id = 0 if merged is None else merged + 1

    lines = new.select(first_field(comma_fields(F.col("line"))).alias("handle"), F.lit(None).cast("int").alias("version"),
                       "line", F.col("line_no").alias("from_line_no")).where(~F.col("handle").isin("", "Handle"))
    if merge_id:
        lines = lines.unionByName(_read(spark, f"{table}/current/copy={(merge_id - 1) % 2}", VERSION).drop("to_line_no"))
    # A version starts where a handle's line differs from the one before; the open version comes first.
    order = Window.partitionBy("handle").orderBy("from_line_no")
    starts = lines.withColumn("before", F.lag("line").over(order)).where(~F.col("line").eqNullSafe(F.col("before")))
    number = F.coalesce(F.first("version").over(order), F.lit(1)) + F.row_number().over(order) - 1
    versions = starts.select("handle", number.cast("int").alias("version"), "line", "from_line_no",
                             F.lead("from_line_no").over(order).alias("to_line_no"))
    is_open = F.col("to_line_no").isNull()
    versions.where(~is_open).write.mode("overwrite").parquet(f"{table}/closed/merge_id={merge_id}")
    versions.where(is_open).write.mode("overwrite").parquet(f"{table}/current/copy={merge_id % 2}")
    files.select("file", "last_line_no").write.mode("overwrite").parquet(f"{table}/log/merge_id={merge_id}")


def profile_versions(spark: SparkSession, table: str) -> DataFrame:
    """Every version: handle, version, line, from_line_no, to_line_no, is_current."""
    merged = _read(spark, f"{table}/log", LOG).agg(F.max("merge_id")).first()[0]
    if merged is None:
        versions = spark.createDataFrame([], VERSION)
    else:
        closed = _read(spark, f"{table}/closed", f"{VERSION}, merge_id int").where(F.col("merge_id") <= merged).drop("merge_id")
        versions = closed.unionByName(_read(spark, f"{table}/current/copy={merged % 2}", VERSION))
    return versions.withColumn("is_current", F.col("to_line_no").isNull())


def run_profile_history(spark: SparkSession, root: str) -> DataFrame:
    table = scratch_path(spark, "profile-history")
    merge_profile_history(line_table(spark, root, "user_lines"), table)
    return profile_versions(spark, table)
